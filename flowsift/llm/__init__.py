"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Operators that return their input rows preserve all input columns,
except that an output column overwrites an input column of the same name.
"""
