"""Operators that transform DataFrames or fit the lightweight state used by later transformations."""
