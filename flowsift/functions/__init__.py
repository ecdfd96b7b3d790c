"""Helpers that build row-level Spark SQL expression strings.

The tables are wide, and passing a hundred-column projection to Spark as SQL is much faster than making one
call per operator. Arguments are SQL expressions: pass column names through :func:`sql.quoted` first.
"""
