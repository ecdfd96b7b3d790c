"""Quoting and escaping of identifiers and literals in Spark SQL."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Return a double literal that round-trips exactly. None becomes null."""
    if value is None:
        return "double(NULL)"
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Return a string literal. Dollar signs are escaped to prevent Spark's ``${variable}`` substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def array(expressions: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(expressions)})"


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals, typed as ``array<string>`` even when empty."""
    return f"CAST({array(map(text, values))} AS array<string>)"


def name_at(names: Sequence[str], index: str) -> str:
    """Return the element of ``names`` at the zero-based ``index``, or null if out of range."""
    return f"get({string_array(names)}, {index})"


def partition_by(keys: Sequence[str]) -> str:
    """Build a window's ``PARTITION BY`` clause, or return an empty string if there are no keys."""
    return f"PARTITION BY {', '.join(map(quoted, keys))}" if keys else ""


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace multiple columns in a single projection."""
    columns = {name: quoted(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(
        *[f"{expression} AS {quoted(name)}" for name, expression in columns.items()]
    )
