"""Downcasting of numeric columns to the smallest type that fits their values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from flowsift.functions.sql import quoted, with_expressions

# Bit widths of Spark's signed integer types, in ascending order.
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
FLOAT32_MAX = 3.4028235e38


def narrowest_type(is_integral: bool, low: float | None, high: float | None) -> str:
    """Return the smallest integer or floating-point type that covers ``low`` to ``high``.

    Both bounds are None for a column with no values.
    """
    low, high = low or 0, high or 0
    if not is_integral:
        return "float" if max(abs(low), abs(high)) <= FLOAT32_MAX else "double"
    candidates = (
        dtype
        for dtype, bits in INTEGER_BITS.items()
        if -(2 ** (bits - 1)) <= low and high < 2 ** (bits - 1)
    )
    return next(candidates, "bigint")


def cast_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast the columns in ``dtypes``, leaving the others unchanged."""
    return with_expressions(
        df, {name: f"CAST({quoted(name)} AS {dtype})" for name, dtype in dtypes.items()}
    )
