"""Missing value imputation. Fill values are computed from one DataFrame and can be applied to any other."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowsift.errors import require_choice
from flowsift.functions.numeric import measure
from flowsift.functions.sql import array, number, quoted, text, with_expressions
from flowsift.operators.distribution import Distribution, column_moments

NUMERIC_STRATEGIES = ("median", "mean", "zero")
TEXT_IMPUTATION_STRATEGIES = ("mode", "unknown")
UNKNOWN = "Unknown"


def numeric_fills(
    df: DataFrame,
    columns: Sequence[str],
    strategy: str,
    distribution: Distribution | None = None,
) -> dict[str, float | None]:
    """Return each column's fill value, or None if it has no data to fit on. Pass ``distribution`` to avoid a scan."""
    require_choice("The numeric strategy", strategy, NUMERIC_STRATEGIES)
    if strategy == "zero":
        return dict.fromkeys(columns, 0.0)
    if strategy == "median":
        return (
            dict.fromkeys(columns)
            | (distribution or Distribution.of(df, columns)).medians()
        )
    moments = distribution.moments() if distribution else column_moments(df, columns)
    return dict.fromkeys(columns) | {
        name: stats.mean for name, stats in moments.items()
    }


def compute_medians_or_zero(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's median, defaulting to 0 because models and distance metrics need non-null inputs."""
    return dict.fromkeys(columns, 0.0) | Distribution.of(df, columns).medians()


def text_fills(df: DataFrame, columns: Sequence[str], strategy: str) -> dict[str, str]:
    """Return each column's mode (the smallest value on ties) or a placeholder, depending on ``strategy``."""
    require_choice("The text strategy", strategy, TEXT_IMPUTATION_STRATEGIES)
    if strategy == "unknown" or not columns:
        return dict.fromkeys(columns, UNKNOWN)
    long_df = df.selectExpr(
        f"posexplode({array(map(quoted, columns))}) AS (position, cell)"
    )
    counts = long_df.filter("cell IS NOT NULL").groupBy("position", "cell").count()
    modes = counts.groupBy("position").agg(expr("min(struct(-count, cell)).cell"))
    return {columns[position]: mode for position, mode in sorted(modes.collect())}


def fill_numeric_sql(name: str, fill_value: float | None) -> str:
    """Build SQL that replaces null, NaN and infinity in column ``name`` with ``fill_value``."""
    return f"coalesce({measure(name)}, {number(fill_value)})"


def fill_missing_values(
    df: DataFrame,
    numeric_values: Mapping[str, float | None],
    text_values: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fill missing values in the given columns, casting the numeric ones to double."""
    fill_exprs = {
        name: fill_numeric_sql(name, value) for name, value in numeric_values.items()
    }
    fill_exprs |= {
        name: f"coalesce({quoted(name)}, {text(value)})"
        for name, value in (text_values or {}).items()
    }
    return with_expressions(df, fill_exprs)
