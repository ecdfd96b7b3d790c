"""Outlier detection, capping and removal."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowsift.functions.numeric import clip, is_outside, measure, percentage
from flowsift.functions.sql import array, number, quoted, with_expressions
from flowsift.operators.distribution import Distribution, Moments

IQR_MULTIPLIER = 1.5
Z_THRESHOLD = 3.0

Quartiles = Mapping[str, Sequence[float]]


class Bounds(NamedTuple):
    """Inclusive lower and upper bounds on a column's non-outlier values."""

    low: float
    high: float


def iqr_bounds(
    quartiles: Quartiles, multiplier: float = IQR_MULTIPLIER
) -> dict[str, Bounds]:
    """Return Tukey's fences for each column: ``multiplier`` interquartile ranges below Q1 and above Q3."""
    return {
        name: Bounds(q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1))
        for name, (q1, _, q3) in quartiles.items()
    }


def zscore_bounds(
    moments: Mapping[str, Moments], threshold: float = Z_THRESHOLD
) -> dict[str, Bounds]:
    """Return bounds ``threshold`` sample standard deviations from the mean, skipping columns with no variance."""
    return {
        name: Bounds(
            stats.mean - threshold * stats.sample_std,
            stats.mean + threshold * stats.sample_std,
        )
        for name, stats in moments.items()
        if stats.sample_std
    }


def row_outlier_count_sql(bounds: Mapping[str, Bounds]) -> str:
    """Return a SQL expression that counts a row's finite, out-of-bounds values."""
    outlier_flags = array(
        [
            "false",
            *(is_outside(measure(name), *limits) for name, limits in bounds.items()),
        ]
    )
    return f"size(array_remove({outlier_flags}, false))"


def cap_outliers(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Clip each column in ``bounds``, replacing its NaN and infinite values with null."""
    finite_df = with_expressions(df, {name: measure(name) for name in bounds})
    return with_expressions(
        finite_df,
        {name: clip(quoted(name), *limits) for name, limits in bounds.items()},
    )


def drop_outliers(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Drop rows that have any finite value outside its column's bounds."""
    return df.filter(f"{row_outlier_count_sql(bounds)} = 0")


def count_outliers(
    distribution: Distribution, quartiles: Quartiles, moments: Mapping[str, Moments]
) -> DataFrame:
    """Count the outliers in each column using both the IQR and z-score methods."""
    column_params = {
        name: (*fences, moments[name].mean, moments[name].sample_std)
        for name, fences in iqr_bounds(quartiles).items()
    }
    values_df = distribution.beside(
        column_params, "lower_bound double, upper_bound double, mean double, std double"
    )
    outlier_counts = values_df.groupBy("feature", "lower_bound", "upper_bound").agg(
        expr("sum(n) AS n"),
        expr(
            "sum(if(value < lower_bound OR value > upper_bound, n, 0)) AS iqr_outliers"
        ),
        expr(
            f"sum(if(try_divide(abs(value - mean), std) > {number(Z_THRESHOLD)}, n, 0)) AS z_outliers"
        ),
    )
    return outlier_counts.selectExpr(
        "feature",
        "n",
        "lower_bound",
        "upper_bound",
        "iqr_outliers",
        f"{percentage('iqr_outliers', 'n')} AS iqr_pct",
        "z_outliers",
        f"{percentage('z_outliers', 'n')} AS z_pct",
    )


def compute_box_plot_stats(distribution: Distribution) -> DataFrame:
    """Compute each column's quartiles, whiskers (the most extreme values within the fences) and outlier counts."""
    quartiles = distribution.quantiles()
    column_params = {
        name: (*quartiles[name], *fences)
        for name, fences in iqr_bounds(quartiles).items()
    }
    values_df = distribution.beside(
        column_params, "q1 double, median double, q3 double, low double, high double"
    )
    return values_df.groupBy("feature", "q1", "median", "q3").agg(
        expr("least(min(if(value >= low, value, NULL)), q1) AS whisker_low"),
        expr("greatest(max(if(value <= high, value, NULL)), q3) AS whisker_high"),
        expr("sum(if(value < low, n, 0)) AS n_below"),
        expr("sum(if(value > high, n, 0)) AS n_above"),
    )
