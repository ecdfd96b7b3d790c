"""Drift detection between a model's training data and its production inputs, for all features at once.

Both datasets are represented as *value counts*: rows of feature, value and n.
"""

from collections.abc import Iterable, Mapping, Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from flowsift.functions.numeric import equal_width_bin
from flowsift.functions.special import kolmogorov_tail
from flowsift.functions.sql import array, name_at, number, text, string_array
from flowsift.operators.distribution import column_moments, value_counts
from flowsift.operators.ordering import with_running_totals
from flowsift.runtime import checkpoint, create_small_table

MIN_ACTUAL_VALUES = 10
PSI_BINS = 10
# Used as the proportion of an empty bin and as the standard deviation of a constant baseline.
EPSILON = 1e-8
PSI_MEDIUM = 0.1
PSI_HIGH = 0.2
SIGNIFICANCE = 0.05
# A dataset or a single request is flagged if more than this fraction of its features has drifted.
MAX_DRIFTED_SHARE = 0.2
MAX_REQUEST_Z = 5.0
NORMAL_QUANTILES = 5000
BASELINE_SCHEMA = "model_version string, feature string, mean double, std double, min_value double, max_value double, n bigint"
_IS_COMPARABLE = f"n_expected > 0 AND n_actual >= {MIN_ACTUAL_VALUES}"


class Baseline(NamedTuple):
    """Summary statistics of a feature's training values."""

    mean: float
    std: float
    min_value: float
    max_value: float
    n: int


def fit_baselines(flows: DataFrame, columns: Sequence[str]) -> dict[str, Baseline]:
    """Compute the baseline of each column with a finite value, rounded to 6 decimal places."""
    return {
        name: Baseline(
            *(
                round(x, 6)
                for x in (stats.mean, stats.sample_std or 0.0, stats.low, stats.high)
            ),
            stats.n,
        )
        for name, stats in column_moments(flows, columns).items()
    }


def with_drift_flags(
    requests: DataFrame, baselines: Mapping[str, Baseline]
) -> DataFrame:
    """Check each row's ``features`` map against the baselines in a single, streaming-compatible projection.

    Adds ``n_checked``, the sorted names of the ``deviating`` features, ``n_deviating`` and ``drift_warning``.
    A feature with a zero-variance baseline counts as checked but is never flagged.
    """
    baseline_names = string_array(baselines)
    deviating_expr = array(
        f"if(abs(features[{text(name)}] - {number(mean)}) / {number(std)} > {MAX_REQUEST_Z}D, {text(name)}, NULL)"
        for name, (mean, std, *_) in sorted(baselines.items())
        if std > 0
    )
    checked_df = requests.selectExpr(
        "*",
        f"size(array_intersect(map_keys(features), {baseline_names})) AS n_checked",
        f"array_compact(CAST({deviating_expr} AS array<string>)) AS deviating",
    )
    is_drifted = (
        f"size(deviating) / greatest(n_checked, 1) > {number(MAX_DRIFTED_SHARE)}"
    )
    return checked_df.selectExpr(
        "* EXCEPT (deviating)",
        "size(deviating) AS n_deviating",
        "deviating",
        f"{is_drifted} AS drift_warning",
    )


def compute_value_counts(flows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each finite value in a wide table, by feature name."""
    counts = value_counts(flows, columns).filter("value IS NOT NULL")
    return counts.selectExpr(
        f"{name_at(columns, 'feature_no')} AS feature", "value", "n"
    )


def filter_features(counts: DataFrame, features: Iterable[str]) -> DataFrame:
    """Filter the value counts to the given features."""
    return counts.filter(f"array_contains({string_array(features)}, feature)")


def normal_counts(spark: SparkSession, baselines: Mapping[str, Baseline]) -> DataFrame:
    """Approximate unavailable training data with evenly spaced quantiles of each baseline's normal distribution."""
    z_scores = [
        NormalDist().inv_cdf((step + 0.5) / NORMAL_QUANTILES)
        for step in range(NORMAL_QUANTILES)
    ]
    normal_params = [
        (name, baseline.mean, max(baseline.std, EPSILON))
        for name, baseline in baselines.items()
    ]
    schema = "standard array<double>, shapes array<struct<feature: string, mean: double, std: double>>"
    return (
        create_small_table(spark, [(z_scores, normal_params)], schema)
        .selectExpr("standard", "inline(shapes)")
        .selectExpr("feature", "mean", "std", "explode(standard) AS z")
        .selectExpr("feature", "mean + std * z AS value", "1L AS n")
    )


def align_value_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the ``expected`` and ``actual`` counts for each feature and distinct value."""
    combined_df = expected.selectExpr(
        "feature", "value", "n AS expected", "0L AS actual"
    ).union(actual.selectExpr("feature", "value", "0L", "n"))
    agg_exprs = expr("sum(expected) AS expected"), expr("sum(actual) AS actual")
    return checkpoint(combined_df.groupBy("feature", "value").agg(*agg_exprs))


def _get_comparable_features(aligned_counts: DataFrame) -> DataFrame:
    """Summarise each feature with enough values in both datasets, returning at most one row per model input."""
    feature_stats = aligned_counts.groupBy("feature").agg(
        expr("sum(expected) AS n_expected"),
        expr("sum(actual) AS n_actual"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("try_divide(sum(actual * value), sum(actual)) AS actual_mean"),
    )
    return feature_stats.filter(_IS_COMPARABLE)


def population_stability(aligned_counts: DataFrame) -> DataFrame:
    """Compute each feature's PSI and its severity, using equal-width bins over the combined range."""
    binned = aligned_counts.join(
        broadcast(_get_comparable_features(aligned_counts)), "feature"
    ).groupBy(
        "feature",
        "n_expected",
        "n_actual",
        expr(f"{equal_width_bin('value', 'low', 'high', PSI_BINS)} AS bin"),
    )
    proportions = binned.agg(
        expr(
            f"coalesce(nullif(sum(expected), 0) / n_expected, {number(EPSILON)}) AS expected"
        ),
        expr(
            f"coalesce(nullif(sum(actual), 0) / n_actual, {number(EPSILON)}) AS actual"
        ),
    )
    psi_df = proportions.groupBy("feature", "n_expected", "n_actual").agg(
        expr("sum((actual - expected) * ln(actual / expected)) AS psi")
    )
    severity = f"CASE WHEN psi >= {PSI_HIGH}D THEN 'HIGH' WHEN psi >= {PSI_MEDIUM}D THEN 'MEDIUM' ELSE 'LOW' END"
    return psi_df.selectExpr("*", f"{severity} AS severity")


def kolmogorov_smirnov(aligned_counts: DataFrame) -> DataFrame:
    """Compute each feature's exact two-sample KS statistic, asymptotic p-value and significance flag."""
    cumulative_df = with_running_totals(
        aligned_counts, ["feature"], "value", ["expected", "actual"]
    ).withColumnsRenamed({"expected_total": "n_expected", "actual_total": "n_actual"})
    by_feature = cumulative_df.filter(_IS_COMPARABLE).groupBy(
        "feature", "n_expected", "n_actual"
    )
    ks_df = by_feature.agg(
        expr("max(abs(expected_upto / n_expected - actual_upto / n_actual)) AS ks_stat")
    )
    scaled_df = ks_df.selectExpr(
        "*",
        "ks_stat * sqrt(double(n_expected) * n_actual / (n_expected + n_actual)) AS t",
    )
    p_values = scaled_df.selectExpr(
        "* EXCEPT (t)", f"round({kolmogorov_tail('t')}, 6) AS ks_p"
    )
    return p_values.selectExpr("*", f"ks_p < {SIGNIFICANCE}D AS drifted")


def run_drift_tests(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return each feature's actual count and mean with its PSI and KS results. Either test can set ``drifted``."""
    aligned_counts = align_value_counts(expected, actual)
    results = (
        _get_comparable_features(aligned_counts)
        .join(
            population_stability(aligned_counts).select("feature", "psi", "severity"),
            "feature",
        )
        .join(
            kolmogorov_smirnov(aligned_counts).select(
                "feature", "ks_stat", "ks_p", "drifted"
            ),
            "feature",
        )
    )
    drifted_expr = f"drifted OR psi >= {PSI_HIGH}D AS drifted"
    return results.selectExpr(
        "feature",
        "n_actual AS n",
        "psi",
        "severity",
        "ks_stat",
        "ks_p",
        drifted_expr,
        "actual_mean AS prod_mean",
    )


def detect_baseline_drift(
    actual: DataFrame, baselines: Mapping[str, Baseline]
) -> DataFrame:
    """Compare each feature to its baseline with :func:`run_drift_tests` and add an overall drift flag."""
    means = ", ".join(
        f"{text(name)}, {number(baseline.mean)}" for name, baseline in baselines.items()
    )
    results = run_drift_tests(
        normal_counts(actual.sparkSession, baselines),
        filter_features(actual, baselines),
    ).selectExpr(
        "*",
        f"CAST(map({means}) AS map<string, double>)[feature] AS train_mean",
        "avg(double(drifted)) OVER () AS drift_fraction",
    )
    return results.selectExpr(
        "*", f"drift_fraction > {MAX_DRIFTED_SHARE}D AS overall_drift"
    )
