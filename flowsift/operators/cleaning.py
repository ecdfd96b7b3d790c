"""Deduplication and a fitted cleaner that handles sparse columns, missing values and outliers."""

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowsift.errors import require_choice
from flowsift.functions.numeric import measure
from flowsift.functions.sql import quoted, with_expressions
from flowsift.operators import imputation, outliers
from flowsift.operators.distribution import Distribution
from flowsift.operators.narrowing import narrowest_type
from flowsift.operators.profiling import (
    MAX_MISSING_SHARE,
    compute_missing_counts_and_distribution,
    nan_as_null_exprs,
)
from flowsift.runtime import concurrently
from flowsift.schema import (
    FLOW_ID,
    ATTACK_FLAG,
    floating_columns,
    measure_columns,
    text_columns,
    integer_columns,
)
from flowsift.sources import files

OUTLIER_METHODS = ("iqr", "zscore")
OUTLIER_TREATMENTS = ("cap", "drop", "none")


def deduplicate(flows_df: DataFrame) -> DataFrame:
    """Deduplicate on all non-key columns, keeping the lowest flow ID and adding the group size as ``copies``.

    Null and NaN are treated as equal. Partial aggregation merges any number of duplicates before the shuffle.
    """
    group_exprs = nan_as_null_exprs(flows_df)
    float_cols = floating_columns(flows_df)
    grouped = flows_df.groupBy(
        *[
            F.expr(f"{expr} AS {quoted('_' + name if name in float_cols else name)}")
            for name, expr in group_exprs.items()
        ]
    )
    deduplicated_df = grouped.agg(
        F.expr(f"min({FLOW_ID}) AS {FLOW_ID}"),
        F.expr("count(*) AS copies"),
        *[
            F.expr(f"min_by({quoted(name)}, {FLOW_ID}) AS {quoted(name)}")
            for name in float_cols
        ],
    )
    return deduplicated_df.selectExpr(*map(quoted, flows_df.columns), "copies")


def duplicate_totals(deduplicated_df: DataFrame) -> DataFrame:
    """Return a one-row summary of total, distinct and duplicate row counts from :func:`deduplicate` output."""
    totals_df = deduplicated_df.selectExpr(
        "coalesce(sum(copies), 0) AS total_rows", "count(*) AS distinct_rows"
    )
    duplicates_sql = "(total_rows - distinct_rows)"
    return totals_df.selectExpr(
        "*",
        f"{duplicates_sql} AS duplicate_rows",
        f"100D * {duplicates_sql} / greatest(total_rows, 1) AS duplicate_pct",
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, so missing values have a single representation downstream."""
    return with_expressions(df, {name: measure(name) for name in floating_columns(df)})


@dataclass(frozen=True)
class CleaningSettings:
    """Cleaning configuration. See :mod:`imputation` and :mod:`outliers` for the strategies and rules."""

    max_missing_share: float = MAX_MISSING_SHARE
    numeric_strategy: str = "median"
    text_strategy: str = "mode"
    outlier_method: str = "iqr"
    outlier_treatment: str = "cap"
    iqr_multiplier: float = outliers.IQR_MULTIPLIER
    z_threshold: float = outliers.Z_THRESHOLD

    def __post_init__(self) -> None:
        require_choice(
            "numeric_strategy", self.numeric_strategy, imputation.NUMERIC_STRATEGIES
        )
        require_choice(
            "text_strategy", self.text_strategy, imputation.TEXT_IMPUTATION_STRATEGIES
        )
        require_choice("outlier_method", self.outlier_method, OUTLIER_METHODS)
        require_choice("outlier_treatment", self.outlier_treatment, OUTLIER_TREATMENTS)

    def bounds(self, distribution: Distribution) -> dict[str, outliers.Bounds]:
        """Compute outlier bounds for each column using the configured method."""
        if self.outlier_treatment == "none":
            return {}
        if self.outlier_method == "iqr":
            return outliers.iqr_bounds(distribution.quantiles(), self.iqr_multiplier)
        return outliers.zscore_bounds(distribution.moments(), self.z_threshold)


@dataclass(frozen=True)
class Cleaner:
    """Fitted cleaning parameters that can be applied to the training data or new data in a single projection.

    ``narrow_types`` holds the downcast types for the cleaned training measures; ``findings`` reports data quality issues.
    """

    dropped_columns: list[str]
    numeric_fills: dict[str, float | None]
    text_fills: dict[str, str]
    bounds: dict[str, outliers.Bounds]
    outlier_treatment: str
    narrow_types: dict[str, str]
    findings: dict[str, Any]

    @classmethod
    def fit(
        cls, flows_df: DataFrame, settings: CleaningSettings = CleaningSettings()
    ) -> "Cleaner":
        """Fit on ``flows_df``. One value count provides missing counts, fill values and post-imputation bounds."""
        (missing_counts, full_distribution), all_text_fills = concurrently(
            flows_df.sparkSession,
            lambda: compute_missing_counts_and_distribution(
                flows_df, measure_columns(flows_df)
            ),
            lambda: imputation.text_fills(
                flows_df, text_columns(flows_df), settings.text_strategy
            ),
        )
        sparse_cols = missing_counts.sparse_columns(settings.max_missing_share)
        pruned_df = flows_df.drop(*sparse_cols)
        measure_cols = measure_columns(pruned_df)
        integer_cols = set(integer_columns(pruned_df))
        distribution = full_distribution.only(measure_cols)
        text_fills = {
            name: all_text_fills[name]
            for name in all_text_fills
            if name not in sparse_cols
        }
        numeric_fills = imputation.numeric_fills(
            pruned_df, measure_cols, settings.numeric_strategy, distribution
        )
        imputed_distribution = distribution.filled(numeric_fills)
        bounds = settings.bounds(imputed_distribution)
        capping_stats = _compute_capping_stats(imputed_distribution, bounds)
        narrow_types = {
            row.feature: narrowest_type(
                row.is_whole and row.feature in integer_cols, row.low, row.high
            )
            for row in capping_stats
        }
        findings = {
            "dropped_columns": sparse_cols,
            "replaced_infinities": sum(
                missing_counts.infinite[name] for name in measure_cols
            ),
            "outliers": sum(row.outliers for row in capping_stats),
            "outlier_treatment": settings.outlier_treatment,
        }
        return cls(
            sparse_cols,
            numeric_fills,
            text_fills,
            bounds,
            settings.outlier_treatment,
            narrow_types,
            findings,
        )

    def apply(self, flows_df: DataFrame, *, keep_all_rows: bool = False) -> DataFrame:
        """Drop sparse columns and the attack flag, impute missing values and handle outliers.

        With ``keep_all_rows``, outliers are capped instead of dropped, since every test or inference row must be scored.
        """
        pruned_df = flows_df.drop(ATTACK_FLAG, *self.dropped_columns)
        imputed_df = imputation.fill_missing_values(
            pruned_df, self.numeric_fills, self.text_fills
        )
        if self.outlier_treatment == "drop" and not keep_all_rows:
            return outliers.drop_outliers(imputed_df, self.bounds)
        return outliers.cap_outliers(imputed_df, self.bounds)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted cleaner as JSON in the directory ``path``."""
        files.write_json(spark, f"{path}/cleaning.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Cleaner":
        """Load a cleaner written by :meth:`save`."""
        state = files.read_json(spark, f"{path}/cleaning.json")
        return cls(
            **state
            | {
                "bounds": {
                    name: outliers.Bounds(*limits)
                    for name, limits in state["bounds"].items()
                }
            }
        )


def _compute_capping_stats(
    distribution: Distribution, bounds: dict[str, outliers.Bounds]
) -> list[Row]:
    """Return each column's outlier count, its range after capping and whether all capped values are integers."""
    column_bounds = {
        name: bounds.get(name, (None, None)) for name in distribution.columns
    }
    values_df = distribution.beside(
        column_bounds, "lower_bound double, upper_bound double"
    )
    capped_df = values_df.selectExpr(
        "*", "least(greatest(value, lower_bound), upper_bound) AS capped"
    )
    return (
        capped_df.groupBy("feature")
        .agg(
            F.expr("sum(if(capped = value, 0, n)) AS outliers"),
            F.expr("min(capped) AS low"),
            F.expr("max(capped) AS high"),
            F.expr("every(capped = rint(capped)) AS is_whole"),
        )
        .collect()
    )
