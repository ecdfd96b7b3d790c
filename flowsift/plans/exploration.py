"""Exploratory data analysis (EDA) jobs that profile the flows before cleaning and modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from flowsift.functions.sql import name_at
from flowsift.operators import classes, correlation, outliers, profiling
from flowsift.operators.cleaning import deduplicate, duplicate_totals
from flowsift.operators.distribution import Distribution, value_counts
from flowsift.runtime import (
    checkpoint,
    collect_bounded,
    concurrently,
    create_small_table,
)
from flowsift.schema import TARGET, measure_columns, numeric_columns, text_columns
from flowsift.sources.output import Output
from flowsift.sources.tables import read_table

__all__ = [
    "column_summary",
    "missing_report",
    "duplicate_report",
    "describe_measures",
    "approx_profile",
    "class_balance",
    "imbalance_report",
    "outlier_report",
    "boxplot_stats",
    "correlation_matrix",
    "high_correlation_pairs",
    "top_variance_correlations",
    "measure_histograms",
    "class_histograms",
    "eda_report",
]

MAX_PLOTTED_MEASURES = 12
MAX_REPORTED_PAIRS = 20
MAX_REPORTED_OUTLIER_MEASURES = 10
SUMMARY_SCHEMA = (
    "total_rows bigint, numeric_columns int, text_columns int, missing_cells bigint, missing_pct double, "
    "duplicate_rows bigint, duplicate_pct double, n_classes bigint, majority_class string, minority_class string, "
    "imbalance_ratio double, severity string, high_correlation_pairs int, top_outlier_feature string, "
    "top_outlier_pct double"
)


def _compute_distribution(
    flows: DataFrame, n_measures: int | None = None
) -> Distribution:
    return Distribution.of(flows, measure_columns(flows)[:n_measures])


def _compute_pair_statistics(flows: DataFrame) -> DataFrame:
    return correlation.pair_statistics(flows, measure_columns(flows))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's type and its missing, infinite and distinct value counts, and flag sparse columns."""
    return profiling.summarise_columns(read_table(spark, data_dir, "flows"))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs in each column that has any, with the table-wide missing percentage, in one cheap scan."""
    stats = profiling.count_missing_values(read_table(spark, data_dir, "flows"))
    rows = [
        (name, n, 100 * n / stats.n_rows, stats.missing_pct)
        for name, n in stats.missing.items()
        if n
    ]
    schema = "column_name string, n_missing bigint, missing_pct double, table_missing_pct double"
    return create_small_table(spark, rows, schema)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate flows, excluding the first occurrence of each."""
    return duplicate_totals(deduplicate(read_table(spark, data_dir, "flows")))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's count, mean, standard deviation, min, max and exact quartiles."""
    distribution = _compute_distribution(read_table(spark, data_dir, "flows"))
    quartiles, moments = concurrently(
        spark, distribution.quantiles, distribution.moments
    )
    stats_rows = profiling.build_description_rows(
        distribution.columns, quartiles, moments
    )
    return create_small_table(spark, stats_rows, profiling.DESCRIPTION_SCHEMA)


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure using fixed-size sketches, in a single scan with minimal shuffle."""
    flows = read_table(spark, data_dir, "flows")
    return profiling.sketch_columns(flows, measure_columns(flows))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each class's row count, index and balanced class weight, and flag classes too rare to use."""
    return classes.summarise_class_balance(read_table(spark, data_dir, "flows"))


def imbalance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the majority-to-minority class imbalance ratio and its severity."""
    return classes.summarise_imbalance(
        classes.class_counts(read_table(spark, data_dir, "flows"))
    )


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each measure's outliers using the IQR and z-score methods."""
    distribution = _compute_distribution(read_table(spark, data_dir, "flows"))
    return outliers.count_outliers(
        distribution, *concurrently(spark, distribution.quantiles, distribution.moments)
    )


def boxplot_stats(
    spark: SparkSession, data_dir: str, *, n_measures: int = MAX_PLOTTED_MEASURES
) -> DataFrame:
    """Compute box plot statistics for the first ``n_measures`` measures."""
    return outliers.compute_box_plot_stats(
        _compute_distribution(read_table(spark, data_dir, "flows"), n_measures)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures and flag the highly correlated pairs."""
    return correlation.correlations(
        _compute_pair_statistics(read_table(spark, data_dir, "flows"))
    )


def high_correlation_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = correlation.HIGH_CORRELATION,
) -> DataFrame:
    """List the measure pairs whose absolute correlation exceeds ``threshold``, strongest first."""
    return correlation.strongest_pairs(
        _compute_pair_statistics(read_table(spark, data_dir, "flows")), threshold
    )


def top_variance_correlations(
    spark: SparkSession, data_dir: str, *, top: int = 15
) -> DataFrame:
    """Compute pairwise correlations between the ``top`` highest-variance measures."""
    return correlation.among_top_variances(
        _compute_pair_statistics(read_table(spark, data_dir, "flows")), top
    )


def measure_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    n_measures: int = MAX_PLOTTED_MEASURES,
    bins: int = 50,
) -> DataFrame:
    """Build a density histogram for each of the first ``n_measures`` measures, with its mean and median."""
    distribution = _compute_distribution(
        read_table(spark, data_dir, "flows"), n_measures
    )
    medians, moments = concurrently(spark, distribution.medians, distribution.moments)
    centres = {name: (moments[name].mean, median) for name, median in medians.items()}
    values_df = distribution.beside(centres, "mean double, median double")
    return profiling.histograms(
        values_df, ["feature", "mean", "median"], bins
    ).selectExpr("* EXCEPT (mean, median)", "mean", "median")


def class_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    n_classes: int = 5,
    n_measures: int = MAX_PLOTTED_MEASURES,
    bins: int = 30,
) -> DataFrame:
    """Build density histograms of the first ``n_measures`` measures for each of the ``n_classes`` largest classes."""
    flows = read_table(spark, data_dir, "flows")
    top_classes = (
        classes.class_counts(classes.filter_labelled(flows))
        .orderBy(desc("n"), TARGET)
        .take(n_classes)
    )
    measures = measure_columns(flows)[:n_measures]
    counts_df = value_counts(
        classes.filter_classes(flows, [name for name, _ in top_classes]),
        measures,
        [TARGET],
    )
    return profiling.histograms(
        checkpoint(counts_df), [TARGET, "feature_no"], bins
    ).selectExpr(
        TARGET,
        f"{name_at(measures, 'feature_no')} AS feature",
        f"* EXCEPT ({TARGET}, feature_no)",
    )


def _write_measure_tables(flows: DataFrame, output: Output) -> DataFrame:
    """Write the ``statistics`` and ``outliers`` tables from a single scan, and return ``outliers``."""
    spark = flows.sparkSession
    distribution = _compute_distribution(flows)
    quartiles, moments = concurrently(
        spark, distribution.quantiles, distribution.moments
    )
    stats_rows = profiling.build_description_rows(
        distribution.columns, quartiles, moments
    )
    output.write_table(
        "statistics",
        create_small_table(spark, stats_rows, profiling.DESCRIPTION_SCHEMA),
    )
    return output.write_table(
        "outliers", outliers.count_outliers(distribution, quartiles, moments)
    )


def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise table size, missing values, duplicates, class imbalance, correlations and outliers in one row.

    Writes the ``statistics``, ``outliers`` and ``correlated_pairs`` tables, and the ``eda`` report.
    """
    flows = read_table(spark, data_dir, "flows")
    output = Output(spark, output_dir)
    measures = measure_columns(flows)
    balance_df = checkpoint(classes.summarise_class_balance(flows))
    outlier_counts, pairs, duplicates, null_stats, imbalance, class_distribution = (
        concurrently(
            spark,
            lambda: _write_measure_tables(flows, output).collect(),
            lambda: output.write_table(
                "correlated_pairs",
                correlation.strongest_pairs(_compute_pair_statistics(flows)),
            ).collect(),
            duplicate_totals(deduplicate(flows)).first,
            lambda: profiling.count_missing_values(flows),
            classes.summarise_imbalance(balance_df).first,
            lambda: collect_bounded(
                balance_df.select("size_rank", TARGET, "n", "pct"), "classes"
            ),
        )
    )
    outlier_counts.sort(key=lambda row: (-row.iqr_pct, measures.index(row.feature)))
    top_outlier = (
        (outlier_counts[0].feature, outlier_counts[0].iqr_pct)
        if outlier_counts
        else (None, None)
    )
    size = null_stats.n_rows, len(numeric_columns(flows)), len(text_columns(flows))
    quality = (
        sum(null_stats.missing.values()),
        null_stats.missing_pct,
        duplicates.duplicate_rows,
        duplicates.duplicate_pct,
    )
    summary_df = create_small_table(
        spark, [(*size, *quality, *imbalance, len(pairs), *top_outlier)], SUMMARY_SCHEMA
    )
    report = {
        "summary": summary_df.first(),
        "class_distribution": sorted(class_distribution),
        "top_correlated_pairs": sorted(pairs)[:MAX_REPORTED_PAIRS],
        "top_outlier_measures": outlier_counts[:MAX_REPORTED_OUTLIER_MEASURES],
    }
    output.write_report("eda", report)
    return summary_df
