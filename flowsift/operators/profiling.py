"""Data profiling: missing values, distinct counts, summary statistics, histograms and a content fingerprint."""

import hashlib
import json
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from flowsift.functions.numeric import finite, percentage, equal_width_bin
from flowsift.functions.sql import array, name_at, number, quoted, text
from flowsift.operators.distribution import (
    QUARTILES,
    Distribution,
    Moments,
    unpivot_values,
    value_counts,
)
from flowsift.operators.outliers import Quartiles
from flowsift.runtime import checkpoint, concurrently
from flowsift.schema import FLOW_ID, content_columns, floating_columns

MAX_MISSING_SHARE = 0.5
DESCRIPTION_SCHEMA = (
    "feature string, n bigint, mean double, std double, min_value double, q1 double, median double, "
    "q3 double, max_value double"
)
# Sketch sizes: 0.05% rank error for quantiles, and 0.8% standard error for distinct counts.
QUANTILE_ACCURACY = 2000
DISTINCT_SKETCH_BITS = 14


class MissingValueCounts(NamedTuple):
    """A table's row count, with per-column counts of missing (null or NaN) and infinite values."""

    n_rows: int
    missing: dict[str, int]
    infinite: dict[str, int]

    @property
    def missing_pct(self) -> float:
        """The percentage of missing values across all columns."""
        return (
            100 * sum(self.missing.values()) / max(self.n_rows * len(self.missing), 1)
        )

    def sparse_columns(self, max_missing_share: float = MAX_MISSING_SHARE) -> list[str]:
        """Return the columns whose fraction of missing values exceeds ``max_missing_share``."""
        return [
            name
            for name, n in self.missing.items()
            if n > max_missing_share * self.n_rows
        ]


class Fingerprint(NamedTuple):
    """A table's row count, column names and content hash."""

    n_rows: int
    column_names: list[str]
    content_hash: str

    @property
    def tag(self) -> str:
        """A short hash identifying this version of the data."""
        return self.content_hash[:8]


def nan_as_null_exprs(df: DataFrame) -> dict[str, str]:
    """Map each content column to a SQL expression that treats NaN as null."""
    float_cols = set(floating_columns(df))
    return {
        name: f"nanvl({quoted(name)}, NULL)" if name in float_cols else quoted(name)
        for name in content_columns(df)
    }


def missing_columns_sql(df: DataFrame) -> str:
    """Return a SQL expression listing the names of a row's null or NaN columns, in schema order."""
    name_exprs = (
        f"if({expr} IS NULL, {text(name)}, NULL)"
        for name, expr in nan_as_null_exprs(df).items()
    )
    return f"array_compact({array(name_exprs)})"


def count_missing_values(df: DataFrame) -> MissingValueCounts:
    """Count the missing and infinite values of every content column in a single scan."""
    col_exprs = nan_as_null_exprs(df)
    float_cols = floating_columns(df)
    n_rows, non_null_counts, infinite_counts = df.selectExpr(
        "count(*)",
        array(f"count({expr})" for expr in col_exprs.values()),
        array(f"count_if(abs({quoted(name)}) = double('inf'))" for name in float_cols),
    ).first()
    missing_counts = {name: n_rows - n for name, n in zip(col_exprs, non_null_counts)}
    return MissingValueCounts(
        n_rows,
        missing_counts,
        dict.fromkeys(col_exprs, 0) | dict(zip(float_cols, infinite_counts)),
    )


def compute_missing_counts_and_distribution(
    df: DataFrame, measures: Sequence[str]
) -> tuple[MissingValueCounts, Distribution]:
    """Return missing value counts, as in :func:`count_missing_values`, and the distribution of ``measures``.

    The missing and infinite counts for ``measures`` are derived from their value counts.
    """
    counts_df, non_measure_counts = concurrently(
        df.sparkSession,
        lambda: checkpoint(
            value_counts(df, measures, read=lambda expr: f"nanvl({expr}, NULL)")
        ),
        lambda: count_missing_values(df.drop(*measures)),
    )
    zeros = dict.fromkeys(content_columns(df), 0)
    missing_counts = MissingValueCounts(
        non_measure_counts.n_rows,
        zeros | non_measure_counts.missing,
        zeros | non_measure_counts.infinite,
    )
    for feature_no, value, n in counts_df.filter(
        f"{finite('value')} IS NULL"
    ).collect():
        (missing_counts.missing if value is None else missing_counts.infinite)[
            measures[feature_no]
        ] += n
    return missing_counts, Distribution(
        list(measures), counts_df.withColumn("value", F.expr(finite("value")))
    )


def summarise_columns(df: DataFrame) -> DataFrame:
    """Profile each content column: data type, missing and infinite counts, exact distinct count and first-row value."""
    col_exprs = nan_as_null_exprs(df)
    dtypes = dict(df.dtypes)

    def profile_columns_of_type(dtype: str) -> DataFrame:
        names = [name for name in col_exprs if dtypes[name] == dtype]
        is_infinite = (
            "abs(cell) = double('inf')" if dtype in ("float", "double") else "false"
        )
        unpivoted_df = df.selectExpr(
            f"posexplode({array(col_exprs[name] for name in names)}) AS (position, cell)"
        )
        stats_df = (
            unpivoted_df.groupBy("position", "cell")
            .count()
            .groupBy("position")
            .agg(
                F.expr("sum(if(cell IS NULL, 0, count)) AS n_present"),
                F.expr("sum(if(cell IS NULL, count, 0)) AS n_missing"),
                F.expr(f"sum(if({is_infinite}, count, 0)) AS n_infinite"),
                F.expr("count(cell) AS n_distinct"),
            )
        )
        return stats_df.selectExpr(
            f"{name_at(names, 'position')} AS column_name", "* EXCEPT (position)"
        )

    stats_df = reduce(
        DataFrame.union,
        map(profile_columns_of_type, sorted({dtypes[name] for name in col_exprs})),
    )
    first_row_df = df.filter(col(FLOW_ID) == df.agg(F.min(FLOW_ID)).scalar())
    samples_expr = array(
        f"struct({text(name)}, {text(dtypes[name])}, cells[{i}])"
        for i, name in enumerate(col_exprs)
    )
    samples_df = first_row_df.selectExpr(
        f"first({array(f'string({expr})' for expr in col_exprs.values())}) AS cells"
    ).selectExpr(f"inline({samples_expr}) AS (column_name, data_type, sample_value)")
    return (
        samples_df.join(stats_df, "column_name", "left")
        .fillna(0)
        .selectExpr(
            "column_name",
            "data_type",
            "n_present",
            "n_missing",
            f"{percentage('n_missing', 'n_present + n_missing')} AS missing_pct",
            f"n_missing > {number(MAX_MISSING_SHARE)} * (n_present + n_missing) AS is_sparse",
            "n_infinite",
            "n_distinct",
            "sample_value",
        )
    )


def build_description_rows(
    columns: Sequence[str], quartiles: Quartiles, moments: Mapping[str, Moments]
) -> list[tuple]:
    """Build one :data:`DESCRIPTION_SCHEMA` row per column, including columns with no values."""

    def get_column_stats(name: str) -> tuple:
        if name not in moments:
            return 0, *[None] * 7
        stats = moments[name]
        return (
            stats.n,
            stats.mean,
            stats.sample_std,
            stats.low,
            *quartiles[name],
            stats.high,
        )

    return [(name, *get_column_stats(name)) for name in columns]


def sketch_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact count, min and max, plus quartiles and distinct count from fixed-size sketches."""
    probabilities_expr = array(map(number, QUARTILES))
    hll_sketch_expr = f"hll_sketch_agg(if(value IS NULL, NULL, xxhash64(value + 0D)), {DISTINCT_SKETCH_BITS})"
    placeholder_df = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "double(NULL)"
    )
    stats_df = (
        unpivot_values(df, columns)
        .union(placeholder_df)
        .groupBy("feature_no")
        .agg(
            F.expr("count(value) AS n"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr(
                f"approx_percentile(value, {probabilities_expr}, {QUANTILE_ACCURACY}) AS quartiles"
            ),
            F.expr(f"hll_sketch_estimate({hll_sketch_expr}) AS approx_distinct"),
        )
    )
    return stats_df.selectExpr(
        f"{name_at(columns, 'feature_no')} AS feature",
        "n",
        "min_value",
        "max_value",
        *[f"quartiles[{i}] AS {name}" for i, name in enumerate(("q1", "median", "q3"))],
        "approx_distinct",
    )


def histograms(counts_df: DataFrame, keys: Sequence[str], n_bins: int) -> DataFrame:
    """Build equal-width density histograms, including empty bins, from the value counts of a small number of series.

    Each combination of ``keys`` is a series with its own range; a zero-width range is widened to 1.
    """
    non_null_df = counts_df.filter("value IS NOT NULL")
    padding_expr = "if(min(value) = max(value), 0.5D, 0D)"
    ranges_df = non_null_df.groupBy(*keys).agg(
        F.expr(f"min(value) - {padding_expr} AS low"),
        F.expr(f"max(value) + {padding_expr} AS high"),
    )
    by_bin = non_null_df.join(broadcast(ranges_df), list(keys)).groupBy(
        *keys,
        "low",
        "high",
        F.expr(f"{equal_width_bin('value', 'low', 'high', n_bins)} AS bin_no"),
    )
    series_df = (
        by_bin.agg(F.expr("sum(n) AS n"))
        .groupBy(*keys, "low", "high")
        .agg(
            F.expr("map_from_entries(collect_list(struct(bin_no, n))) AS filled"),
            F.expr("sum(n) AS total"),
        )
    )
    all_bins_df = series_df.selectExpr(
        "*",
        f"(high - low) / {n_bins} AS width",
        f"explode(sequence(0, {n_bins - 1})) AS bin_no",
    )
    return all_bins_df.selectExpr(
        *keys,
        "bin_no",
        "low + bin_no * width AS bin_start",
        f"if(bin_no = {n_bins - 1}, high, low + (bin_no + 1) * width) AS bin_end",
        "coalesce(filled[bin_no], 0) AS n",
        "try_divide(coalesce(filled[bin_no], 0), total * width) AS density",
    )


def fingerprint(df: DataFrame) -> Fingerprint:
    """Compute a table fingerprint that is independent of row order.

    Each row gets two hashes, which are summed across rows because XOR would cancel out duplicate rows.
    Spark's hash skips nulls, so each value is preceded by a null indicator.
    """
    fields_expr = ", ".join(
        f"{quoted(name)} IS NULL, {quoted(name)}" for name in df.columns
    )
    hashes_df = df.selectExpr(f"struct({fields_expr}) AS cells").selectExpr(
        "xxhash64(1, cells) AS first_hash", "xxhash64(2, cells) AS second_hash"
    )
    sum_exprs = [
        f"string(sum(CAST({name} AS decimal(28, 0))))" for name in hashes_df.columns
    ]
    n_rows, *hash_sums = hashes_df.selectExpr("count(*)", *sum_exprs).first()
    digest = hashlib.sha256(json.dumps([df.columns, n_rows, hash_sums]).encode())
    return Fingerprint(n_rows, df.columns, digest.hexdigest())
