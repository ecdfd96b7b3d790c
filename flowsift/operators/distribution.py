"""Exact univariate statistics for many columns at once.

A single scan aggregates a wide table into counts per distinct value. Partial aggregation before the shuffle
collapses repeated values, so even a value that makes up a third of a column takes one row. Quantiles, moments,
outlier counts and histograms are all computed from these counts, which stay on the executors.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial, reduce
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from flowsift.functions.numeric import finite, double_array
from flowsift.functions.sql import array, number, quoted
from flowsift.operators.blocks import Rows, add_up, iter_chunks, map_partitions
from flowsift.runtime import checkpoint, create_small_table
from flowsift.schema import SEED

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))
COLUMNS_PER_READ = 12
# The rank search starts with a few slices per power of two. Each later pass subdivides the slices that contain
# a target rank, splitting a fixed budget among them. A double has only 52 mantissa bits, so few passes are needed.
SLICES_PER_OCTAVE = 16
SLICES_PER_PASS = 2**19
MIN_SLICES_PER_BRACKET = 16
# Search for the median within this many standard errors of the middle of a random sample of about GUIDE_ROWS rows.
SAMPLE_STANDARD_ERRORS = 5
GUIDE_ROWS = 20_000
# Approximate number of rows sampled as range boundaries when computing many quantiles at once.
GUIDE_CUTS = 4096


class Moments(NamedTuple):
    """The count, mean, sum of squared deviations, minimum and maximum of a column's finite values."""

    n: int
    mean: float
    squares: float
    low: float
    high: float

    @property
    def sample_std(self) -> float | None:
        """The standard deviation with divisor n - 1; None for a single value."""
        return math.sqrt(self.squares / (self.n - 1)) if self.n > 1 else None

    @property
    def population_std(self) -> float:
        """The standard deviation with divisor n."""
        return math.sqrt(self.squares / self.n)


def unpivot_values(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    read: Callable[[str], str] = finite,
) -> DataFrame:
    """Unpivot to rows of ``feature_no`` (the index in ``columns``) and ``value`` (by default null unless finite).

    Columns are read in small groups, which keeps each stage within whole-stage codegen limits and lets several
    cores share one row group. ``df`` should have a columnar source so that this adds no extra I/O.
    """
    id_columns = [quoted(name) for name in keep]

    def unpivot_group(offset: int) -> DataFrame:
        long_df = df.selectExpr(
            *id_columns,
            f"posexplode({double_array(columns[offset : offset + COLUMNS_PER_READ])})",
        )
        return long_df.selectExpr(
            *id_columns, f"{offset} + pos AS feature_no", f"{read('col')} AS value"
        )

    return reduce(
        DataFrame.union,
        map(unpivot_group, range(0, max(len(columns), 1), COLUMNS_PER_READ)),
    )


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    read: Callable[[str], str] = finite,
) -> DataFrame:
    """Return the distinct rows of :func:`unpivot_values` with their counts in ``n``."""
    return (
        unpivot_values(df, columns, keep, read)
        .groupBy(*keep, "feature_no", "value")
        .agg(expr("count(*) AS n"))
    )


def _moments_by_column(
    columns: Sequence[str], rows: Iterable[Row]
) -> dict[str, Moments]:
    """Return moments in column order. Constant columns get an exact mean and zero variance to avoid rounding error."""
    return {
        columns[feature_no]: Moments(
            n, *((low, 0.0) if low == high else (mean, sum_squares)), low, high
        )
        for feature_no, n, mean, sum_squares, low, high in sorted(rows)
    }


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute moments for each column with a finite value, in one scan that shuffles one row per task and column."""
    agg_exprs = (
        "count(*)",
        "avg(value)",
        "var_pop(value) * count(*)",
        "min(value)",
        "max(value)",
    )
    values = unpivot_values(df, columns).where("value IS NOT NULL")
    return _moments_by_column(
        columns, values.groupBy("feature_no").agg(*map(expr, agg_exprs)).collect()
    )


class _Bracket(NamedTuple):
    """A value range of one column, with the count of smaller values (``below``) and its distinct count (``width``)."""

    feature_no: int
    low: float
    high: float
    below: int
    width: int


def _slice_totals(sliced_df: DataFrame) -> dict[int, pd.DataFrame]:
    """Collect the non-empty slices of each ``bracket_no`` in ascending order. The number per bracket is bounded."""
    agg_exprs = (
        "min(value) AS low",
        "max(value) AS high",
        "sum(n) AS n",
        "count(*) AS width",
    )
    totals = (
        sliced_df.groupBy("bracket_no", "slice")
        .agg(*map(expr, agg_exprs))
        .drop("slice")
    )
    return dict(
        iter(totals.toArrow().to_pandas().sort_values("low").groupby("bracket_no"))
    )


def _find_slice_for_rank(
    rank: int, feature_no: int, n_below: int, slices: pd.DataFrame
) -> _Bracket:
    cumulative_counts = n_below + slices["n"].to_numpy().cumsum()
    idx = int(np.searchsorted(cumulative_counts, rank, side="right"))
    low, high, n, n_distinct = (
        slices[name].iat[idx].item() for name in ("low", "high", "n", "width")
    )
    return _Bracket(feature_no, low, high, int(cumulative_counts[idx]) - n, n_distinct)


@dataclass(frozen=True)
class Distribution:
    """The :func:`value_counts` of ``columns``. Results omit columns that have no finite value."""

    columns: Sequence[str]
    counts: DataFrame

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Distribution":
        """Compute and checkpoint the value counts in a single scan of ``df``."""
        return cls(list(columns), checkpoint(value_counts(df, columns)))

    @property
    def finite_counts(self) -> DataFrame:
        """The value counts, excluding missing values."""
        return self.counts.where("value IS NOT NULL")

    def only(self, columns: Sequence[str]) -> "Distribution":
        """Return the distribution of a subset of the columns without rescanning the source."""
        new_indexes = array(
            str(columns.index(name)) if name in columns else "NULL"
            for name in self.columns
        )
        reindexed_df = self.counts.withColumn(
            "feature_no", expr(f"CAST({new_indexes} AS array<int>)[feature_no]")
        )
        return Distribution(list(columns), reindexed_df.where("feature_no IS NOT NULL"))

    def filled(self, fills: Mapping[str, float]) -> "Distribution":
        """Return the distribution with missing values imputed from ``fills``, without rescanning the source."""
        fill_expr = (
            f"{array(number(fills.get(name)) for name in self.columns)}[feature_no]"
        )
        return Distribution(
            self.columns,
            self.counts.withColumn("value", expr(f"coalesce(value, {fill_expr})")),
        )

    def beside(
        self, column_params: Mapping[str, Sequence[Any]], schema: str
    ) -> DataFrame:
        """Inner-join the finite counts to ``column_params``, adding the ``feature`` name and its parameters."""
        rows = [
            (self.columns.index(name), name, *values)
            for name, values in column_params.items()
        ]
        params_df = create_small_table(
            self.counts.sparkSession, rows, f"feature_no int, feature string, {schema}"
        )
        return self.finite_counts.join(broadcast(params_df), "feature_no")

    def moments(self) -> dict[str, Moments]:
        """Compute the moments of each column, centring on the mean to avoid catastrophic cancellation."""
        means = self.finite_counts.groupBy("feature_no").agg(
            expr("sum(value * n) / sum(n) AS mean")
        )
        agg_exprs = (
            "sum(n)",
            "max(mean)",
            "sum(n * (value - mean) * (value - mean))",
            "min(value)",
            "max(value)",
        )
        joined_df = self.finite_counts.join(broadcast(means), "feature_no")
        return _moments_by_column(
            self.columns,
            joined_df.groupBy("feature_no").agg(*map(expr, agg_exprs)).collect(),
        )

    def medians(self) -> dict[str, float]:
        """Compute the exact median of each column."""
        return {
            name: median for name, (median,) in self.quantiles([Fraction(1, 2)]).items()
        }

    def quantiles(
        self, shares: Sequence[Fraction] = QUARTILES
    ) -> dict[str, list[float]]:
        """Compute exact quantiles, interpolating linearly at position ``q * (n - 1)`` for each ``q`` in ``shares``."""
        positions = {
            feature_no: [q * (int(slices["n"].sum()) - 1) for q in shares]
            for feature_no, slices in self._octave_slices.items()
        }
        targets = {
            (i, round_fn(pos))
            for i in positions
            for pos in positions[i]
            for round_fn in (math.floor, math.ceil)
        }
        order_stats = self._order_statistics(targets)

        def interpolate(feature_no: int, pos: Fraction) -> float:
            low = order_stats[feature_no, math.floor(pos)]
            high = order_stats[feature_no, math.ceil(pos)]
            return float(Fraction(low) + (Fraction(high) - Fraction(low)) * (pos % 1))

        return {
            self.columns[i]: [interpolate(i, pos) for pos in positions[i]]
            for i in positions
        }

    @cached_property
    def _octave_slices(self) -> dict[int, pd.DataFrame]:
        """Log-scale slices, which do not need the value range up front and are robust to extreme outliers."""
        magnitude = f"floor(log2(abs(value)) * {SLICES_PER_OCTAVE})"
        slice_expr = f"2 * {magnitude} + int(value > 0) AS slice"
        return _slice_totals(
            self.finite_counts.selectExpr(
                "feature_no AS bracket_no", slice_expr, "value", "n"
            )
        )

    def _order_statistics(
        self, targets: set[tuple[int, int]]
    ) -> dict[tuple[int, int], float]:
        """Find the value at each (feature_no, zero-based rank) by narrowing a bracket instead of sorting."""
        brackets = {
            (i, rank): _find_slice_for_rank(rank, i, 0, self._octave_slices[i])
            for i, rank in targets
        }
        while unresolved := sorted(
            {bracket for bracket in brackets.values() if bracket.low < bracket.high}
        ):
            slices = {
                unresolved[i]: totals
                for i, totals in self._subdivide(unresolved).items()
            }
            for (feature_no, rank), bracket in brackets.items():
                if bracket in slices:
                    brackets[feature_no, rank] = _find_slice_for_rank(
                        rank, feature_no, bracket.below, slices[bracket]
                    )
        return {target: bracket.low for target, bracket in brackets.items()}

    def _subdivide(self, brackets: Sequence[_Bracket]) -> dict[int, pd.DataFrame]:
        schema = "bracket_no int, feature_no int, low double, high double, below bigint, width bigint"
        ranges = create_small_table(
            self.counts.sparkSession,
            [(i, *row) for i, row in enumerate(brackets)],
            schema,
        )
        in_range_df = self.finite_counts.join(broadcast(ranges), "feature_no").where(
            "value BETWEEN low AND high"
        )
        n_slices = max(SLICES_PER_PASS // len(brackets), MIN_SLICES_PER_BRACKET)
        slice_expr = f"if(width <= {n_slices}, value, floor((value - low) / (high - low) * {n_slices})) AS slice"
        return _slice_totals(
            in_range_df.selectExpr("bracket_no", slice_expr, "value", "n")
        )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each column with a finite value, without shuffling all of its distinct values.

    A random sample gives a narrow candidate range, and all values are clipped to that range before counting.
    If the counts show that a median is outside its range, that column is recounted without clipping.
    """
    n_rows = df.count()
    if n_rows <= GUIDE_ROWS or not columns:
        return Distribution.of(df, columns).medians()
    numeric_df = _as_doubles(df, columns)
    ranges = list(
        map(
            _middle_range,
            numeric_df.sample(GUIDE_ROWS / n_rows, SEED).toArrow().columns,
        )
    )
    clipped = _aggregate_value_counts(
        partial(_clipped_counts, ranges), numeric_df, columns
    )
    range_checks = (
        clipped.beside(dict(zip(columns, ranges)), "low double, high double")
        .groupBy("feature")
        .agg(
            expr(
                "2 * greatest(sum(if(value = low, n, 0)), sum(if(value = high, n, 0))) >= sum(n)"
            )
        )
    )
    fallback_columns = sorted(
        name for name, is_out_of_range in range_checks.collect() if is_out_of_range
    )
    return clipped.medians() | (
        Distribution.of(df, fallback_columns).medians() if fallback_columns else {}
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], shares: Sequence[Fraction]
) -> dict[str, list[float]]:
    """Compute exact quantiles of each column with a finite value, without shuffling all of its distinct values.

    A random sample splits each column into narrow ranges. The first scan counts rows per range to find the ranges
    that contain a quantile. The second counts each value in those ranges, and only a total for each gap between them.
    """
    n_rows = df.count()
    if n_rows <= GUIDE_ROWS or not columns:
        return Distribution.of(df, columns).quantiles(shares)
    numeric_df = _as_doubles(df, columns)
    sample = numeric_df.sample(min(GUIDE_CUTS / n_rows, 1.0), SEED).toArrow()
    starts = [
        np.union1d(_finite_values(column), np.finfo(float).min)
        for column in sample.columns
    ]
    partial_counts = map_partitions(
        numeric_df, partial(_count_per_range, starts), "feature_no int, sizes binary"
    )
    range_counts = add_up(
        partial_counts.rdd, lambda row: [(row.feature_no, np.frombuffer(row.sizes))]
    )
    ranges = [
        _find_quantile_ranges(shares, column_starts, range_counts[i])
        for i, column_starts in enumerate(starts)
    ]
    return _aggregate_value_counts(
        partial(_count_values_in_ranges, ranges), numeric_df, columns
    ).quantiles(shares)


def _as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        *[f"double({quoted(name)}) AS x{i}" for i, name in enumerate(columns)]
    )


def _aggregate_value_counts(
    count_fn: Callable, numeric_df: DataFrame, columns: Sequence[str]
) -> Distribution:
    """Apply ``count_fn`` to each partition's batches and sum the partial value counts."""
    counts = numeric_df.mapInArrow(count_fn, "feature_no int, value double, n bigint")
    return Distribution(
        list(columns),
        checkpoint(counts.groupBy("feature_no", "value").agg(expr("sum(n) AS n"))),
    )


def _finite_values(column: pa.ChunkedArray) -> np.ndarray:
    values = column.to_numpy()
    return values[np.isfinite(values)]


def _middle_range(sample: pa.ChunkedArray) -> tuple[float, float]:
    """Return an open interval that contains the sampled column's true median with high probability."""
    sorted_values = np.sort(_finite_values(sample))
    tail_size = math.floor(
        (len(sorted_values) - SAMPLE_STANDARD_ERRORS * math.sqrt(len(sorted_values)))
        / 2
    )
    if tail_size < 1:
        return -math.inf, math.inf
    return math.nextafter(sorted_values[tail_size - 1], -math.inf), math.nextafter(
        sorted_values[-tail_size], math.inf
    )


def _clipped_counts(
    ranges: Sequence[tuple[float, float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each column's finite values after clipping them to its range."""
    for chunk in iter_chunks(batches):
        for feature_no, (column, bounds) in enumerate(zip(chunk.columns, ranges)):
            values, counts = np.unique(
                _finite_values(column).clip(*bounds), return_counts=True
            )
            feature_nos = np.full(len(values), feature_no, np.int32)
            yield pa.record_batch(
                {"feature_no": feature_nos, "value": values, "n": counts}
            )


def _count_per_range(
    starts: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Rows:
    """Count each column's finite values per range, using ``starts`` as the inclusive lower bounds."""
    range_counts = [np.zeros(len(column_starts)) for column_starts in starts]
    for chunk in iter_chunks(batches):
        for column, column_starts, counts in zip(chunk.columns, starts, range_counts):
            sorted_values = np.sort(_finite_values(column))
            counts += np.diff(
                np.searchsorted(sorted_values, column_starts), append=len(sorted_values)
            )
    return enumerate(counts.tobytes() for counts in range_counts)


def _find_quantile_ranges(
    shares: Sequence[Fraction], starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower bounds of the quantile ranges and the gaps between them, and a mask of the quantile ranges."""
    ranks = [
        round_fn(q * (int(counts.sum()) - 1))
        for q in shares
        for round_fn in (math.floor, math.ceil)
    ]
    has_quantile = np.isin(
        np.arange(len(starts)), np.searchsorted(counts.cumsum(), ranks, side="right")
    )
    is_run_start = np.append(True, has_quantile[1:] != has_quantile[:-1])
    return starts[is_run_start], has_quantile[is_run_start]


def _count_values_in_ranges(
    ranges: Sequence[tuple[np.ndarray, np.ndarray]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each column's finite values, collapsing each gap from :func:`_find_quantile_ranges` to its lower bound."""
    for chunk in iter_chunks(batches):
        for feature_no, (column, (starts, has_quantile)) in enumerate(
            zip(chunk.columns, ranges)
        ):
            sorted_values = np.sort(_finite_values(column))
            range_counts = np.diff(
                np.searchsorted(sorted_values, starts), append=len(sorted_values)
            )
            collapsed_values = np.where(
                has_quantile.repeat(range_counts),
                sorted_values,
                starts.repeat(range_counts),
            )
            values, counts = np.unique(collapsed_values, return_counts=True)
            feature_nos = np.full(len(values), feature_no, np.int32)
            yield pa.record_batch(
                {"feature_no": feature_nos, "value": values, "n": counts}
            )
