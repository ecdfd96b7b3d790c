"""Ranks and running totals within groups of any size.

A window partitioned by class would process a whole class, possibly half the table, in one task. To avoid this skew,
each group is split into ordered buckets. Only bucket totals are accumulated per group; rows are sorted per bucket.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, expr, from_json, get, lit, when
from pyspark.sql.types import ArrayType

from flowsift.functions.randomness import random_long
from flowsift.functions.sql import partition_by, quoted
from flowsift.operators.lookup import broadcast_if_small
from flowsift.runtime import task_count
from flowsift.schema import FLOW_ID, SEED

BUCKETS_PER_TASK = 16
MIN_BUCKET_ROWS = 20_000


def range_bucket(
    rows: DataFrame, column: str, min_bucket_rows: int | None = None
) -> Column:
    """Return a bucket ID that is non-decreasing in ``column`` and splits ``rows`` roughly evenly.

    The boundaries are a bounded random sample of values, roughly ``min_bucket_rows`` or more rows apart. They affect
    only partitioning, never results. Aggregate duplicate values into counts first, so that a frequent value
    cannot skew a bucket.
    """
    n_rows = rows.count()
    sample_size = min(
        n_rows // (min_bucket_rows or MIN_BUCKET_ROWS),
        BUCKETS_PER_TASK * task_count(rows.sparkSession),
    )
    sampled_rows = (
        rows.select(quoted(column)).sample(sample_size / n_rows, SEED).collect()
        if sample_size
        else []
    )
    boundaries = sorted({value for (value,) in sampled_rows})
    if not boundaries:
        # Use a single bucket, but avoid a literal: Spark would constant-fold it and plan a nested loop join.
        return expr(f"hash({quoted(column)}) % 1")
    # The optimizer constant-folds this JSON string into a single array, regardless of the number of boundaries.
    boundary_array = from_json(
        lit(json.dumps(boundaries)), ArrayType(rows.schema[column].dataType)
    )

    def binary_search_step(index: Column, stride: Column) -> Column:
        return index + when(
            get(boundary_array, index + stride - 1) < col(quoted(column)), stride
        ).otherwise(0)

    strides = lit([2**power for power in reversed(range(len(boundaries).bit_length()))])
    return aggregate(strides, lit(0), binary_search_step)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    weights: Sequence[str],
    bucket: Column | None = None,
    bucket_filter: str | None = None,
) -> DataFrame:
    """Compute running totals of each weight column ``w``, grouped by the non-null ``keys`` and sorted by ``order_col``.

    Adds ``w_upto``, the running total including the current row, and ``w_total``, the group total. ``order_col``
    must be unique within a group. ``bucket`` must be non-decreasing in ``order_col``; it defaults to a range bucket,
    which scans ``rows`` several times. ``bucket_filter`` is a SQL predicate on a bucket's ``w_before``,
    ``w_within`` and ``w_total``: rows in non-matching buckets are dropped before the shuffle.
    """
    bucketed_df = rows.withColumn(
        "_bucket", range_bucket(rows, order_col) if bucket is None else bucket
    )
    bucket_keys = [*keys, "_bucket"]
    group_partition = partition_by(keys)
    bucket_totals = bucketed_df.groupBy(*bucket_keys).agg(
        *[expr(f"sum({w}) AS {w}_within") for w in weights]
    )
    offsets = bucket_totals.selectExpr(
        "*",
        *[
            f"sum({w}_within) OVER ({group_partition} ORDER BY _bucket) - {w}_within AS {w}_before"
            for w in weights
        ],
        *[f"sum({w}_within) OVER ({group_partition}) AS {w}_total" for w in weights],
    )
    if bucket_filter:
        offsets = broadcast_if_small(offsets.filter(bucket_filter))
    else:
        # The window already requires shuffling the rows by bucket, so this join adds no extra shuffle of them.
        offsets = offsets.hint("shuffle_hash")
    window_spec = f"{partition_by(bucket_keys)} ORDER BY {quoted(order_col)} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    return bucketed_df.join(offsets, bucket_keys).selectExpr(
        *map(quoted, rows.columns),
        *[f"{w}_before + sum({w}) OVER ({window_spec}) AS {w}_upto" for w in weights],
        *[f"{w}_total" for w in weights],
    )


def ranks(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column | None = None,
    *,
    spans: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Add ``rank``, the 1-based rank by ``order_col`` within each group, and ``n_total``, the group size.

    ``spans`` are inclusive rank ranges whose bounds may be SQL expressions using ``n_total``. If given, only rows
    ranked within one of them are returned, and only the buckets containing those rows are sorted.
    """
    bucket_filter = " OR ".join(
        f"(n_before < {end} AND n_before + n_within >= {start})" for start, end in spans
    )
    rank_filter = " OR ".join(
        f"(n_upto >= {start} AND n_upto <= {end})" for start, end in spans
    )
    ranked_df = with_running_totals(
        rows.selectExpr("*", "1L AS n"), keys, order_col, ["n"], bucket, bucket_filter
    )
    return (
        ranked_df.filter(rank_filter or "true")
        .drop("n")
        .withColumnRenamed("n_upto", "rank")
    )


def with_random_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    seed: int,
    purpose: str,
    *,
    spans: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Add ``draw``, a random number per flow, and rank by it with :func:`ranks`."""
    return rank_by_draw(
        rows.selectExpr("*", f"{random_long(seed, purpose, FLOW_ID)} AS draw"),
        keys,
        spans=spans,
    )


def rank_by_draw(
    rows: DataFrame, keys: Sequence[str], *, spans: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Apply :func:`ranks` to the uniform 64-bit column ``draw``, using its high bits to form evenly sized buckets."""
    bucket_bits = (BUCKETS_PER_TASK * task_count(rows.sparkSession) - 1).bit_length()
    return ranks(
        rows, keys, "draw", expr(f"shiftright(draw, {64 - bucket_bits})"), spans=spans
    )
