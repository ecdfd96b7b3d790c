"""Partition documents into size-balanced shards with similar metadata, using the leaves of a k-d tree.

The tree is fitted on a narrow table of sizes and coordinates, and all nodes of a level share the same scans.
Weighted medians are found by iterative histogram refinement, which avoids a sort. The low bits of each coordinate
are a tie-breaking hash, so a split can divide documents that share a value. The text is shuffled only once, into
its output partitions.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log1p,
    min_by,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    signum,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from flowsift.errors import SizeLimitExceededError
from flowsift.llm.frames import unwrap_rows, wrap_rows
from flowsift.operators.lookup import Lookup, join_lookups
from flowsift.runtime import create_small_table, stage, task_count

MAX_SHARDS = 2**18
MAX_FILE_BYTES = 2**28
_VALUE_BITS, _TIE_BITS, _COPY_BITS = 18, 44, 26
_CELLS_PER_NODE, _CELLS_PER_SCAN = 2**10, 2**21
_MEDIAN_TOLERANCE = 0.001


@dataclass
class _Split:
    """Search state for one node's split threshold. The node covers ``n_leaves`` shards starting at ``shard``."""

    shard: int
    n_leaves: int
    axis: int
    low: int
    high: int
    bytes_wanted: float
    cut: int | None = None

    def narrow(
        self, lows: np.ndarray, highs: np.ndarray, sizes: np.ndarray, tolerance: float
    ) -> None:
        """Narrow the range to the median's bin, and set ``cut`` if the bin is one value or within ``tolerance``."""
        cumulative_sizes = np.cumsum(sizes)
        median_bin = min(
            int(np.searchsorted(cumulative_sizes, self.bytes_wanted)), len(sizes) - 1
        )
        self.low, self.high = int(lows[median_bin]), int(highs[median_bin])
        self.bytes_wanted -= cumulative_sizes[median_bin] - sizes[median_bin]
        if self.low == self.high or sizes[median_bin] <= tolerance:
            self.cut = (
                self.high
                if 2 * self.bytes_wanted >= sizes[median_bin]
                else self.low - 1
            )


def _to_coordinate(docs: DataFrame, name: str) -> Column:
    """Map a column to a finite double: a signed log for numbers (0 if null or non-finite), otherwise a hash."""
    if not isinstance(docs.schema[name].dataType, NumericType):
        return F.hash(docs[name]).cast("double")
    value = docs[name].cast("double")
    return when(F.abs(value) < math.inf, signum(value) * log1p(F.abs(value))).otherwise(
        0.0
    )


def _with_coordinates(
    rows: DataFrame, duplicates: Lookup, ranges: Sequence[tuple[float, float]]
) -> DataFrame:
    """Add ``point``, which holds each axis's min-max scaled value followed by tie-breaking bits."""
    tiebreaker = expr(
        f"(text_key ^ if(is_heavy, draw & {2**_COPY_BITS - 1}, 0)) & {2**_TIE_BITS - 1}"
    )

    def scale_axis(axis: int, low: float, high: float) -> Column:
        measure = coalesce(f"home_{axis}", f"measure_{axis}")
        return (
            shiftleft(
                floor((measure - low) / (high - low or 1.0) * 2**_VALUE_BITS), _TIE_BITS
            )
            + tiebreaker
        )

    point = array(*[scale_axis(axis, *bounds) for axis, bounds in enumerate(ranges)])
    # The root is shard 0. Avoid a literal, which Spark would constant-fold, causing a nested loop join.
    return join_lookups(rows, duplicates, salt_by="draw").withColumns(
        {"point": point, "shard": F.hash("draw") % 1}
    )


def _choose_split_axes(
    points: DataFrame, leaf_counts: dict[int, int], n_axes: int
) -> list[_Split]:
    def agg_axes(agg_func: Callable[[Column], Column]) -> Column:
        return array(*[agg_func(col("point")[axis]) for axis in range(n_axes)])

    splits = []
    for shard, n_bytes, lows, highs in (
        points.groupBy("shard")
        .agg(F.sum("size"), agg_axes(F.min), agg_axes(F.max))
        .collect()
    ):
        if (n_leaves := leaf_counts.get(shard, 1)) > 1:
            axis = int(np.argmax(np.subtract(highs, lows)))
            splits.append(
                _Split(
                    shard,
                    n_leaves,
                    axis,
                    lows[axis],
                    highs[axis],
                    n_bytes * (n_leaves // 2) / n_leaves,
                )
            )
    return splits


def _find_medians(
    points: DataFrame, splits: Sequence[_Split], tolerance: float
) -> None:
    while pending := {split.shard: split for split in splits if split.cut is None}:
        n_bins = min(_CELLS_PER_NODE, _CELLS_PER_SCAN // len(pending))
        rows = [
            (s.shard, s.axis, s.low, s.high, (s.high - s.low) // n_bins + 1)
            for s in pending.values()
        ]
        ranges = create_small_table(
            points.sparkSession,
            rows,
            "shard int, axis int, low long, high long, step long",
        )
        bins = (
            points.join(broadcast(ranges), "shard")
            .withColumn("value", expr("point[axis]"))
            .where("value BETWEEN low AND high")
            .groupBy("shard", expr("(value - low) div step"))
            .agg(
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                F.sum("size").alias("size"),
            )
        )
        for shard, histogram in (
            bins.toArrow().sort_by("low").to_pandas().groupby("shard")
        ):
            pending[shard].narrow(
                *histogram[["low", "high", "size"]].to_numpy().T, tolerance
            )


def _apply_splits(points: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    for thresholds in levels:
        joined = points.join(broadcast(thresholds), "shard", "left")
        points = joined.withColumn(
            "shard", expr("if(point[axis] > cut, upper, shard)")
        ).drop("axis", "cut", "upper")
    return points


def _build_kd_tree(
    points: DataFrame, n_axes: int, n_shards: int, tolerance: float
) -> list[DataFrame]:
    """Return a table of splits per level. Nodes with an odd leaf count are split proportionally, not in half."""
    levels, leaf_counts = [], {0: n_shards}
    while any(n_leaves > 1 for n_leaves in leaf_counts.values()):
        assigned = _apply_splits(points, levels)
        splits = _choose_split_axes(assigned, leaf_counts, n_axes)
        _find_medians(assigned, splits, tolerance)
        split_rows, leaf_counts = [], {}
        for split in splits:
            n_lower = split.n_leaves // 2
            split_rows.append(
                (split.shard, split.axis, split.cut, split.shard + n_lower)
            )
            leaf_counts |= {
                split.shard: n_lower,
                split.shard + n_lower: split.n_leaves - n_lower,
            }
        levels.append(
            create_small_table(
                points.sparkSession,
                split_rows,
                "shard int, axis int, cut long, upper int",
            )
        )
    return levels


def _with_slots(rows: DataFrame, points: DataFrame, n_parts: float) -> DataFrame:
    """Number each shard's ``rows`` in ``draw`` order, using per-part offsets from the narrow ``points`` table."""
    part = shiftright("draw", 64 - max(1, math.ceil(math.log2(n_parts))))
    counts = points.groupBy("shard", part.alias("part")).count()
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - col(
        "count"
    )
    part_offsets = counts.select("shard", "part", offset.alias("first_slot")).hint(
        "shuffle_hash"
    )
    slot = (
        col("first_slot")
        + row_number().over(Window.partitionBy("shard", "part").orderBy("draw"))
        - 1
    )
    return (
        rows.withColumn("part", part)
        .join(part_offsets, ["shard", "part"])
        .withColumn("slot", slot)
    )


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int = 2**30,
    n_shards: int | None = None,
    max_group_fraction: float = 0.05,
) -> DataFrame:
    """Add ``size`` (UTF-8 text bytes plus 1), ``shard`` and ``slot`` (zero-based shuffled position in the shard).

    Nodes are split along the widest of ``dimensions`` until each holds about ``target_bytes``. If ``n_shards`` is
    given, the target is the total size divided by ``n_shards``. Duplicate texts stay in the same shard unless their
    total size exceeds ``max_group_fraction`` of a shard. Documents are never split, so a shard may miss the target
    by the size of the largest document.

    Null text is treated as empty, and null ids and dimensions as ordinary values. Rows with the same id and text
    each get a slot. Small inputs may leave some shards empty, and empty input returns no rows. Exceeding
    ``MAX_SHARDS`` raises ``SizeLimitExceededError``.
    """
    if not dimensions or target_bytes < 1 or (n_shards is not None and n_shards < 1):
        raise ValueError(
            "Sharding needs a dimension, and a positive target or number of shards"
        )
    measures = {
        f"measure_{axis}": _to_coordinate(docs, name)
        for axis, name in enumerate(dimensions)
    }
    text = coalesce("text", lit(""))
    size = octet_length(text).cast("long") + 1
    rows = wrap_rows(
        docs,
        size=size,
        text_key=xxhash64(text),
        draw=xxhash64(text, "doc_id"),
        **measures,
    )
    metadata = stage(rows.drop("row"))
    n_bytes, *ranges = metadata.select(
        F.sum("size"), *[array(F.min(name), F.max(name)) for name in measures]
    ).first()
    n_bytes, ranges = n_bytes or 1, [(low or 0.0, high or 0.0) for low, high in ranges]
    n_shards = n_shards or math.ceil(n_bytes / target_bytes)
    if n_shards > MAX_SHARDS:
        raise SizeLimitExceededError(
            f"Expected at most {MAX_SHARDS} shards; raise target_bytes"
        )
    shard_bytes = n_bytes / n_shards

    text_groups = metadata.groupBy("text_key").agg(
        count("*").alias("n_copies"),
        (F.sum("size") > max_group_fraction * shard_bytes).alias("is_heavy"),
        *[
            min_by(name, "draw").alias(f"home_{axis}")
            for axis, name in enumerate(measures)
        ],
    )
    duplicates = Lookup.of(
        text_groups.where("n_copies > 1").drop("n_copies"), "text_key"
    )
    points = stage(
        _with_coordinates(metadata, duplicates, ranges).select(
            "size", "draw", "point", "shard"
        )
    )
    tree = _build_kd_tree(
        points, len(dimensions), n_shards, _MEDIAN_TOLERANCE * shard_bytes
    )

    n_parts = max(
        shard_bytes / MAX_FILE_BYTES, 2 * task_count(docs.sparkSession) / n_shards
    )
    sharded = _with_slots(
        _apply_splits(_with_coordinates(rows, duplicates, ranges), tree),
        _apply_splits(points, tree),
        n_parts,
    )
    return unwrap_rows(sharded, size=col("size"), shard=col("shard"), slot=col("slot"))


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new ``path`` and read it back. Each file is in slot order."""
    sharded.write.partitionBy("shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)
