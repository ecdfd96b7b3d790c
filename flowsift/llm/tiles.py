"""Tiling for pairwise comparison within skewed buckets, where one bucket may hold a third of all rows.

Large buckets are hash-partitioned into parts, and each pair of parts forms a tile of bounded size. Every pair of rows
maps to exactly one tile, identified by their ``low`` and ``high`` parts. Pairs are generated within a task and are
never shuffled.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsift.llm.frames import join_lookup
from flowsift.runtime import task_count

_TILE_KEYS = ("bucket", "low", "high")


def partition_into_tiles(bucketed: DataFrame, part_rows: int) -> DataFrame:
    """Assign each ``node`` in a ``bucket`` to a ``part``, replicate it to its tiles, and co-locate each tile's rows."""
    large_buckets = bucketed.groupBy("bucket").count().filter(f"count > {part_rows}")
    part_counts = large_buckets.selectExpr(
        "bucket", f"int(ceil(count / {part_rows})) AS n_parts"
    )
    return (
        join_lookup(bucketed, part_counts, "bucket", salt_by="node")
        .selectExpr("*", "int(pmod(xxhash64(node), coalesce(n_parts, 1))) AS part")
        .selectExpr("*", "explode(sequence(0, coalesce(n_parts, 1) - 1)) AS other_part")
        .selectExpr(
            *bucketed.columns,
            "part",
            "least(part, other_part) AS low",
            "greatest(part, other_part) AS high",
        )
        .repartition(task_count(bucketed.sparkSession), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )


def rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete tiles, with their tile offsets, from one partition of :func:`partition_into_tiles`."""
    partial_tile = None
    for batch in batches:
        rows = (
            batch if partial_tile is None else pa.concat_batches([partial_tile, batch])
        )
        keys = np.stack([rows[name].to_numpy() for name in _TILE_KEYS])
        tile_offsets = np.append(
            0, 1 + np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
        )
        if len(tile_offsets) > 1:
            yield rows.slice(0, tile_offsets[-1]), tile_offsets
        partial_tile = rows.slice(tile_offsets[-1])
    if partial_tile is not None and len(partial_tile):
        yield partial_tile, np.array([0, len(partial_tile)])
