"""Find near-duplicate vectors by joining on spherical-cap filters, then verifying exact cosine similarity.

Identical vectors are deduplicated before the search. Filter buckets are first matched using ids only, so a vector is
shuffled only to buckets that it shares with another. Each pair is counted once, in its smallest shared bucket, and
tasks emit counts and a spanning forest instead of pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    sort_array,
    when,
)

from flowsift.llm.arrays import offsets, row_indices, padded_rows
from flowsift.llm.cap_filters import CapFilters
from flowsift.llm.components import to_star_edges, with_component_ids
from flowsift.llm.frames import digest, join_lookup, broadcast_by_value
from flowsift.llm.tiles import partition_into_tiles, rebatch_by_tile
from flowsift.runtime import spread, stage, temporary_stages

PART_ROWS = 512
_DECODE_BATCH_SIZE = 256
_IS_VALID_EMBEDDING = "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf')) AND exists(embedding, x -> x != 0)"


def _unit_vectors(embeddings: pa.Array, max_dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised float64 vectors, zero-padded to ``max_dim``, and their original dimensions."""
    dims = embeddings.value_lengths().to_numpy()
    bounds = offsets(dims)
    vectors = padded_rows(
        embeddings.flatten().to_numpy().astype(np.float64),
        bounds[:-1],
        bounds[1:],
        max_dim,
        0,
    )
    # Scaling by a power of two is exact, and avoids overflow or underflow when squaring extreme components.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True), dims


def _find_candidate_buckets(
    nodes: DataFrame, filters: Broadcast, max_dim: int
) -> DataFrame:
    """Return the sorted ``buckets`` that each ``node`` shares with another, omitting nodes that share none.

    Buckets are keyed by filter and vector dimension.
    """

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                rows = batch.slice(start, _DECODE_BATCH_SIZE)
                unit_vectors, dims = _unit_vectors(rows["embedding"], max_dim)
                matches = [
                    filters.value.decode(unit_vectors, code)
                    for code in range(len(filters.value.rotations))
                ]
                vector_idx, filter_ids = map(np.concatenate, zip(*matches))
                buckets = filter_ids.view(np.int64) ^ dims[vector_idx]
                yield pa.record_batch(
                    {"node": rows["node"].to_numpy()[vector_idx], "bucket": buckets}
                )

    members = stage(
        spread(nodes.select("node", "embedding"), "node").mapInArrow(
            assign_buckets, "node long, bucket long"
        )
    )
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    candidates = join_lookup(members, shared_buckets, "bucket", salt_by="node").filter(
        "count IS NOT NULL"
    )
    return candidates.groupBy("node").agg(
        sort_array(collect_list("bucket")).alias("buckets")
    )


def _shares_earlier_bucket(
    earlier_buckets: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a ``left`` by ``right`` mask of the row pairs whose ``earlier_buckets`` overlap."""
    buckets, columns = np.unique(
        earlier_buckets.flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(earlier_buckets), len(buckets)), np.float32)
    membership[row_indices(np.diff(earlier_buckets.offsets.to_numpy())), columns] = 1
    return membership[left] @ membership[right].T > 0


def _verify_candidates(
    rows: pa.RecordBatch, bounds: np.ndarray, max_dim: int, min_cosine: float
) -> pa.RecordBatch:
    """Verify the pairs in each tile, returning each linked row's new link count and a node in its component."""
    unit_vectors, _ = _unit_vectors(rows["embedding"], max_dim)
    nodes, n_copies, part, low, high = (
        rows[name].to_numpy() for name in ("node", "n_copies", "part", "low", "high")
    )
    earlier_buckets = rows["earlier"]
    n_links = np.zeros(len(rows), np.int64)
    roots = nodes.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        left = start + np.flatnonzero(part[start:end] == low[start])
        right = start + np.flatnonzero(part[start:end] == high[start])
        is_link = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        if low[start] == high[start]:
            is_link &= left[:, None] < right
        if is_link.any():
            is_link &= ~_shares_earlier_bucket(
                earlier_buckets[start:end], left - start, right - start
            )
        if is_link.any():
            n_links[left] += is_link @ n_copies[right]
            n_links[right] += n_copies[left] @ is_link
            left_idx, right_idx = np.nonzero(is_link)
            leaves, centres = to_star_edges(left[left_idx], right[right_idx])
            roots[leaves] = nodes[centres]
    return pa.record_batch({"node": nodes, "other": roots, "n_links": n_links}).filter(
        n_links > 0
    )


@temporary_stages()
def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    *,
    recall: float = 0.999,
    part_rows: int = PART_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Cluster ``vec_id, embedding`` rows, returning ``n_links``, ``component_id`` and ``kept`` for each.

    Two rows are linked if their cosine similarity is at least ``min_cosine``. Pairs below the threshold are never
    linked, identical vectors always are, and pairs at the threshold are found with probability about ``recall``.
    ``n_links`` counts a row's direct links, ``component_id`` is the smallest id in its connected component, and
    ``kept`` is true if that is the row's own id.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Neither are vectors
    of different dimensions. Duplicate rows link to each other. A row with a null id can connect other rows but never
    supplies the component id. Other columns are ignored, and empty input produces empty output. ``part_rows`` does
    not affect the result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    rows = vectors.select(
        "vec_id",
        "embedding",
        when(expr(_IS_VALID_EMBEDDING), digest("embedding")).alias("key"),
    )
    by_embedding = rows.filter("key IS NOT NULL").groupBy("key", "embedding")
    distinct_vectors = by_embedding.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("n_copies")
    )
    nodes = stage(distinct_vectors.withColumn("node", monotonically_increasing_id()))
    n_nodes, max_dim = nodes.selectExpr(
        "count(*)", "greatest(max(size(embedding)), 2)"
    ).first()
    filters = broadcast_by_value(
        vectors.sparkSession,
        CapFilters.design(max_dim, n_nodes, min_cosine, recall, seed),
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, bounds in rebatch_by_tile(batches):
            yield _verify_candidates(tiles, bounds, max_dim, min_cosine)

    candidates = nodes.select("node", "n_copies", "embedding").join(
        _find_candidate_buckets(nodes, filters, max_dim), "node"
    )
    members = spread(stage(candidates), "node").selectExpr(
        "*", "posexplode(buckets) AS (place, bucket)"
    )
    members = members.selectExpr(
        "node", "n_copies", "embedding", "bucket", "slice(buckets, 1, place) AS earlier"
    )
    edges = stage(
        partition_into_tiles(members, part_rows).mapInArrow(
            verify, "node long, other long, n_links long"
        )
    )

    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = with_component_ids(nodes.drop("embedding"), edges).join(
        degrees, "node", "left"
    )
    components = components.selectExpr(
        "key", "component_id", "coalesce(n_links, 0) + n_copies - 1 AS n_links"
    )
    return join_lookup(
        rows.drop("embedding"), components, "key", salt_by="vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )
