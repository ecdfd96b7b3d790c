"""Near-duplicate detection with SimHash, using an exact similarity join based on a covering code.

Two fingerprints within Hamming distance d differ by at most d // 2 bits in one of their halves. The anchors for each
half are the 2^26 codewords of the Hamming code on 31 of its bits, which has covering radius 1. Each fingerprint is
replicated to every anchor within that radius plus d // 2, so it always lands in the bucket of each neighbour's nearest
anchor. For d = 3 this takes 32 copies; one Hamming code over the whole fingerprint would need about 10,000.

Fingerprints are deduplicated before the join, large buckets are tiled, and each task emits only a spanning forest of
its edges.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    count,
    isnull,
    min_by,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from flowsift.llm.arrays import offsets, row_indices, batch_slices, concat_ranges
from flowsift.llm.components import to_star_edges, with_component_ids
from flowsift.llm.frames import digest, join_lookup, unwrap_rows, wrap_rows
from flowsift.llm.text import WHITE_SPACE, chunk_slices, words
from flowsift.llm.tiles import partition_into_tiles, rebatch_by_tile
from flowsift.operators.lookup import Lookup, join_lookups
from flowsift.runtime import create_small_table, spread, stage, temporary_stages

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
PART_ROWS = 2**14
_CODE_BITS = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1
_MAX_SUPPORTED_DISTANCE = 7
_PAIRS_PER_STEP = 2**20
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle and the shingle count per text."""
    word_spans = words(pc.ascii_lower(texts))
    word_offsets = offsets(word_spans.ends - word_spans.starts + 1)
    is_word_byte = np.ones(word_offsets[-1], bool)
    is_word_byte[word_offsets[1:] - 1] = False
    normalised = np.full(word_offsets[-1], ord(" "), np.uint8)
    normalised[is_word_byte] = np.frombuffer(
        word_spans.data.translate(None, WHITE_SPACE), np.uint8
    )

    widths = np.minimum(word_spans.counts, shingle_words)
    n_shingles = np.where(widths > 0, word_spans.counts - widths + 1, 0)
    first_words = concat_ranges(offsets(word_spans.counts)[:-1], n_shingles)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + np.repeat(widths, n_shingles)] - 1
    data = normalised.tobytes()
    hashes = [
        xxh64_intdigest(data[start:end], HASH_SEED)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, "<u8"), n_shingles


def compute_simhashes(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Return each text's SimHash as a signed integer, setting the bits found in over half of its shingle hashes."""
    hashes, n_shingles = _shingle_hashes(texts, shingle_words)
    row_offsets = 256 * row_indices(n_shingles)
    bit_counts = [
        np.bincount(row_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _enumerate_error_patterns(max_flips: int) -> list[tuple[int, int]]:
    """Return ``(syndrome, bitmask)`` for every error pattern of at most ``max_flips`` bits."""
    return [
        (reduce(xor, (bit + 1 for bit in bits), 0), sum(1 << bit for bit in bits))
        for n_flips in range(max_flips + 1)
        for bits in combinations(range(_CODE_BITS), n_flips)
    ]


def assign_anchor_buckets(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each ``node`` to every anchor ``bucket`` in range; ``is_home`` marks each half's nearest anchor."""
    patterns = _enumerate_error_patterns(_COVERING_RADIUS + max_distance // 2)
    parity_masks = [
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> i & 1)
        for i in range(_CHECK_BITS)
    ]
    syndrome = " + ".join(
        f"shiftleft(bit_count(word & {mask}L) & 1, {i})"
        for i, mask in enumerate(parity_masks)
    )
    return (
        nodes.selectExpr("node", "explode(array(0, 32)) AS half")
        .selectExpr(
            "node",
            "half",
            f"shiftrightunsigned(node, half) & {2**_CODE_BITS - 1}L AS word",
        )
        .selectExpr("*", f"{syndrome} AS syndrome")
        .join(
            broadcast(
                create_small_table(
                    nodes.sparkSession, patterns, "syndrome int, flips long"
                )
            ),
            "syndrome",
        )
        .selectExpr(
            "node",
            "shiftleft(bigint(half), 32) | (word ^ flips) AS bucket",
            f"bit_count(flips) <= {_COVERING_RADIUS} AS is_home",
        )
    )


def find_spanning_edges(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, part_rows: int = PART_ROWS
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as all pairs within ``max_distance``."""
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {_MAX_SUPPORTED_DISTANCE}")

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_offsets in rebatch_by_tile(batches):
            fingerprints = batch["node"].to_numpy()
            tile_sizes = np.diff(tile_offsets)
            probe_indices = np.flatnonzero(
                batch["is_home"].to_numpy(zero_copy_only=False)
            )
            tile_ids = row_indices(tile_sizes)[probe_indices]
            for chunk in batch_slices(tile_sizes[tile_ids], _PAIRS_PER_STEP):
                left = np.repeat(
                    fingerprints[probe_indices[chunk]], tile_sizes[tile_ids[chunk]]
                )
                right = fingerprints[
                    concat_ranges(
                        tile_offsets[tile_ids[chunk]], tile_sizes[tile_ids[chunk]]
                    )
                ]
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                ) & (left != right)
                yield pa.record_batch(
                    list(to_star_edges(left[is_match], right[is_match])),
                    ["node", "other"],
                )

    bucketed = assign_anchor_buckets(spread(nodes.select("node"), "node"), max_distance)
    return partition_into_tiles(bucketed, part_rows).mapInArrow(
        find_tile_edges, "node long, other long"
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, part_rows: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, fingerprint (``node``) and component (null for singletons)."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for chunk in chunk_slices(texts):
            fingerprints[chunk] = compute_simhashes(texts[chunk], shingle_words)
        return pa.array(fingerprints)

    rows = stage(
        docs.select(
            "doc_id",
            digest("doc_id", "text").alias("row_key"),
            simhash("text").alias("node"),
        )
    )
    with temporary_stages():
        nodes = stage(
            rows.groupBy("node").agg(
                F.min("doc_id").alias("first_id"), count("*").alias("n_copies")
            )
        )
        components = with_component_ids(
            nodes, find_spanning_edges(nodes, max_distance, part_rows)
        )
        return join_lookup(
            rows,
            components.select("node", "root", "component_id"),
            "node",
            salt_by="row_key",
        )


def find_near_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (the smallest id in its cluster).

    The full text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null and blank texts have fingerprint 0, and tied bits resolve to 0.
    Duplicate rows are preserved. A row with a null id can connect other rows but never supplies the component id.
    Other columns are ignored, and empty input returns no rows. ``part_rows`` bounds task memory without affecting
    the result.
    """
    return _cluster_documents(docs, shingle_words, max_distance, part_rows).selectExpr(
        "doc_id",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
    )


@temporary_stages()
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each cluster from :func:`find_near_duplicate_clusters`.

    Null ids sort last. Ties are broken by a hash of the text, then by the remaining columns.
    """
    clustered = stage(
        _cluster_documents(docs, shingle_words, max_distance, PART_ROWS).filter(
            "root IS NOT NULL"
        )
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "row_key")
    canonical_keys = clustered.groupBy("root").agg(
        F.min(sort_key)["row_key"].alias("winner")
    )
    key_counts = join_lookup(
        clustered.groupBy("root", "row_key").count(),
        canonical_keys,
        "root",
        salt_by="row_key",
    )
    duplicates = key_counts.filter("row_key != winner OR count > 1").selectExpr(
        "row_key", "row_key = winner AS repeats"
    )
    duplicates = Lookup.of(duplicates, "row_key")

    rows = join_lookups(
        wrap_rows(docs, row_key=digest("doc_id", "text")), duplicates, salt_by="row_key"
    )
    deduplicated = rows.filter("repeats IS NULL").select("row")
    if not duplicates.table.filter("repeats").isEmpty():
        canonical_rows = (
            rows.filter("repeats")
            .groupBy("row_key")
            .agg(min_by("row", to_json("row")).alias("row"))
        )
        deduplicated = deduplicated.union(canonical_rows.select("row"))
    return unwrap_rows(deduplicated)
