"""Tests that SimHash clusters match a brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from flowsift.llm.components import find_component_roots
from flowsift.llm.queries import simhash_duplicates
from flowsift.llm.simhash import (
    assign_anchor_buckets,
    drop_near_duplicates,
    find_near_duplicate_clusters,
    find_spanning_edges,
)
from flowsift.runtime import create_small_table
from tests.llm.corpora import (
    collect_multiset,
    split_lowercase_words,
    find_component_ids,
)


def fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within_hamming_distance(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def brute_force_clusters(rows) -> Counter:
    ids = [i for i, _ in rows]
    fingerprints = np.array([fingerprint(text) for _, text in rows], np.uint64)
    return Counter(
        zip(
            ids,
            (f"{fp:016x}" for fp in fingerprints),
            find_component_ids(ids, within_hamming_distance(fingerprints, 3)),
        )
    )


@pytest.mark.parametrize(
    "distance, part_rows", [(1, 1000), (3, 1000), (3, 4), (5, 1000)]
)
def test_anchor_bucketing_preserves_connected_components(spark, distance, part_rows):
    rng = np.random.default_rng(distance)
    fingerprints = [
        0,
        2**64 - 1,
        *rng.integers(2**64, size=30, dtype=np.uint64).tolist(),
    ]
    for _ in range(600):
        flipped_bits = rng.choice(
            64, rng.integers(1, distance + 3), replace=False
        ).tolist()
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64))
    nodes = fingerprints.view(np.int64).tolist()
    edges_df = find_spanning_edges(
        create_small_table(spark, zip(nodes), "node long"), distance, part_rows
    )
    expected = zip(
        nodes,
        find_component_ids(nodes, within_hamming_distance(fingerprints, distance)),
    )
    assert sorted(find_component_roots(edges_df).collect()) == sorted(
        (node, root) for node, root in expected if node != root
    )


def test_fingerprint_has_one_home_bucket_per_half_and_bounded_fan_out(spark):
    bucketed_df = assign_anchor_buckets(
        spark.range(500).selectExpr("xxhash64(id) AS node"), 3
    )
    assert set(collect_multiset(bucketed_df.filter("is_home"), "node").values()) == {2}
    assert max(collect_multiset(bucketed_df, "node").values()) == 32


def test_resolves_long_chain_and_star_components_without_broadcasts(spark, as_if_large):
    chain = np.random.default_rng(0).permutation(24).tolist()
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 400)), (7, 7)]
    expected = {node: 0 for node in range(1, 24)} | {
        node: 100 for node in [*range(101, 400), 500]
    }
    assert sorted(
        find_component_roots(
            create_small_table(spark, edges, "node long, other long")
        ).collect()
    ) == sorted(expected.items())


def test_edge_case_rows_match_brute_force(odd_docs, odd_rows):
    assert collect_multiset(
        find_near_duplicate_clusters(odd_docs), "*"
    ) == brute_force_clusters(odd_rows)


def test_deduplication_keeps_one_row_per_cluster(odd_docs, odd_rows):
    deduplicated_df = drop_near_duplicates(odd_docs)
    expected = {
        (i, fp) for i, fp, component in brute_force_clusters(odd_rows) if i == component
    }
    assert sorted(
        (row.doc_id, f"{fingerprint(row.text):016x}")
        for row in deduplicated_df.collect()
    ) == sorted(expected)
    assert deduplicated_df.dtypes == odd_docs.dtypes


def test_empty_input(no_docs):
    assert find_near_duplicate_clusters(no_docs).collect() == []


def test_query_matches_brute_force(spark, data_dir, prose):
    assert collect_multiset(
        simhash_duplicates(spark, data_dir), "*"
    ) == brute_force_clusters(list(enumerate(prose)))
