"""Tests that shards are balanced, complete, ordered, and partitioned by metadata."""

import zlib
from collections import Counter

import pandas as pd
import pytest

from flowsift.llm.queries import document_shards
from flowsift.llm.sharding import shard_documents, write_shards
from tests.llm.corpora import collect_multiset


def assert_contiguous_slots(pdf: pd.DataFrame) -> None:
    for _, slots in pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@pytest.fixture
def skewed(spark):
    """Return synthetic documents: a third share one text, some are duplicate pairs, and half share one source."""
    return spark.range(6000, numPartitions=5).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 3 = 0 THEN repeat('same ', 10) WHEN id < 600 THEN concat('pair ', id div 3) "
        "ELSE concat(id, repeat('x', id % 90)) END AS text",
        "if(id % 2 = 0, 'hot', string(id % 11)) AS source",
        "CASE id % 50 WHEN 0 THEN double('nan') WHEN 1 THEN NULL ELSE id % 90 END AS measure",
    )


def test_shards_meet_target_size_despite_ties(skewed):
    pdf = (
        shard_documents(skewed, ["source", "measure"], target_bytes=60_000)
        .toArrow()
        .to_pandas()
    )
    shard_sizes = pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(5))
    assert shard_sizes.max() <= min(60_000, 1.02 * shard_sizes.min())
    assert (
        pdf[pdf.text.str.startswith("pair")].groupby("text").shard.nunique().max() == 1
    )
    assert_contiguous_slots(pdf)


def test_splits_at_weighted_median_of_widest_dimension(spark):
    axes = "id % 20 AS x", "id div 20 AS y", "1 AS z"
    grid_df = spark.range(400).selectExpr("id AS doc_id", "lpad(id, 9) AS text", *axes)
    sharded_df = shard_documents(grid_df, ["z", "x", "y"], n_shards=4)
    assert all(
        row.shard == 2 * (row.x >= 10) + (row.y >= 10) for row in sharded_df.collect()
    )
    resharded_df = shard_documents(grid_df.repartition(3), ["z", "x", "y"], n_shards=4)
    assert collect_multiset(
        resharded_df, "doc_id", "shard", "slot"
    ) == collect_multiset(sharded_df, "doc_id", "shard", "slot")


def test_writes_all_edge_case_rows(odd_docs, odd_rows, tmp_path, as_if_large):
    sharded_df = shard_documents(odd_docs, ["lang", "source", "n_chars"], n_shards=3)
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    expected = Counter(
        (i, text, len((text or "").encode()) + 1, "mine") for i, text in odd_rows
    )
    assert collect_multiset(written_df, "doc_id", "text", "size", "part") == expected
    assert_contiguous_slots(written_df.select("shard", "slot").toArrow().to_pandas())


def test_empty_input(no_docs, tmp_path):
    assert (
        write_shards(
            shard_documents(no_docs, ["lang"], n_shards=8), str(tmp_path / "shards")
        ).collect()
        == []
    )


def test_query_returns_eight_balanced_shards(spark, data_dir, prose):
    pdf = document_shards(spark, data_dir).toArrow().to_pandas().sort_values("doc_id")
    assert pdf.text_crc32.tolist() == [zlib.crc32(text.encode()) for text in prose]
    shard_sizes = pdf.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == 8
        and (shard_sizes - shard_sizes.mean()).abs().max() <= pdf["size"].max()
    )
    assert_contiguous_slots(pdf)


def test_query_keeps_shards_and_cleans_up_intermediate_data(
    spark, data_dir, prose, new_copies
):
    assert document_shards(spark, data_dir, n_shards=2).count() == len(prose)
    assert not new_copies()
