"""Test that the code paths for large or skewed tables give the same results as the default paths."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from flowsift.operators import blocks
from flowsift.operators.lookup import Lookup, join_lookups
from flowsift.operators.ordering import range_bucket, ranks, with_running_totals
from flowsift.runtime import create_small_table
from tests.builders import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize(
    ("kind", "spell"), [("double", lambda i: i / 7 - 9), ("string", "k'{:04d}".format)]
)
def test_running_totals_span_many_buckets(spark, kind, spell):
    groups = {"hot": range(300), "cold": range(0, 300, 60)}
    rows = [
        (group, spell(i), i % 4) for group, indices in groups.items() for i in indices
    ]
    df = create_small_table(spark, rows, f"group string, value {kind}, n bigint")
    assert df.select(range_bucket(df, "value")).distinct().count() > 20
    expected = [
        (group, spell(i), i % 4, running_total, sum(j % 4 for j in indices))
        for group, indices in groups.items()
        for i, running_total in zip(indices, accumulate(j % 4 for j in indices))
    ]
    assert collect_sorted_rows(
        with_running_totals(df, ["group"], "value", ["n"])
    ) == sorted(expected)


def test_ranks_returns_only_requested_ranges(spark):
    keys_df = spark.range(200).selectExpr(f"{2**60} + id AS key")
    ranked_df = ranks(keys_df, [], "key", spans=[("1", "2"), ("n_total", "n_total")])
    assert collect_sorted_rows(ranked_df) == [
        (2**60, 1, 200),
        (2**60 + 1, 2, 200),
        (2**60 + 199, 200, 200),
    ]


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(900).selectExpr(
        "id", "CASE WHEN id < 600 THEN 0 WHEN id < 800 THEN NULL ELSE id END AS key"
    )
    lookup_df = session.range(850).selectExpr("id AS key", "id + 1 AS found")
    joined_df = join_lookups(skewed_df, Lookup.of(lookup_df, "key"), salt_by="id")
    expected = [1] * 600 + [None] * 200 + list(range(801, 851)) + [None] * 50
    assert collect_sorted_rows(joined_df, "id", "found") == list(enumerate(expected))
    assert (
        len(
            {
                row.task
                for row in joined_df.withColumn("task", spark_partition_id()).collect()
                if row.key == 0
            }
        )
        > 2
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(900, numPartitions=30).selectExpr(
        "if(id < 810, 0, id) AS key"
    )
    lookup_df = session.range(900).selectExpr("id AS key", "id + 1 AS found")
    joined_rows = (
        join_lookups(skewed_df, Lookup.of(lookup_df, "key"), salt_by="key")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.found for row in joined_rows) == [1] * 810 + list(range(811, 901))
    assert len({row.task for row in joined_rows if row.key == 0}) > 2


def test_tree_aggregation_merges_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_FAN_IN", 3)
    numbers_rdd = spark.sparkContext.parallelize(range(100), 10)
    totals = blocks.add_up(numbers_rdd, lambda n: [(n % 2, np.array([1.0, n]))])
    assert {key: total.tolist() for key, total in totals.items()} == {
        0: [50, 2450],
        1: [50, 2500],
    }
