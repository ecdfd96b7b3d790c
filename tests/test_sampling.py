"""Test that samples, splits and folds are exactly sized, balanced and independent of input order and partitioning."""

from collections import Counter

import numpy as np
import pytest

from flowsift.operators import sampling
from flowsift.runtime import create_small_table
from tests.builders import add_rows, collect_sorted_rows

SCHEMA = "flow_id bigint, attack string"
CLASS_SIZES = {"Benign": 1000, "benign": 25, "Scan": 13, "Worm": 2, "Lone": 1, None: 10}
ROWS = [(7 * i - 500, label) for i, label in enumerate(Counter(CLASS_SIZES).elements())]


@pytest.fixture
def folder(spark, tmp_path):
    return add_rows(tmp_path / "data", "flows", SCHEMA, ROWS)


@pytest.mark.parametrize(
    "draw",
    [
        lambda df: sampling.uniform_sample(df, 100),
        sampling.split_train_test,
        sampling.assign_folds,
    ],
    ids=["sample", "split", "folds"],
)
def test_sampling_is_independent_of_order_and_partitioning(spark, draw):
    ordered_df = create_small_table(spark, ROWS, SCHEMA).coalesce(1)
    shuffled_df = create_small_table(spark, ROWS[::-1], SCHEMA).repartition(7)
    assert collect_sorted_rows(draw(ordered_df)) == collect_sorted_rows(
        draw(shuffled_df)
    )


def test_split_skips_stratification_with_too_many_classes(spark):
    flows_df = spark.range(203).selectExpr(
        "id AS flow_id", "string(id div 2) AS attack"
    )
    split_counts = Counter(
        collect_sorted_rows(sampling.split_train_test(flows_df), "stratified", "split")
    )
    assert split_counts == {(False, "test"): 41, (False, "train"): 161}
