"""Tests that median imputation of derived features is exact even though only a few distinct values are materialized."""

import numpy as np
import pytest

from flowsift.operators import distribution
from flowsift.operators.features import compute_feature_fill_values, impute_from_train
from flowsift.runtime import create_small_table
from tests.builders import INF, NAN, collect_sorted_rows

N_ROWS = 30_000


def test_imputing_high_cardinality_feature_stores_few_value_counts(
    spark, stored_counts
):
    df = spark.range(N_ROWS + 1).selectExpr(
        "id AS flow_id", "double(nullif(id, 0)) AS ratio"
    )
    assert collect_sorted_rows(impute_from_train(df, "true").filter("flow_id = 0")) == [
        (0, (N_ROWS + 1) / 2)
    ]
    assert max(stored_counts) < N_ROWS / 10


@pytest.mark.parametrize("misleading_range", [None, (0.0, 0.7), (-9.0, -8.0)])
def test_fill_values_are_exact_medians_regardless_of_estimated_range(
    spark, monkeypatch, misleading_range
):
    monkeypatch.setattr(distribution, "GUIDE_ROWS", 200)
    if misleading_range:
        monkeypatch.setattr(distribution, "_middle_range", lambda _: misleading_range)
    normal_values = np.random.default_rng(3).normal(size=1000).tolist()
    columns = {
        "smooth": normal_values,
        "halves": [-0.0, 1.0] * 500,
        "mostly_zero": [0.0] * 900 + [1e300] * 100,
        "gaps": [None, NAN, INF, -INF, INF] * 99 + normal_values[495:],
        "rare": [None] * 999 + [7.0],
        "empty": [None] * 1000,
    }
    df = create_small_table(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    expected = [
        np.median(normal_values),
        0.5,
        0.0,
        np.median(normal_values[495:]),
        7.0,
        0.0,
    ]
    assert list(compute_feature_fill_values(df, list(columns)).items()) == list(
        zip(columns, expected)
    )
