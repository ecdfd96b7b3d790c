"""Tests that quantile bin edges are exact even though only a few distinct values are materialized."""

from fractions import Fraction

import numpy as np
import pytest

from flowsift.models.binning import BINS, BinnedRows
from flowsift.models.training_set import TrainingSet
from flowsift.operators import distribution
from flowsift.operators.distribution import Distribution
from flowsift.runtime import create_small_table
from tests.builders import INF, NAN

N_ROWS = 32_000


def test_binning_high_cardinality_feature_stores_few_value_counts(spark, stored_counts):
    flows_df = spark.range(N_ROWS + 1).selectExpr(
        "id AS flow_id", "double(id) AS ratio", "'Benign' AS attack"
    )
    binned = BinnedRows.of(
        TrainingSet.prepare(flows_df, fills={"ratio": 0.0}), with_folds=False
    )
    assert binned.edges.tolist() == [[step * N_ROWS / BINS for step in range(1, BINS)]]
    assert max(stored_counts) < N_ROWS / 10


@pytest.mark.parametrize("n_cuts", [0, 3, 100, 1000])
def test_quantiles_are_exact_for_any_number_of_range_boundaries(
    spark, monkeypatch, n_cuts
):
    monkeypatch.setattr(distribution, "GUIDE_ROWS", 200)
    monkeypatch.setattr(distribution, "GUIDE_CUTS", n_cuts)
    normal_values = np.random.default_rng(3).normal(size=1000).tolist()
    columns = {
        "smooth": normal_values,
        "zeros": [-0.0, 0.0, 1.0, -1.0] * 250,
        "extremes": [np.finfo(float).min] * 200
        + [5e-324] * 700
        + [np.finfo(float).max] * 100,
        "gaps": [None, NAN, INF, -INF, INF] * 99 + normal_values[495:],
        "rare": [None] * 999 + [7.0],
        "empty": [None] * 1000,
    }
    df = create_small_table(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    probabilities = [Fraction(step, 8) for step in range(9)]
    actual = distribution.column_quantiles(df, list(columns), probabilities)
    assert actual == Distribution.of(df, list(columns)).quantiles(probabilities)
    assert actual["smooth"] == pytest.approx(
        np.quantile(normal_values, np.arange(9) / 8), abs=1e-12
    )
    assert actual["rare"] == [7.0] * 9 and "empty" not in actual
