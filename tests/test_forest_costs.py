"""Tests that random forests adapt to the available memory and cores without changing the fitted models."""

import threading
import tracemalloc

import numpy as np
import pytest

from flowsift.models import forest_trials, spark_ml
from flowsift.models.forest_trials import ForestSettings, ForestTrials, PrunedForest
from flowsift.models.spark_ml import FOREST_NODE, RandomForest
from flowsift.models.training_set import TrainingSet
from flowsift.operators.trees import LEAF
from flowsift.runtime import create_small_table
from tests.builders import TOY_SCHEMA, make_toy_flows


@pytest.fixture(scope="module")
def data(spark):
    return TrainingSet.prepare(
        create_small_table(spark, make_toy_flows(500, 1), TOY_SCHEMA)
    )


def test_node_ids_are_cached_only_when_memory_allows(spark, data, monkeypatch):
    estimator = RandomForest(n_trees=4, max_depth=5)
    baseline_model = estimator.fit(data)
    assert baseline_model.pipeline.stages[-1].getCacheNodeIds()
    monkeypatch.setattr(spark_ml, "cache_bytes", lambda _: 200_000)
    single_fit_model = estimator.fit(data)
    concurrent_fit_model = estimator.fit(data, n_fits=2)
    models = [single_fit_model, concurrent_fit_model, *estimator.fit_folds(data, 2)]
    assert [model.pipeline.stages[-1].getCacheNodeIds() for model in models] == [
        True,
        False,
        False,
        False,
    ]
    np.testing.assert_equal(
        baseline_model.node_arrays(spark), concurrent_fit_model.node_arrays(spark)
    )


def test_large_forest_prediction_uses_bounded_memory(request):
    leaf = (LEAF, 0.0, 0, 0, 5, 1)
    thresholds = np.arange(300) / 300
    stumps = [
        [(0, threshold, 3 * i + 1, 3 * i + 2, 10, 0), leaf, leaf]
        for i, threshold in enumerate(thresholds)
    ]
    nodes = np.array(stumps, FOREST_NODE).ravel()
    node_probabilities = np.tile([[0.5, 0.5], [1, 0], [0, 1]], (300, 1))
    x = np.random.default_rng(1).random((10_000, 1))
    expected = (x > thresholds).mean(axis=1)
    tracemalloc.start()
    request.addfinalizer(tracemalloc.stop)
    ((_, probabilities),) = forest_trials._predict_trials(
        nodes, node_probabilities, x, [ForestSettings(300)]
    )
    assert tracemalloc.get_traced_memory()[1] < 16 * 2**20
    np.testing.assert_array_equal(probabilities[:, 1], expected)


def test_hyperparameter_search_runs_enough_concurrent_fits_to_saturate_cores(
    spark, data, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    start_barrier = threading.Barrier(2 * n_cores, timeout=20)
    forest = PrunedForest(ForestSettings(), *np.empty((2, 0)))

    def fake_fit(*_, **__):
        start_barrier.wait()
        return forest

    monkeypatch.setattr(PrunedForest, "fit", fake_fit)
    ForestTrials(data, 2, [ForestSettings(min_leaf=1 + i) for i in range(n_cores)])
    assert not start_barrier.broken
