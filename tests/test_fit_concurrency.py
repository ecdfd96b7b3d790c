"""Tests that fit concurrency is limited by executor cache capacity and does not affect the results."""

import numpy as np
import pytest

from flowsift import runtime
from flowsift.models import spark_ml, training_set
from flowsift.models.spark_ml import RandomForest
from flowsift.models.training_set import TrainingSet
from tests.builders import TOY_SCHEMA, make_toy_flows

STUMPS = RandomForest(n_trees=2, max_depth=1)
# The 196 labelled rows have four features and three classes.
COPY_BYTES = 196 * (8 * 7 + 64)


@pytest.fixture(scope="module")
def flows(spark):
    return runtime.create_small_table(spark, make_toy_flows(200, 1), TOY_SCHEMA)


@pytest.fixture(scope="module")
def data(flows):
    return TrainingSet.prepare(flows)


@pytest.fixture
def jobs_with_room(monkeypatch):
    """Return a helper that sizes the cache for `n_copies` of the training set and records a module's job concurrency."""

    def track_concurrency(module, n_copies):
        concurrency_levels = []

        def concurrently(spark, *calls, at_once=runtime.MAX_CONCURRENT_JOBS):
            concurrency_levels.append(min(at_once, len(calls)))
            return runtime.concurrently(spark, *calls, at_once=at_once)

        monkeypatch.setattr(
            training_set, "cache_bytes", lambda _: n_copies * COPY_BYTES
        )
        monkeypatch.setattr(module, "concurrently", concurrently)
        return concurrency_levels

    return track_concurrency


def test_fold_concurrency_is_limited_by_cache_capacity(data, jobs_with_room):
    importances = []
    for n_copies, expected in [(0, 1), (2, 2), (50, 3)]:
        concurrency_levels = jobs_with_room(spark_ml, n_copies)
        models = STUMPS.fit_folds(data, 3)
        assert concurrency_levels == [expected]
        importances.append(
            [model.pipeline.stages[-1].featureImportances.toArray() for model in models]
        )
    np.testing.assert_array_equal(importances[1:], importances[:-1])
