"""Test that block-based neural network training, which uses a smaller cache, matches Spark ML's fit."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from flowsift.models.spark_ml import NeuralNet, PipelineClassifier
from flowsift.models.training_set import TrainingSet
from flowsift.runtime import create_small_table
from tests.builders import TOY_SCHEMA, make_toy_flows


@pytest.fixture(scope="module")
def data(spark):
    noisy_rows = [
        (*row[:-1], "Scan") if row[0] % 9 == 0 else row
        for row in make_toy_flows(9000, 1)
    ]
    return TrainingSet.prepare(create_small_table(spark, noisy_rows, TOY_SCHEMA))


@pytest.mark.parametrize(
    ("hidden", "condition"), [((8,), "true"), ((5, 4), "flow_id % 3 > 0")]
)
def test_saved_weights_match_spark_ml(spark, data, tmp_path, hidden, condition):
    learner = NeuralNet(hidden, iterations=12)
    train_df = data.rows.filter(condition)
    learner.fit(data, train_df).save(spark, str(tmp_path / "model"))
    actual = PipelineClassifier.load(spark, str(tmp_path / "model")).pipeline
    expected = Pipeline(stages=learner.stages(data)).fit(
        learner._examples(data, train_df)
    )
    assert actual.stages[-1].weights.toArray() == pytest.approx(
        expected.stages[-1].weights.toArray(), abs=1e-7
    )
