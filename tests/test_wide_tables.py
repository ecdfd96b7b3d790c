"""Test that wide tables are encoded and written efficiently."""

import pytest

from flowsift.models.training_set import TrainingSet
from flowsift.runtime import create_small_table
from tests.builders import TOY_SCHEMA, make_toy_flows


@pytest.mark.parametrize("chosen", [None, "9000"])
def test_training_sets_huge_method_limit_unless_already_configured(spark, chosen):
    session = spark.newSession()
    config_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.unset(config_key)
    if chosen:
        session.conf.set(config_key, chosen)
    TrainingSet.prepare(
        create_small_table(session, make_toy_flows(10, 1), TOY_SCHEMA),
        fills={"in_bytes": 0.0},
    )
    assert session.conf.get(config_key) == (chosen or "8000")
