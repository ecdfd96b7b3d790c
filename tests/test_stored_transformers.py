"""Test that encoders and scalers transform new data the same way after a save/load round trip."""

import pytest

from flowsift.operators.encoding import CategoryEncoder, TargetEncoder
from flowsift.operators.scaling import Scaler
from flowsift.runtime import create_small_table
from tests.builders import NAN, collect_sorted_rows

SCHEMA = (
    "flow_id bigint, site string, host string, label bigint, size double, empty double"
)


@pytest.fixture
def train(spark):
    rows = [
        (1, "b", "z", 1, 1.0),
        (2, "a", None, 0, 3.0),
        (3, None, "A", 0, NAN),
        (4, "a", "é", 0, 5.0),
    ]
    return create_small_table(spark, [(*row, None) for row in rows], SCHEMA)


@pytest.fixture
def later(spark):
    rows = [
        (1, "b", "z", None, 2.0),
        (2, "new", "new", None, None),
        (3, None, None, None, 9.0),
    ]
    return create_small_table(spark, [(*row, 1.0) for row in rows], SCHEMA)


def test_category_encoder(spark, tmp_path, train, later):
    CategoryEncoder.fit(train, ["site", "host"], max_onehot=2).save(
        spark, str(tmp_path)
    )
    encoded_df = CategoryEncoder.load(spark, str(tmp_path)).apply_as_columns(later)
    assert collect_sorted_rows(encoded_df, "flow_id", "host", "site_1") == [
        (1, 2, 1),
        (2, 4, 0),
        (3, 1, 0),
    ]


def test_target_encoder(spark, tmp_path, train, later):
    TargetEncoder.fit(
        train, {"host_rate": "host", "site_rate": "site"}, "label", folds=2
    ).save(spark, str(tmp_path))
    encoded_df = TargetEncoder.load(spark, str(tmp_path)).apply(later, is_train="false")
    assert collect_sorted_rows(encoded_df, "flow_id", "host_rate", "site_rate") == [
        (1, 1.0, 1.0),
        (2, 0.25, 0.25),
        (3, 0.25, 0.25),
    ]


def test_scaler(spark, tmp_path, train, later):
    fitted = Scaler.fit(train, ["size", "empty"], "minmax")
    fitted.save(spark, str(tmp_path))
    loaded = Scaler.load(spark, str(tmp_path))
    assert loaded == fitted
    assert collect_sorted_rows(loaded.apply(later), "size", "empty") == [
        (0.25, None),
        (2.0, None),
        (None, None),
    ]
