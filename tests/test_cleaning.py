"""Tests for cleaning, preprocessing and feature engineering on small tables with assorted data quality issues."""

import pyarrow.compute as pc
import pytest
from flowsift.operators.cleaning import Cleaner, CleaningSettings, deduplicate
from flowsift.operators.encoding import CategoryEncoder
from flowsift.operators.features import FeatureSettings, engineer, with_row_aggregates
from flowsift.operators.narrowing import narrowest_type
from flowsift.operators.scaling import SCALING_METHODS, Scaler
from flowsift.runtime import checkpoint, create_small_table
from tests.builders import INF, NAN, collect_sorted_rows

DIRTY_SCHEMA = "flow_id bigint, size bigint, rate double, sparse double, label bigint, attack string"
DIRTY_ROWS = [
    (1, 1, 1.0, None, 0, "b"),
    (2, 2, INF, NAN, 0, "a"),
    (3, None, 3.0, None, 1, None),
    (4, 3, 2.0, 1.0, 1, "b"),
    (5, 1000, 2.0, INF, 1, "a"),
    (6, 1, 1.0, NAN, 0, "b"),
]


def test_deduplicate_treats_nan_as_null_and_signed_zeros_as_equal(spark):
    rows = [
        (NAN, "a"),
        (None, "a"),
        (-0.0, "a"),
        (0.0, "a"),
        (INF, "a"),
        (-INF, "a"),
        (0.0, "a "),
        (0.0, "A"),
    ]
    flows_df = create_small_table(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "flow_id bigint, x double, site string",
    )
    assert collect_sorted_rows(deduplicate(flows_df), "flow_id", "copies") == [
        (0, 2),
        (2, 2),
        (4, 1),
        (5, 1),
        (6, 1),
        (7, 1),
    ]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (
            CleaningSettings(numeric_strategy="zero", outlier_treatment="none"),
            [0, 1, 2, 3, 1000],
        ),
        (
            CleaningSettings(
                numeric_strategy="mean",
                outlier_method="zscore",
                z_threshold=1.5,
                outlier_treatment="drop",
            ),
            [1, 2, 3, 251.5],
        ),
    ],
)
def test_cleaning_strategies(spark, settings, expected):
    flows_df = create_small_table(spark, DIRTY_ROWS[:5], DIRTY_SCHEMA)
    assert [
        size
        for (size,) in collect_sorted_rows(
            Cleaner.fit(flows_df, settings).apply(flows_df), "size"
        )
    ] == expected


def test_unknown_strategies_are_rejected():
    with pytest.raises(ValueError, match="median, mean, zero"):
        CleaningSettings(numeric_strategy="mode")


@pytest.mark.parametrize(
    ("is_whole", "low", "high", "expected"),
    [
        (True, -128, 127, "tinyint"),
        (True, 0, 128, "smallint"),
        (True, -32769, 0, "int"),
        (True, 0, 2**31, "bigint"),
        (True, None, None, "tinyint"),
        (False, -3.4028235e38, 0, "float"),
        (False, -3.5e38, 0, "double"),
    ],
)
def test_narrowest_type(is_whole, low, high, expected):
    assert narrowest_type(is_whole, low, high) == expected


@pytest.mark.parametrize("method", SCALING_METHODS)
def test_scalers_handle_constant_and_empty_columns(spark, method):
    schema = "constant double, empty double"
    scaler = Scaler.fit(
        create_small_table(spark, [(0.1, NAN)] * 7, schema),
        ["constant", "empty"],
        method,
    )
    assert collect_sorted_rows(
        scaler.apply(create_small_table(spark, [(2.1, 5.0), (INF, None)], schema))
    ) == [(2.0, None), (None, None)]


def test_encoder_applies_training_schema_to_test_data(spark):
    schema = "flow_id bigint, site string, host string"
    train_df = create_small_table(
        spark, [(1, "b", "z"), (2, "a", None), (3, None, "A"), (4, "a", "é")], schema
    )
    test_df = create_small_table(
        spark, [(1, "b", "nan"), (2, "new", "new"), (3, None, "é")], schema
    )
    encoded_df = CategoryEncoder.fit(
        train_df, ["site", "host"], max_onehot=2
    ).apply_as_columns(test_df)
    assert encoded_df.columns == ["flow_id", "host", "site_1"]
    assert collect_sorted_rows(encoded_df) == [(1, 1, 1), (2, 4, 0), (3, 3, 0)]


def test_row_aggregates_handle_missing_and_constant_values(spark):
    rows = [
        (1, 1.0, 2.0, 2.0, 10.0),
        (2, 0.1, 0.1, 0.1, NAN),
        (3, 4.0, INF, None, None),
        (4, None, None, NAN, None),
    ]
    df = create_small_table(
        spark, rows, "id bigint, a double, b double, c double, d double"
    )
    skewed, constant, single, empty = (
        row[5:] for row in collect_sorted_rows(with_row_aggregates(df, "abcd"))
    )
    assert skewed == pytest.approx((15, 3.75, 4.19324854, 10, 1, 2, 1.92252171))
    assert constant[2:] == (0.0, 0.1, 0.1, 0.1, 0.0)
    assert single == (4.0, 4.0, None, 4.0, 4.0, 4.0, None)
    assert empty == (None,) * 7


def test_feature_engineering_ranks_by_variance_and_skips_disabled_transforms(spark):
    flows_df = create_small_table(
        spark,
        [(1, 1.0, 10.0), (2, 2.0, 1000.0)],
        "flow_id bigint, calm double, wild double",
    )
    settings = FeatureSettings(
        n_logs=1,
        n_roots=0,
        n_powers=0,
        n_paired=0,
        n_aggregated=0,
        n_fitted=0,
        lead_by="variance",
    )
    assert engineer(flows_df, "true", settings).columns == [
        "flow_id",
        "calm",
        "wild",
        "wild_log",
    ]


def test_feature_engineering_is_idempotent(spark):
    flows_df = create_small_table(
        spark, [(1, 1.0, 10.0), (2, 2.0, None)], "flow_id bigint, a double, b double"
    )
    settings = FeatureSettings(
        n_logs=2, n_roots=2, n_powers=2, n_paired=2, n_aggregated=2, n_fitted=2
    )
    first_pass_df = checkpoint(engineer(flows_df, "true", settings))
    second_pass_df = engineer(first_pass_df, "true", settings)
    assert sorted(second_pass_df.columns) == sorted(first_pass_df.columns)
    assert collect_sorted_rows(
        second_pass_df, *first_pass_df.columns
    ) == collect_sorted_rows(first_pass_df)
