"""Test request validation, scoring, explanation and the model registry."""

import json
import math
import re
from itertools import combinations

import numpy as np
import pytest

from flowsift.errors import SizeLimitExceededError, UnknownModelError
from flowsift.models import serving as served
from flowsift.models import shapley
from flowsift.models.serving import ModelInput, ServingModel, Tree
from flowsift.operators.drift import Baseline, with_drift_flags
from flowsift.plans import explanation
from flowsift.runtime import checkpoint, create_small_table
from flowsift.sources.model_store import ModelTables, ModelRegistry
from tests.builders import INF, NAN, collect_sorted_rows

# Synthetic requests, most of them intentionally invalid.
REQUEST_CASES = [
    ("/predict", '{"features": {}, "caller": [1, {"features": 2}]}', None),
    ("/predict", '{"features": {"a": "bad", "a": 1}}', None),
    ("/predict", '{"features": 1, "features": {"\\ud800": 1}}', None),
    ("/predict/batch", json.dumps({"samples": [{}] * 1000}), None),
    ("/predict", '{"features": {"a": 1e999, "a": 1}}', None),
    ("/predict", '{"features": {"a": 1, "a": -1e999}}', "bad_value"),
    ("/predict/batch", '{"samples": [{"a": 1}, {"a": 1e999}]}', "bad_value"),
    ("/predict/batch", json.dumps({"samples": [{"a": 1}] * 1001}), "batch_size"),
    *(
        ("/predict", f'{{"features": {{"a": {value}}}}}', "malformed")
        for value in ("01", "1.", "+1", "1,", "1}")
    ),
    ("/predict", None, "malformed"),
    ("/predict", '{"features": {}} trailing', "malformed"),
    ("/predict", "{'features': {}}", "malformed"),
    ("/predict", '[{"features": {}}]', "malformed"),
    ("/predict", "[" * 100_000, "malformed"),
    ("/predict", '{"features": "{}"}', "bad_shape"),
    ("/predict/batch", '{"samples": [{}, 3]}', "bad_shape"),
    ("/other", '{"features": {}}', "bad_shape"),
    ("/predict/batch", '{"samples": []}', "batch_size"),
    ("/predict/batch", json.dumps({"samples": [{"a": None}] * 1001}), "batch_size"),
    *(
        ("/predict", f'{{"features": {{"a": {value}}}}}', "bad_value")
        for value in ('"1"', "true", "NaN", "9" * 5000)
    ),
]


def node(
    feature_index,
    threshold,
    left_index,
    right_index,
    cover,
    probabilities=(0.0, 0.0, 0.0),
):
    field_names = (
        "input_no",
        "threshold",
        "left_no",
        "right_no",
        "cover",
        "probabilities",
    )
    return dict(
        zip(
            field_names,
            (
                feature_index,
                threshold,
                left_index,
                right_index,
                cover,
                list(probabilities),
            ),
        )
    )


def leaf(cover, *probabilities):
    return node(-1, 0.0, -1, -1, cover, probabilities)


# The first tree splits twice on feature 0, the second is a single leaf, and no tree uses feature 3.
NODES = [
    [
        node(0, 0.5, 1, 2, 100),
        node(1, 0.0, 3, 4, 70),
        node(2, 1.0, 5, 6, 30),
        node(0, -0.5, 7, 8, 50),
        leaf(20, 0.25, 0.5, 0.25),
        leaf(29, 0.0, 0.0, 1.0),
        leaf(1, 0.0, 1.0, 0.0),
        leaf(10, 0.5, 0.5, 0.0),
        leaf(40, 1.0, 0.0, 0.0),
    ],
    [leaf(100, 0.375, 0.375, 0.25)],
]
INPUTS = [
    ModelInput("a", 10.0, 2.0),
    ModelInput("b", 0.0, 1.0),
    ModelInput("c", 0.0, 1.0),
    ModelInput("d", 0.0, 1.0),
]
MODEL = ServingModel(
    "toy", INPUTS, ["Benign", "Scan"], [Tree.from_stored(nodes) for nodes in NODES], {}
)
FLOW_SCHEMA = "flow_id bigint, a double, b double, c double, d double"


def test_scoring_branches_left_at_threshold_and_defaults_missing_class_names(spark):
    rows = [
        (1, 11.0, 0.0, 0.0, 0.0),
        (2, NAN, None, INF, 0.0),
        (3, 11.1, 0.0, 1.0, 0.0),
    ]
    flows_df = create_small_table(spark, rows, FLOW_SCHEMA)
    scored_df = MODEL.score(flows_df, MODEL.from_columns(), ["flow_id"]).drop(
        "model_version", "latency_ms"
    )
    assert collect_sorted_rows(scored_df) == [
        (1, 0, "Benign", 0.6875),
        (2, 0, "Benign", 0.4375),
        (3, 2, "Class-2", 0.625),
    ]


def test_request_is_flagged_only_when_over_20_percent_of_checked_features_drift(spark):
    baselines = {
        name: Baseline(0.0, float(name != "e"), 0.0, 0.0, 1) for name in "abcde"
    }
    requests = [
        {},
        {"a": 6.0, "b": 5.0, "c": 0.0, "d": 0.0, "e": 99.0},
        {"b": -6.0, "A": 99.0, "e": 99.0},
    ]
    flagged_df = with_drift_flags(
        create_small_table(
            spark, enumerate(requests), "no int, features map<string, double>"
        ),
        baselines,
    )
    assert collect_sorted_rows(flagged_df.drop("features")) == [
        (0, 0, 0, [], False),
        (1, 5, 1, ["a"], False),
        (2, 2, 1, ["b"], True),
    ]


def coalition_value(nodes, scaled, coalition, node_index=0):
    current = nodes[node_index]
    if current["input_no"] < 0:
        return np.array(current["probabilities"])
    children = current["left_no"], current["right_no"]
    if current["input_no"] in coalition:
        return coalition_value(
            nodes,
            scaled,
            coalition,
            children[int(scaled[current["input_no"]] > current["threshold"])],
        )
    return sum(
        nodes[child]["cover"]
        / current["cover"]
        * coalition_value(nodes, scaled, coalition, child)
        for child in children
    )


def brute_force_shapley(values):
    scaled = [
        (x - model_input.center) / model_input.spread
        for x, model_input in zip(values, INPUTS)
    ]
    shap_values = np.zeros((4, 3))
    for coalition in (
        set(subset) for size in range(4) for subset in combinations(range(4), size)
    ):
        for feature in set(range(4)) - coalition:
            gains = [
                coalition_value(nodes, scaled, coalition | {feature})
                - coalition_value(nodes, scaled, coalition)
                for nodes in NODES
            ]
            shap_values[feature] += np.mean(gains, axis=0) / (
                4 * math.comb(3, len(coalition))
            )
    return shap_values


@pytest.mark.parametrize("n_rows", [2, 60])
def test_shapley_values_match_brute_force(spark, n_rows):
    values = (
        np.random.default_rng(7).integers(-2, 3, size=(n_rows, 4)) + [10.0, 0, 0, 0]
    ).tolist()
    flows_df = create_small_table(
        spark, [(i, *row) for i, row in enumerate(values)], FLOW_SCHEMA
    ).coalesce(1)
    expected = np.array([brute_force_shapley(row) for row in values])
    actual = np.array(
        [row[2:] for row in collect_sorted_rows(shapley.explain(MODEL, flows_df, 1))]
    ).reshape(n_rows, 4, 4)
    feature_values, contributions, base_values, probabilities = actual.transpose(
        2, 0, 1
    )
    assert feature_values.tolist() == values
    assert contributions == pytest.approx(expected[:, :, 1], abs=1e-12)
    assert base_values[:, 0] + contributions.sum(axis=1) == pytest.approx(
        probabilities[:, 0]
    )
    _, class_importances, overall_importances, *_ = zip(
        *collect_sorted_rows(shapley.importances(MODEL, flows_df, 1))
    )
    assert class_importances == pytest.approx(np.abs(expected[:, :, 1]).mean(axis=0))
    assert overall_importances == pytest.approx(np.abs(expected).mean(axis=(0, 2)))
    assert class_importances[3] == 0


def test_stored_model_shap_values_are_additive_and_match_importances(spark, data_dir):
    shap_pdf = explanation.shap_values(spark, data_dir).toArrow().to_pandas()
    per_flow = shap_pdf.groupby("flow_id").agg(
        {"shap_value": "sum", "base_value": "first", "probability": "first"}
    )
    assert (per_flow.base_value + per_flow.shap_value).tolist() == pytest.approx(
        per_flow.probability.tolist()
    )
    ranked = collect_sorted_rows(
        explanation.shap_importance(spark, data_dir), "importance_rank", "importance"
    )
    mean_abs_shap = shap_pdf.shap_value.abs().groupby(shap_pdf.feature).mean()
    assert [importance for _, importance in ranked] == pytest.approx(
        sorted(mean_abs_shap, reverse=True)
    )


def test_unknown_and_oversized_models_are_rejected(
    spark, data_dir, tmp_path, monkeypatch
):
    for store in (ModelTables(spark, data_dir), ModelRegistry(spark, str(tmp_path))):
        with pytest.raises(UnknownModelError, match="v7"):
            store.load("v7")
    monkeypatch.setattr(served, "MAX_SERVED_NODES", 10)
    with pytest.raises(SizeLimitExceededError):
        ModelTables(spark, data_dir).load("v1")
