"""Test calibration, error analysis, permutation importance and version comparison on small synthetic tables."""

from dataclasses import replace

import numpy as np
import pytest
from flowsift.models import permutation
from flowsift.models.serving import mean_probabilities
from flowsift.plans import evaluation
from flowsift.runtime import create_small_table
from flowsift.sources.tables import read_table
from tests.builders import SCORE_SCHEMA, add_rows, collect_sorted_rows
from tests.test_serving import FLOW_SCHEMA, MODEL


def reference_isotonic_regression(
    x: np.ndarray, y: np.ndarray, query_points: np.ndarray
) -> np.ndarray:
    """Fit isotonic regression with the max-min formula and interpolate at the query points."""
    points = np.unique(x)
    means = {
        (a, b): y[(x >= a) & (x <= b)].mean() for a in points for b in points if a <= b
    }
    values = [
        max(min(means[a, b] for b in points[points >= p]) for a in points[points <= p])
        for p in points
    ]
    return np.interp(query_points, points, values)


def test_calibration_matches_reference_across_range_buckets(
    spark, tmp_path, output, as_if_large
):
    rng = np.random.default_rng(0)
    cv_probs = rng.multinomial(25, [0.5, 0.3, 0.2], size=150) / 25
    test_probs = rng.dirichlet([1, 1, 1], size=30)
    labels = np.array(
        [rng.choice(3, p=probs**2 / (probs**2).sum()) for probs in cv_probs]
    )
    rows = [
        (i, "m", "cv", i % 5, int(labels[i]), list(probs))
        for i, probs in enumerate(cv_probs)
    ]
    rows += [
        (i, "m", "test", None, i % 3 if i else None, list(probs))
        for i, probs in enumerate(test_probs)
    ]
    rows += [
        (900, "m", "cv", 0, None, [1.0, 0.0, 0.0]),
        (901, "m", "test", None, 1, None),
    ]
    rows += [
        (0, "unfitted", "test", None, 0, [0.5, 0.25, 0.25]),
        (1, "unfitted", "train", None, 2, [0.5, 0.5, 0.0]),
    ]
    input_dir = add_rows(tmp_path, "eval_scores", SCORE_SCHEMA, rows)
    calibrated_df = evaluation.calibrate_probabilities(spark, input_dir, output.folder)

    unnormalized = np.column_stack(
        [
            reference_isotonic_regression(cv_probs[:, k], labels == k, test_probs[:, k])
            for k in range(3)
        ]
    )
    expected = unnormalized / unnormalized.sum(axis=1, keepdims=True)
    assert [row[-1] for row in collect_sorted_rows(calibrated_df)] == pytest.approx(
        [*expected.ravel(), 0.5, 0.25, 0.25], abs=1e-12
    )
    brier_scores = [
        ((probs - np.eye(3)[np.arange(30) % 3])[1:] ** 2).sum() / 29
        for probs in (expected, test_probs)
    ]
    assert [
        row[-1] for row in collect_sorted_rows(output.read_table("brier_scores"))
    ] == pytest.approx([*brier_scores, 0.375, 0.375])
    bins_df = output.read_table("reliability").filter(
        "model_name = 'unfitted' AND stage = 'before'"
    )
    assert collect_sorted_rows(
        bins_df, "class_index", "bin_no", "observed_frequency"
    ) == [(0, 5, 1.0), (1, 2, 0.0), (2, 2, 0.0)]


def test_all_zero_calibrated_scores_fall_back_to_uniform(spark, tmp_path):
    cv_rows = [(k, "m", "cv", 0, k, list(0.4 + 0.6 * np.eye(2)[k])) for k in range(2)]
    input_dir = add_rows(
        tmp_path,
        "eval_scores",
        SCORE_SCHEMA,
        [*cv_rows, (5, "m", "test", None, 0, [0.3, 0.4])],
    )
    assert collect_sorted_rows(
        evaluation.calibrate_probabilities(spark, input_dir), "calibrated_probability"
    ) == [(0.5,), (0.5,)]


def test_hard_examples_require_strict_majority_and_break_ties_by_lowest_class(
    spark, tmp_path
):
    votes = {1: [2, 1, 0, None], 2: [0, 1], 3: [2, 2, 1]}
    rows = [
        (
            sample_id,
            f"m{i}",
            "cv",
            i,
            0,
            None if vote is None else list(np.eye(3)[vote]),
        )
        for sample_id, sample_votes in votes.items()
        for i, vote in enumerate(sample_votes)
    ]
    input_dir = add_rows(
        tmp_path,
        "eval_scores",
        SCORE_SCHEMA,
        [*rows, (4, "m0", "train", None, 0, [0.0, 1.0, 0.0])],
    )
    assert collect_sorted_rows(evaluation.hard_examples(spark, input_dir)) == [
        (1, "cv", 0, 3, 2, False, 1, 1 / 3),
        (3, "cv", 0, 3, 3, True, 2, 0.0),
    ]


def test_permutations_are_independent_and_uniform(spark):
    vectors_df = spark.range(4).selectExpr(
        "id AS flow_id", "'x' AS attack", "array(double(id)) AS scaled"
    )
    pairs = collect_sorted_rows(
        permutation.with_permuted_vectors(vectors_df, 1200, seed=1),
        "repeat",
        "scaled",
        "donor",
    )
    orderings, counts = np.unique(
        np.reshape([permuted for *_, permuted in pairs], (1200, 4)),
        axis=0,
        return_counts=True,
    )
    assert (
        (np.sort(orderings) == range(4)).all()
        and len(orderings) == 24
        and 25 < counts.min() <= counts.max() < 80
    )


def test_permutation_importance_matches_numpy_reference(spark):
    rng = np.random.default_rng(1)
    model = replace(MODEL, class_names=["0", "1", "2"])
    x = rng.normal(0.5, 1, (400, 4))
    y_true = mean_probabilities(model.trees, x).argmax(axis=1)

    def compute_f1_drop(feature_index: int) -> float:
        permuted = x.copy()
        rng.shuffle(permuted[:, feature_index])
        y_pred = mean_probabilities(model.trees, permuted).argmax(axis=1)
        f1_scores = [
            2
            * ((y_pred == k) & (y_true == k)).sum()
            / ((y_pred == k).sum() + (y_true == k).sum())
            for k in range(3)
        ]
        return 1 - np.mean(f1_scores)

    rows = [
        (i, 10 + 2 * features[0], *features[1:], str(y_true[i]))
        for i, features in enumerate(x.tolist())
    ]
    flows_df = create_small_table(
        spark, [*rows, (999, 0.0, 0.0, 0.0, 0.0, None)], f"{FLOW_SCHEMA}, attack string"
    )
    actual = sorted(permutation.importances(model, flows_df, 10, seed=42).collect())
    for feature_index, row in enumerate(actual):
        reference_drops = [compute_f1_drop(feature_index) for _ in range(200)]
        assert (row.n_test, row.baseline_f1, len(row.drops)) == (400, 1.0, 10)
        assert abs(row.importance - np.mean(reference_drops)) <= 1.5 * np.std(
            reference_drops
        )
    assert (actual[0].importance_rank, actual[3].importance_rank, actual[3].drops) == (
        1,
        4,
        [0.0] * 10,
    )
    assert (
        permutation.importances(
            model, flows_df.filter("attack IS NULL"), 10, seed=42
        ).collect()
        == []
    )
