"""Test the tree learners against reference implementations and check that partitioning does not change the model."""

from functools import partial

import numpy as np
import pytest

from flowsift.errors import MissingTargetError
from flowsift.models import binning, boosting, forest_trials
from flowsift.models.binning import BINS, BinnedRows, row_layout
from flowsift.models.boosted_trees import Booster
from flowsift.models.boosting import Boosting, BoostingTrials
from flowsift.models.forest_trials import ForestSettings, ForestTrials, PrunedForest
from flowsift.models.serving import export_trees, mean_probabilities
from flowsift.models.spark_ml import RandomForest
from flowsift.models.training_set import TrainingSet
from flowsift.operators.blocks import add_up, hash_to_unit_interval
from flowsift.operators.trees import LEAF
from flowsift.runtime import create_small_table
from flowsift.sources.tables import read_table
from tests.builders import TOY_SCHEMA, collect_sorted_rows, make_toy_flows

SHUFFLE_SETTING = "spark.sql.shuffle.partitions"


@pytest.fixture(scope="module")
def data(spark):
    noisy_rows = [
        (*row[:-1], "Scan") if row[0] % 9 == 0 else row
        for row in make_toy_flows(600, 1)
    ]
    return TrainingSet.prepare(create_small_table(spark, noisy_rows, TOY_SCHEMA))


@pytest.fixture(scope="module")
def one_block(data):
    return BinnedRows.of(data)


@pytest.fixture
def many_blocks(data, monkeypatch):
    monkeypatch.setattr(binning, "BLOCK_ROWS", 130)
    return BinnedRows.of(data)


def probabilities(model, data):
    return np.array(
        [
            probs
            for _, probs in collect_sorted_rows(
                model.probabilities(data.rows), "flow_id", "probabilities"
            )
        ]
    )


def test_training_requires_labelled_rows(spark):
    with pytest.raises(MissingTargetError):
        TrainingSet.prepare(
            create_small_table(
                spark, [(1, 1.0, None)], "flow_id bigint, x double, attack string"
            )
        )


def test_training_partitioning_is_independent_of_input_order_and_shuffle_partitions(
    spark,
):
    def collect_partition_layout(rows, shuffle_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
        prepared_df = TrainingSet.prepare(
            create_small_table(session, rows, TOY_SCHEMA)
        ).dealt
        return prepared_df.selectExpr("spark_partition_id()", "*").collect()

    assert collect_partition_layout(
        make_toy_flows(2500, 1), 1
    ) == collect_partition_layout(make_toy_flows(2500, 1)[::-1], 50)


def test_unpruned_forest_matches_spark_ml(data):
    forest = PrunedForest.fit(
        data,
        data.rows,
        [ForestSettings(n_trees=6, max_depth=9, min_leaf=2)],
        side_by_side=True,
    )
    spark_ml_forest = RandomForest(n_trees=6, max_depth=9, min_leaf=2).fit(data)
    assert probabilities(forest, data) == pytest.approx(
        probabilities(spark_ml_forest, data), abs=1e-6
    )


def test_forest_cv_accuracies_match_reference_traversal(data, monkeypatch):
    monkeypatch.setattr(forest_trials, "TREES_PER_FIT", 3)
    trials = [
        ForestSettings(7, 30),
        ForestSettings(4, 2),
        ForestSettings(5, 30, min_split=150),
    ]

    def traverse(forest, trial, x, node_index, depth=0):
        node = forest.nodes[node_index]
        if (
            node["feature"] == LEAF
            or depth == trial.max_depth
            or node["cover"] < trial.min_split
        ):
            return forest.shares[node_index].astype(float)
        return traverse(
            forest,
            trial,
            x,
            node["left" if x[node["feature"]] <= node["threshold"] else "right"],
            depth + 1,
        )

    def compute_accuracies(fold):
        forest = PrunedForest.fit(
            data, data.without_fold(fold, 2), trials, side_by_side=True
        )
        internal_nodes = forest.nodes[forest.nodes["feature"] != LEAF]
        rows = collect_sorted_rows(data.held_out(fold, 2), "true_class", "x")
        roots = np.setdiff1d(
            range(len(forest.nodes)),
            [*internal_nodes["left"], *internal_nodes["right"]],
        )
        assert len(roots) == 7
        for trial in trials:
            votes = [
                sum(traverse(forest, trial, x, root) for root in roots[: trial.n_trees])
                for _, x in rows
            ]
            yield np.mean(np.argmax(votes, axis=1) == [label for label, _ in rows])

    actual = ForestTrials(data, 2, trials).cv_accuracies(trials)
    assert actual == pytest.approx(
        np.mean([list(compute_accuracies(fold)) for fold in range(2)], axis=0)
    )
    assert len(set(actual)) == 3 and 0.8 < actual[0] < 0.92


def test_exported_trees_match_spark_ml_predictions(spark, data):
    forest = RandomForest(n_trees=4, max_depth=4).fit(data)
    x = np.array(
        [vector for _, vector in collect_sorted_rows(data.rows, "flow_id", "x")]
    )
    assert mean_probabilities(export_trees(spark, forest), x) == pytest.approx(
        probabilities(forest, data)
    )


def assert_splits_are_optimal(tree, plan, bins, residuals):
    """Assert that each split has the highest score on the projected residuals among its level's candidates."""

    def score_split(values, *masks):
        return sum(
            (values[mask].sum(axis=0) ** 2).sum() / max(mask.sum(), 1) for mask in masks
        )

    node_masks = [np.ones(len(bins), bool)]
    for node_index, (feature, threshold) in enumerate(zip(tree.feature, tree.cut)):
        level, node_mask = (node_index + 1).bit_length() - 1, node_masks[node_index]
        projected = residuals @ plan.projections[level].T
        candidate_masks = [
            bins[:, candidate] <= edge
            for candidate in plan.candidates[level]
            for edge in range(BINS)
        ]
        node_masks += [
            node_mask & (bins[:, feature] <= threshold),
            node_mask & (bins[:, feature] > threshold),
        ]
        best_score = max(
            score_split(projected, node_mask & left, node_mask & ~left)
            for left in candidate_masks
        )
        assert score_split(projected, *node_masks[-2:]) == pytest.approx(
            best_score, rel=1e-5
        )


def test_boosting_matches_sequential_reference(data, many_blocks, monkeypatch):
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "FITS_PER_SCAN", 2)
    fits = [
        (Boosting(6, 2, 0.5, feature_share=1.0), 0),
        (Boosting(4, 3, 0.1, 0.8), None),
        (Boosting(3, 1, 0.2), 1),
    ]
    block = np.frombuffer(
        b"".join(rows for _, rows in collect_sorted_rows(many_blocks.blocks)),
        row_layout(4),
    )
    for (settings, fold), model in zip(
        fits, BoostingTrials(data, many_blocks, 3).fit(fits)
    ):
        rows, booster = block[block["deal_no"] % 3 != fold], Booster(
            settings, 4, 3, data.seed
        )
        margins = np.zeros((len(rows), 3))
        targets = np.eye(3)[rows["true_class"]]
        assert [len(tree.feature) for tree in model.trees] == [
            2**settings.max_depth - 1
        ] * settings.n_trees
        for tree in model.trees:
            booster.plant()
            booster.trees.append(tree)
            sampled = (
                hash_to_unit_interval(rows["id"], booster.sapling.salt)
                < settings.subsample
            )
            probs = (np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True))[
                sampled
            ]
            assert_splits_are_optimal(
                tree, booster.sapling, rows["bins"][sampled], targets[sampled] - probs
            )
            in_leaf = np.eye(2**settings.max_depth)[
                tree.positions(np.ascontiguousarray(rows["bins"].T))
            ]
            newton_step = (
                in_leaf[sampled].T
                @ (targets[sampled] - probs)
                / (in_leaf[sampled].T @ (probs * (1 - probs)) + 1)
            )
            assert tree.steps.T == pytest.approx(
                settings.learning_rate * newton_step, abs=1e-5
            )
            margins += in_leaf @ tree.steps.T


def test_boosting_on_real_flows_is_independent_of_block_count(
    spark, data_dir, monkeypatch
):
    training_set = TrainingSet.prepare(read_table(spark, data_dir, "flows"))
    settings = Boosting(10, 5, subsample=0.8)
    single_block_model = settings.fit(training_set)
    monkeypatch.setattr(binning, "BLOCK_ROWS", 200)
    multi_block_model = settings.fit(training_set)
    assert probabilities(multi_block_model, training_set) == pytest.approx(
        probabilities(single_block_model, training_set), abs=1e-12
    )
    assert multi_block_model.importances == pytest.approx(
        single_block_model.importances, abs=1e-12
    )


def scanned_partitions(monkeypatch):
    """Return a list that records the partition count of each subsequent boosting scan."""
    partition_counts = []

    def add_up_spy(blocks, func):
        partition_counts.append(blocks.getNumPartitions())
        return add_up(blocks, func)

    monkeypatch.setattr(boosting, "add_up", add_up_spy)
    return partition_counts


def test_boosting_scan_runs_in_one_task_wave_regardless_of_shuffle_partitions(
    spark, data, request, monkeypatch
):
    request.addfinalizer(
        partial(spark.conf.set, SHUFFLE_SETTING, spark.conf.get(SHUFFLE_SETTING))
    )
    spark.conf.set(SHUFFLE_SETTING, 200)
    monkeypatch.setattr(binning, "BLOCK_ROWS", 20)
    partition_counts = scanned_partitions(monkeypatch)
    Boosting(1, 1).fit(data)
    assert partition_counts == [min(30, spark.sparkContext.defaultParallelism)] * 2
    assert [
        binning.choose_scan_partition_count(n_blocks, 12) for n_blocks in (5, 768, 769)
    ] == [5, 12, 24]


def test_single_block_boosting_skips_per_level_jobs(
    data, one_block, many_blocks, monkeypatch
):
    fits = [(Boosting(3, 2, subsample=0.8), 0), (Boosting(2, 1), None)]
    multi_block_models = BoostingTrials(data, many_blocks, 2).fit(fits)
    partition_counts = scanned_partitions(monkeypatch)
    for model, expected in zip(
        BoostingTrials(data, one_block, 2).fit(fits), multi_block_models, strict=True
    ):
        np.testing.assert_equal(
            (model.trees, model.importances), (expected.trees, expected.importances)
        )
    assert not partition_counts
