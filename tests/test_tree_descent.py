"""Test that tree routing matches a naive traversal without filtering out finished rows at every level."""

import numpy as np
import pytest

from flowsift.models.spark_ml import FOREST_NODE
from flowsift.operators.trees import LEAF, TreeRouter

DEPTH = 30
X = np.arange(-1, DEPTH + 2, 0.5)[:, None]


def build_skewed_tree() -> np.ndarray:
    """Build a tree where node ``2 * k`` routes values <= k to its leaf and all others to the next level."""
    levels = [
        [(0, k, 2 * k + 1, 2 * k + 2, 2, k), (LEAF, 0, 0, 0, 1, k + 1)]
        for k in range(DEPTH)
    ]
    return np.array([*sum(levels, []), (LEAF, 0, 0, 0, 1, DEPTH)], FOREST_NODE)


def get_expected_leaf_index(value: float, depth: int) -> int:
    return next((2 * k + 1 for k in range(depth) if not value > k), 2 * depth)


@pytest.mark.parametrize("depth", [0, 1, 4, 7, DEPTH])
def test_traversal_stops_at_leaves_and_pruned_nodes(depth):
    nodes = build_skewed_tree()
    x = np.vstack([X, [[np.nan], [np.inf], [-np.inf]]])
    assert TreeRouter(nodes, nodes["depth"] < depth).leaves(x).tolist() == [
        get_expected_leaf_index(value, depth) for (value,) in x
    ]


def test_finished_rows_are_filtered_only_every_few_levels(monkeypatch):
    filter_calls = []
    original_flatnonzero = np.flatnonzero
    monkeypatch.setattr(
        np,
        "flatnonzero",
        lambda mask: filter_calls.append(1) or original_flatnonzero(mask),
    )
    assert TreeRouter(build_skewed_tree()).leaves(X).tolist() == [
        get_expected_leaf_index(value, DEPTH) for (value,) in X
    ]
    assert len(filter_calls) < DEPTH / 3
