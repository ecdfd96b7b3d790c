"""Tests that boosting scans build exact histograms without recomputing probabilities at each tree level."""

import numpy as np

from flowsift.models import boosted_trees, boosting
from flowsift.models.binning import BINS
from flowsift.models.boosted_trees import (
    GRADIENT_UNIT,
    Booster,
    BoostingSettings,
    softmax,
)


def test_probabilities_are_computed_twice_per_tree_regardless_of_depth(monkeypatch):
    calls = []
    bins = np.random.default_rng(1).integers(BINS, size=(4, 300), dtype=np.uint8)
    monkeypatch.setattr(
        boosted_trees, "softmax", lambda margins: calls.append(1) or softmax(margins)
    )
    state = {0: ((np.arange(300), bins[0] % 3, bins), np.zeros((3, 300), np.float32))}
    ((_, trees, _),) = boosting._train_on_single_block(
        [Booster(BoostingSettings(3, 6), 4, 3, 42)], state
    )
    assert len(trees) == 3 and len(calls) == 2 * 3


def test_histograms_are_exact_for_skewed_bin_with_extreme_residuals():
    booster = Booster(BoostingSettings(1, 1), 1, 3, 42)
    rng = np.random.default_rng(2)
    booster.plant()
    bins = np.r_[np.zeros(40_000), rng.integers(BINS, size=30_000)].astype(np.uint8)
    residuals = (
        np.array([[1], [-1]]) * (2**31 - rng.integers(1, 9, size=(2, len(bins))))
    ).astype(np.int32)
    expected = [
        np.bincount(bins, weights) for weights in (None, *residuals * GRADIENT_UNIT)
    ]
    np.testing.assert_array_equal(
        booster.sapling.histograms(bins[None], residuals[None]),
        np.concatenate(expected),
    )


def test_tree_with_empty_subsample_has_zero_leaf_values():
    state = {
        0: (
            (np.arange(2), np.arange(2), np.zeros((4, 2), np.uint8)),
            np.zeros((3, 2), np.float32),
        )
    }
    ((_, trees, _),) = boosting._train_on_single_block(
        [Booster(BoostingSettings(1, 2, subsample=0), 4, 3, 42)], state
    )
    np.testing.assert_array_equal(trees[0][-1], np.zeros((3, 4)))
