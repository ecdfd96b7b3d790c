"""Numerical core of gradient-boosted trees: per-block statistics and tree growth from their aggregates.

:mod:`boosting` runs the scans. Margins are a block's logits, with shape ``(n_classes, n_rows)``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from flowsift.models.binning import BINS, cumulative_histograms
from flowsift.operators.blocks import hash_to_unit_interval

PROJECTIONS = 2
L2_PENALTY = 1.0
# Rare classes have near-zero Hessians, so Newton steps are clipped to this many logits.
MAX_STEP = 5.0
# Gradients are quantised to multiples of this, so their sums are exact and independent of partitioning.
GRADIENT_UNIT = 2.0**-24
# A packed term takes 39 bits, so a double can sum this many terms exactly.
_ROWS_PER_SUM = 2**14
# Small enough for each matrix product to fit in the CPU cache and run on one thread.
_ROWS_PER_PRODUCT = 1024

# The bins of a tree's sampled rows, and their residuals in gradient units indexed by level, projection and row.
Residuals = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters. Rows are sampled per tree (``subsample``) and features per level (``feature_share``)."""

    n_trees: int = 40
    max_depth: int = 6
    learning_rate: float = 0.3
    subsample: float = 1.0
    feature_share: float = 0.25


class Tree(NamedTuple):
    """A complete binary tree in level order. A row goes right if its bin for ``feature`` exceeds ``cut``."""

    feature: np.ndarray
    cut: np.ndarray
    steps: np.ndarray

    def positions(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf index. ``bins`` has shape ``(n_features, n_rows)``."""
        n_rows = bins.shape[1]
        if not len(self.feature):
            return np.zeros(n_rows, np.intp)
        rows = np.arange(n_rows)
        feature_offsets = self.feature * n_rows
        node_ids = 1 + (bins[self.feature[0]] > self.cut[0])
        for _ in range(1, len(self.feature).bit_length()):
            goes_right = bins.take(
                feature_offsets.take(node_ids) + rows
            ) > self.cut.take(node_ids)
            node_ids += node_ids + 1
            node_ids += goes_right
        return node_ids - len(self.feature)


class Block(NamedTuple):
    """One block of a model's training rows. ``bins`` has shape ``(n_features, n_rows)``."""

    ids: np.ndarray
    classes: np.ndarray
    bins: np.ndarray


class PartialTree(NamedTuple):
    """A partially built tree, with the candidate features and random projections for each remaining level."""

    salt: int
    subsample: float
    tree: Tree
    candidates: np.ndarray
    projections: np.ndarray

    @property
    def n_nodes(self) -> int:
        """The current number of leaf nodes."""
        return len(self.tree.feature) + 1

    def residuals(self, block: Block, margins: np.ndarray) -> Residuals:
        """Return the bins and projected residuals needed to find splits at every level.

        The result is smaller than the margins and is computed once per tree.
        """
        classes, bins, probabilities = self._drawn(block, margins)
        projections = np.concatenate(self.projections)
        expected = _quantise_gradients(probabilities)
        projected = np.empty((len(projections), len(classes)), np.int32)
        for start in range(0, len(classes), _ROWS_PER_PRODUCT):
            rows = slice(start, start + _ROWS_PER_PRODUCT)
            projected[:, rows] = (projections / GRADIENT_UNIT).take(
                classes[rows], 1
            ) - projections @ expected[:, rows]
        return bins, projected.reshape(len(self.projections), PROJECTIONS, len(classes))

    def histograms(self, bins: np.ndarray, projected: np.ndarray) -> np.ndarray:
        """Aggregate :meth:`residuals` into the next level's counts and sums by candidate feature, node and bin."""
        node_offsets = self.tree.positions(bins) * BINS
        level_residuals = projected[-len(self.candidates)]
        totals = np.zeros(
            (len(self.candidates[0]), 1 + PROJECTIONS, self.n_nodes * BINS)
        )
        for start in range(0, len(node_offsets), _ROWS_PER_SUM):
            rows = slice(start, start + _ROWS_PER_SUM)
            sums = np.zeros_like(totals[:, 0], complex)
            terms = _pack_terms(*level_residuals[:, rows])
            for feature, feature_sums in zip(self.candidates[0], sums):
                np.add.at(feature_sums, node_offsets[rows] + bins[feature, rows], terms)
            totals += _unpack_sums(sums)
        return totals.ravel()

    def leaf_sums(self, block: Block, margins: np.ndarray) -> np.ndarray:
        """Return a block's leaf statistics: row counts, then per-class residual sums, then per-class Hessian sums."""
        classes, bins, probabilities = self._drawn(block, margins)
        leaf = self.tree.positions(bins)
        sums = np.zeros((len(margins), self.n_nodes), complex)
        counts = np.bincount(
            classes.astype(np.intp) * self.n_nodes + leaf, minlength=sums.size
        ).reshape(sums.shape)
        terms = np.empty(len(leaf), complex)
        for class_probs, class_sums in zip(probabilities, sums):
            terms.imag = _quantise_gradients(class_probs * (1 - class_probs))
            terms.real = _quantise_gradients(class_probs)
            np.add.at(class_sums, leaf, terms)
        return np.vstack(
            [
                counts.sum(axis=0),
                counts - sums.real * GRADIENT_UNIT,
                sums.imag * GRADIENT_UNIT,
            ]
        ).ravel()

    def _drawn(
        self, block: Block, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the classes, bins and class probabilities of the rows sampled for this tree."""
        arrays = block.classes, block.bins, softmax(margins)
        if self.subsample >= 1:
            return arrays
        sample_indices = np.flatnonzero(
            hash_to_unit_interval(block.ids, self.salt) < self.subsample
        )
        return tuple(
            array.take(sample_indices, axis=-1, mode="clip") for array in arrays
        )


def _quantise_gradients(values: np.ndarray) -> np.ndarray:
    """Convert ``values`` to gradient units in place, rounding to the nearest integer."""
    values *= 1 / GRADIENT_UNIT
    return np.rint(values, out=values)


def _pack_terms(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack both projections and a row count into complex terms, so that one pass sums all three.

    The real part stores the count modulo 256 and the imaginary part modulo 255, which together determine it.
    """
    return (256.0 * first + 1) + 1j * (255.0 * second + 1)


def _unpack_sums(sums: np.ndarray) -> np.ndarray:
    """Unpack a matrix of :func:`_pack_terms` sums into counts and both projection sums, along a new second axis."""
    first = sums.real.astype(np.int64)
    second = sums.imag.astype(np.int64)
    counts = first & 255
    counts += (second - counts) % 255 * 256
    return np.stack(
        [
            counts,
            (first - counts) / 256 * GRADIENT_UNIT,
            (second - counts) / 255 * GRADIENT_UNIT,
        ],
        axis=1,
    )


def _newton_steps(leaf_stats: np.ndarray, learning_rate: float) -> np.ndarray:
    """Return the damped Newton step per class and leaf, given leaf counts, residual sums and Hessian sums."""
    residuals, hessians = leaf_stats[1:].reshape(2, -1, leaf_stats.shape[1])
    return (
        learning_rate * (residuals / (hessians + L2_PENALTY)).clip(-MAX_STEP, MAX_STEP)
    ).astype(np.float32)


def update_margins(
    margins: np.ndarray, trees: Sequence[Tree], bins: np.ndarray
) -> np.ndarray:
    """Return ``margins`` with the leaf values of ``trees`` added."""
    margins = margins.reshape(-1, bins.shape[1]).astype(np.float32)
    for tree in trees:
        margins += tree.steps.take(tree.positions(bins), axis=1, mode="clip")
    return margins


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins to class probabilities."""
    scaled = margins - margins.max(axis=0)
    np.exp(scaled, out=scaled)
    scaled /= scaled.sum(axis=0)
    return scaled


def _explained_squared_error(sums: np.ndarray) -> np.ndarray:
    """Return the squared error explained by a group's mean. The first axis holds the count, then the sums."""
    return np.einsum("i...,i...", sums[1:], sums[1:]) / np.maximum(sums[0], 1)


class Booster:
    """Training state for one model. ``decreases`` holds each feature's total split gain (squared error reduction)."""

    def __init__(
        self, settings: BoostingSettings, n_features: int, n_classes: int, seed: int
    ):
        self.settings = settings
        self.width = n_features
        self.n_classes = n_classes
        self.seed = seed
        self.decreases = np.zeros(n_features)
        self.trees: list[Tree] = []
        self.sapling: PartialTree | None = None

    @property
    def is_done(self) -> bool:
        """Whether all trees are complete."""
        return len(self.trees) == self.settings.n_trees

    def plant(self) -> None:
        """Initialise the next tree. Projection weights are small integers to keep the sums exact."""
        rng = np.random.default_rng([self.seed, len(self.trees)])
        depth = self.settings.max_depth
        n_candidates = math.ceil(self.settings.feature_share * self.width)
        self.sapling = PartialTree(
            int(rng.integers(2**63)),
            self.settings.subsample,
            Tree(np.empty(0, np.intp), np.empty(0, np.uint8), np.empty(0)),
            rng.random((depth, self.width)).argsort(axis=1)[:, :n_candidates],
            np.rint(8 * rng.standard_normal((depth, PROJECTIONS, self.n_classes))),
        )

    def learn(self, totals: np.ndarray) -> None:
        """Grow the current tree by one level, or finalise it, using statistics summed over all blocks."""
        partial = self.sapling
        if len(partial.candidates):
            self.sapling = _grow_level(
                partial, totals.reshape(-1, 1 + PROJECTIONS, partial.n_nodes, BINS)
            )
            return
        leaf_stats, self.sapling = totals.reshape(-1, partial.n_nodes), None
        self.trees.append(
            partial.tree._replace(
                steps=_newton_steps(leaf_stats, self.settings.learning_rate)
            )
        )
        self._credit(partial.tree, leaf_stats[: 1 + self.n_classes])

    def _credit(self, tree: Tree, leaf_stats: np.ndarray) -> None:
        levels = [leaf_stats]
        while levels[0].shape[1] > 1:
            levels.insert(0, levels[0][:, 0::2] + levels[0][:, 1::2])
        explained = _explained_squared_error(np.hstack(levels))
        gains = explained[1::2] + explained[2::2] - explained[: len(tree.feature)]
        np.add.at(
            self.decreases, tree.feature, np.maximum(gains, 0) * (tree.cut < BINS)
        )


def _grow_level(partial: PartialTree, histograms: np.ndarray) -> PartialTree:
    """Add the best split for each leaf. If none has positive gain, all rows go left and may split at the next level."""
    left = cumulative_histograms(histograms.transpose(1, 2, 0, 3))
    right = left[..., -1:] - left
    scores = (
        (_explained_squared_error(left) + _explained_squared_error(right))
        * (np.minimum(left[0], right[0]) > 0)
    ).reshape(left.shape[1], -1)
    candidate_idx, thresholds = np.divmod(scores.argmax(axis=1), BINS)
    thresholds[scores.max(axis=1) <= _explained_squared_error(left[:, :, 0, -1])] = BINS
    tree = partial.tree._replace(
        feature=np.concatenate(
            [partial.tree.feature, partial.candidates[0][candidate_idx]]
        ),
        cut=np.concatenate([partial.tree.cut, thresholds.astype(np.uint8)]),
    )
    return partial._replace(
        tree=tree,
        candidates=partial.candidates[1:],
        projections=partial.projections[1:],
    )
