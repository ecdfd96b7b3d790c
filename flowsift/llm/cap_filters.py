"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

Each code splits a randomly rotated vector into blocks and has a list of random directions per block. Every choice
of one direction per block defines a filter, which matches vectors whose inner product with it exceeds a threshold
(the cap height). There may be billions of filters, but a vector's matches are enumerated without scanning the rest.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from flowsift.llm.arrays import splitmix64, offsets, concat_ranges

FILTERS_PER_VECTOR = 256
_MIN_BLOCK_WIDTH = 16
_MIN_DIRECTIONS = 64
_MAX_DIRECTIONS = 1024
# A higher threshold needs more codes for the same recall, but fewer filters overall.
_TAIL_PROBABILITY = 0.2
_TRIAL_PAIRS, _TRIAL_CODES = 1000, 3


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes that share the inner-product threshold ``height``.

    ``rotations`` is indexed by (code, coordinate, rotated coordinate) and ``directions`` by (code, block, coordinate
    within the block, direction).
    """

    rotations: np.ndarray
    directions: np.ndarray
    height: float

    @classmethod
    def design(
        cls, n_dims: int, n_vectors: int, min_cosine: float, recall: float, seed: int
    ) -> "CapFilters":
        """Size the codes so that unrelated vectors rarely collide, and build enough to reach the target recall.

        The collision probability per code is estimated from random pairs at exactly ``min_cosine``. This determines
        the number of codes needed to reach ``recall`` on such pairs; more similar pairs have higher recall.
        """
        rng = np.random.default_rng(seed)
        n_filters = FILTERS_PER_VECTOR * max(n_vectors, 1)
        n_blocks = max(2, math.ceil(math.log(n_filters, _MAX_DIRECTIONS)))
        shape = (
            n_dims,
            n_blocks,
            max(_MIN_DIRECTIONS, math.ceil(n_filters ** (1 / n_blocks))),
        )
        left, right = _sample_pairs_at_cosine(min_cosine, n_dims, rng)
        trial = cls._random(_TRIAL_CODES, *shape, rng)
        max_scores = [
            trial._scores(left, code).max(axis=2).sum(axis=0)
            for code in range(_TRIAL_CODES)
        ]
        trial = replace(
            trial, height=float(np.quantile(max_scores, 1 - _TAIL_PROBABILITY))
        )
        n_collisions = 0
        for code in range(_TRIAL_CODES):
            matches = [
                set(zip(*trial.decode(vectors, code))) for vectors in (left, right)
            ]
            n_collisions += len({pair for pair, _ in matches[0] & matches[1]})
        miss_rate = 1 - (n_collisions + 1) / (_TRIAL_PAIRS * _TRIAL_CODES + 2)
        return replace(
            cls._random(math.ceil(math.log(1 - recall, miss_rate)), *shape, rng),
            height=trial.height,
        )

    @classmethod
    def _random(
        cls,
        n_codes: int,
        n_dims: int,
        n_blocks: int,
        n_directions: int,
        rng: np.random.Generator,
    ) -> "CapFilters":
        block_width = max(_MIN_BLOCK_WIDTH, math.ceil(n_dims / n_blocks))
        rotations = [
            np.linalg.qr(rng.standard_normal((n_blocks * block_width, n_dims)))[0].T
            for _ in range(n_codes)
        ]
        directions = rng.standard_normal(
            (n_codes, n_blocks, block_width, n_directions), np.float32
        )
        directions /= np.linalg.norm(directions, axis=2, keepdims=True) * math.sqrt(
            n_blocks
        )
        return cls(np.array(rotations, np.float32), directions, 0.0)

    def _scores(self, vectors: np.ndarray, code: int) -> np.ndarray:
        """Return the inner products of unit vectors with the directions, indexed by (block, vector, direction)."""
        n_blocks, block_width, _ = self.directions[code].shape
        blocks = (vectors.astype(np.float32) @ self.rotations[code]).reshape(
            len(vectors), n_blocks, block_width
        )
        return blocks.transpose(1, 0, 2) @ self.directions[code]

    def decode(self, vectors: np.ndarray, code: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (unit vector index, filter id) matches for a code, always including each vector's best filter.

        Candidate filters are extended block by block, and pruned once the best directions of the remaining blocks
        can no longer reach ``height``. A filter's id is a hash of its code and directions.
        """
        scores = self._scores(vectors, code)
        max_scores = scores.max(axis=2)
        slack = np.maximum(max_scores.sum(axis=0) - self.height, 0)
        indices = np.arange(len(vectors))
        filter_ids = np.full(len(vectors), code + 1, np.uint64)
        margin = slack
        for score_gaps in max_scores[:, :, None] - scores:
            vector_idx, direction_idx = np.divmod(
                np.flatnonzero(score_gaps <= slack[:, None]), score_gaps.shape[1]
            )
            counts = np.bincount(vector_idx, minlength=len(vectors))
            n_candidates = counts[indices]
            candidates = direction_idx[
                concat_ranges(offsets(counts)[indices], n_candidates)
            ]
            indices = np.repeat(indices, n_candidates)
            margin = np.repeat(margin, n_candidates) - score_gaps[indices, candidates]
            filter_ids = np.repeat(
                splitmix64(filter_ids), n_candidates
            ) + candidates.view(np.uint64)
            indices = indices[margin >= 0]
            filter_ids = filter_ids[margin >= 0]
            margin = margin[margin >= 0]
        return indices, splitmix64(filter_ids)


def _sample_pairs_at_cosine(
    cosine: float, n_dims: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    bases = np.linalg.qr(rng.standard_normal((_TRIAL_PAIRS, n_dims, 2)))[0]
    return bases[:, :, 0], bases @ np.array([cosine, math.sqrt(1 - cosine**2)])
