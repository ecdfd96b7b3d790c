"""Multiclass gradient-boosted trees, which Spark ML lacks, implemented as a series of aggregations.

One-vs-rest with Spark ML's binary booster scans the data once per class, tree and level. This implementation scans
it once per tree and level, and shares each scan across the folds and hyperparameters being compared:

* Leaves store one value per class, so a single tree covers all classes.
* Splits are chosen on a few random projections of the class gradients (Iosipoi and Vakhrushev, 2022).
* Trees are built sequentially, and leaf values are a Newton step from the margins of all previous trees.

Tasks only aggregate histograms, whose size depends on the hyperparameters rather than the row count. Every decision
uses global sums, so the model is independent of how the data is partitioned.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from flowsift.models.binning import (
    BinnedRows,
    row_layout,
    choose_scan_partition_count,
    to_bins,
)
from flowsift.models.boosted_trees import (
    Block,
    Booster,
    BoostingSettings,
    Residuals,
    PartialTree,
    Tree,
    softmax,
    update_margins,
)
from flowsift.models.training_set import TrainingSet
from flowsift.operators.blocks import Rows, add_up, from_matrix, to_matrix
from flowsift.runtime import RollingState, concurrently
from flowsift.sources import files

# Limits block size, since each block stores the margins of every model that shares its scans.
FITS_PER_SCAN = 18
TREES_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class BoostedClassifier:
    """A fitted boosted model whose size depends only on its settings. ``importances`` is indexed by feature."""

    edges: np.ndarray
    trees: list[Tree]
    importances: list[float]

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """Add a class ``probabilities`` column predicted from the feature vector ``x``."""
        edges, trees = self.edges, self.trees

        def predict(x: pa.Array) -> pa.Array:
            bins = np.ascontiguousarray(to_bins(to_matrix(x, len(edges)), edges).T)
            margins = update_margins(
                np.zeros((len(trees[0].steps), len(x))), trees, bins
            )
            return from_matrix(softmax(margins.astype(float)).T)

        return rows.withColumn(
            "probabilities", arrow_udf(predict, "array<double>")("x")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single JSON document."""
        trees = [[field.tolist() for field in tree] for tree in self.trees]
        document = {
            "edges": self.edges.tolist(),
            "trees": trees,
            "importances": self.importances,
        }
        files.write_json(spark, f"{path}/trees.json", document, indent=None)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedClassifier":
        """Load a model written by :meth:`save`."""
        document = files.read_json(spark, f"{path}/trees.json")
        trees = [
            Tree(*map(np.array, tree, (np.intp, np.uint8, np.float32)))
            for tree in document["trees"]
        ]
        return cls(np.array(document["edges"]), trees, document["importances"])


class Boosting(BoostingSettings):
    """Learner for gradient-boosted trees."""

    def fit(self, data: TrainingSet) -> BoostedClassifier:
        """Fit on all training rows."""
        return BoostingTrials(data, BinnedRows.of(data, with_folds=False)).refit(self)

    def fit_folds(self, data: TrainingSet, folds: int) -> list[BoostedClassifier]:
        """Fit one model per fold, holding that fold out."""
        return BoostingTrials(data, BinnedRows.of(data), folds).fit(
            [(self, fold) for fold in range(folds)]
        )


# Pairs of settings and the fold to hold out, if any.
Fits = Sequence[tuple[Boosting, int | None]]
# Maps fit index to (Block fields, margins). Fits that hold out the same fold share the Block fields.
BlockState = dict[int, tuple[tuple[np.ndarray, ...], np.ndarray]]


def _compute_residuals(
    saplings: Mapping[int, PartialTree], state: BlockState
) -> dict[int, Residuals]:
    """Compute the block's residuals, which the new trees use to choose splits."""
    return {
        i: saplings[i].residuals(Block(*rows), margins)
        for i, (rows, margins) in state.items()
        if i in saplings
    }


def _compute_histograms(
    saplings: Mapping[int, PartialTree], residuals: Mapping[int, Residuals]
) -> Rows:
    """Compute the block's partial histograms for the next level of each tree."""
    return (
        (i, saplings[i].histograms(*fit_residuals))
        for i, fit_residuals in residuals.items()
        if i in saplings
    )


def _compute_leaf_sums(saplings: Mapping[int, PartialTree], state: BlockState) -> Rows:
    """Compute the block's partial sums for the leaf values of each tree."""
    return (
        (i, saplings[i].leaf_sums(Block(*rows), margins))
        for i, (rows, margins) in state.items()
    )


def _add_trees(new_trees: Mapping[int, list[Tree]], state: BlockState) -> BlockState:
    """Update the block's margins with the new trees. Fits absent from ``new_trees`` have finished and are dropped."""
    active = ((i, *fit_state) for i, fit_state in state.items() if i in new_trees)
    return {
        i: (rows, update_margins(margins, new_trees[i], Block(*rows).bins))
        for i, rows, margins in active
    }


@dataclass(frozen=True)
class _SpreadBlocks:
    """Distributed blocks cached on the executors."""

    state: RollingState

    def advance(self, step: Callable[[BlockState], BlockState]) -> None:
        """Apply ``step`` to each block."""
        self.state.advance(step)

    def scan(self, aggregate: Callable[..., Rows]) -> Rows:
        """Apply ``aggregate`` to each block and sum the results by key."""
        return add_up(self.state.rdd, aggregate).items()

    @contextmanager
    def derived(
        self, transform: Callable[[BlockState], object]
    ) -> Iterator[Callable[..., Rows]]:
        """Cache the result of ``transform`` for each block and yield a :meth:`scan` function over the results."""
        cached_rdd = self.state.rdd.map(transform).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        try:
            yield lambda aggregate: add_up(cached_rdd, aggregate).items()
        finally:
            cached_rdd.unpersist()


@dataclass
class _SingleBlock:
    """Single-block equivalent of :class:`_SpreadBlocks` that runs within one task."""

    state: BlockState

    def advance(self, step: Callable[[BlockState], BlockState]) -> None:
        self.state = step(self.state)

    def scan(self, aggregate: Callable[..., Rows]) -> Rows:
        return aggregate(self.state)

    def derived(self, transform: Callable[[BlockState], object]) -> nullcontext:
        cached = transform(self.state)
        return nullcontext(lambda aggregate: aggregate(cached))


def _get_trees_to_split(boosters: Mapping[int, Booster]) -> dict[int, PartialTree]:
    return {
        i: booster.sapling
        for i, booster in boosters.items()
        if len(booster.sapling.candidates)
    }


def _train_boosters(
    boosters: Mapping[int, Booster], blocks: "_SpreadBlocks | _OnlyBlock"
) -> None:
    """Train ``boosters`` in place. Each tree's first and last scans read margins; the others read only residuals."""
    while active := {
        i: booster for i, booster in boosters.items() if not booster.is_done
    }:
        blocks.advance(
            partial(
                _add_trees, {i: booster.trees[-1:] for i, booster in active.items()}
            )
        )
        for booster in active.values():
            booster.plant()
        with blocks.derived(
            partial(_compute_residuals, _get_trees_to_split(active))
        ) as scan:
            while partial_trees := _get_trees_to_split(active):
                for i, totals in scan(partial(_compute_histograms, partial_trees)):
                    active[i].learn(totals)
        for i, totals in blocks.scan(
            partial(
                _compute_leaf_sums,
                {i: booster.sapling for i, booster in active.items()},
            )
        ):
            active[i].learn(totals)


def _train_on_single_block(boosters: Sequence[Booster], state: BlockState) -> Rows:
    """Return each fit's trees and split gains. A single block has no sums to merge, so it needs no job per level."""
    block_boosters = {i: boosters[i] for i in state}
    _train_boosters(block_boosters, _SingleBlock(state))
    return [
        (i, list(map(tuple, booster.trees)), booster.decreases)
        for i, booster in block_boosters.items()
    ]


@dataclass(frozen=True)
class _BlockTasks:
    """Splits a stored block of (fit indices, serialized rows) into training and held-out rows by fold."""

    width: int
    n_classes: int
    folds: int
    held_out: Sequence[int | None]

    def start(self, block: tuple[list[int], bytes]) -> BlockState:
        """Initialize the training rows and zero margins of each fit that has training rows in this block."""
        fit_indices = block[0]
        table = np.frombuffer(block[1], row_layout(self.width))
        state = {}
        for fold in {self.held_out[i] for i in fit_indices}:
            if len(train := np.flatnonzero(table["deal_no"] % self.folds != fold)):
                rows = (
                    table["id"][train],
                    table["true_class"][train],
                    np.ascontiguousarray(table["bins"][train].T),
                )
                zero_margins = np.zeros((self.n_classes, len(train)), np.float32)
                state |= {
                    i: (rows, zero_margins)
                    for i in fit_indices
                    if self.held_out[i] == fold
                }
        return state

    def count_correct(
        self,
        eval_specs: Sequence[tuple[list[Tree], list[int]]],
        block: tuple[list[int], bytes],
    ) -> Rows:
        """Yield each fit's held-out row count in this block, then its correct predictions at each tree count."""
        fit_indices = block[0]
        table = np.frombuffer(block[1], row_layout(self.width))
        for i in fit_indices:
            trees, tree_counts = eval_specs[i]
            if len(
                holdout := table[
                    table["is_real"]
                    & (table["deal_no"] % self.folds == self.held_out[i])
                ]
            ):
                bins = np.ascontiguousarray(holdout["bins"].T)
                margins = np.zeros((self.n_classes, len(holdout)))
                counts = [len(holdout)]
                for start, end in zip([0, *tree_counts], tree_counts):
                    margins = update_margins(margins, trees[start:end], bins)
                    counts.append(
                        np.count_nonzero(
                            margins.argmax(axis=0) == holdout["true_class"]
                        )
                    )
                yield i, np.array(counts, float)


class BoostingTrials:
    """Fits and cross-validates multiple hyperparameter settings on one training set using shared scans."""

    def __init__(self, data: TrainingSet, binned: BinnedRows, folds: int = 1):
        self.data = data
        self.binned = binned
        self.folds = folds
        self.spark = data.rows.sparkSession

    def refit(self, settings: Boosting) -> BoostedClassifier:
        """Fit on all training rows."""
        return self.fit([(settings, None)])[0]

    def fit(self, fits: Fits) -> list[BoostedClassifier]:
        """Train one model per entry in ``fits`` in concurrent groups, sharing scans within each group."""
        by_depth = sorted(range(len(fits)), key=lambda i: fits[i][0].max_depth)
        groups = np.array_split(by_depth, math.ceil(len(fits) / FITS_PER_SCAN))
        cores = self.spark.sparkContext.defaultParallelism / len(groups)
        fit_jobs = [
            partial(self._fit_in_shared_scans, [fits[i] for i in group], cores)
            for group in groups
        ]
        models = dict(
            zip(by_depth, chain.from_iterable(concurrently(self.spark, *fit_jobs)))
        )
        return [models[i] for i in range(len(fits))]

    def cv_accuracies(self, trials: Sequence[Boosting]) -> list[float]:
        """Return each trial's mean held-out accuracy. Trials differing only in ``n_trees`` reuse the largest fit."""
        tree_counts = {}
        for trial in trials:
            tree_counts.setdefault(replace(trial, n_trees=0), set()).add(trial.n_trees)
        fits = [(params, fold) for params in tree_counts for fold in range(self.folds)]
        models = self.fit(
            [
                (replace(params, n_trees=max(tree_counts[params])), fold)
                for params, fold in fits
            ]
        )
        eval_specs = [
            (model.trees, sorted(tree_counts[params]))
            for model, (params, _) in zip(models, fits)
        ]
        blocks = self._shared_blocks(
            len(fits), self.spark.sparkContext.defaultParallelism
        )
        counts = add_up(blocks, partial(self._tasks(fits).count_correct, eval_specs))
        accuracies = {trial: [] for trial in trials}
        for i, (n_held_out, *correct_counts) in sorted(counts.items()):
            params, _ = fits[i]
            for n_trees, n_correct in zip(sorted(tree_counts[params]), correct_counts):
                accuracies[replace(params, n_trees=n_trees)].append(
                    n_correct / n_held_out
                )
        return [float(np.mean(accuracies[trial])) for trial in trials]

    def _tasks(self, fits: Fits) -> _BlockTasks:
        return _BlockTasks(
            len(self.binned.edges),
            len(self.data.class_sizes),
            self.folds,
            [fold for _, fold in fits],
        )

    def _fit_in_shared_scans(self, fits: Fits, cores: float) -> list[BoostedClassifier]:
        tasks = self._tasks(fits)
        boosters = [
            Booster(
                BoostingSettings(**asdict(settings)),
                tasks.width,
                tasks.n_classes,
                self.data.seed,
            )
            for settings, _ in fits
        ]
        initial_rdd = self._shared_blocks(len(fits), cores).map(tasks.start)
        if self.binned.n_blocks == 1:
            for i, trees, gains in initial_rdd.flatMap(
                partial(_train_on_single_block, boosters)
            ).collect():
                boosters[i].trees, boosters[i].decreases = (
                    list(map(Tree._make, trees)),
                    gains,
                )
        else:
            with RollingState(self.spark, initial_rdd, TREES_PER_CHECKPOINT) as state:
                _train_boosters(dict(enumerate(boosters)), _SpreadBlocks(state))
        return [
            BoostedClassifier(
                self.binned.edges,
                bst.trees,
                (bst.decreases / (bst.decreases.sum() or 1)).tolist(),
            )
            for bst in boosters
        ]

    def _shared_blocks(self, n_fits: int, cores: float) -> RDD:
        """Pair blocks with their ``fit_nos``. If cores outnumber blocks, split the fits across block replicas."""
        n_replicas = min(n_fits, math.ceil(cores / self.binned.n_blocks))
        replicated_df = self.binned.blocks.selectExpr(
            "*", f"explode(sequence(0, {n_replicas - 1})) AS copy"
        )
        partitioned_df = replicated_df.repartitionById(
            choose_scan_partition_count(
                n_replicas * self.binned.n_blocks, math.ceil(cores)
            ),
            expr(f"block_no * {n_replicas} + copy"),
        )
        return partitioned_df.selectExpr(
            f"sequence(copy, {n_fits - 1}, {n_replicas}) AS fit_nos", "rows"
        ).rdd
