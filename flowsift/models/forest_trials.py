"""Random forest hyperparameter search that evaluates many settings by pruning a few Spark ML forests.

Splits do not depend on their descendants, and trees are independent. A forest with fewer trees, a lower depth or a
larger ``min_split`` is therefore a pruned version of a larger one, so a search fits one forest per fold and
``min_leaf``. Its nodes are broadcast to tasks that evaluate each trial on held-out rows and return only counts.
"""

import io
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from flowsift.models.spark_ml import RandomForest
from flowsift.models.training_set import TrainingSet
from flowsift.operators.blocks import Rows, from_matrix, map_batches, to_matrix
from flowsift.operators.trees import LEAF, TreeRouter
from flowsift.runtime import concurrently
from flowsift.sources import files

_TRAVERSAL_BATCH_SIZE = 2**15

# Spark ML holds all trees of a fit in one process, so large forests are fitted as sub-forests of this size.
TREES_PER_FIT = 25
# A small fit runs one task at a time and idles in between, so it takes this many concurrent fits to saturate a core.
FITS_PER_CORE = 2


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. ``min_split`` and ``min_leaf`` count bootstrap sample rows. Spark ML caps depth at 30."""

    n_trees: int = 100
    max_depth: int = 30
    min_split: int = 2
    min_leaf: int = 1


class _SubForest(RandomForest):
    """A subset of a forest's trees. Many are fitted concurrently, so each uses few tasks."""

    min_task_rows = 8192

    def stages_among(self, data: TrainingSet, n_fits: int) -> list[Estimator]:
        """Return the stages without node ID caching, since the number of sub-forests sharing memory is unknown."""
        return self.stages(data)


def _find_terminal_nodes(
    router: TreeRouter, roots: np.ndarray, x: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each row's terminal node, per tree. Trees are traversed in batches sized to fit the CPU cache."""
    trees_per_batch = max(1, _TRAVERSAL_BATCH_SIZE // len(x))
    for batch_roots in np.split(
        roots, range(trees_per_batch, len(roots), trees_per_batch)
    ):
        row_indices = np.tile(np.arange(len(x)), len(batch_roots))
        start_nodes = np.repeat(batch_roots, len(x))
        yield from router.descend(x, row_indices, start_nodes).reshape(-1, len(x))


def _predict_trials(
    nodes: np.ndarray,
    shares: np.ndarray,
    x: np.ndarray,
    trials: Sequence[ForestSettings],
) -> Iterator[tuple[ForestSettings, np.ndarray]]:
    """Yield each distinct trial and its class probabilities. Trials differing only in ``n_trees`` share a traversal."""
    roots = np.flatnonzero(nodes["depth"] == 0)
    for params in {replace(trial, n_trees=0) for trial in trials}:
        tree_counts = {
            trial.n_trees for trial in trials if replace(trial, n_trees=0) == params
        }
        router = TreeRouter(
            nodes,
            (nodes["depth"] < params.max_depth) & (nodes["cover"] >= params.min_split),
        )
        totals = np.zeros((len(x), shares.shape[1]))
        for n_trees, terminal_nodes in enumerate(
            _find_terminal_nodes(router, roots[: max(tree_counts)], x), start=1
        ):
            totals += shares.take(terminal_nodes, axis=0)
            if n_trees in tree_counts:
                yield replace(params, n_trees=n_trees), totals / totals.sum(
                    axis=1, keepdims=True
                )


@dataclass(frozen=True)
class PrunedForest:
    """A flat array of ``nodes`` and their class proportions (``shares``), pruned to ``settings`` at prediction time."""

    settings: ForestSettings
    nodes: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls,
        data: TrainingSet,
        rows: DataFrame,
        trials: Sequence[ForestSettings],
        side_by_side: bool,
    ) -> "PrunedForest":
        """Fit the smallest forest on ``rows`` that can be pruned to every trial. Trials must share ``min_leaf``."""
        largest = max(trials, key=lambda trial: trial.n_trees)
        spark = rows.sparkSession

        def fit_subforest(first_tree: int) -> tuple[np.ndarray, np.ndarray]:
            depth = max(
                trial.max_depth for trial in trials if trial.n_trees > first_tree
            )
            learner = _SubForest(
                min(TREES_PER_FIT, largest.n_trees - first_tree),
                depth,
                largest.min_leaf,
            )
            return learner.fit(
                replace(data, seed=data.seed + 1009 * first_tree), rows
            ).node_arrays(spark)

        fit_jobs = [
            partial(fit_subforest, first_tree)
            for first_tree in range(0, largest.n_trees, TREES_PER_FIT)
        ]
        nodes, probabilities = zip(
            *(
                concurrently(spark, *fit_jobs)
                if side_by_side
                else [job() for job in fit_jobs]
            )
        )
        for subforest_nodes, offset in zip(nodes[1:], np.cumsum(list(map(len, nodes)))):
            for side in ("left", "right"):
                subforest_nodes[side][subforest_nodes["feature"] != LEAF] += offset
        return cls(
            largest,
            np.concatenate(nodes),
            np.concatenate(probabilities, dtype=np.float32),
        )

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """Add a class ``probabilities`` column predicted from the feature vector ``x``."""
        forest_bc = rows.sparkSession.sparkContext.broadcast((self.nodes, self.shares))
        settings = self.settings

        def predict(x: pa.Array) -> pa.Array:
            ((_, probabilities),) = _predict_trials(
                *forest_bc.value, to_matrix(x, len(x[0])), [settings]
            )
            return from_matrix(probabilities)

        return rows.withColumn(
            "probabilities", arrow_udf(predict, "array<double>")("x")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the nodes as NumPy arrays and the settings as JSON."""
        np.savez_compressed(
            buffer := io.BytesIO(), nodes=self.nodes, shares=self.shares
        )
        files.write_bytes(spark, f"{path}/nodes.npz", buffer.getvalue())
        files.write_json(spark, f"{path}/settings.json", asdict(self.settings))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PrunedForest":
        """Load a model written by :meth:`save`."""
        arrays = np.load(io.BytesIO(files.read_bytes(spark, f"{path}/nodes.npz")))
        return cls(
            ForestSettings(**files.read_json(spark, f"{path}/settings.json")),
            arrays["nodes"],
            arrays["shares"],
        )


class ForestTrials:
    """Fits the forests for the ``largest`` settings once, then cross-validates pruned versions of them."""

    def __init__(
        self, data: TrainingSet, folds: int, largest: Sequence[ForestSettings]
    ):
        self.data = data
        self.folds = folds
        self.spark = data.rows.sparkSession

        def fit_and_broadcast(min_leaf: int, rows: DataFrame) -> Broadcast:
            matching_trials = [trial for trial in largest if trial.min_leaf == min_leaf]
            forest = PrunedForest.fit(data, rows, matching_trials, side_by_side=False)
            return self.spark.sparkContext.broadcast((forest.nodes, forest.shares))

        keys = sorted(
            {(trial.min_leaf, fold) for trial in largest for fold in range(folds)}
        )
        fit_jobs = [
            partial(fit_and_broadcast, min_leaf, data.without_fold(fold, folds))
            for min_leaf, fold in keys
        ]
        max_concurrency = FITS_PER_CORE * self.spark.sparkContext.defaultParallelism
        self._forests = dict(
            zip(keys, concurrently(self.spark, *fit_jobs, at_once=max_concurrency))
        )

    def cv_accuracies(self, trials: Sequence[ForestSettings]) -> list[float]:
        """Return each trial's mean held-out accuracy."""
        eval_jobs = [
            partial(self._accuracies, forest, fold, matching_trials)
            for (min_leaf, fold), forest in self._forests.items()
            if (
                matching_trials := [
                    trial for trial in trials if trial.min_leaf == min_leaf
                ]
            )
        ]
        fold_scores = concurrently(self.spark, *eval_jobs)
        return [
            float(np.mean([scores[trial] for scores in fold_scores if trial in scores]))
            for trial in trials
        ]

    def _accuracies(
        self, forest: Broadcast, fold: int, trials: list[ForestSettings]
    ) -> dict[ForestSettings, float]:
        n_features = len(self.data.encoding.features)

        def count_correct(batch: pa.RecordBatch) -> Rows:
            labels = batch["true_class"].to_numpy()
            for trial, probabilities in _predict_trials(
                *forest.value, to_matrix(batch["x"], n_features), trials
            ):
                yield trials.index(trial), len(labels), int(
                    (probabilities.argmax(axis=1) == labels).sum()
                )

        counts_df = map_batches(
            self.data.held_out(fold, self.folds),
            count_correct,
            "trial_no int, n bigint, correct bigint",
        )
        accuracies_df = counts_df.groupBy("trial_no").agg(expr("sum(correct) / sum(n)"))
        return {
            trials[trial_no]: accuracy for trial_no, accuracy in accuracies_df.collect()
        }

    def refit(self, settings: ForestSettings) -> PrunedForest:
        """Fit on all training rows."""
        return PrunedForest.fit(
            self.data, self.data.rows, [settings], side_by_side=True
        )
