"""Spark ML model families: logistic regression, random forest and multilayer perceptron."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowsift.functions.sql import array, number
from flowsift.models.perceptron import Network, fit_weights
from flowsift.models.training_set import TrainingSet
from flowsift.operators.blocks import make_records, to_matrix
from flowsift.operators.trees import LEAF
from flowsift.runtime import (
    cache_bytes,
    concurrently,
    create_small_table,
    temporary_folder,
)

FOREST_NODE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("right", "i4"),
        ("cover", "i8"),
        ("depth", "i1"),
    ]
)
# Number of tree levels for which Spark ML caches node IDs, and the maximum fraction of the cache they may use.
NODE_ID_LEVELS = 3
NODE_ID_CACHE_SHARE = 0.5


@dataclass(frozen=True)
class PipelineClassifier:
    """A fitted Spark ML pipeline, including its scaler."""

    pipeline: PipelineModel

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """Add the predicted class ``probabilities`` for each feature vector ``x``."""
        predictions_df = self.pipeline.transform(
            rows.withColumn("features", array_to_vector("x"))
        )
        return predictions_df.select(
            *rows.columns, vector_to_array("probability").alias("probabilities")
        )

    @contextmanager
    def tree_nodes(self, spark: SparkSession) -> Iterator[DataFrame]:
        """Yield a DataFrame with one row per forest node in Spark ML's saved format, valid only in this context."""
        with temporary_folder(spark, "forest") as path:
            self.pipeline.stages[-1].write().save(path)
            yield spark.read.parquet(f"{path}/data").selectExpr(
                "treeID AS tree_no", "nodeData.*"
            )

    def node_arrays(self, spark: SparkSession) -> tuple[np.ndarray, np.ndarray]:
        """Return the forest's nodes, ordered by tree with global child indices, and their class probabilities."""
        with self.tree_nodes(spark) as nodes_df:
            table = (
                nodes_df.selectExpr(
                    "tree_no",
                    "id",
                    f"if(leftChild < 0, {LEAF}, split.featureIndex) AS feature",
                    "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
                    "leftChild AS left",
                    "rightChild AS right",
                    "rawCount AS cover",
                    "impurityStats",
                )
                .toArrow()
                .sort_by([("tree_no", "ascending"), ("id", "ascending")])
            )
        nodes = make_records(
            FOREST_NODE,
            **{
                name: table[name].to_numpy()
                for name in FOREST_NODE.names
                if name != "depth"
            },
        )
        root_indices = np.arange(len(nodes)) - table["id"].to_numpy()
        is_internal = nodes["feature"] != LEAF
        nodes["left"] += root_indices * is_internal
        nodes["right"] += root_indices * is_internal
        level_indices = np.unique(root_indices)
        while len(parents := nodes[level_indices[is_internal[level_indices]]]):
            level_indices = np.concatenate([parents["left"], parents["right"]])
            nodes["depth"][level_indices] = parents["depth"][0] + 1
        weights = to_matrix(
            table["impurityStats"].combine_chunks(), self.pipeline.stages[-1].numClasses
        )
        return nodes, weights / np.maximum(
            weights.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the pipeline in Spark ML's format."""
        self.pipeline.write().session(spark).save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PipelineClassifier":
        """Load a pipeline written by :meth:`save`."""
        return cls(PipelineModel.read().session(spark).load(path))


class SparkMlLearner(ABC):
    """Base learner that fits the whole pipeline, so held-out rows never leak into the scaler in cross-validation."""

    # The optimizer runs one job per iteration, so each task needs this many rows to justify its scheduling overhead.
    min_task_rows = 8192

    @abstractmethod
    def stages(self, data: TrainingSet) -> list[Estimator]:
        """Return the pipeline stages to fit on the ``features``, ``label`` and ``balanced_weight`` columns."""

    def stages_among(self, data: TrainingSet, n_fits: int) -> list[Estimator]:
        """Return the :meth:`stages` configured for ``n_fits`` concurrent fits sharing cluster memory."""
        return self.stages(data)

    def fit(
        self, data: TrainingSet, rows: DataFrame | None = None, n_fits: int = 1
    ) -> PipelineClassifier:
        """Fit on ``rows``, or the full training set by default. ``n_fits`` is the number of concurrent fits."""
        train_df = self._examples(data, rows)
        return PipelineClassifier(
            Pipeline(stages=self.stages_among(data, n_fits)).fit(train_df)
        )

    def _examples(self, data: TrainingSet, rows: DataFrame | None) -> DataFrame:
        """Coalesce the rows to avoid small tasks and add the input columns required by the :meth:`stages`."""
        n_classes = len(data.class_sizes)
        class_weights_sql = array(
            number(data.n_rows / (n_classes * size)) for size in data.class_sizes
        )
        # Declare the number of classes so the output length stays the same when a fold lacks the last class.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(n_classes, 2)}}
        return (
            (data.rows if rows is None else rows)
            .coalesce(math.ceil(data.n_rows / self.min_task_rows))
            .select(
                "x",
                "true_class",
                array_to_vector("x").alias("features"),
                expr("double(true_class)").alias("label", metadata=label_metadata),
                expr(f"{class_weights_sql}[true_class] AS balanced_weight"),
            )
        )

    def fit_folds(self, data: TrainingSet, folds: int) -> list[PipelineClassifier]:
        """Fit one model per held-out fold, with concurrency limited by executor cache capacity."""
        n_fits = min(folds, data.jobs_at_once())
        fit_jobs = [
            partial(self.fit, data, data.without_fold(fold, folds), n_fits)
            for fold in range(folds)
        ]
        return concurrently(data.rows.sparkSession, *fit_jobs, at_once=n_fits)


def _build_scaler() -> StandardScaler:
    return StandardScaler(inputCol="features", outputCol="standardised", withMean=True)


@dataclass(frozen=True)
class Logistic(SparkMlLearner):
    """Multinomial logistic regression. ``l1_share`` is the elastic net mixing parameter, from L2 (0) to L1 (1)."""

    penalty: float = 1e-4
    l1_share: float = 0.0
    iterations: int = 50

    def stages(self, data: TrainingSet) -> list[Estimator]:
        classifier = LogisticRegression(
            featuresCol="standardised",
            family="multinomial",
            regParam=self.penalty,
            elasticNetParam=self.l1_share,
            maxIter=self.iterations,
        )
        return [_build_scaler(), classifier]


@dataclass(frozen=True)
class NeuralNet(SparkMlLearner):
    """A feed-forward network with ``hidden`` layers of the given sizes."""

    hidden: tuple[int, ...] = (32,)
    iterations: int = 50

    def stages(self, data: TrainingSet) -> list[Estimator]:
        layers = [
            len(data.encoding.features),
            *self.hidden,
            max(len(data.class_sizes), 2),
        ]
        classifier = MultilayerPerceptronClassifier(
            featuresCol="standardised",
            layers=layers,
            maxIter=self.iterations,
            seed=data.seed,
        )
        return [_build_scaler(), classifier]

    def fit(
        self, data: TrainingSet, rows: DataFrame | None = None, n_fits: int = 1
    ) -> PipelineClassifier:
        """Fit the model defined by :meth:`stages`, delegating the training passes to :mod:`perceptron`."""
        (scaler, classifier), train_df = self.stages(data), self._examples(data, rows)
        scaler_model = scaler.fit(train_df)
        scales = np.array(
            [1 / std if std else 0.0 for std in scaler_model.std.toArray()]
        )
        network = Network(classifier.getLayers(), scaler_model.mean.toArray(), scales)
        # A zero-iteration fit ignores the dummy row: it only initialises weights or wraps given ones in a model.
        dummy_df = create_small_table(
            data.rows.sparkSession,
            [([0.0] * len(scales), 0)],
            "x array<double>, true_class int",
        )
        build_model = partial(
            classifier.setMaxIter(0).fit,
            scaler_model.transform(self._examples(data, dummy_df)),
        )
        initial_weights = build_model().weights.toArray()
        weights = fit_weights(
            network,
            train_df,
            data.n_rows,
            initial_weights,
            self.iterations,
            classifier.getTol(),
        )
        return PipelineClassifier(
            PipelineModel(
                [
                    scaler_model,
                    build_model({classifier.initialWeights: DenseVector(weights)}),
                ]
            )
        )


@dataclass(frozen=True)
class RandomForest(SparkMlLearner):
    """A random forest. ``balanced`` gives every class the same total weight. Feature scaling is not needed."""

    n_trees: int = 40
    max_depth: int = 10
    min_leaf: int = 1
    balanced: bool = False

    # Split search is expensive even on small data, and its parallelism is limited by the number of input partitions.
    min_task_rows = 1

    def stages(self, data: TrainingSet) -> list[Estimator]:
        forest = RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf,
            seed=data.seed,
        )
        return [forest.setWeightCol("balanced_weight") if self.balanced else forest]

    def stages_among(self, data: TrainingSet, n_fits: int) -> list[Estimator]:
        """Enable node ID caching when memory allows, to avoid traversing each tree from the root at every level.

        Caching does not affect the fitted forest. It costs more than it saves if the node IDs overflow the cache.
        """
        (forest,), n_bytes = self.stages(
            data
        ), n_fits * NODE_ID_LEVELS * data.n_rows * (4 * self.n_trees + 24)
        fits_in_cache = n_bytes <= NODE_ID_CACHE_SHARE * cache_bytes(
            data.rows.sparkSession
        )
        return [forest.setCacheNodeIds(fits_in_cache).setCheckpointInterval(-1)]

    def importances(self, data: TrainingSet, min_split: int = 2) -> dict[str, float]:
        """Fit a forest and return each feature's weighted Gini importance, normalised per tree and averaged.

        Spark ML has no minimum node size for splitting. Ignoring splits of nodes with fewer than ``min_split``
        rows is equivalent, since a split never depends on its descendants.
        """
        forest = self.fit(data)
        if min_split <= 2:
            return dict(
                zip(
                    data.encoding.features,
                    forest.pipeline.stages[-1].featureImportances.toArray().tolist(),
                )
            )
        with forest.tree_nodes(data.rows.sparkSession) as nodes_df:
            splits_df = nodes_df.filter(
                f"leftChild >= 0 AND gain > 0 AND rawCount >= {min_split}"
            ).selectExpr(
                "tree_no",
                "split.featureIndex AS feature_no",
                "gain * aggregate(impurityStats, 0D, (weight, each) -> weight + each) AS decrease",
            )
            normalised_df = splits_df.selectExpr(
                "feature_no",
                "decrease / sum(decrease) OVER (PARTITION BY tree_no) AS share",
            )
            feature_totals = dict(
                normalised_df.groupBy("feature_no")
                .agg(expr("round(sum(share), 10)"))
                .collect()
            )
        total_importance = sum(sorted(feature_totals.values())) or 1.0
        return {
            name: feature_totals.get(i, 0.0) / total_importance
            for i, name in enumerate(data.encoding.features)
        }
