"""Representation and scoring of a stored model version.

Trees are serialized with the tasks, so scoring is a shuffle-free projection that works for batch and streaming.
"""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from flowsift.errors import SizeLimitExceededError
from flowsift.functions.numeric import argmax
from flowsift.functions.sql import array, number, quoted, text
from flowsift.models.classifier import Model
from flowsift.models.spark_ml import PipelineClassifier
from flowsift.operators.blocks import to_matrix
from flowsift.operators.classes import class_name
from flowsift.operators.drift import Baseline
from flowsift.operators.imputation import fill_numeric_sql
from flowsift.operators.preprocessing import Preprocessing
from flowsift.operators.trees import LEAF, TreeRouter

SERVED_NODES_SETTING = "spark.flowsift.maxServedNodes"
MAX_SERVED_NODES = 500_000
_NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("right", "i4"),
        ("cover", "i8"),
    ]
)
_STORED_FIELDS = ("input_no", "threshold", "left_no", "right_no", "cover")


class ModelInput(NamedTuple):
    """An input feature, scaled as ``(x - center) / spread`` before scoring."""

    feature: str
    center: float
    spread: float


class Tree(NamedTuple):
    """A tree's nodes, root first, with one row of class probabilities per node."""

    nodes: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def from_stored(cls, nodes: Sequence[Mapping[str, Any]]) -> "Tree":
        """Deserialize a tree from node records in the model table format."""
        records = [tuple(node[name] for name in _STORED_FIELDS) for node in nodes]
        return cls(
            np.array(records, _NODE_DTYPE),
            np.array([node["probabilities"] for node in nodes], float),
        )

    def to_stored(self) -> list[dict[str, Any]]:
        """Serialize the tree to the node records read by :meth:`from_stored`."""
        return [
            dict(zip(_STORED_FIELDS, node), probabilities=probabilities)
            for node, probabilities in zip(
                self.nodes.tolist(), self.probabilities.tolist()
            )
        ]


def require_servable(spark: SparkSession, n_nodes: int) -> None:
    """Raise if the forest is too large to send to every task, as limited by ``spark.flowsift.maxServedNodes``."""
    limit = int(spark.conf.get(SERVED_NODES_SETTING, str(MAX_SERVED_NODES)))
    if n_nodes > limit:
        raise SizeLimitExceededError(
            f"A served forest may have {limit} nodes ({SERVED_NODES_SETTING}); this one has {n_nodes}"
        )


def export_trees(spark: SparkSession, forest: PipelineClassifier) -> list[Tree]:
    """Convert the trees of a Spark ML forest to the format used for storage and serving."""
    nodes, probabilities = forest.node_arrays(spark)
    require_servable(spark, len(nodes))
    roots = np.flatnonzero(nodes["depth"] == 0)
    trees = []
    for root, tree_nodes, tree_probs in zip(
        roots, np.split(nodes, roots[1:]), np.split(probabilities, roots[1:])
    ):
        tree = tree_nodes[list(_NODE_DTYPE.names)].astype(_NODE_DTYPE)
        for side in ("left", "right"):
            tree[side][tree["feature"] != LEAF] -= root
        trees.append(Tree(tree, tree_probs))
    return trees


def mean_probabilities(trees: Sequence[Tree], scaled: np.ndarray) -> np.ndarray:
    """Return the leaf class probabilities for each row of scaled features, averaged over all trees."""
    return sum(
        tree.probabilities[TreeRouter(tree.nodes).leaves(scaled)] for tree in trees
    ) / len(trees)


@dataclass(frozen=True)
class ServingModel:
    """A model version as loaded by the scoring service. ``class_names`` may not cover every class.

    If ``preprocessing`` is set, it cleans the raw measures and derives the features from them. Model families other
    than random forest use ``classifier`` instead of ``trees``.
    """

    version: str
    inputs: list[ModelInput]
    class_names: list[str]
    trees: list[Tree]
    baselines: dict[str, Baseline]
    preprocessing: Preprocessing | None = None
    classifier: Model | None = None

    @property
    def features(self) -> list[str]:
        """Feature names, in model input order."""
        return [spec.feature for spec in self.inputs]

    @property
    def measures(self) -> list[str]:
        """Names of the raw fields supplied by a flow or request."""
        return self.preprocessing.measures if self.preprocessing else self.features

    def from_columns(self) -> list[str]:
        """Return SQL reading each measure from its column. Missing values become 0 unless left to preprocessing."""
        return [
            fill_numeric_sql(name, None if self.preprocessing else 0.0)
            for name in self.measures
        ]

    def from_map(self, column: str = "features") -> list[str]:
        """Return SQL reading each measure from a map column of request values, defaulting to 0."""
        return [f"coalesce({column}[{text(name)}], 0D)" for name in self.measures]

    def with_inputs(
        self, rows: DataFrame, exprs: Sequence[str], keep: Sequence[str]
    ) -> DataFrame:
        """Return the ``keep`` columns with feature vectors ``x`` and ``scaled``, built from the measure ``exprs``."""
        if self.preprocessing:
            raw_df = rows.selectExpr(
                *keep,
                *[f"{x} AS {quoted(name)}" for x, name in zip(exprs, self.measures)],
            )
            rows, exprs = self.preprocessing.apply(raw_df), list(
                map(quoted, self.features)
            )
        scaled_exprs = (
            f"({x} - {number(spec.center)}) / {number(spec.spread)}"
            for x, spec in zip(exprs, self.inputs)
        )
        vectors = {"x": array(exprs), "scaled": array(scaled_exprs)}
        return rows.selectExpr(
            *keep,
            *[
                f"CAST({expr} AS array<double>) AS {name}"
                for name, expr in vectors.items()
            ],
        )

    def score(
        self, rows: DataFrame, exprs: Sequence[str], keep: Sequence[str]
    ) -> DataFrame:
        """Return the ``keep`` columns with model_version, prediction, label, confidence and latency_ms."""
        return self.answer(self.with_inputs(rows, exprs, keep), keep)

    def answer(self, vectors_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score the output of :meth:`with_inputs`, returning the same columns as :meth:`score`.

        For forests, latency is the batch's prediction time divided by its row count. For other families it is null.
        """
        return (
            self._by_classifier(vectors_df)
            if self.classifier
            else self._by_trees(vectors_df)
        ).selectExpr(
            *keep,
            f"{text(self.version)} AS model_version",
            "_outcome.prediction",
            f"{class_name(self.class_names, '_outcome.prediction')} AS label",
            "round(_outcome.confidence, 6) AS confidence",
            "_outcome.latency_ms",
        )

    def _by_trees(self, vectors_df: DataFrame) -> DataFrame:
        trees, n_features = self.trees, len(self.inputs)

        def predict(scaled: pa.Array) -> pa.Array:
            start_time = time.perf_counter()
            probabilities = mean_probabilities(trees, to_matrix(scaled, n_features))
            latency_ms = np.full(
                len(scaled),
                1000 * (time.perf_counter() - start_time) / max(len(scaled), 1),
            )
            columns = [
                probabilities.argmax(axis=1).astype(np.int32),
                probabilities.max(axis=1),
                latency_ms,
            ]
            return pa.StructArray.from_arrays(
                columns, ["prediction", "confidence", "latency_ms"]
            )

        predict_udf = arrow_udf(
            predict, "prediction int, confidence double, latency_ms double"
        )
        return vectors_df.withColumn("_outcome", predict_udf("scaled"))

    def _by_classifier(self, vectors_df: DataFrame) -> DataFrame:
        scored_df = self.classifier.probabilities(
            vectors_df.selectExpr("struct(*) AS _row", "scaled AS x")
        )
        prediction_fields = f"{argmax('probabilities')} AS prediction, array_max(probabilities) AS confidence"
        return scored_df.selectExpr(
            "_row.*",
            f"struct({prediction_fields}, double(NULL) AS latency_ms) AS _outcome",
        )

    def require_trees(self) -> None:
        """Raise ``ValueError`` if this version has no trees to inspect."""
        if not self.trees:
            raise ValueError(f"Version {self.version} is no forest")
