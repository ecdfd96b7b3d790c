"""Versioned model storage, backed by a data folder's model tables or by a registry with one folder per version."""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowsift.errors import UnknownModelError
from flowsift.models.classifier import MODEL_FORMATS
from flowsift.models.serving import ModelInput, ServingModel, Tree, require_servable
from flowsift.operators.drift import Baseline
from flowsift.operators.preprocessing import Preprocessing
from flowsift.runtime import collect_bounded, concurrently
from flowsift.sources import files
from flowsift.sources.output import Output
from flowsift.sources.tables import read_table

DEFAULT_VERSION = "v1"


class ModelTables:
    """A model store backed by model_versions, forest_trees and feature_baselines. Tables are re-read on each call."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def versions(self) -> list[str]:
        """Return the sorted names of the stored versions."""
        names = read_table(self.spark, self.data_dir, "model_versions").select(
            "model_version"
        )
        return sorted(name for (name,) in collect_bounded(names, "model versions"))

    def load(self, version: str) -> ServingModel:
        """Load a model version with its scaler, class names, trees and baselines."""
        (inputs, class_names), trees, baselines = concurrently(
            self.spark,
            lambda: self._entry(version),
            lambda: self._trees(version),
            lambda: self.baselines(version),
        )
        return ServingModel(version, inputs, class_names, trees, baselines)

    def features(self, version: str) -> list[str]:
        """Return a version's input feature names."""
        return [model_input.feature for model_input in self._entry(version)[0]]

    def measures(self, version: str) -> list[str]:
        """Return the request fields a version expects, which in this store are the same as its features."""
        return self.features(version)

    def baselines(self, version: str) -> dict[str, Baseline]:
        """Return a version's baselines keyed by feature, or an empty dict if it has none."""
        rows = self._rows_of("feature_baselines", version).select(
            "feature", *Baseline._fields
        )
        return {
            name: Baseline(*stats)
            for name, *stats in sorted(collect_bounded(rows, "baselines"))
        }

    def _rows_of(self, table: str, version: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table).filter(
            col("model_version") == version
        )

    def _entry(self, version: str) -> tuple[list[ModelInput], list[str]]:
        entry = self._rows_of("model_versions", version).first()
        if entry is None:
            raise UnknownModelError(
                f"Model version {version!r} is not stored in {self.data_dir}"
            )
        return [
            ModelInput(row.feature, row.center, row.spread) for row in entry.inputs
        ], entry.class_names

    def _trees(self, version: str) -> list[Tree]:
        trees = self._rows_of("forest_trees", version)
        n_nodes = trees.selectExpr("sum(size(nodes))").first()[0]
        if not n_nodes:
            raise UnknownModelError(
                f"Model version {version!r} has no trees in {self.data_dir}"
            )
        require_servable(self.spark, n_nodes)
        return [
            Tree.from_stored(nodes)
            for nodes in trees.toArrow().sort_by("tree_no")["nodes"].to_pylist()
        ]


class ModelRegistry:
    """A model store with one folder per version. A save replaces only that version, and only once it completes."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self._output = Output(spark, folder)

    def versions(self) -> list[str]:
        """Return the sorted names of the stored versions."""
        return sorted({path.split("/")[-2] for path in self._output.snapshots("*")})

    def save(
        self, model: ServingModel, metrics: Mapping[str, Any] | None = None
    ) -> None:
        """Save a version's model, preprocessing, scaler, class names, baselines and metrics."""
        if not re.fullmatch(r"\w[\w .-]*", model.version):
            raise ValueError(f"{model.version!r} cannot be the name of a folder")
        require_servable(self.spark, sum(len(tree.nodes) for tree in model.trees))
        documents = {
            "trees": [tree.to_stored() for tree in model.trees],
            "scaler": [model_input._asdict() for model_input in model.inputs],
            "class_names": model.class_names,
            "baselines": {
                name: baseline._asdict() for name, baseline in model.baselines.items()
            },
            "metrics": dict(metrics or {}),
        }
        manifest = {
            "measures": model.measures,
            "has_preprocessing": model.preprocessing is not None,
            "classifier": model.classifier and type(model.classifier).__name__,
        }
        with self._output.new_snapshot(model.version, **manifest) as path:
            for name, artifact in (
                ("preprocessing", model.preprocessing),
                ("classifier", model.classifier),
            ):
                if artifact:
                    artifact.save(self.spark, f"{path}/{name}")
            for name, document in documents.items():
                files.write_json(
                    self.spark, f"{path}/{name}.json", document, indent=None
                )

    def load(self, version: str) -> ServingModel:
        """Load a model version, reading only that version's artifacts."""
        inputs, class_names, trees, baselines = self._read(
            version, "scaler", "class_names", "trees", "baselines"
        )
        (_, manifest), preprocessing, classifier = self._snapshot(version), None, None
        if manifest.get("has_preprocessing"):
            preprocessing = Preprocessing.load(
                self.spark, *self._parts(version, "preprocessing")
            )
        if manifest.get("classifier"):
            classifier = MODEL_FORMATS[manifest["classifier"]].load(
                self.spark, *self._parts(version, "classifier")
            )
        return ServingModel(
            version,
            [ModelInput(**model_input) for model_input in inputs],
            class_names,
            [Tree.from_stored(nodes) for nodes in trees],
            {name: Baseline(**stats) for name, stats in baselines.items()},
            preprocessing,
            classifier,
        )

    def features(self, version: str) -> list[str]:
        """Return a version's input feature names."""
        return [
            model_input["feature"] for model_input in self._read(version, "scaler")[0]
        ]

    def measures(self, version: str) -> list[str]:
        """Return the request fields a version expects."""
        return self._snapshot(version)[1].get("measures") or self.features(version)

    def baselines(self, version: str) -> dict[str, Baseline]:
        """Return a version's baselines keyed by feature."""
        return {
            name: Baseline(**stats)
            for name, stats in self._read(version, "baselines")[0].items()
        }

    def metrics(self, version: str) -> dict[str, Any]:
        """Return the metrics recorded when a version was released."""
        return self._read(version, "metrics")[0]

    def _snapshot(self, version: str) -> tuple[str, dict[str, Any]]:
        if version not in self.versions():
            raise UnknownModelError(
                f"Model version {version!r} is not stored in {self._output.folder}"
            )
        return self._output.current(version)

    def _parts(self, version: str, *names: str) -> list[str]:
        path, _ = self._snapshot(version)
        if missing := [
            name for name in names if not files.exists(self.spark, f"{path}/{name}")
        ]:
            raise UnknownModelError(
                f"Model version {version!r} lacks {', '.join(missing)}"
            )
        return [f"{path}/{name}" for name in names]

    def _read(self, version: str, *names: str) -> list[Any]:
        return [
            files.read_json(self.spark, path)
            for path in self._parts(version, *[f"{name}.json" for name in names])
        ]


ModelStore = ModelTables | ModelRegistry


def open_store(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> ModelStore:
    """Open the registry at ``registry_dir`` if given, otherwise the model tables in ``data_dir``."""
    return (
        ModelTables(spark, data_dir)
        if registry_dir is None
        else ModelRegistry(spark, registry_dir)
    )
