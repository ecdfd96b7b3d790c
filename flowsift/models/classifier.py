"""Classification of raw flows, evaluation, cross-validation and persistence shared by all model families."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from flowsift.functions.numeric import argmax
from flowsift.functions.sql import text, with_expressions
from flowsift.models.boosting import BoostedClassifier, Boosting
from flowsift.models.forest_trials import PrunedForest
from flowsift.models.spark_ml import (
    Logistic,
    NeuralNet,
    PipelineClassifier,
    RandomForest,
)
from flowsift.models.training_set import Encoding, TrainingSet
from flowsift.operators.classes import class_name, filter_labelled
from flowsift.operators.sampling import validate_fold_count
from flowsift.runtime import checkpoint, concurrently
from flowsift.schema import FLOW_ID, TARGET
from flowsift.sources.output import Output


class Model(Protocol):
    """A fitted model that scores encoded rows."""

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """Add a class ``probabilities`` column predicted from the feature vector ``x``."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""


class Learner(Protocol):
    """A model family configured with its hyperparameters."""

    def fit(self, data: TrainingSet) -> Model:
        """Fit on all training rows."""

    def fit_folds(self, data: TrainingSet, folds: int) -> Sequence[Model]:
        """Fit one model per fold, holding that fold out."""


FAMILIES: Mapping[str, Learner] = {
    "logistic": Logistic(),
    "forest": RandomForest(),
    "boosted": Boosting(),
    "neural_net": NeuralNet(),
}
MODEL_FORMATS = {
    model_cls.__name__: model_cls
    for model_cls in (PipelineClassifier, BoostedClassifier, PrunedForest)
}


@dataclass(frozen=True)
class FlowClassifier:
    """A model bundled with its training-time encoding so that it can score raw flows."""

    encoding: Encoding
    model: Model

    def classify(
        self, flows: DataFrame, keep: Sequence[str] = (FLOW_ID, TARGET)
    ) -> DataFrame:
        """Return the ``keep`` columns with the ``predicted`` class, its ``confidence`` and all ``probabilities``."""
        scored_df = self.model.probabilities(self.encoding.apply(flows, keep))
        if len(self.encoding.classes) == 1:
            scored_df = with_expressions(scored_df, {"probabilities": "array(1D)"})
        predicted_expr = class_name(self.encoding.classes, argmax("probabilities"))
        confidence_expr = "array_max(probabilities) AS confidence"
        return scored_df.selectExpr(
            *keep, f"{predicted_expr} AS predicted", confidence_expr, "probabilities"
        )

    def scores(self, holdout: DataFrame) -> DataFrame:
        """Return true_class and probabilities for labelled rows. Unseen classes share an extra class of probability 0."""
        scored_df = self.model.probabilities(
            self.encoding.apply(filter_labelled(holdout), [FLOW_ID])
        )
        return scored_df.selectExpr(
            "true_class", "array_append(probabilities, 0D) AS probabilities"
        )

    def save(self, output: Output, name: str) -> None:
        """Save the classifier as a new snapshot under ``name``, superseding any previous one."""
        with output.new_snapshot(
            name, format=type(self.model).__name__, **asdict(self.encoding)
        ) as path:
            self.model.save(output.spark, f"{path}/model")

    @classmethod
    def load(cls, output: Output, name: str) -> "FlowClassifier":
        """Load the classifier saved under ``name``."""
        path, manifest = output.current(name)
        model = MODEL_FORMATS[manifest["format"]].load(output.spark, f"{path}/model")
        return cls(Encoding(manifest["fills"], manifest["classes"]), model)


def out_of_fold_scores(
    data: TrainingSet, model_name: str, learner: Learner, folds: int
) -> DataFrame:
    """Return each training row's class probabilities from the model that held out its fold."""
    validate_fold_count(folds)

    def score_fold(fold: int, model: Model) -> DataFrame:
        scored_df = model.probabilities(data.held_out(fold, folds))
        key_exprs = f"{text(model_name)} AS model_name", f"{fold} AS fold"
        return checkpoint(
            scored_df.selectExpr(*key_exprs, "true_class", "probabilities")
        )

    scoring_jobs = [
        partial(score_fold, fold, model)
        for fold, model in enumerate(learner.fit_folds(data, folds))
    ]
    return reduce(DataFrame.union, concurrently(data.rows.sparkSession, *scoring_jobs))
