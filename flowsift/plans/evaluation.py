"""Model evaluation jobs based on the class probabilities stored in the ``eval_scores`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowsift.operators import calibration, evaluation
from flowsift.runtime import concurrently
from flowsift.sources.output import Output
from flowsift.sources.tables import read_table

__all__ = [
    "classification_metrics",
    "per_class_report",
    "confusion_matrix",
    "roc_auc",
    "cv_leaderboard",
    "overfit_gap",
    "hard_examples",
    "calibrate_probabilities",
]

_MODEL_KEYS = ["model_name"]


def _scores(spark: SparkSession, data_dir: str, phase: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_scores").filter(col("phase") == phase)


def classification_metrics(
    spark: SparkSession, data_dir: str, *, phase: str = "test"
) -> DataFrame:
    """Compute each model's accuracy, weighted precision, recall and F1, and macro F1."""
    return evaluation.metrics(_scores(spark, data_dir, phase), _MODEL_KEYS)


def per_class_report(
    spark: SparkSession, data_dir: str, *, phase: str = "test"
) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support."""
    return evaluation.per_class(_scores(spark, data_dir, phase), _MODEL_KEYS)


def confusion_matrix(
    spark: SparkSession, data_dir: str, *, phase: str = "test"
) -> DataFrame:
    """Compute each model's confusion matrix of true versus predicted classes."""
    return evaluation.confusion(_scores(spark, data_dir, phase), _MODEL_KEYS)


def roc_auc(spark: SparkSession, data_dir: str, *, phase: str = "test") -> DataFrame:
    """Compute each model's exact one-vs-rest ROC AUC, per class and weighted by support."""
    return evaluation.roc_auc(_scores(spark, data_dir, phase), _MODEL_KEYS)


def cv_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by their mean F1 over the cross-validation folds."""
    return evaluation.leaderboard(_scores(spark, data_dir, "cv"))


def overfit_gap(
    spark: SparkSession, data_dir: str, *, baseline: str = "forest"
) -> DataFrame:
    """Compare each model's train and test metrics, and report its test F1 gain over the ``baseline`` model."""
    return evaluation.overfit_gaps(read_table(spark, data_dir, "eval_scores"), baseline)


def hard_examples(
    spark: SparkSession, data_dir: str, *, min_wrong_share: float = 0.5
) -> DataFrame:
    """Find the holdout samples that most models misclassify, with the most common incorrect prediction for each."""
    holdout_df = read_table(spark, data_dir, "eval_scores").filter(
        "phase IN ('cv', 'test')"
    )
    return evaluation.mostly_wrong(holdout_df, ["sample_id", "phase"], min_wrong_share)


def calibrate_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each model's test probabilities with isotonic regression fitted on its out-of-fold predictions.

    Writes ``calibrated_scores``, plus test-set ``brier_scores`` and ``reliability`` before and after calibration.
    """
    output = Output(spark, output_dir)
    calibrator = calibration.Calibrator.fit(_scores(spark, data_dir, "cv"))
    test_df = _scores(spark, data_dir, "test").drop("phase", "fold")
    calibrated_df = output.write_table("calibrated_scores", calibrator.apply(test_df))
    concurrently(
        spark,
        lambda: output.write_table(
            "brier_scores", calibration.brier_scores(calibrated_df)
        ),
        lambda: output.write_table(
            "reliability", calibration.reliability(calibrated_df)
        ),
    )
    exploded_df = calibrated_df.selectExpr(
        "*", "posexplode(probabilities) AS (class_index, raw_probability)"
    )
    return exploded_df.selectExpr(
        "model_name",
        "sample_id",
        "class_index",
        "raw_probability",
        "calibrated[class_index] AS calibrated_probability",
    )
