"""Explainability jobs for a stored model's predictions on the holdout flows."""

from pyspark.sql import DataFrame, SparkSession

from flowsift.functions.sql import quoted
from flowsift.models import permutation, shapley
from flowsift.models.serving import ServingModel
from flowsift.runtime import spread
from flowsift.schema import FLOW_ID, SEED
from flowsift.sources.model_store import DEFAULT_VERSION, open_store
from flowsift.sources.output import Output
from flowsift.sources.tables import read_table

__all__ = ["shap_values", "shap_importance", "permutation_importance"]


def _read_holdout_inputs(
    spark: SparkSession, data_dir: str, model: ServingModel
) -> DataFrame:
    flows = read_table(spark, data_dir, "holdout_flows")
    return spread(flows.selectExpr(FLOW_ID, *map(quoted, model.measures)), FLOW_ID)


def shap_values(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = DEFAULT_VERSION,
    class_index: int = 1,
    registry_dir: str | None = None,
) -> DataFrame:
    """Compute exact SHAP values per flow and feature for the predicted probability of one class."""
    model = open_store(spark, data_dir, registry_dir).load(version)
    return shapley.explain(
        model, _read_holdout_inputs(spark, data_dir, model), class_index
    )


def shap_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    version: str = DEFAULT_VERSION,
    class_index: int = 1,
    registry_dir: str | None = None,
) -> DataFrame:
    """Rank a model's features by mean absolute SHAP value. Writes the ``importance`` table."""
    model = open_store(spark, data_dir, registry_dir).load(version)
    importance_df = shapley.importances(
        model, _read_holdout_inputs(spark, data_dir, model), class_index
    )
    return Output(spark, output_dir).write_table("importance", importance_df)


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = DEFAULT_VERSION,
    repeats: int = 10,
    registry_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Rank a model's features by the drop in macro F1 on the holdout flows when each feature is permuted."""
    model = open_store(spark, data_dir, registry_dir).load(version)
    return permutation.importances(
        model, read_table(spark, data_dir, "holdout_flows"), repeats, seed
    )
