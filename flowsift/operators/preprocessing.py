"""A fitted cleaning and feature engineering pipeline that later runs can load and apply without the training data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from flowsift.errors import MissingInputError
from flowsift.functions.sql import quoted, with_expressions
from flowsift.operators.cleaning import Cleaner
from flowsift.operators.features import (
    FeatureModel,
    FeatureSettings,
    compute_feature_fill_values,
)
from flowsift.operators.imputation import fill_missing_values
from flowsift.runtime import spread, stage
from flowsift.schema import FLOW_ID
from flowsift.sources import files

_ARTIFACT_NAMES = ("cleaning.json", "features.json", "value_counts", "fills.json")


def _restore_dropped_measures(
    cleaned_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Restore measures dropped during cleaning as null columns, and place all measures after the other columns."""
    restored_df = with_expressions(
        cleaned_df,
        {name: "double(NULL)" for name in measures if name not in cleaned_df.columns},
    )
    return restored_df.selectExpr(
        *map(quoted, [*cleaned_df.drop(*measures).columns, *measures])
    )


@dataclass(frozen=True)
class Preprocessing:
    """Transforms raw ``measures`` into features with no missing values.

    ``fills`` maps every feature, in order, to its training median.
    """

    measures: list[str]
    cleaner: Cleaner
    features: FeatureModel
    fills: dict[str, float]

    @classmethod
    def fit(
        cls,
        cleaned_df: DataFrame,
        cleaner: Cleaner,
        measures: Sequence[str],
        settings: FeatureSettings,
    ) -> tuple["Preprocessing", DataFrame]:
        """Fit on materialized training data cleaned by ``cleaner``. Return the pipeline and the training features."""
        train_df = _restore_dropped_measures(cleaned_df, measures)
        model = FeatureModel.fit(train_df.selectExpr(*map(quoted, measures)), settings)
        features_df = stage(model.apply(spread(train_df, FLOW_ID)))
        fill_values = compute_feature_fill_values(
            features_df, features_df.drop(*train_df.drop(*measures).columns).columns
        )
        return cls(list(measures), cleaner, model, fill_values), fill_missing_values(
            features_df, fill_values
        )

    def apply(self, flows: DataFrame) -> DataFrame:
        """Replace the measures with features, keeping every row. String columns, including the label, are unchanged."""
        dropped_measures = [
            name for name in self.cleaner.dropped_columns if name in self.measures
        ]
        cleaned_df = replace(
            self.cleaner, dropped_columns=dropped_measures, text_fills={}
        ).apply(flows, keep_all_rows=True)
        return fill_missing_values(
            self.features.apply(_restore_dropped_measures(cleaned_df, self.measures)),
            self.fills,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write all pipeline artifacts to a new directory."""
        self.cleaner.save(spark, path)
        self.features.save(spark, path)
        files.write_json(
            spark,
            f"{path}/fills.json",
            {"measures": self.measures, "fills": self.fills},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessing":
        """Load a pipeline written by :meth:`save`."""
        if missing_artifacts := [
            name
            for name in _ARTIFACT_NAMES
            if not files.exists(spark, f"{path}/{name}")
        ]:
            raise MissingInputError(
                f"The preprocessing in {path} lacks {', '.join(missing_artifacts)}"
            )
        metadata = files.read_json(spark, f"{path}/fills.json")
        return cls(
            metadata["measures"],
            Cleaner.load(spark, path),
            FeatureModel.load(spark, path),
            metadata["fills"],
        )
