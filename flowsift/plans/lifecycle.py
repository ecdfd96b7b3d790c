"""End-to-end pipeline from raw CSV exports to a released model with input drift monitoring."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flowsift.models import search
from flowsift.models.boosting import Boosting
from flowsift.models.classifier import FAMILIES, Learner
from flowsift.models.spark_ml import RandomForest
from flowsift.models.training_set import FOLD_COLUMNS, TrainingSet
from flowsift.operators.classes import filter_labelled
from flowsift.operators.cleaning import Cleaner, CleaningSettings
from flowsift.operators.features import FeatureSettings
from flowsift.operators.preprocessing import Preprocessing
from flowsift.operators.rebalancing import balanced_in_folds
from flowsift.operators.selection import N_SELECTED
from flowsift.plans.cleaning import clean
from flowsift.plans.ingestion import ingest_flow_csv
from flowsift.plans.monitoring import drift_report
from flowsift.plans.release import release, train_engineered_model
from flowsift.plans.selection import assess_features
from flowsift.plans.serving import score_requests
from flowsift.plans.steps import RunRecord
from flowsift.plans.training import compare_families
from flowsift.plans.tuning import MAX_TRAIN_ROWS, Tuner
from flowsift.runtime import create_small_table, temporary_stages
from flowsift.schema import EXPORT_COLUMNS, FLOW_ID, SEED, measure_columns
from flowsift.sources.model_store import ModelRegistry
from flowsift.sources.output import Output
from flowsift.sources.tables import read_table

__all__ = ["raw_flows_to_monitored_model"]

STAGES = (
    "ingest",
    "clean",
    "rebalance",
    "engineer",
    "select",
    "train",
    "tune",
    "release",
    "score",
    "check_drift",
)
# Search space that keeps forests small enough to serve, regardless of training set size.
SERVABLE_FOREST_SPACE = {
    "n_trees": (20, 40),
    "max_depth": (8, 10, 12),
    "min_leaf": (1, 4),
}


@dataclass(frozen=True)
class LifecycleSettings:
    """Configuration for each pipeline stage.

    The best of ``learners`` is tuned and released. Random forests use a grid search over ``forest_space``, boosted
    trees use ``boosting_trials`` random trials from ``boosting_space``, and other model families are not tuned. Only
    the search uses a sample, capped at ``max_search_rows``; the released model is fitted on all rows.
    """

    cleaning: CleaningSettings = CleaningSettings()
    balancing: str = "smote"
    features: FeatureSettings = FeatureSettings()
    n_selected: int = N_SELECTED
    learners: Mapping[str, Learner] = field(default_factory=lambda: dict(FAMILIES))
    folds: int = 5
    forest_space: search.Space = field(default_factory=SERVABLE_FOREST_SPACE.copy)
    boosting_space: search.Space = field(default_factory=search.BOOSTING_GRID.copy)
    boosting_trials: int = 15
    max_search_rows: int | None = MAX_TRAIN_ROWS
    version: str = "v1"
    seed: int = SEED


class StageMetric(NamedTuple):
    """Summary metric for a pipeline stage."""

    metric: str
    value: float | None


class _Lifecycle:
    """Implements each of :data:`STAGES` as a method. Stages pass results downstream through instance attributes."""

    raw: DataFrame
    cleaner: Cleaner
    flows: DataFrame
    preprocessing: Preprocessing
    fills: dict[str, float]
    data: TrainingSet
    learner: Learner

    def __init__(
        self,
        data_dir: str,
        csv_dir: str | None,
        settings: LifecycleSettings,
        output: Output,
    ):
        self.data_dir = data_dir
        self.csv_dir = csv_dir
        self.settings = settings
        self.output = output
        self.spark = output.spark
        self.released = {
            "version": settings.version,
            "registry_dir": output.path("registry"),
        }

    def _folder(self, name: str) -> Output:
        return Output(self.spark, self.output.path(name))

    def ingest(self) -> StageMetric:
        """Union the flows with the CSV exports and keep labelled rows. Export IDs are offset by the max flow ID."""
        flows = read_table(self.spark, self.data_dir, "flows")
        stage_output = self._folder("ingest")
        ingest_flow_csv(
            self.spark,
            self.data_dir,
            stage_output.folder,
            csv_dir=self.csv_dir,
            keep_keys=False,
        )
        max_flow_id = flows.selectExpr(f"coalesce(max({FLOW_ID}), 0)").first()[0]
        csv_flows = stage_output.read_table("flows").selectExpr(
            f"{max_flow_id}L + {FLOW_ID} AS {FLOW_ID}", *EXPORT_COLUMNS
        )
        self.raw = filter_labelled(flows.unionByName(csv_flows))
        return StageMetric("labelled_rows", self.raw.count())

    def clean(self) -> StageMetric:
        """Fit and apply the cleaner, which is reused for holdout flows and scoring requests."""
        cleaned, self.cleaner = clean(
            self.raw, self.settings.cleaning, self._folder("clean")
        )
        self.flows = self._folder("clean").write_table("flows", cleaned)
        return StageMetric("distinct_rows", self.flows.count())

    def rebalance(self) -> StageMetric:
        """Assign the original rows to folds, then balance the classes within each fold."""
        settings = self.settings
        measures = measure_columns(self.flows)
        balanced = balanced_in_folds(
            self.flows, measures, settings.balancing, settings.folds, settings.seed
        )
        stored = self._folder("rebalance").write_table("flows", balanced)
        self.flows = stored.selectExpr(
            "* EXCEPT (fold, is_synthetic)",
            "bigint(fold) AS deal_no",
            "NOT is_synthetic AS is_real",
        )
        return StageMetric("train_rows", self.flows.count())

    def engineer(self) -> StageMetric:
        """Fit the preprocessing and compute the engineered features."""
        measures = measure_columns(self.flows.drop(*FOLD_COLUMNS))
        self.preprocessing, self.flows = Preprocessing.fit(
            self.flows, self.cleaner, measures, self.settings.features
        )
        return StageMetric("features", len(self.preprocessing.fills))

    def select(self) -> StageMetric:
        """Select the model's input features."""
        train = self.flows.drop(*FOLD_COLUMNS)
        settings = self.settings
        assessments = assess_features(
            train, self._folder("select"), settings.n_selected, settings.seed
        )
        self.fills = {
            assessment.feature: 0.0 for assessment in assessments if assessment.selected
        }
        return StageMetric("features", len(self.fills))

    def train(self) -> StageMetric:
        """Select the model family with the best cross-validated F1, evaluated on non-synthetic rows."""
        self.data = TrainingSet.prepare(
            self.flows, fills=self.fills, seed=self.settings.seed
        )
        cv_results, _ = compare_families(
            self.data,
            self.settings.learners,
            self.settings.folds,
            self._folder("train"),
        )
        best = max(cv_results.values(), key=lambda row: row.f1_mean)
        self.learner = self.settings.learners[best.model_name]
        return StageMetric(f"cv_f1_of_{best.model_name}", best.f1_mean)

    def tune(self) -> StageMetric:
        """Tune the selected learner's hyperparameters if it is a random forest or boosting model."""
        settings = self.settings
        if not isinstance(self.learner, (RandomForest, Boosting)):
            return StageMetric("best_cv_accuracy", None)
        data = TrainingSet.prepare(
            self.flows,
            fills=self.fills,
            max_rows=settings.max_search_rows,
            seed=settings.seed,
        )
        tuner = Tuner(
            data, self.preprocessing.apply(self._holdout()), self._folder("tune")
        )
        if isinstance(self.learner, RandomForest):
            result = tuner.try_forests(
                search.every_combination(settings.forest_space), settings.folds
            )
        else:
            trials = search.random_combinations(
                settings.boosting_space, settings.boosting_trials, settings.seed
            )
            result = tuner.try_boosting(trials, settings.folds)
        tuner.publish(result)
        self.learner = replace(self.learner, **result.trials[result.best_no])
        return StageMetric("best_cv_accuracy", max(result.accuracies))

    def release(self) -> StageMetric:
        """Fit the selected model and register it with its preprocessing and drift baseline."""
        model = train_engineered_model(
            self.data, self.learner, self.settings.version, self.preprocessing, self.raw
        )
        _, accuracy = release(
            model,
            self._holdout(),
            ModelRegistry(self.spark, self.released["registry_dir"]),
        )
        return StageMetric("test_accuracy", accuracy)

    def score(self) -> StageMetric:
        """Score and log the raw requests using the standard serving job."""
        predictions = score_requests(
            self.spark, self.data_dir, self.output.path("score"), **self.released
        )
        return StageMetric("predictions", predictions.count())

    def check_drift(self) -> StageMetric:
        """Check the scoring stage's prediction log for drift against the released baseline."""
        drift_results = drift_report(
            self.spark,
            self.output.path("score"),
            self.output.path("check_drift"),
            **self.released,
        )
        return StageMetric("drifted_features", drift_results.filter("drifted").count())

    def _holdout(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "holdout_flows")


@temporary_stages()
def raw_flows_to_monitored_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    settings: LifecycleSettings = LifecycleSettings(),
) -> DataFrame:
    """Ingest, clean, rebalance, engineer, select, train, tune, release, score and check drift.

    The training data is the union of the CSV exports and the flows table. Each stage writes to its own
    subdirectory. Returns one row per stage with its summary metric.
    """
    output = Output(spark, output_dir)
    lifecycle = _Lifecycle(data_dir, csv_dir, settings, output)
    rows = []
    with RunRecord(output) as run:
        for stage_no, name in enumerate(STAGES, start=1):
            with run.step(name) as step_metadata:
                metric = getattr(lifecycle, name)()
                step_metadata.update(metric._asdict())
            rows.append((stage_no, name, *metric))
    return create_small_table(
        spark, rows, "stage_no int, stage string, metric string, value double"
    )
