"""Streaming jobs that score single-prediction requests and check them for drift."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession

from flowsift.functions.sql import text
from flowsift.models.serving import ServingModel
from flowsift.operators import requests
from flowsift.operators.drift import with_drift_flags
from flowsift.plans.serving import RESPONSE_COLUMNS, SCORED_LOG_SCHEMA, log_rows
from flowsift.runtime import collect_bounded, concurrently, create_small_table
from flowsift.schema import REQUEST_SCHEMA
from flowsift.sources.model_store import DEFAULT_VERSION, ModelStore, open_store
from flowsift.sources.output import Output
from flowsift.sources.tables import read_table
from flowsift.streaming.runner import BatchTable, StreamRunner, stream_new_requests

__all__ = ["stream_score_requests", "stream_model_reload", "stream_drift_flags"]

SCORING_INTERVAL_SECONDS = 10


def _stream_validated_single_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate(
        stream_new_requests(
            spark, data_dir, requests.is_handled_with(requests.SINGLE_ENDPOINT)
        )
    )


def _serve(
    data_dir: str, score: Callable[[DataFrame], DataFrame], runner: StreamRunner
) -> DataFrame:
    spark = runner.output.spark
    prediction_log = BatchTable(runner.output, "prediction_log", SCORED_LOG_SCHEMA)
    quarantine = BatchTable(
        runner.output, "quarantine", f"{REQUEST_SCHEMA}, reason string"
    )

    def process_batch(validated_df: DataFrame, batch_no: int) -> None:
        concurrently(
            spark,
            lambda: prediction_log.append(
                score(requests.single_features(validated_df)), batch_no
            ),
            lambda: quarantine.append(requests.rejected(validated_df), batch_no),
        )

    runner.each_batch(_stream_validated_single_requests(spark, data_dir), process_batch)
    return prediction_log.read().select(*RESPONSE_COLUMNS)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    version: str = DEFAULT_VERSION,
    registry_dir: str | None = None,
    follow: bool = False,
    interval_seconds: int = SCORING_INTERVAL_SECONDS,
) -> DataFrame:
    """Score incoming requests and append each to ``prediction_log`` exactly once; invalid ones go to ``quarantine``."""
    model = open_store(spark, data_dir, registry_dir).load(version)
    return _serve(
        data_dir,
        partial(log_rows, model),
        StreamRunner(Output(spark, output_dir), follow, interval_seconds),
    )


class _ReloadingScorer:
    """Scores each request with the model version that was active when it was received.

    Reload events and stored versions are refreshed for every micro-batch. A reload of a version missing from the
    store fails: the active model is unchanged and the event is recorded in the ``failed_reloads`` report.
    """

    def __init__(
        self, data_dir: str, store: ModelStore, first_version: str, output: Output
    ):
        self.data_dir = data_dir
        self.store = store
        self.first_version = first_version
        self.output = output
        self.successful: list[Row] = []
        self.failed: list[Row] = []
        self.models: dict[str, ServingModel] = {}

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        self._take_up_orders()
        routed_df = requests_df.selectExpr(
            "*", f"{self._version_in_service()} AS version"
        )
        versions = sorted(
            version for (version,) in routed_df.select("version").distinct().collect()
        )
        loaders = {
            version: partial(self.store.load, version)
            for version in versions
            if version not in self.models
        }
        self.models |= zip(loaders, concurrently(self.output.spark, *loaders.values()))
        dfs = [
            log_rows(
                self.models[version], routed_df.filter(f"version = {text(version)}")
            )
            for version in versions
        ]
        return reduce(
            DataFrame.union,
            dfs or [create_small_table(self.output.spark, [], SCORED_LOG_SCHEMA)],
        )

    def _version_in_service(self) -> str:
        version_exprs = [
            f"if(received_at >= TIMESTAMP_NTZ '{event.reloaded_at}', {text(event.model_version)}, NULL)"
            for event in reversed(self.successful)
        ]
        return f"coalesce({', '.join([*version_exprs, text(self.first_version)])})"

    def _take_up_orders(self) -> None:
        """Split reload events into successful and failed, and evict newly reloaded versions from the model cache."""
        df = read_table(self.output.spark, self.data_dir, "model_reloads")
        events = sorted(
            collect_bounded(
                df.select("reloaded_at", "reload_id", "model_version"), "reload orders"
            )
        )
        stored_versions = self.store.versions()
        successful = [
            event for event in events if event.model_version in stored_versions
        ]
        failed = [
            event for event in events if event.model_version not in stored_versions
        ]
        for event in set(successful) - set(self.successful):
            self.models.pop(event.model_version, None)
        if failed != self.failed:
            self.output.write_report("failed_reloads", {"orders": failed})
        self.successful, self.failed = successful, failed


def stream_model_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_version: str = DEFAULT_VERSION,
    registry_dir: str | None = None,
    follow: bool = False,
    interval_seconds: int = SCORING_INTERVAL_SECONDS,
) -> DataFrame:
    """Score incoming requests, applying the version switches and rollbacks in ``model_reloads``."""
    output = Output(spark, output_dir)
    scorer = _ReloadingScorer(
        data_dir, open_store(spark, data_dir, registry_dir), first_version, output
    )
    return _serve(data_dir, scorer, StreamRunner(output, follow, interval_seconds))


def stream_drift_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    version: str = DEFAULT_VERSION,
    registry_dir: str | None = None,
    follow: bool = False,
    interval_seconds: int = SCORING_INTERVAL_SECONDS,
) -> DataFrame:
    """Flag each request's features that deviate from the baseline, and append the flags to ``drift_flags.parquet``."""
    baselines = open_store(spark, data_dir, registry_dir).baselines(version)
    flags_df = with_drift_flags(
        requests.single_features(_stream_validated_single_requests(spark, data_dir)),
        baselines,
    )
    runner = StreamRunner(Output(spark, output_dir), follow, interval_seconds)
    return runner.append_to("drift_flags", flags_df.drop("received_at", "features"))
