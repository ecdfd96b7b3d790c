"""Continuous monitoring for covariate drift, label anomalies and concept drift."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowsift.operators import monitoring, prediction_log
from flowsift.plans.monitoring import (
    load_input_baselines,
    report_accuracy,
    report_drift,
)
from flowsift.runtime import concurrently, create_small_table
from flowsift.sources.model_store import DEFAULT_VERSION, ModelStore, open_store
from flowsift.sources.output import Output
from flowsift.streaming.runner import BatchTable, StreamRunner, stream_new_log_rows

__all__ = ["stream_drift_watch"]

logger = logging.getLogger(__name__)

MIN_MONITORED_REQUESTS = 50
ALERT_SCHEMA = "alert string, n_requests bigint, statistic double, raised boolean"
_OUTCOME_SCHEMA = "logged_at timestamp_ntz, label string, confidence double, latency_ms double, n bigint"


class Alert(NamedTuple):
    """The status of one alert after a check. ``statistic`` is None when there is insufficient data."""

    alert: str
    n_requests: int
    statistic: float | None = None
    raised: bool = False


def _sum_value_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("feature", "value").agg(expr("sum(n) AS n"))


def _compact_older_outcomes(outcomes: DataFrame) -> DataFrame:
    """Keep recent outcomes and aggregate older ones by label, as they can never re-enter the recent window."""
    flagged_df = outcomes.withColumn(
        "is_recent", monitoring.is_recent(outcomes).eqNullSafe(True)
    )
    older_by_label = flagged_df.filter("NOT is_recent").groupBy("label")
    compacted_df = older_by_label.agg(
        expr("max(logged_at) AS logged_at"), expr("sum(n) AS n")
    )
    return (
        flagged_df.filter("is_recent")
        .drop("is_recent")
        .unionByName(compacted_df, allowMissingColumns=True)
    )


class DriftMonitor:
    """Checks the full request history for drift after each micro-batch.

    Each batch's JSON is parsed once into value counts. Counts and outcomes are persisted before the check, so a failed
    check loses no data: the next one covers the same rows. Both tables are compacted periodically, so the cost of a
    check depends on the number of distinct values and the last day's rows, not on how long the monitor has run.
    """

    def __init__(self, store: ModelStore, version: str, output: Output):
        self.store = store
        self.version = version
        self.output = output
        self.values = BatchTable(
            output,
            "feature_counts",
            "feature string, value double, n bigint",
            _sum_value_counts,
        )
        self.outcomes = BatchTable(
            output, "outcomes", _OUTCOME_SCHEMA, _compact_older_outcomes
        )
        self.alert_log = BatchTable(
            output, "alert_log", f"{ALERT_SCHEMA}, checked_at timestamp"
        )

    def handle(self, batch_df: DataFrame, batch_no: int) -> None:
        """Persist the value counts and outcomes of a micro-batch of log rows, then run the drift check."""
        outcomes = batch_df.selectExpr(
            "logged_at", "label", "confidence", "latency_ms", "1L AS n"
        )
        concurrently(
            self.output.spark,
            lambda: self.values.append(
                prediction_log.feature_counts(batch_df), batch_no
            ),
            lambda: self.outcomes.append(outcomes, batch_no),
        )
        try:
            alerts = self.output.write_table("last_check", self.check())
        except Exception as error:
            logger.exception("The check after batch %d failed", batch_no)
            self.output.write_report(
                "failed_checks", {"batch_no": batch_no, "error": str(error)}
            )
            self.output.write_table("last_check", self.no_verdicts())
        else:
            self.alert_log.append(
                alerts.filter("raised").selectExpr(
                    "*", "current_timestamp() AS checked_at"
                ),
                batch_no,
            )

    def _n_requests(self) -> int:
        return self.outcomes.read().selectExpr("coalesce(sum(n), 0)").first()[0]

    def no_verdicts(self, raised: bool | None = None) -> DataFrame:
        """Return the three alerts with null statistics. A null ``raised`` indicates a failed check."""
        n = self._n_requests()
        names = ("covariate_drift", "label_anomaly", "concept_drift")
        return create_small_table(
            self.output.spark, [(name, n, None, raised) for name in names], ALERT_SCHEMA
        )

    def check(self) -> DataFrame:
        """Write the drift and accuracy reports and return the status of the three alerts."""
        outcomes = self.outcomes.read()
        baselines = load_input_baselines(self.store, self.version)
        n = self._n_requests()
        label_counts = monitoring.count_labels(
            outcomes.filter("label IS NOT NULL"), monitoring.is_recent(outcomes), "n"
        )
        features, accuracy = concurrently(
            self.output.spark,
            lambda: report_drift(
                self.values.read(),
                n,
                self.version,
                baselines,
                MIN_MONITORED_REQUESTS,
                self.output,
            ),
            lambda: report_accuracy(label_counts, self.output),
        )
        alerts = [
            Alert(
                "covariate_drift",
                n,
                *(
                    (features[0].drift_fraction, features[0].overall_drift)
                    if features
                    else ()
                ),
            ),
            Alert(
                "label_anomaly",
                n,
                *(
                    (accuracy.benign_fraction, accuracy.anomaly_flag)
                    if accuracy
                    else ()
                ),
            ),
            Alert(
                "concept_drift",
                n,
                *((accuracy.chi2, bool(accuracy.concept_drift)) if accuracy else ()),
            ),
        ]
        return create_small_table(self.output.spark, alerts, ALERT_SCHEMA)


def stream_drift_watch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    version: str = DEFAULT_VERSION,
    registry_dir: str | None = None,
    follow: bool = False,
    interval_seconds: int = 60,
) -> DataFrame:
    """Monitor the prediction log stream for drift and return the result of the latest check.

    Each check writes the ``drift`` and ``accuracy`` reports and appends raised alerts to ``alert_log``. A failed
    check is recorded in ``failed_checks`` and sets ``raised`` to null, but does not stop the stream.
    """
    output = Output(spark, output_dir)
    monitor = DriftMonitor(open_store(spark, data_dir, registry_dir), version, output)
    StreamRunner(output, follow, interval_seconds).each_batch(
        stream_new_log_rows(spark, data_dir), monitor.handle
    )
    return (
        output.read_table("last_check")
        if output.has("last_check")
        else monitor.no_verdicts(raised=False)
    )
