"""Streaming jobs that update monitoring tables and alerts from the prediction log. Late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession

from flowsift.operators import monitoring
from flowsift.plans.monitoring import report_alerts
from flowsift.runtime import create_small_table
from flowsift.sources.output import Output
from flowsift.streaming.runner import StreamRunner, stream_new_log_rows

__all__ = ["stream_log_append", "stream_hourly_activity", "stream_monitor_alerts"]

_IS_LABELLED = "label IS NOT NULL"


def stream_log_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: bool = False,
    interval_seconds: int = 10,
) -> DataFrame:
    """Store each logged request once, in the append-only table ``prediction_log.parquet``."""
    runner = StreamRunner(Output(spark, output_dir), follow, interval_seconds)
    return runner.append_to("prediction_log", stream_new_log_rows(spark, data_dir))


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: bool = False,
    interval_seconds: int = 30,
) -> DataFrame:
    """Upsert prediction, drift, confidence and latency metrics per hour and label into ``hourly_activity``."""
    runner = StreamRunner(Output(spark, output_dir), follow, interval_seconds)
    activity = monitoring.hourly_activity(
        stream_new_log_rows(spark, data_dir, _IS_LABELLED)
    )
    return runner.keep_current(
        "hourly_activity", activity, ["hour_start", "label"], part="date(hour_start)"
    )


def stream_monitor_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hours: int = 24,
    follow: bool = False,
    interval_seconds: int = 300,
) -> DataFrame:
    """Evaluate alerts for each ``hours``-hour window and update the ``windows`` table and ``alerts`` report.

    The state holds one row per window, and every micro-batch re-evaluates all windows. A late row therefore updates
    both its own window and the next one.
    """
    output = Output(spark, output_dir)
    health = monitoring.compute_window_health(
        stream_new_log_rows(spark, data_dir, _IS_LABELLED), hours
    )
    runner = StreamRunner(output, follow, interval_seconds)
    runner.each_batch(
        health, lambda windows, _: report_alerts(windows, hours, output), "complete"
    )
    if not output.has("windows"):
        return monitoring.with_alerts(
            create_small_table(spark, [], health.schema.toDDL()), hours
        )
    return output.read_table("windows")
