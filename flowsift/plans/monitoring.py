"""Monitoring jobs over the scoring service's prediction log. All jobs deduplicate replayed requests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from flowsift.errors import MissingInputError
from flowsift.functions.sql import array
from flowsift.operators import drift, monitoring, prediction_log
from flowsift.runtime import checkpoint, collect_bounded, create_small_table, spread
from flowsift.schema import measure_columns
from flowsift.sources.model_store import DEFAULT_VERSION, ModelStore, open_store
from flowsift.sources.output import Output
from flowsift.sources.tables import read_table

__all__ = [
    "parse_logged_features",
    "flagged_predictions",
    "log_tail",
    "service_metrics",
    "dashboard_tables",
    "hourly_activity",
    "label_shift",
    "accuracy_report",
    "monitor_alerts",
    "psi_drift",
    "ks_drift",
    "drift_report",
    "search_prediction_log",
]

MIN_DRIFT_REQUESTS = 100
DRIFT_SCHEMA = (
    "feature string, n bigint, psi double, severity string, ks_stat double, ks_p double, drifted boolean, "
    "prod_mean double, train_mean double, drift_fraction double, overall_drift boolean"
)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _select_request_features(log: DataFrame, *columns: str) -> DataFrame:
    """Select each request's JSON features, deduplicated and repartitioned for parallel parsing."""
    return spread(
        log.select("request_id", *columns, "features_json"), "request_id"
    ).distinct()


def parse_logged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the logged JSON feature maps into one row per request and feature."""
    logged_features = prediction_log.explode_logged_features(
        _select_request_features(_log(spark, data_dir), "logged_at")
    )
    return logged_features.select("request_id", "feature", "logged_at", "feature_value")


def flagged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the predictions that raised a drift warning."""
    return prediction_log.deduplicate_requests(
        _log(spark, data_dir).filter("drift_warning"),
        "logged_at",
        "label",
        "confidence",
    )


def log_tail(
    spark: SparkSession, data_dir: str, *, size: int = 200, hours: int | None = None
) -> DataFrame:
    """Return the latest requests, including failures, optionally limited to the log's last ``hours``."""
    log = _log(spark, data_dir).drop("features_json")
    return prediction_log.get_latest_requests(
        log if hours is None else prediction_log.filter_recent_hours(log, hours), size
    )


def search_prediction_log(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = monitoring.RECENT_HOURS,
    label: str | None = "SynFlood",
    model_version: str | None = None,
    drift_warning: bool | None = None,
    page_size: int = 200,
) -> DataFrame:
    """Return all matching requests from the log's last ``hours`` (1 to 168), ranked newest first with page numbers.

    Filters use exact matching; pass None to disable a filter.
    """
    monitoring.validate_window_hours(hours)
    matches = prediction_log.filter_recent_hours(_log(spark, data_dir), hours)
    for name, value in {
        "label": label,
        "model_version": model_version,
        "drift_warning": drift_warning,
    }.items():
        if value is not None:
            matches = matches.filter(col(name) == value)
    return prediction_log.rank_by_recency(matches).selectExpr(
        "*", f"(place - 1) div {int(page_size)} + 1 AS page"
    )


def service_metrics(
    spark: SparkSession, data_dir: str, *, window: int = monitoring.LATENCY_WINDOW
) -> DataFrame:
    """Count requests, failures and drift warnings, and compute latency over the latest ``window`` requests."""
    return monitoring.compute_service_counters(_log(spark, data_dir), window)


def dashboard_tables(
    spark: SparkSession, data_dir: str, *, hours: int = monitoring.RECENT_HOURS
) -> DataFrame:
    """Build dashboard data: totals, plus breakdowns by label and by hour for the last ``hours`` (1 to 168)."""
    return monitoring.build_dashboard(_log(spark, data_dir), hours)


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predictions, drift flags, confidence and latency by hour and label over the full log."""
    return monitoring.hourly_activity(prediction_log.predictions(_log(spark, data_dir)))


def _count_labels(log: DataFrame, hours: int) -> DataFrame:
    return monitoring.count_labels(
        prediction_log.predictions(log), monitoring.is_recent(log, hours)
    )


def label_shift(
    spark: SparkSession, data_dir: str, *, hours: int = monitoring.RECENT_HOURS
) -> DataFrame:
    """Compare the label distribution of the last ``hours`` with that of earlier predictions."""
    return monitoring.compute_label_shares(_count_labels(_log(spark, data_dir), hours))


def report_accuracy(
    label_counts: DataFrame, output: Output
) -> monitoring.AccuracyCheck | None:
    """Check recent labels and write the ``accuracy`` report. If there is no result, its status gives the reason."""
    label_counts = checkpoint(label_counts)
    check = monitoring.check_accuracy(label_counts)
    shares = collect_bounded(monitoring.compute_label_shares(label_counts), "labels")
    if check is None:
        output.write_report(
            "accuracy", {"status": "too_few_recent_rows" if shares else "log_empty"}
        )
    else:
        recent_shares = {
            row.label: row.recent_share for row in sorted(shares) if row.recent_n
        }
        output.write_report(
            "accuracy",
            {"status": "ok", **check._asdict(), "recent_label_shares": recent_shares},
        )
    return check


def accuracy_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hours: int = monitoring.RECENT_HOURS,
) -> DataFrame:
    """Check the last ``hours`` of predictions for a drop in benign traffic and for label distribution shift."""
    output, check = Output(spark, output_dir), None
    try:
        log = _log(spark, data_dir)
    except MissingInputError as error:
        output.write_report("accuracy", {"status": "log_missing", "error": str(error)})
    else:
        check = report_accuracy(_count_labels(log, hours), output)
    return create_small_table(
        spark, [check] if check else [], monitoring.ACCURACY_SCHEMA
    )


def report_alerts(health: DataFrame, hours: int, output: Output) -> DataFrame:
    """Evaluate alert rules per window, then write the ``windows`` table and an ``alerts`` report of those raised."""
    windows = output.write_table("windows", monitoring.with_alerts(health, hours))
    alerts_expr = array(
        f"if({alert}, '{alert}', NULL)" for alert in monitoring.ALERT_RULES
    )
    window_alerts = windows.selectExpr(
        f"string({windows.columns[0]}) AS window",
        f"array_compact({alerts_expr}) AS alerts",
    )
    alert_rows = collect_bounded(
        window_alerts.filter("size(alerts) > 0"), "windows with alerts"
    )
    output.write_report(
        "alerts", {"window_hours": hours, "raised": dict(sorted(alert_rows))}
    )
    return windows


def monitor_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hours: int = 24,
) -> DataFrame:
    """Compare each ``hours`` window with the previous one, and raise confidence, latency, attack and drift alerts."""
    health = monitoring.compute_window_health(
        prediction_log.predictions(_log(spark, data_dir)), hours
    )
    return report_alerts(checkpoint(health), hours, Output(spark, output_dir))


def _load_training_and_serving_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = read_table(spark, data_dir, "flows")
    measures = measure_columns(flows)
    serving_counts = prediction_log.feature_counts(
        _select_request_features(_log(spark, data_dir))
    )
    return drift.align_value_counts(
        drift.compute_value_counts(flows, measures),
        drift.filter_features(serving_counts, measures),
    )


def psi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index between the training flows and the logged requests."""
    return drift.population_stability(
        _load_training_and_serving_counts(spark, data_dir)
    )


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test per feature between the training flows and the logged requests."""
    return drift.kolmogorov_smirnov(_load_training_and_serving_counts(spark, data_dir))


def load_input_baselines(store: ModelStore, version: str) -> dict[str, drift.Baseline]:
    """Load the baselines for a model version's input measures, skipping measures without one."""
    baselines = store.baselines(version)
    return (
        {name: baselines[name] for name in store.measures(version) if name in baselines}
        if baselines
        else {}
    )


def report_drift(
    serving_counts: DataFrame,
    n_requests: int,
    version: str,
    baselines: Mapping[str, drift.Baseline],
    min_requests: int,
    output: Output,
) -> list[Row]:
    """Test ``serving_counts`` and write the ``drift`` report. If there is no result, its status gives the reason."""
    report = {"model_version": version, "n_requests": n_requests}
    drift_rows = []
    if not baselines:
        report["status"] = "baseline_missing"
    elif n_requests < min_requests:
        report["status"] = "too_few_requests"
    elif drift_rows := sorted(
        drift.detect_baseline_drift(serving_counts, baselines).collect()
    ):
        summary = {
            "drift_fraction": drift_rows[0].drift_fraction,
            "overall_drift": drift_rows[0].overall_drift,
        }
        report |= {"status": "ok", **summary, "features": drift_rows}
    else:
        report["status"] = "too_few_values"
    output.write_report("drift", report)
    return drift_rows


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    version: str = DEFAULT_VERSION,
    min_requests: int = MIN_DRIFT_REQUESTS,
    registry_dir: str | None = None,
) -> DataFrame:
    """Detect input drift by comparing the logged features with a model version's stored baseline."""
    output, drift_rows = Output(spark, output_dir), []
    try:
        log = _log(spark, data_dir)
    except MissingInputError as error:
        output.write_report(
            "drift",
            {"model_version": version, "status": "log_missing", "error": str(error)},
        )
    else:
        baselines = load_input_baselines(
            open_store(spark, data_dir, registry_dir), version
        )
        serving_counts = prediction_log.feature_counts(_select_request_features(log))
        drift_rows = report_drift(
            serving_counts,
            prediction_log.deduplicate_requests(log).count(),
            version,
            baselines,
            min_requests,
            output,
        )
    return create_small_table(spark, drift_rows, DRIFT_SCHEMA)
