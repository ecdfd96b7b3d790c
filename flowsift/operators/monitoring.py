"""Health metrics for the scoring service, computed from its predictions.

``predictions`` has one labelled row per request. :func:`hourly_activity` and :func:`compute_window_health` accept
both batch and streaming DataFrames.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, window

from flowsift.functions.numeric import finite
from flowsift.functions.special import chi_square_tail
from flowsift.functions.sql import number, text
from flowsift.operators import prediction_log
from flowsift.operators.drift import SIGNIFICANCE
from flowsift.schema import BENIGN

RECENT_HOURS = 24
MAX_DASHBOARD_HOURS = 168
LATENCY_WINDOW = 1000
MIN_RECENT_PREDICTIONS = 10
# 80% of requests are expected to be benign; a share below 70% of that baseline is an anomaly.
MIN_BENIGN_SHARE = 0.56
# SQL condition for each alert, evaluated on the current and previous window.
ALERT_RULES = {
    "confidence_drop": "previous_confidence - avg_confidence > 0.1D",
    "latency_spike": "avg_latency_ms > 2 * previous_latency_ms",
    "attack_surge": "attack_share > 0.5D",
    "high_drift_rate": "drift_rate > 0.3D",
}
ACCURACY_SCHEMA = (
    "recent_samples bigint, older_samples bigint, benign_fraction double, anomaly_flag boolean, chi2 double, "
    "dof int, p_value double, concept_drift boolean, avg_confidence double, avg_latency_ms double"
)

_COUNT_EXPRS = ("count(*) AS predictions", "count_if(drift_warning) AS drift_flags")
_AVERAGE_EXPRS = (
    f"avg({finite('confidence')}) AS avg_confidence",
    f"avg({finite('latency_ms')}) AS avg_latency_ms",
)


class AccuracyCheck(NamedTuple):
    """Comparison of recent and older predictions. The chi-square fields are None if there is nothing to compare."""

    recent_samples: int
    older_samples: int
    benign_fraction: float
    anomaly_flag: bool
    chi2: float | None
    dof: int | None
    p_value: float | None
    concept_drift: bool | None
    avg_confidence: float | None
    avg_latency_ms: float | None


def is_recent(log_df: DataFrame, hours: float = RECENT_HOURS) -> Column:
    """Return a predicate for rows logged within ``hours`` of the latest labelled row in ``log_df``."""
    cutoff_df = log_df.filter("label IS NOT NULL").selectExpr(
        f"max(logged_at) - INTERVAL 1 HOUR * {number(hours)}"
    )
    return col("logged_at") >= cutoff_df.scalar()


def compute_service_counters(
    log_df: DataFrame, window_size: int = LATENCY_WINDOW
) -> DataFrame:
    """Return one row of request counters, with the mean and p95 latency of the latest ``window_size`` requests."""
    latency_df = log_df.filter(prediction_log.HAS_LATENCY).select(
        "request_id", "logged_at", "latency_ms"
    )
    latencies = prediction_log.get_latest_requests(latency_df, window_size).selectExpr(
        "sort_array(collect_list(latency_ms))"
    )
    counters = prediction_log.deduplicate_requests(
        log_df, "prediction", "drift_warning"
    ).selectExpr(
        "count(*) AS total_requests",
        "count(prediction) AS successful_predictions",
        "count_if(prediction IS NULL) AS failed_predictions",
        "count_if(drift_warning) AS drift_warnings",
    )
    return counters.withColumn("latencies", latencies.scalar()).selectExpr(
        *counters.columns,
        "size(latencies) AS window_size",
        "aggregate(latencies, 0D, (total, each) -> total + each) / greatest(size(latencies), 1) AS avg_latency_ms",
        "coalesce(get(latencies, int(size(latencies) * 95 div 100)), 0D) AS p95_latency_ms",
    )


def hourly_activity(predictions: DataFrame) -> DataFrame:
    """Aggregate counts and averages by clock hour and label."""
    hourly_df = predictions.groupBy(window("logged_at", "1 hour"), "label").agg(
        *map(expr, _COUNT_EXPRS + _AVERAGE_EXPRS)
    )
    return hourly_df.selectExpr("window.start AS hour_start", "* EXCEPT (window)")


def compute_window_health(predictions: DataFrame, hours: int = 24) -> DataFrame:
    """Compute volume, averages, attack share and drift rate per tumbling window of ``hours``.

    Whole-day windows start at midnight UTC.
    """
    windowed_df = predictions.groupBy(window("logged_at", f"{hours} hours")).agg(
        expr("count(*) AS predictions"),
        *map(expr, _AVERAGE_EXPRS),
        expr(f"count_if(label != {text(BENIGN)}) / count(*) AS attack_share"),
        expr("count_if(drift_warning) / count(*) AS drift_rate"),
    )
    return windowed_df.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )


def with_alerts(health_df: DataFrame, hours: int = 24) -> DataFrame:
    """Evaluate :data:`ALERT_RULES` for each window from :func:`compute_window_health`.

    Whole-day windows are identified by their start date, ``window_day``, and all others by ``window_start``.
    """
    previous_df = health_df.selectExpr(
        "window_end AS window_start",
        "avg_confidence AS previous_confidence",
        "avg_latency_ms AS previous_latency_ms",
    )
    return health_df.join(previous_df, "window_start", "left").selectExpr(
        "window_start" if hours % 24 else "date(window_start) AS window_day",
        *health_df.drop("window_start", "window_end").columns,
        *[f"coalesce({rule}, false) AS {alert}" for alert, rule in ALERT_RULES.items()],
    )


def validate_window_hours(hours: int) -> None:
    """Raise ``ValueError`` if ``hours`` is outside the range the dashboard supports."""
    if not 1 <= hours <= MAX_DASHBOARD_HOURS:
        raise ValueError(
            f"The dashboard window must be 1 to {MAX_DASHBOARD_HOURS} hours; got {hours}"
        )


def build_dashboard(log_df: DataFrame, hours: int = RECENT_HOURS) -> DataFrame:
    """Aggregate counts and averages for the full log, its last ``hours``, and each label and hour in that window."""
    validate_window_hours(hours)
    panels_expr = """array(struct('total', 'all'), struct('window', 'all'), struct('label', label || ''),
                      struct('hour', left(string(logged_at), 13) || ':00'))"""
    flagged_df = prediction_log.predictions(log_df).withColumn(
        "is_recent", is_recent(log_df, hours)
    )
    panels_df = flagged_df.selectExpr(
        "*", f"inline(slice({panels_expr}, 1, if(is_recent, 4, 1))) AS (panel, bucket)"
    )
    window_total_expr = "sum(if(panel = 'window', predictions, 0)) OVER ()"
    return (
        panels_df.groupBy("panel", "bucket")
        .agg(*map(expr, _COUNT_EXPRS + _AVERAGE_EXPRS))
        .selectExpr(
            "* EXCEPT (avg_confidence, avg_latency_ms)",
            f"if(panel = 'total', NULL, predictions / {window_total_expr}) AS window_share",
            "avg_confidence",
            "avg_latency_ms",
        )
    )


def count_labels(
    predictions: DataFrame, recent_condition: Column, older_weight: str = "1L"
) -> DataFrame:
    """Count ``recent_n`` and ``older_n`` predictions per label, with the sums and counts for the recent averages.

    ``older_weight`` is a SQL expression for the number of predictions each older row represents.
    """
    agg_exprs = [
        expr(
            f"{agg_func}({finite(name)}) FILTER (WHERE is_recent) AS {name}_{agg_func}"
        )
        for name in ("confidence", "latency_ms")
        for agg_func in ("sum", "count")
    ]
    return (
        predictions.withColumn("is_recent", recent_condition)
        .groupBy("label")
        .agg(
            expr("count_if(is_recent) AS recent_n"),
            expr(f"sum(if(is_recent, 0L, {older_weight})) AS older_n"),
            *agg_exprs,
        )
    )


def compute_label_shares(label_counts: DataFrame) -> DataFrame:
    """Compute each label's share of the recent and older windows from the output of :func:`count_labels`."""
    share_exprs = [
        f"try_divide({period}_n, sum({period}_n) OVER ()) AS {period}_share"
        for period in ("recent", "older")
    ]
    return label_counts.selectExpr("label", "recent_n", "older_n", *share_exprs)


def check_accuracy(label_counts: DataFrame) -> AccuracyCheck | None:
    """Test the output of :func:`count_labels` for label drift. Return None if there are too few recent predictions.

    Add-one smoothing of observed and expected counts keeps the statistic finite when a label is in only one window.
    """
    expected_expr = "try_divide(older_n, sum(older_n) OVER ()) * sum(recent_n) OVER () + 1 AS expected"
    n_labels, n_recent, n_older, n_benign, chi2, *averages = (
        label_counts.selectExpr("*", expected_expr)
        .selectExpr(
            "count(*)",
            "coalesce(sum(recent_n), 0)",
            "sum(older_n)",
            f"sum(if(label = {text(BENIGN)}, recent_n, 0))",
            "sum(pow(recent_n + 1 - expected, 2) / expected)",
            "try_divide(sum(confidence_sum), sum(confidence_count))",
            "try_divide(sum(latency_ms_sum), sum(latency_ms_count))",
        )
        .first()
    )
    if n_recent < MIN_RECENT_PREDICTIONS:
        return None
    chi2_result = (None,) * 4
    if n_older and n_labels > 1:
        p_value = round(chi_square_tail(chi2, n_labels - 1), 6)
        chi2_result = chi2, n_labels - 1, p_value, p_value < SIGNIFICANCE
    return AccuracyCheck(
        n_recent,
        n_older,
        n_benign / n_recent,
        n_benign / n_recent < MIN_BENIGN_SHARE,
        *chi2_result,
        *averages,
    )
