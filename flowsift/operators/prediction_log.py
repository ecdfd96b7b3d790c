"""Queries over the scoring service's prediction log, where replayed requests appear as exact duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from flowsift.functions.numeric import finite
from flowsift.functions.parsing import parse_json_object, parse_json_number
from flowsift.operators.ordering import ranks
from flowsift.runtime import stage

LATEST_FIRST = "logged_at DESC, request_id DESC"
OUTCOME_COLUMNS = ("logged_at", "label", "confidence", "drift_warning", "latency_ms")
HAS_LATENCY = f"{finite('latency_ms')} IS NOT NULL"


def deduplicate_requests(log_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request, reading and shuffling only ``request_id`` and ``columns``."""
    return log_df.select("request_id", *columns).distinct()


def predictions(log_df: DataFrame) -> DataFrame:
    """Return the deduplicated outcome of each labelled request."""
    return deduplicate_requests(log_df.filter("label IS NOT NULL"), *OUTCOME_COLUMNS)


def get_latest_requests(log_df: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` requests, with their 1-based recency rank in ``place``.

    They must fall within the latest ``limit`` distinct seconds in the log, so only those rows are deduplicated.
    """
    seconds_df = log_df.groupBy(expr("date_trunc('second', logged_at)")).agg(
        expr("min(logged_at) AS start")
    )
    cutoff = seconds_df.orderBy(desc("start")).limit(limit).agg(F.min("start")).scalar()
    candidates_df = log_df.filter(col("logged_at") >= cutoff).distinct()
    latest_df = candidates_df.orderBy(desc("logged_at"), desc("request_id")).limit(
        limit
    )
    return latest_df.selectExpr(
        "*", f"row_number() OVER (ORDER BY {LATEST_FIRST}) AS place"
    )


def filter_recent_hours(log_df: DataFrame, hours: int) -> DataFrame:
    """Keep rows logged within ``hours`` of the latest row. The cutoff is a literal to enable predicate pushdown."""
    cutoff = log_df.selectExpr(
        f"string(max(logged_at) - INTERVAL {int(hours)} HOURS)"
    ).first()[0]
    return log_df.filter(
        f"logged_at >= TIMESTAMP_NTZ '{cutoff}'" if cutoff else "false"
    )


def rank_by_recency(log_df: DataFrame) -> DataFrame:
    """Deduplicate a log of any size and add ``place``, the 1-based rank in :data:`LATEST_FIRST` order."""
    # The string key sorts chronologically, because the space after the timestamp sorts before any further digit.
    sort_key_expr = "concat(string(logged_at), ' ', request_id) AS _order"
    ranked_df = ranks(
        stage(log_df.distinct().selectExpr("*", sort_key_expr)), [], "_order"
    )
    return ranked_df.selectExpr(*log_df.columns, "n_total - rank + 1 AS place")


def explode_logged_features(requests_df: DataFrame) -> DataFrame:
    """Explode ``features_json`` into one row of ``feature`` and ``feature_value`` per finite number.

    Anything other than a single complete JSON object yields no rows. For duplicate keys, the last value is used.
    """
    passthrough_cols = [name for name in requests_df.columns if name != "features_json"]
    parsed_df = requests_df.selectExpr(
        *passthrough_cols,
        f"explode(array({parse_json_object('features_json')})) AS members",
    )
    is_last_occurrence = "(entry, at) -> NOT array_contains(slice(map_keys(members), at + 2, size(members)), entry.key)"
    entries_expr = f"""if(size(array_distinct(map_keys(members))) = size(members),
                     map_entries(members), filter(map_entries(members), {is_last_occurrence}))"""
    entries_df = parsed_df.selectExpr(
        *passthrough_cols, f"inline({entries_expr}) AS (feature, member)"
    )
    values_df = entries_df.selectExpr(
        *passthrough_cols,
        "feature",
        f"explode(array({parse_json_number('member')})) AS feature_value",
    )
    return values_df.filter("feature_value IS NOT NULL")


def feature_counts(requests_df: DataFrame) -> DataFrame:
    """Count occurrences, ``n``, of each ``value`` per ``feature``. ``requests_df`` must already be deduplicated."""
    features_df = explode_logged_features(requests_df.select("features_json"))
    return features_df.groupBy("feature", expr("feature_value AS value")).agg(
        expr("count(*) AS n")
    )
