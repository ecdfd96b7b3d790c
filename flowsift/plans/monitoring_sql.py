"""DuckDB SQL equivalents of the :mod:`monitoring` jobs."""

from statistics import NormalDist

from flowsift.plans.shared_sql import unpivot_finite_sql

DEDUPLICATED_LOG = "SELECT DISTINCT * FROM prediction_log"
_LABELLED_PREDICTIONS = f"""(
    SELECT *, logged_at >= max(logged_at) OVER () - INTERVAL 24 HOURS AS is_recent
    FROM ({DEDUPLICATED_LOG}) WHERE label IS NOT NULL
)"""
_COUNT_EXPRS = "count(*) AS predictions, count(*) FILTER (drift_warning) AS drift_flags"
_AVERAGE_EXPRS = """
    avg(confidence) FILTER (isfinite(confidence)) AS avg_confidence,
    avg(latency_ms) FILTER (isfinite(latency_ms)) AS avg_latency_ms"""
LATENCY_METRICS = """
    coalesce(avg(latency_ms), 0) AS avg_latency_ms,
    coalesce(list(latency_ms ORDER BY latency_ms)[count(*) * 95 // 100 + 1], 0) AS p95_latency_ms"""

LOGGED_FEATURES = f"""
    SELECT request_id, member.key AS feature, logged_at, try_cast(member.value AS DOUBLE) AS feature_value
    FROM (SELECT *, if(json_valid(features_json), features_json, 'null')::JSON AS body FROM ({DEDUPLICATED_LOG})),
         json_each(body) member
    WHERE json_type(body) = 'OBJECT' AND member.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite(feature_value)"""

FLAGGED_PREDICTIONS = f"SELECT request_id, logged_at, label, confidence FROM ({DEDUPLICATED_LOG}) WHERE drift_warning"

LATEST_REQUESTS = f"""
    SELECT * EXCLUDE (features_json), (row_number() OVER (ORDER BY logged_at DESC, request_id DESC))::INT AS place
    FROM ({DEDUPLICATED_LOG}) QUALIFY place <= 200"""

SERVICE_COUNTERS = f"""
    SELECT *
    FROM (SELECT count(*) AS total_requests, count(prediction) AS successful_predictions,
                 count(*) - count(prediction) AS failed_predictions, count(*) FILTER (drift_warning) AS drift_warnings
          FROM ({DEDUPLICATED_LOG})),
         (SELECT count(*)::INT AS window_size, {LATENCY_METRICS}
          FROM (SELECT * FROM ({DEDUPLICATED_LOG}) WHERE isfinite(latency_ms)
                ORDER BY logged_at DESC, request_id DESC LIMIT 1000))"""

DASHBOARD_PANELS = f"""
    WITH recent AS (SELECT * FROM {_LABELLED_PREDICTIONS} WHERE is_recent)
    SELECT panel, bucket, {_COUNT_EXPRS},
           if(panel = 'total', NULL, predictions / (SELECT count(*) FROM recent)) AS window_share, {_AVERAGE_EXPRS}
    FROM (SELECT 'total' AS panel, 'all' AS bucket, * FROM {_LABELLED_PREDICTIONS}
          UNION ALL SELECT 'window', 'all', * FROM recent
          UNION ALL SELECT 'label', label, * FROM recent
          UNION ALL SELECT 'hour', strftime(logged_at, '%Y-%m-%d %H:00'), * FROM recent)
    GROUP BY panel, bucket"""

HOURLY_ACTIVITY = f"""
    SELECT date_trunc('hour', logged_at) AS hour_start, label, {_COUNT_EXPRS}, {_AVERAGE_EXPRS} FROM {_LABELLED_PREDICTIONS} GROUP BY ALL"""

LABEL_SHARES = f"""
    SELECT *, recent_n / sum(recent_n) OVER () AS recent_share, older_n / nullif(sum(older_n) OVER (), 0) AS older_share
    FROM (SELECT label, count(*) FILTER (is_recent) AS recent_n, count(*) FILTER (NOT is_recent) AS older_n
          FROM {_LABELLED_PREDICTIONS} GROUP BY label)"""

ACCURACY_CHECK = f"""
    WITH totals AS (
        SELECT sum(recent_n)::BIGINT AS recent_samples, sum(older_n)::BIGINT AS older_samples,
               sum(if(label = 'Benign', recent_share, 0)) AS benign_fraction, benign_fraction < 0.56 AS anomaly_flag,
               if(count(*) > 1, sum((recent_n + 1 - expected) ** 2 / expected), NULL) AS chi2,
               if(chi2 IS NULL, NULL, count(*) - 1)::INT AS dof
        FROM (SELECT *, older_share * sum(recent_n) OVER () + 1 AS expected FROM ({LABEL_SHARES})))
    SELECT totals.*,
           if(chi2 = 0, 1, abs(round(1 - list_sum([
               exp((dof / 2 + k) * ln(chi2 / 2) - chi2 / 2 - lgamma(dof / 2 + k + 1)) FOR k IN range(chi2::INT + 100)
           ]), 6))) AS p_value,
           p_value < 0.05 AS concept_drift, averages.*
    FROM totals, (SELECT {_AVERAGE_EXPRS} FROM {_LABELLED_PREDICTIONS} WHERE is_recent) averages
    WHERE recent_samples >= 10"""

DAILY_ALERTS = f"""
    WITH days AS (
        SELECT logged_at::DATE AS window_day, count(*) AS predictions, {_AVERAGE_EXPRS},
               avg((label != 'Benign')::INT) AS attack_share, avg((drift_warning IS TRUE)::INT) AS drift_rate
        FROM {_LABELLED_PREDICTIONS} GROUP BY ALL)
    SELECT today.*, (earlier.avg_confidence - today.avg_confidence > 0.1) IS TRUE AS confidence_drop,
           (today.avg_latency_ms > 2 * earlier.avg_latency_ms) IS TRUE AS latency_spike,
           today.attack_share > 0.5 AS attack_surge, today.drift_rate > 0.3 AS high_drift_rate
    FROM days today LEFT JOIN days earlier ON earlier.window_day = today.window_day - 1"""


def _drift_test_ctes(expected: str) -> str:
    """Build the ``stability`` (PSI) and ``shift`` (KS test) CTEs comparing ``expected`` with the logged features."""
    return f"""
        WITH pooled AS (
            SELECT feature, x, false AS is_actual FROM {expected}
            UNION ALL SELECT feature, feature_value, true FROM ({LOGGED_FEATURES})),
        sizes AS (
            SELECT feature, count(*) FILTER (NOT is_actual) AS n_expected, count(*) FILTER (is_actual) AS n_actual,
                   min(x) AS lo, max(x) AS hi, avg(x) FILTER (is_actual) AS prod_mean
            FROM pooled GROUP BY feature HAVING n_expected > 0 AND n_actual >= 10),
        sized AS (SELECT * FROM pooled JOIN sizes USING (feature)),
        bins AS (
            SELECT feature, n_expected, n_actual, if(lo = hi, 0, least(floor(10 * (x - lo) / (hi - lo)), 9)) AS bin,
                   coalesce(nullif(count(*) FILTER (NOT is_actual), 0) / n_expected, 1e-8) AS e,
                   coalesce(nullif(count(*) FILTER (is_actual), 0) / n_actual, 1e-8) AS a
            FROM sized GROUP BY feature, n_expected, n_actual, bin),
        stability AS (
            SELECT feature, n_expected, n_actual, sum((a - e) * ln(a / e)) AS psi,
                   CASE WHEN psi >= 0.2 THEN 'HIGH' WHEN psi >= 0.1 THEN 'MEDIUM' ELSE 'LOW' END AS severity
            FROM bins GROUP BY feature, n_expected, n_actual),
        distances AS (
            SELECT feature, n_expected, n_actual, max(abs(gap)) AS ks_stat,
                   ks_stat * sqrt(n_expected * n_actual / (n_expected + n_actual)) AS t
            FROM (SELECT *, count(*) FILTER (is_actual) OVER upward / n_actual
                            - count(*) FILTER (NOT is_actual) OVER upward / n_expected AS gap
                  FROM sized WINDOW upward AS (PARTITION BY feature ORDER BY x))
            GROUP BY feature, n_expected, n_actual),
        shift AS (
            SELECT * EXCLUDE (t),
                   if(t < 0.1, 1, round(2 * list_sum([
                       (-1) ** (k - 1) * exp(-2 * k * k * t * t) FOR k IN range(1, 100)
                   ]), 6)) AS ks_p,
                   ks_p < 0.05 AS drifted
            FROM distances)"""


POPULATION_STABILITY = (
    f"{_drift_test_ctes(unpivot_finite_sql())} SELECT * FROM stability"
)
KOLMOGOROV_SMIRNOV = f"{_drift_test_ctes(unpivot_finite_sql())} SELECT * FROM shift"

_INPUT_BASELINES = """(
    SELECT feature, mean, std FROM feature_baselines
    WHERE model_version = 'v1'
      AND feature IN (SELECT unnest(inputs).feature FROM model_versions WHERE model_version = 'v1')
)"""
_STANDARD_QUANTILES = [NormalDist().inv_cdf((i - 0.5) / 5000) for i in range(1, 5001)]
_NORMAL_VALUES = f"""(
    SELECT feature, mean + greatest(std, 1e-8) * z AS x
    FROM {_INPUT_BASELINES}, (SELECT unnest('{_STANDARD_QUANTILES}'::DOUBLE[]) AS z)
)"""


def baseline_drift_sql(min_requests: int) -> str:
    """Build the PSI and KS drift query against the v1 baselines. It returns no rows below ``min_requests``."""
    return f"""
        {_drift_test_ctes(_NORMAL_VALUES)}
        SELECT *, avg(drifted::INT) OVER () AS drift_fraction, drift_fraction > 0.2 AS overall_drift
        FROM (SELECT feature, sizes.n_actual AS n, psi, severity, ks_stat, ks_p, psi >= 0.2 OR ks_p < 0.05 AS drifted,
                     prod_mean, mean AS train_mean
              FROM sizes JOIN stability USING (feature) JOIN shift USING (feature)
              JOIN {_INPUT_BASELINES} USING (feature))
        WHERE (SELECT count(DISTINCT request_id) FROM prediction_log) >= {min_requests}"""


BASELINE_DRIFT = baseline_drift_sql(100)

RECENT_FLOOD_REQUESTS = f"""
    SELECT *, row_number() OVER (ORDER BY logged_at DESC, request_id DESC) AS place, (place - 1) // 200 + 1 AS page
    FROM ({DEDUPLICATED_LOG})
    WHERE label = 'SynFlood' AND logged_at >= (SELECT max(logged_at) FROM prediction_log) - INTERVAL 24 HOURS"""
