"""DuckDB SQL for the expected final results of streaming jobs that have no batch equivalent."""

from flowsift.plans.monitoring_sql import (
    ACCURACY_CHECK,
    LATENCY_METRICS,
    DEDUPLICATED_LOG,
    baseline_drift_sql,
)
from flowsift.plans.serving_sql import (
    FIRST_VERSION,
    serving_ctes,
    single_predictions_sql,
)

PREDICTIONS_ACROSS_RELOADS = single_predictions_sql(f"""coalesce((
    SELECT arg_max(orders.model_version, (reloaded_at, reload_id))
    FROM model_reloads orders JOIN model_versions USING (model_version) WHERE reloaded_at <= received_at
), {FIRST_VERSION})""")

DEVIATING_FEATURES = f"""
    {serving_ctes(FIRST_VERSION, '/predict')}
    SELECT request_id, n_checked, len(deviating)::INT AS n_deviating, deviating, drift_warning
    FROM served JOIN flags USING (id)"""

LATENCY_BY_VERSION = f"""
    SELECT model_version, count(*)::INT AS window_size, min(logged_at) AS window_start, max(logged_at) AS window_end,
           {LATENCY_METRICS}
    FROM (SELECT * FROM ({DEDUPLICATED_LOG}) WHERE isfinite(latency_ms)
          QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY logged_at DESC, request_id DESC) <= 1000)
    GROUP BY model_version"""

DRIFT_MONITOR_ALERTS = f"""
    WITH accuracy AS ({ACCURACY_CHECK})
    SELECT alert, (SELECT count(DISTINCT request_id) FROM prediction_log) AS n_requests,
           statistic, raised IS TRUE AS raised
    FROM (SELECT 'covariate_drift' AS alert, max(drift_fraction) AS statistic, max(overall_drift) AS raised
          FROM ({baseline_drift_sql(50)})
          UNION ALL SELECT 'label_anomaly', max(benign_fraction), max(anomaly_flag) FROM accuracy
          UNION ALL SELECT 'concept_drift', max(chi2), max(concept_drift) FROM accuracy)"""
