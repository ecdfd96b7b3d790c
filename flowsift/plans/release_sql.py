"""DuckDB SQL equivalents of the :mod:`release` jobs that can be expressed in SQL."""

from flowsift.plans.ingestion_sql import PARSED_LINES
from flowsift.plans.shared_sql import unpivot_finite_sql
from flowsift.plans.serving_sql import FOREST_PREDICTIONS, PARSED_REQUESTS
from flowsift.plans.shared_sql import render_per_column

REFRESHED_BASELINES = f"""
    SELECT 'v1' AS model_version, feature, round(avg(x), 6) AS mean, round(coalesce(stddev_samp(x), 0), 6) AS std,
           round(min(x), 6) AS min_value, round(max(x), 6) AS max_value, count(*) AS n
    FROM {unpivot_finite_sql(f'({PARSED_LINES})')}
    WHERE feature IN (SELECT unnest(inputs).feature FROM model_versions WHERE model_version = 'v1')
    GROUP BY feature
    UNION ALL BY NAME
    SELECT * FROM feature_baselines WHERE model_version != 'v1'"""

STORED_VERSIONS = """
    WITH reloads AS (SELECT * FROM model_reloads SEMI JOIN model_versions USING (model_version))
    SELECT model_version, 'random forest' AS model_type, n_trees, len(inputs)::INT AS n_inputs,
           [one.feature FOR one IN inputs] AS input_features,
           [coalesce(class_names[k + 1], 'Class-' || k) FOR k IN range(n_classes)] AS class_labels,
           (SELECT max(reloaded_at) FROM reloads WHERE reloads.model_version = own.model_version) AS loaded_at,
           model_version = coalesce(
               (SELECT first(model_version ORDER BY reloaded_at DESC, reload_id DESC) FROM reloads), 'v1') AS is_serving
    FROM model_versions own JOIN (
        SELECT model_version, count(*)::INT AS n_trees, max(len(nodes[1].probabilities)) AS n_classes
        FROM forest_trees GROUP BY ALL) USING (model_version)"""

VERSION_COMPARISON = f"""
    WITH RECURSIVE {PARSED_REQUESTS.replace("sent AS (", "requested AS (")},
    cases AS (
        SELECT id, NULL::VARCHAR AS attack FROM samples WHERE endpoint = '/predict'
        UNION ALL SELECT flow_id::VARCHAR, attack FROM holdout_flows WHERE attack IS NOT NULL),
    served AS (
        SELECT model_version || ':' || id AS id, cases.id AS case_id, attack, model_version FROM cases, model_versions),
    sent AS (
        SELECT served.id, feature, x FROM served JOIN (
            FROM requested UNION ALL
            SELECT flow_id::VARCHAR, unnest([{render_per_column("{{feature: '{c}', x: {x}}}")}], recursive := true)
            FROM holdout_flows) given ON given.id = case_id),
    {FOREST_PREDICTIONS},
    answers AS (
        SELECT *, max(label) FILTER (model_version = 'v1') OVER (PARTITION BY case_id) AS usual
        FROM served JOIN predictions USING (id)),
    class_scores AS (
        SELECT model_version, count(*) FILTER (attack = label) / count(*) AS f1
        FROM (SELECT *, unnest([attack, label]) AS name FROM answers WHERE attack IS NOT NULL)
        GROUP BY model_version, name)
    SELECT model_version, model_version = 'v1' AS is_production, count(attack) AS n_test,
           avg((attack = label)::INT) AS accuracy, any_value(mean_f1) AS macro_f1,
           macro_f1 - any_value(to_match) AS f1_gain, round(f1_gain, 9) >= 0 AS passes,
           count(*) - n_test AS n_requests, count(*) FILTER (attack IS NULL AND label != usual) AS n_changed
    FROM answers JOIN (SELECT model_version, avg(f1) AS mean_f1 FROM class_scores GROUP BY ALL) USING (model_version),
         (SELECT avg(f1) AS to_match FROM class_scores WHERE model_version = 'v1')
    GROUP BY model_version"""
