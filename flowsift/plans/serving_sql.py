"""DuckDB SQL equivalents of the :mod:`serving` jobs."""

from flowsift.plans.shared_sql import render_per_column

# ``verdicts`` has one row per request, ``samples`` one per sample of a valid request, ``sent`` one per feature value.
PARSED_REQUESTS = """
    bodies AS (
        SELECT request_id, received_at, endpoint, if(json_valid(payload), payload, 'null')::JSON AS body,
               CASE WHEN endpoint = '/predict' THEN [json_extract(body, '$.features')]
                    WHEN endpoint = '/predict/batch' AND json_type(body, '$.samples') = 'ARRAY'
                    THEN json_extract(body, '$.samples[*]') END AS items
        FROM (SELECT DISTINCT * FROM predict_requests)),
    listed AS (SELECT request_id, generate_subscripts(items, 1) - 1 AS sample_no, unnest(items) AS item FROM bodies),
    members AS (
        SELECT request_id, sample_no, member.key AS feature,
               arg_max_null(if(member.type IN ('UBIGINT', 'BIGINT', 'DOUBLE'), try_cast(member.value AS DOUBLE), NULL),
                            member.id) AS x
        FROM listed, json_each(item) member GROUP BY ALL),
    verdicts AS (
        SELECT request_id, received_at, endpoint, len(items)::INT AS total_samples,
               CASE WHEN json_type(body) != 'OBJECT' THEN 'malformed'
                    WHEN items IS NULL OR request_id IN (
                        SELECT request_id FROM listed WHERE json_type(item) IS DISTINCT FROM 'OBJECT') THEN 'bad_shape'
                    WHEN len(items) NOT BETWEEN 1 AND 1000 THEN 'batch_size'
                    WHEN request_id IN (SELECT request_id FROM members WHERE x IS NULL OR NOT isfinite(x))
                    THEN 'bad_value' END AS reason
        FROM bodies),
    samples AS (
        SELECT verdicts.*, sample_no::INT AS sample_no, request_id || '/' || sample_no AS id
        FROM verdicts JOIN listed USING (request_id) WHERE reason IS NULL),
    sent AS (SELECT id, feature, x FROM samples JOIN members USING (request_id, sample_no))"""

# Requires the ``served`` (id, model_version) and ``sent`` CTEs. Defines the ``aligned`` inputs and ``predictions``.
FOREST_PREDICTIONS = """
    model_inputs AS (
        SELECT model_version, generate_subscripts(inputs, 1) - 1 AS input_no, unnest(inputs, recursive := true)
        FROM model_versions),
    aligned AS (
        SELECT id, model_version, input_no, feature, x, (coalesce(x, 0) - center) / spread AS scaled
        FROM served JOIN model_inputs USING (model_version) LEFT JOIN sent USING (id, feature)),
    tree_nodes AS (
        SELECT model_version, tree_no, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, max_depth := 2)
        FROM forest_trees),
    walk AS (
        SELECT id, model_version, tree_no, 0 AS node_no FROM served JOIN forest_trees USING (model_version)
        UNION ALL
        SELECT id, model_version, tree_no, if(scaled <= threshold, left_no, right_no)
        FROM walk JOIN tree_nodes USING (model_version, tree_no, node_no)
        JOIN aligned USING (id, model_version, input_no)),
    class_shares AS (
        SELECT id, model_version, class_no, avg(share) AS share
        FROM (SELECT id, model_version, generate_subscripts(probabilities, 1) - 1 AS class_no,
                     unnest(probabilities) AS share
              FROM walk JOIN tree_nodes USING (model_version, tree_no, node_no) WHERE input_no = -1)
        GROUP BY ALL),
    predictions AS (
        SELECT id, prediction, coalesce(class_names[prediction + 1], 'Class-' || prediction) AS label, confidence
        FROM (SELECT id, model_version, first(class_no ORDER BY share DESC, class_no)::INT AS prediction,
                     round(max(share), 6) AS confidence
              FROM class_shares GROUP BY ALL)
        JOIN model_versions USING (model_version))"""

# Requires the ``served`` and ``sent`` CTEs. Defines ``flags``, with one row per id.
DRIFT_FLAGS = """
    flags AS (
        SELECT id, count(std)::INT AS n_checked,
               coalesce(list(feature ORDER BY feature) FILTER (std > 0 AND abs(x - mean) > 5 * std), []) AS deviating,
               5 * len(deviating) > n_checked AS drift_warning
        FROM served LEFT JOIN sent USING (id) LEFT JOIN feature_baselines USING (model_version, feature) GROUP BY id)"""


def serving_ctes(version_expr: str, endpoint: str) -> str:
    """Build a ``WITH`` clause that scores the samples sent to ``endpoint`` with model version ``version_expr``."""
    served_cte = f"served AS (SELECT *, {version_expr} AS model_version FROM samples WHERE endpoint = '{endpoint}')"
    return f"WITH RECURSIVE {PARSED_REQUESTS}, {served_cte}, {FOREST_PREDICTIONS}, {DRIFT_FLAGS}"


def single_predictions_sql(version_expr: str) -> str:
    """Build a query that scores each valid ``/predict`` request with model version ``version_expr``."""
    return f"""
        {serving_ctes(version_expr, '/predict')}
        SELECT request_id, received_at, model_version, prediction, label, confidence, drift_warning
        FROM served JOIN predictions USING (id) JOIN flags USING (id)"""


FIRST_VERSION = "'v1'"

REQUEST_VALIDATION_RESULTS = f"""
    WITH {PARSED_REQUESTS}
    SELECT request_id, endpoint, reason IS NULL AS is_valid, reason, if(is_valid, total_samples, NULL) AS n_samples
    FROM verdicts"""

ALIGNED_INPUTS = f"""
    {serving_ctes(FIRST_VERSION, '/predict')}
    SELECT request_id, input_no::INT AS input_no, feature, x IS NOT NULL AS is_sent, coalesce(x, 0) AS feature_value,
           scaled AS scaled_value
    FROM served JOIN aligned USING (id)"""

SINGLE_PREDICTIONS = single_predictions_sql(FIRST_VERSION)

BATCH_PREDICTIONS = f"""
    {serving_ctes(FIRST_VERSION, '/predict/batch')}
    SELECT request_id, sample_no, total_samples, model_version, prediction, label, confidence
    FROM served JOIN predictions USING (id)"""

FLOW_PREDICTIONS = f"""
    WITH RECURSIVE served AS (SELECT flow_id AS id, {FIRST_VERSION} AS model_version FROM flows),
    sent AS (SELECT flow_id AS id, unnest([{render_per_column("{{feature: '{c}', x: {x}}}")}], recursive := true) FROM flows),
    {FOREST_PREDICTIONS}
    SELECT id AS flow_id, model_version, prediction, label AS predicted_label, confidence
    FROM served JOIN predictions USING (id)"""
