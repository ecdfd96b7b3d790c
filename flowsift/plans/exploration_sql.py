"""DuckDB reference queries for the jobs in :mod:`exploration`."""

from flowsift.plans.shared_sql import (
    DISTINCT_FLOWS,
    LABELLED_FLOWS,
    NAN_AS_NULL,
    TEXT_COLUMNS,
    unpivot_sql,
    render_per_column,
    unpivot_finite_sql,
)
from flowsift.schema import EXPORT_COLUMNS, NUMERIC_EXPORT_COLUMNS, MEASURES

_COLUMN_SUMMARY_TEMPLATE = """
    SELECT '{c}' AS column_name, replace(lower(typeof(min({c}))), 'varchar', 'string') AS data_type,
           count({c}) AS n_present, count(*) - n_present AS n_missing, 100 * n_missing / count(*) AS missing_pct,
           missing_pct > 50 AS is_sparse,
           count(*) FILTER (typeof({c}) = 'DOUBLE' AND isinf(try_cast({c} AS DOUBLE))) AS n_infinite,
           count(DISTINCT {c}) AS n_distinct,
           (SELECT {c}::VARCHAR FROM flows ORDER BY flow_id LIMIT 1) AS sample_value
    FROM present"""
COLUMN_SUMMARY = f"WITH present AS {NAN_AS_NULL} {render_per_column(_COLUMN_SUMMARY_TEMPLATE, EXPORT_COLUMNS, ' UNION ALL ')}"

MISSING_CELLS = f"""
    SELECT column_name, n_missing, missing_pct, avg(missing_pct) OVER () AS table_missing_pct
    FROM ({COLUMN_SUMMARY}) QUALIFY n_missing > 0"""

DUPLICATE_TOTALS = f"""
    SELECT sum(copies)::BIGINT AS total_rows, count(*) AS distinct_rows, total_rows - distinct_rows AS duplicate_rows,
           100 * duplicate_rows / total_rows AS duplicate_pct
    FROM {DISTINCT_FLOWS}"""

MEASURE_STATISTICS = f"""
    SELECT feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM {unpivot_sql()} GROUP BY feature"""

CLASS_BALANCE = f"""
    SELECT attack, n, 100 * n / (SELECT count(*) FROM flows) AS pct,
           (row_number() OVER (ORDER BY attack) - 1)::INT AS class_index,
           (row_number() OVER (ORDER BY n DESC, attack))::INT AS size_rank,
           avg(n) OVER () / n AS class_weight, n < 10 AS is_rare
    FROM (SELECT attack, count(*) AS n FROM {LABELLED_FLOWS} GROUP BY attack)"""

CLASS_IMBALANCE = f"""
    SELECT count(*) AS n_classes, first(attack ORDER BY n DESC, attack) AS majority_class,
           first(attack ORDER BY n, attack) AS minority_class, max(n) / min(n) AS imbalance_ratio,
           CASE WHEN imbalance_ratio > 100 THEN 'severe' WHEN imbalance_ratio > 10 THEN 'moderate'
                WHEN imbalance_ratio > 0 THEN 'balanced' END AS severity
    FROM ({CLASS_BALANCE})"""

_VALUES_WITH_IQR_BOUNDS = f"""(
    SELECT * EXCLUDE (n), q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM {unpivot_finite_sql()} JOIN ({MEASURE_STATISTICS}) USING (feature)
)"""

OUTLIER_COUNTS = f"""
    SELECT feature, count(*) AS n, lower_bound, upper_bound,
           count(*) FILTER (x NOT BETWEEN lower_bound AND upper_bound) AS iqr_outliers,
           100 * iqr_outliers / n AS iqr_pct,
           count(*) FILTER (std > 0 AND abs(x - mean) > 3 * std) AS z_outliers, 100 * z_outliers / n AS z_pct
    FROM {_VALUES_WITH_IQR_BOUNDS} GROUP BY feature, lower_bound, upper_bound"""

BOX_PLOTS = f"""
    SELECT feature, q1, median, q3, whisker_low, whisker_high,
           count(*) FILTER (x < whisker_low) AS n_below, count(*) FILTER (x > whisker_high) AS n_above
    FROM (
        SELECT *, least(q1, min(x) FILTER (x >= lower_bound) OVER (PARTITION BY feature)) AS whisker_low,
               greatest(q3, max(x) FILTER (x <= upper_bound) OVER (PARTITION BY feature)) AS whisker_high
        FROM {_VALUES_WITH_IQR_BOUNDS} WHERE feature_no < 12)
    GROUP BY ALL"""

MEASURE_PAIRS = f"""(
    WITH long AS (
        SELECT flow_id, unnest([{render_per_column("{{feature: '{c}', feature_no: {no}, x: {x}}}")}], recursive := true) FROM flows)
    SELECT a.feature_no AS a, b.feature_no AS b, a.feature AS feature_a, b.feature AS feature_b,
           count(a.x + b.x) AS n, if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS correlation
    FROM long a JOIN long b ON a.flow_id = b.flow_id AND a.feature_no < b.feature_no
    GROUP BY ALL
)"""

CORRELATIONS = f"SELECT * EXCLUDE (a, b), coalesce(abs(correlation) > 0.8, false) AS is_high FROM {MEASURE_PAIRS}"

STRONGEST_PAIRS = f"""
    SELECT (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, a, b))::INT AS place,
           feature_a, feature_b, correlation
    FROM {MEASURE_PAIRS} WHERE abs(correlation) > 0.8"""

TOP_VARIANCE_CORRELATIONS = f"""
    WITH leaders AS (
        SELECT feature, var_samp(x) AS variance, (row_number() OVER (ORDER BY variance DESC, feature_no))::INT AS rank
        FROM {unpivot_finite_sql()} GROUP BY feature, feature_no HAVING count(*) > 1 QUALIFY rank <= 15)
    SELECT one.feature AS feature_a, other.feature AS feature_b, one.rank AS rank_a, other.rank AS rank_b,
           one.variance AS variance_a, other.variance AS variance_b, correlation
    FROM leaders one JOIN leaders other ON one.rank < other.rank
    JOIN {MEASURE_PAIRS} pair
      ON list_sort([one.feature, other.feature]) = list_sort([pair.feature_a, pair.feature_b])"""


def _histogram_sql(values_sql: str, group_keys: str, bins: int) -> str:
    return f"""
        WITH observed AS {values_sql},
        ranges AS (
            SELECT {group_keys}, count(*) AS total, if(min(x) = max(x), min(x) - 0.5, min(x)) AS lo,
                   if(min(x) = max(x), max(x) + 0.5, max(x)) AS hi, (hi - lo) / {bins} AS width
            FROM observed GROUP BY {group_keys}),
        filled AS (
            SELECT {group_keys}, least(floor({bins} * (x - lo) / (hi - lo)), {bins - 1})::INT AS bin_no, count(*) AS found
            FROM observed JOIN ranges USING ({group_keys}) GROUP BY ALL)
        SELECT {group_keys}, bin_no, lo + bin_no * width AS bin_start, lo + (bin_no + 1) * width AS bin_end,
               coalesce(found, 0) AS n, n / (total * width) AS density
        FROM (SELECT *, unnest(range({bins}))::INT AS bin_no FROM ranges) LEFT JOIN filled USING ({group_keys}, bin_no)"""


MEASURE_HISTOGRAMS = f"""
    SELECT bins.*, mean, median
    FROM ({_histogram_sql(unpivot_finite_sql(columns=MEASURES[:12]), 'feature', 50)}) bins
    JOIN ({MEASURE_STATISTICS}) USING (feature)"""

_LARGEST_CLASSES = f"(SELECT * FROM flows WHERE attack IN (SELECT attack FROM ({CLASS_BALANCE}) WHERE size_rank <= 5))"
CLASS_HISTOGRAMS = _histogram_sql(
    unpivot_finite_sql(_LARGEST_CLASSES, MEASURES[:12]), "attack, feature", 30
)

TABLE_SUMMARY = f"""
    SELECT total_rows, {len(NUMERIC_EXPORT_COLUMNS)} AS numeric_columns, {len(TEXT_COLUMNS)} AS text_columns, gaps.*,
           duplicate_rows, duplicate_pct, classes.*,
           (SELECT count(*)::INT FROM ({STRONGEST_PAIRS})) AS high_correlation_pairs, worst.*
    FROM ({DUPLICATE_TOTALS}), ({CLASS_IMBALANCE}) classes,
         (SELECT sum(n_missing)::BIGINT AS missing_cells, avg(missing_pct) AS missing_pct FROM ({COLUMN_SUMMARY})) gaps,
         (SELECT first(feature ORDER BY iqr_pct DESC, list_position({list(MEASURES)}, feature)) AS top_outlier_feature,
                 max(iqr_pct) AS top_outlier_pct
          FROM ({OUTLIER_COUNTS})) worst"""
