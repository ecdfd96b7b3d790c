"""DuckDB reference queries for the jobs in :mod:`cleaning`."""

from flowsift.plans.shared_sql import (
    BOTH_SPLITS,
    DISTINCT_FLOWS,
    LABELLED_FLOWS,
    TEXT_COLUMNS,
    render_per_column,
    column_stats_sql,
)
from flowsift.schema import EXPORT_COLUMNS

_NULL_IF_SPARSE = "if(2 * count({c}) OVER () < count(*) OVER (), NULL, {c}) AS {c}"
_FILL_WITH_MODE = """coalesce({c}, (
    SELECT {c} FROM dense WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}"""
_IQR_BOUNDS = """
    quantile_cont({x}, 0.25) AS {c}_q1, quantile_cont({x}, 0.75) AS {c}_q3,
    {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) AS {c}_low, {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) AS {c}_high"""
_ZSCORE_BOUNDS = """
    nullif(stddev_samp({x}), 0) AS {c}_std, avg({x}) - 3 * {c}_std AS {c}_low, avg({x}) + 3 * {c}_std AS {c}_high"""
_CLIPPED = "CASE WHEN {x} < {c}_low THEN {c}_low WHEN {x} > {c}_high THEN {c}_high ELSE {x} END AS {c}"
_ROW_OUTLIER_COUNT = render_per_column(
    "coalesce({x} NOT BETWEEN {c}_low AND {c}_high, false)::INT", separator=" + "
)

CLEANED_FLOWS = f"""
    WITH dense AS (SELECT flow_id, {render_per_column(_NULL_IF_SPARSE, EXPORT_COLUMNS)} FROM {DISTINCT_FLOWS}),
    filled AS (
        SELECT dense.* EXCLUDE (label)
               REPLACE ({render_per_column('coalesce({x}, {c}_median) AS {c}')}, {render_per_column(_FILL_WITH_MODE, TEXT_COLUMNS)})
        FROM dense, {column_stats_sql('median({x}) AS {c}_median', 'dense')})
    SELECT filled.* REPLACE ({render_per_column(_CLIPPED)}) FROM filled, {column_stats_sql(_IQR_BOUNDS, 'filled')}"""

DEDUPLICATED_FLOWS = f"SELECT flow_id, copies, ipv4_src_addr, ipv4_dst_addr, attack FROM {DISTINCT_FLOWS}"

FINITE_FLOWS = f"""
    SELECT * REPLACE ({render_per_column('if({x} IS NULL, NULL, {c}) AS {c}')}),
           {render_per_column('coalesce(isinf(flows.{c}::DOUBLE), false)::INT', separator=' + ')} AS n_infinite
    FROM flows"""

FLOWS_OF_COMMON_CLASSES = f"""
    SELECT flow_id, {render_per_column('{c}')}, attack, count(*) OVER (PARTITION BY attack) AS class_size
    FROM {LABELLED_FLOWS} QUALIFY class_size >= 10"""

FILLED_WITH_MEANS = f"""
    SELECT flows.* EXCLUDE (label)
           REPLACE ({render_per_column('coalesce({x}, {c}_mean) AS {c}')}, {render_per_column("coalesce({c}, 'Unknown') AS {c}", TEXT_COLUMNS)})
    FROM flows, {column_stats_sql('avg({x}) AS {c}_mean')}"""

FILLED_WITH_TRAIN_MEDIANS = f"""
    SELECT split, flow_id, {render_per_column('coalesce({x}, {c}_median, 0) AS {c}')}
    FROM {BOTH_SPLITS}, {column_stats_sql('median({x}) AS {c}_median')}"""

_CAPPED = f"SELECT flow_id, {render_per_column(_CLIPPED)}, {_ROW_OUTLIER_COUNT} AS n_capped FROM flows"
CAPPED_BY_ZSCORE = f"{_CAPPED}, {column_stats_sql(_ZSCORE_BOUNDS)}"
CAPPED_BY_IQR = f"{_CAPPED}, {column_stats_sql(_IQR_BOUNDS)}"
FLOWS_WITHOUT_OUTLIERS = f"SELECT flows.* FROM flows, {column_stats_sql(_ZSCORE_BOUNDS)} WHERE {_ROW_OUTLIER_COUNT} = 0"
