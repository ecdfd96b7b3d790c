"""DuckDB reference queries for the jobs in :mod:`features`."""

from itertools import combinations

from flowsift.plans.shared_sql import (
    BOTH_SPLITS,
    LABELLED_FLOWS,
    render_per_column,
    column_stats_sql,
)
from flowsift.schema import ADDRESS_COLUMNS, MEASURES, SITE

_LEADING_MEASURES = MEASURES[:10]

_ENCODED_COLUMN = """(
    WITH known AS (SELECT list_sort(list_distinct(list({c}))) AS categories FROM flows),
    indexed AS (
        SELECT category, row_number() OVER (ORDER BY category) - 1 AS position
        FROM (SELECT DISTINCT coalesce({c}, 'nan') AS category FROM flows))
    SELECT split, flow_id, '{c}' AS column_name, if(len(categories) > 10, 'index', 'onehot') AS scheme,
           if(scheme = 'onehot', [({c} IS NOT DISTINCT FROM one)::INT FOR one IN categories[2:10]], NULL) AS flags,
           if(scheme = 'index', coalesce(position, (SELECT count(*) FROM indexed)), NULL) AS category_index
    FROM splits LEFT JOIN indexed ON category = coalesce({c}, 'nan'), known)"""
ENCODED_CATEGORIES = f"WITH splits AS {BOTH_SPLITS} {render_per_column(_ENCODED_COLUMN, (*ADDRESS_COLUMNS, SITE), ' UNION ALL ')}"

CLASS_INDEXES = f"""
    SELECT split, flow_id, attack,
           if(attack IS NULL, NULL, coalesce(list_position(classes, attack) - 1, len(classes)))::INT AS class_index
    FROM {BOTH_SPLITS}, (SELECT list_sort(list(DISTINCT attack)) AS classes FROM {LABELLED_FLOWS})"""

ATTACK_RATES = f"""
    WITH donors AS (SELECT * FROM flows, range(6) folds(fold) WHERE (flow_id % 5 + 5) % 5 != fold)
    SELECT split, flow_id, coalesce(by_src, overall) AS src_rate, coalesce(by_dst, overall) AS dst_rate
    FROM (SELECT *, if(split = 'train', (flow_id % 5 + 5) % 5, 5) AS fold FROM {BOTH_SPLITS})
    LEFT JOIN (SELECT fold, avg(label) AS overall FROM donors GROUP BY ALL) USING (fold)
    LEFT JOIN (SELECT fold, ipv4_src_addr, avg(label) AS by_src FROM donors GROUP BY ALL) USING (fold, ipv4_src_addr)
    LEFT JOIN (SELECT fold, ipv4_dst_addr, avg(label) AS by_dst FROM donors GROUP BY ALL) USING (fold, ipv4_dst_addr)"""

TRANSFORMED_MEASURES = f"""
    SELECT flow_id, {render_per_column('if({x} > -1, ln({x} + 1), NULL) AS {c}_log', _LEADING_MEASURES)},
           {render_per_column('if({x} >= 0, sqrt({x}), NULL) AS {c}_sqrt', _LEADING_MEASURES)}, {render_per_column('{x} * {x} AS {c}_pow2', MEASURES[:5])}
    FROM flows"""

_PAIRS = list(combinations(MEASURES[:6], 2))
INTERACTION_FEATURES = f"""
    SELECT flow_id, {', '.join(f'{a} * {b} AS {a}_x_{b}' for a, b in _PAIRS)},
           {', '.join(f'{a} / ({b} + 1e-10) AS {a}_div_{b}' for a, b in _PAIRS)}
    FROM (SELECT flow_id, {render_per_column('{x} AS {c}')} FROM flows)"""

ROW_AGGREGATES = f"""
    SELECT flow_id, sum(x) AS agg_sum, avg(x) AS agg_mean, stddev_samp(x) AS agg_std, max(x) AS agg_max,
           min(x) AS agg_min, median(x) AS agg_median,
           CASE WHEN count(x) < 3 THEN NULL WHEN agg_min = agg_max THEN 0 ELSE skewness(x) END AS agg_skew
    FROM (SELECT flow_id, unnest([{render_per_column('{x}', MEASURES[:15])}]) AS x FROM flows) GROUP BY flow_id"""

_BIN_EDGES = "list_distinct(quantile_cont({x}, [0.2, 0.4, 0.6, 0.8])) AS {c}_cuts, min({x}) AS {c}_lo, max({x}) AS {c}_hi"
_QUANTILE_BIN = "list_sum([(cut < {x})::INT FOR cut IN {c}_cuts])::INT AS {c}_binned"
_EQUAL_WIDTH_BIN = """
    CASE WHEN {x} + {c}_lo IS NULL THEN NULL WHEN {c}_lo = {c}_hi THEN 0
         ELSE least(greatest(floor(5 * ({x} - {c}_lo) / ({c}_hi - {c}_lo)), 0), 4) END::INT AS {c}_width_bin"""
BINNED_MEASURES = f"""
    SELECT split, flow_id, {render_per_column(_QUANTILE_BIN, _LEADING_MEASURES)}, {render_per_column(_EQUAL_WIDTH_BIN, _LEADING_MEASURES)}
    FROM {BOTH_SPLITS}, {column_stats_sql(_BIN_EDGES, columns=_LEADING_MEASURES)}"""

_PERCENTILE = """
    if({x} IS NULL, NULL, (
        count({x}) FILTER (split = 'train') OVER (ORDER BY {x})
        - greatest(count({x}) FILTER (split = 'train') OVER (PARTITION BY {x}) - 1, 0) / 2
    ) / nullif(count({x}) FILTER (split = 'train') OVER (), 0)) AS {c}_percentile"""
PERCENTILE_RANKS = f"SELECT split, flow_id, {render_per_column(_PERCENTILE, _LEADING_MEASURES)} FROM {BOTH_SPLITS}"


def _scaling_sql(
    center: str, spread: str, columns: tuple[str, ...] = MEASURES, suffix: str = ""
) -> str:
    scaled_sql = render_per_column(
        "({x} - {c}_center) / if({c}_spread > 0, {c}_spread, 1) AS {c}" + suffix,
        columns,
    )
    stats_sql = column_stats_sql(
        f"{center} AS {{c}}_center, {spread} AS {{c}}_spread", columns=columns
    )
    return f"SELECT split, flow_id, {scaled_sql} FROM {BOTH_SPLITS}, {stats_sql}"


Z_SCORES = _scaling_sql("avg({x})", "stddev_samp({x})", _LEADING_MEASURES, "_zscore")
STANDARD_SCALED = _scaling_sql("avg({x})", "stddev_pop({x})")
MINMAX_SCALED = _scaling_sql("min({x})", "max({x}) - min({x})")
ROBUST_SCALED = _scaling_sql(
    "median({x})", "quantile_cont({x}, 0.75) - quantile_cont({x}, 0.25)"
)
