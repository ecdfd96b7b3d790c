"""DuckDB SQL equivalents of the :mod:`selection` jobs that can be expressed in SQL."""

from flowsift.plans.exploration_sql import MEASURE_PAIRS
from flowsift.plans.shared_sql import LABELLED_FLOWS, unpivot_sql

FILTER_OUTCOMES = f"""
    WITH spreads AS (SELECT feature, coalesce(var_samp(x), 0) AS variance FROM {unpivot_sql()} GROUP BY feature),
    closest AS (
        SELECT feature_b AS feature, max(abs(correlation)) AS found
        FROM {MEASURE_PAIRS} JOIN spreads ON feature = feature_a WHERE variance >= 0.01 GROUP BY feature_b)
    SELECT feature, variance, if(variance < 0.01, NULL, coalesce(found, 0)) AS max_correlation,
           CASE WHEN variance < 0.01 THEN 'low_variance' WHEN found > 0.95 THEN 'correlated' ELSE 'kept' END AS outcome
    FROM spreads LEFT JOIN closest USING (feature)"""

BINNED_MUTUAL_INFORMATION = f"""
    WITH filled AS (
        SELECT * REPLACE (coalesce(x, median(x) OVER (PARTITION BY feature), 0) AS x) FROM {unpivot_sql(LABELLED_FLOWS)}),
    edges AS (SELECT feature, list_distinct(quantile_cont(x, [0.2, 0.4, 0.6, 0.8])) AS cuts FROM filled GROUP BY ALL),
    binned AS (SELECT *, len([cut FOR cut IN cuts IF cut < x]) AS bin FROM filled JOIN edges USING (feature))
    SELECT feature, count(DISTINCT bin)::INT AS n_bins,
           greatest((entropy(bin) + entropy(attack) - entropy(bin || attack)) * ln(2), 0) AS score,
           (row_number() OVER (ORDER BY round(score, 9) DESC, feature_no))::INT AS score_rank
    FROM (SELECT DISTINCT feature, feature_no FROM {unpivot_sql()}) LEFT JOIN binned USING (feature, feature_no)
    GROUP BY feature, feature_no"""

_FEATURE_RANKS = """(
    SELECT run_id, selector,
           (row_number() OVER (PARTITION BY run_id, selector ORDER BY score DESC, feature_no))::INT AS place,
           feature, score
    FROM selector_scores WHERE isfinite(score) AND (selector != 'rfe' OR score = 1)
)"""

TOP_FEATURES = f"SELECT * FROM {_FEATURE_RANKS} WHERE selector != 'rfe' AND place <= 20"

FEATURE_VOTES = f"""
    WITH ballots AS (
        SELECT run_id, feature, place AS line,
               list_position(['mutual_info', 'tree_based', 'gradient_boosting', 'rfe'], selector) AS list_no
        FROM {_FEATURE_RANKS} WHERE list_no IS NOT NULL AND (selector = 'rfe' OR place <= 50))
    SELECT run_id, feature, count(*)::INT AS votes,
           (row_number() OVER (PARTITION BY run_id ORDER BY votes DESC, min([list_no, line])))::INT AS place,
           votes >= 2 AS has_min_votes, place <= 50 AS selected
    FROM ballots GROUP BY run_id, feature"""
