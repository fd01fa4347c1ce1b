"""DuckDB reference queries used to cross-check the output of the rule jobs."""

from txnrisk.plans.features_sql import BUILD_TRAINING_FEATURES, VALIDATION_FEATURES
from txnrisk.plans.preparation_sql import unpivot_features_sql


def rule_matches_sql(cases_table: str) -> str:
    """Build a query for the (case_id, rule_id) pairs where the case fails none of the rule's conditions."""
    return f"""
    SELECT case_id, unnest((SELECT list(rule_id) FROM candidate_rules)) AS rule_id FROM {cases_table}
    EXCEPT
    SELECT case_id, rule_id
    FROM (SELECT rule_id, unnest(conditions, recursive := true) FROM candidate_rules)
    JOIN ({unpivot_features_sql(cases_table)}) USING (feature)
    WHERE NOT coalesce(CASE op WHEN '>' THEN value > threshold ELSE value <= threshold END, false)"""


_VALIDATION = f"""
WITH val AS MATERIALIZED (SELECT * FROM feature_rows WHERE split_name = 'val' AND is_fraud IN (0, 1)),
fired AS MATERIALIZED ({rule_matches_sql('val')})
"""

_SCORES = """coalesce(n_fraud_hit / nullif(n_flagged, 0), 0) AS precision,
    coalesce(n_fraud_hit / nullif(n_fraud_total, 0), 0) AS recall,
    coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
    coalesce(n_flagged / nullif(n, 0), 0) AS coverage, coalesce(precision * n / nullif(n_fraud_total, 0), 0) AS lift,
    n_flagged, n_fraud_hit, n_fraud_total"""

RULE_ALERTS = f"""
SELECT case_id, list(rule_id ORDER BY rule_id) AS rule_ids, CAST(count(*) AS INT) AS n_rules
FROM ({rule_matches_sql('feature_rows')}) GROUP BY case_id
"""

RULE_SCORES = f"""{_VALIDATION}
SELECT rule_id, CAST(row_number() OVER (ORDER BY n_fraud_hit / n_flagged DESC, rule_id) AS INT) AS lift_rank, {_SCORES}
FROM (SELECT rule_id, count(*) AS n_flagged, count(*) FILTER (is_fraud = 1) AS n_fraud_hit,
          (SELECT count(*) FROM val) AS n, (SELECT count(*) FROM val WHERE is_fraud = 1) AS n_fraud_total
      FROM fired JOIN val USING (case_id) GROUP BY rule_id)
"""

RULE_OVERLAP_PAIRS = f"""{_VALIDATION},
sized AS (SELECT *, count(*) OVER (PARTITION BY rule_id) AS n FROM fired)
SELECT a.rule_id AS rule_id_a, b.rule_id AS rule_id_b, count(*) AS n_both, a.n + b.n - n_both AS n_either,
    n_both / n_either AS jaccard, 10 * n_both >= 9 * n_either AS is_near_duplicate
FROM sized a JOIN sized b ON a.case_id = b.case_id AND a.rule_id < b.rule_id GROUP BY a.rule_id, b.rule_id, a.n, b.n
"""

RULE_STABILITY = f"""{_VALIDATION},
placed AS (
    SELECT case_id, is_fraud, row_number() OVER (ORDER BY booked_at NULLS LAST, case_id) AS place,
        count(*) OVER () // 3 AS third,
        CASE WHEN place <= third THEN 1 WHEN place <= 2 * third THEN 2 ELSE 3 END AS part
    FROM val),
lifts AS (
    SELECT rule_id, part, avg(is_fraud) * n / nullif(frauds, 0) AS lift,
        frauds > 0 AND 2 * sum(is_fraud) * n >= 3 * count(*) * frauds AS passes
    FROM fired JOIN placed USING (case_id)
    JOIN (SELECT part, count(*) AS n, sum(is_fraud) AS frauds FROM placed GROUP BY part) USING (part)
    GROUP BY rule_id, part, n, frauds)
SELECT rule_id, max(lift) FILTER (part = 1) AS lift_1, max(lift) FILTER (part = 2) AS lift_2,
    max(lift) FILTER (part = 3) AS lift_3, round(count(*) FILTER (passes) / 3, 2) AS stability_score,
    count(*) FILTER (passes) >= 2 AS is_stable
FROM candidate_rules LEFT JOIN lifts USING (rule_id) GROUP BY rule_id
"""

RULE_BACKTEST_RAW = f"""
WITH cases AS MATERIALIZED (
    SELECT *, row_id AS case_id FROM (
        SELECT 'train' AS split_name, * FROM ({BUILD_TRAINING_FEATURES}) UNION ALL ({VALIDATION_FEATURES}))),
flagged AS (SELECT * FROM ({rule_matches_sql('cases')}) JOIN cases USING (case_id)),
counts AS (
    SELECT rule_id, grid.split_name, count(case_id) AS n_flagged, count(*) FILTER (label = 1) AS n_fraud_hit,
        (SELECT count(*) FROM cases WHERE cases.split_name = grid.split_name) AS n,
        (SELECT count(*) FROM cases WHERE cases.split_name = grid.split_name AND cases.label = 1) AS n_fraud_total
    FROM (SELECT rule_id, unnest(['train', 'val']) AS split_name FROM candidate_rules) grid
    LEFT JOIN flagged USING (rule_id, split_name) GROUP BY rule_id, grid.split_name)
SELECT rule_id, split_name, {_SCORES} FROM counts
"""

RULE_SIMPLIFY = """
WITH bounds AS (
    SELECT rule_id, min(place) AS place, {'feature': feature, 'op': op,
        'threshold': CASE op WHEN '>' THEN max(threshold) ELSE min(threshold) END} AS bound
    FROM (SELECT rule_id, generate_subscripts(conditions, 1) AS place, unnest(conditions, recursive := true)
          FROM candidate_rules)
    GROUP BY rule_id, feature, op)
SELECT rule_id, conditions, len(conditions) AS n_conditions,
    min(rule_id) OVER (PARTITION BY list_sort(conditions)) AS same_as
FROM (SELECT rule_id, coalesce(list(bound ORDER BY place) FILTER (place IS NOT NULL), []) AS conditions
      FROM candidate_rules LEFT JOIN bounds USING (rule_id) GROUP BY rule_id)
"""

TREE_LEAF_RULES = """
WITH RECURSIVE paths AS (
    SELECT *, CAST([] AS STRUCT(feature VARCHAR, op VARCHAR, threshold DOUBLE)[]) AS conditions
    FROM tree_nodes WHERE node_no = 0 AND model_name IN ('surrogate', 'forest')
    UNION ALL
    SELECT child.*, list_append(conditions, {'feature': paths.feature,
        'op': CASE child.node_no WHEN paths.left_no THEN '<=' ELSE '>' END, 'threshold': paths.threshold})
    FROM paths JOIN tree_nodes child ON child.model_name = paths.model_name AND child.tree_no = paths.tree_no
        AND child.node_no IN (paths.left_no, paths.right_no))
SELECT model_name, tree_no, node_no, conditions, n_samples
FROM paths WHERE left_no = -1 AND node_no <> 0 AND node_value > 0.5
"""
