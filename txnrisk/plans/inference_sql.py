"""DuckDB reference queries for cross-checking the scoring jobs."""

from txnrisk.plans.cleaning_sql import CLEAN_HOLDOUT_SET, CLEAN_TRAINING_SET
from txnrisk.plans.features_sql import scoring_features_sql
from txnrisk.plans.preparation_sql import unpivot_features_sql


def _tree_scores_sql(cases_table: str, model_names: str) -> str:
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (SELECT case_id, feature, value FROM ({unpivot_features_sql(cases_table)})),
    walk AS (
        SELECT case_id, root.model_name, root.tree_no, 0 AS node_no FROM (
            SELECT case_id, unnest((SELECT list(tree_nodes) FROM tree_nodes
                WHERE node_no = 0 AND model_name IN ({model_names}))) AS root FROM {cases_table})
        UNION ALL
        SELECT case_id, model_name, tree_no,
            CASE WHEN coalesce(value <= threshold, missing_left) THEN left_no ELSE right_no END
        FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) JOIN inputs USING (case_id, feature))
    SELECT case_id, model_name,
        CASE model_name WHEN 'boosted' THEN 1 / (1 + exp(-sum(node_value))) ELSE avg(node_value) END
            AS fraud_probability
    FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) WHERE left_no = -1 GROUP BY case_id, model_name"""


def predictions(transactions_sql: str) -> str:
    """Build a query that scores typed transactions with the saved boosted model, using the full training history."""
    features_query = scoring_features_sql(
        "row_id, transactionid", CLEAN_TRAINING_SET, transactions_sql
    )
    return f"""
    WITH cases AS MATERIALIZED (SELECT *, row_id AS case_id FROM ({features_query}))
    SELECT row_id, transactionid, fraud_probability, CAST(fraud_probability >= 0.5 AS INT) AS fraud_prediction
    FROM cases JOIN ({_tree_scores_sql('cases', "'boosted'")}) USING (case_id)"""


SAVED_MODEL_SCORES = _tree_scores_sql("feature_rows", "'boosted', 'forest'")

SCORE_HOLDOUT_SAVED_MODEL = predictions(CLEAN_HOLDOUT_SET)

FEATURE_IMPORTANCE_TOP = """
SELECT model_name, feature,
    CAST(row_number() OVER (PARTITION BY model_name ORDER BY sum(gain) DESC, feature) AS INT) AS importance_rank,
    coalesce(sum(gain) / nullif(sum(sum(gain)) OVER (PARTITION BY model_name), 0), 0) AS importance,
    count(*) AS n_splits
FROM tree_nodes WHERE left_no <> -1 GROUP BY model_name, feature QUALIFY importance_rank <= 20
"""
