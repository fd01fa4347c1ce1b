"""DuckDB reference queries for cross-checking the preparation jobs."""

from txnrisk.schema import NUMERIC_FEATURES


def unpivot_features_sql(cases_table: str) -> str:
    """Build a query that unpivots to one row per case and numeric feature, replacing non-finite values with null."""
    value_exprs = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END" for name in NUMERIC_FEATURES
    )
    return f"""
    SELECT * EXCLUDE ({', '.join(NUMERIC_FEATURES)}),
        unnest({list(NUMERIC_FEATURES)}) AS feature, unnest([{value_exprs}]) AS value
    FROM {cases_table}"""


PREPROCESSOR_STATISTICS = f"""
WITH filled AS (
    SELECT feature, value, median(value) OVER (PARTITION BY feature) AS middle, coalesce(value, middle) AS x
    FROM ({unpivot_features_sql('feature_rows')}) WHERE split_name = 'train' AND is_fraud IN (0, 1))
SELECT feature, count(*) - count(value) AS n_missing, max(middle) AS median, avg(x) AS mean,
    CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scale
FROM filled GROUP BY feature HAVING count(value) > 0
"""
