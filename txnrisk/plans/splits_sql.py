"""DuckDB reference queries used to cross-check the output of the split jobs."""

from txnrisk.plans.cleaning_sql import CLEAN_TRAINING_SET

SPLIT_TRANSACTIONS = f"""
SELECT *, row_number() OVER (ORDER BY txntimestamp NULLS LAST, row_id) - 1 AS pos,
    count(*) OVER () AS n, 4 * n // 5 AS n_train, CASE WHEN pos < n_train THEN 'train' ELSE 'val' END AS split_name
FROM ({CLEAN_TRAINING_SET})
"""

TEMPORAL_SPLIT = f"""
SELECT row_id, label, pos, split_name,
    CASE WHEN split_name = 'train' THEN NULL
         WHEN pos - n_train < (n - n_train) // 2 THEN 'calibration' ELSE 'evaluation' END AS val_half
FROM ({SPLIT_TRANSACTIONS})
"""

TIME_SERIES_FOLDS = """
WITH placed AS (
    SELECT case_id, row_number() OVER (ORDER BY booked_at NULLS LAST, case_id) - 1 AS pos, count(*) OVER () AS n
    FROM feature_rows WHERE split_name = 'train' AND is_fraud IN (0, 1))
SELECT fold, case_id, pos, CASE WHEN pos < n - (4 - fold) * (n // 4) THEN 'fit' ELSE 'test' END AS fold_role
FROM (SELECT *, unnest([1, 2, 3]) AS fold FROM placed)
WHERE n >= 4 AND pos < n - (3 - fold) * (n // 4)
"""
