"""DuckDB reference queries for cross-checking the evaluation jobs."""

# Parquet statistics exclude NaN, so DuckDB may skip a range filter that only NaN fails; isfinite is always evaluated.
_SCORES = """
WITH usable AS MATERIALIZED (
    SELECT DISTINCT * FROM model_scores
    WHERE split_name IN ('train', 'val') AND is_fraud IN (0, 1) AND score BETWEEN 0 AND 1 AND isfinite(score)),
val AS (SELECT * FROM usable WHERE split_name = 'val'),
points AS (
    SELECT DISTINCT model_name, split_name, score,
        count(*) FILTER (is_fraud = 1) OVER flagged AS tp, count(*) FILTER (is_fraud = 0) OVER flagged AS fp,
        count(*) FILTER (is_fraud = 1) OVER whole AS frauds, count(*) FILTER (is_fraud = 0) OVER whole AS legit
    FROM val WINDOW whole AS (PARTITION BY model_name), flagged AS (PARTITION BY model_name ORDER BY score DESC)),
ranked AS (
    SELECT *, avg(is_fraud) OVER (PARTITION BY model_name, split_name ORDER BY score DESC) AS precision_here,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM usable WINDOW rising AS (PARTITION BY model_name, split_name ORDER BY score)),
quality AS (
    SELECT model_name, split_name, count(*) AS n_rows, count(*) FILTER (is_fraud = 1) AS n_fraud,
        (sum(mid_rank * is_fraud) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * (n_rows - n_fraud), 0) AS roc_auc,
        avg(precision_here) FILTER (is_fraud = 1) AS avg_precision,
        count(*) FILTER (score > 0.5 AND is_fraud = 1) AS tp, count(*) FILTER (score > 0.5 AND is_fraud = 0) AS fp,
        n_fraud - tp AS fn, n_rows - n_fraud - fp AS tn, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM ranked GROUP BY model_name, split_name)
"""

EVALUATE_MODELS = f"{_SCORES} SELECT * FROM quality"

MODEL_COMPARISON = f"""{_SCORES}
SELECT v.model_name, v.roc_auc, v.avg_precision,
    (SELECT coalesce(2 * count(*) FILTER (score >= 0.5 AND is_fraud = 1)
        / nullif(count(*) FILTER (score >= 0.5) + sum(is_fraud), 0), 0)
     FROM val WHERE val.model_name = v.model_name) AS f1,
    t.roc_auc - v.roc_auc AS roc_auc_gap, t.avg_precision - v.avg_precision AS avg_precision_gap,
    coalesce(v.roc_auc >= 0.6, false) OR count(*) FILTER (v.roc_auc >= 0.6) OVER () < 2 AS in_stack,
    v.avg_precision IS NOT NULL
        AND row_number() OVER (ORDER BY v.avg_precision DESC NULLS LAST, v.model_name) = 1 AS is_best
FROM quality v LEFT JOIN quality t ON t.model_name = v.model_name AND t.split_name = 'train'
WHERE v.split_name = 'val'
"""

PR_ROC_CURVES = f"""{_SCORES}
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS point_no, score AS threshold,
    tp, fp, tp / (tp + fp) AS precision, tp / nullif(frauds, 0) AS recall, fp / nullif(legit, 0) AS false_positive_rate
FROM points
UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0, 1, 0, 0 FROM val
"""

CLASS_METRICS_REPORT = f"""{_SCORES},
classes AS (
    SELECT model_name, CASE class WHEN 1 THEN 'fraud' ELSE 'legit' END AS entry,
        count(*) FILTER (is_fraud = class AND predicted = class) AS hits,
        count(*) FILTER (is_fraud = class) AS n,
        coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS p, coalesce(hits / nullif(n, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, CAST(score > 0.5 AS INT) AS predicted, unnest([0, 1]) AS class FROM val)
    GROUP BY model_name, class)
SELECT model_name, entry, p AS precision, r AS recall, f AS f1, CAST(n AS BIGINT) AS support FROM (
    SELECT model_name, entry, p, r, f, n FROM classes
    UNION ALL SELECT model_name, 'macro_avg', avg(p), avg(r), avg(f), sum(n) FROM classes GROUP BY 1
    UNION ALL SELECT model_name, 'weighted_avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)
        FROM classes GROUP BY 1
    UNION ALL SELECT model_name, 'accuracy', NULL, NULL, sum(hits) / sum(n), sum(n) FROM classes GROUP BY 1)
"""

SCORE_HISTOGRAM = f"""{_SCORES},
ranges AS (
    SELECT model_name, CASE WHEN min(score) = max(score) THEN 0.5 ELSE 0 END AS widened,
        min(score) - widened AS lo, max(score) + widened AS hi FROM val GROUP BY 1),
bins AS (
    SELECT model_name, CAST(bin AS INT) AS bin, lo + bin * ((hi - lo) / 50) AS lower_edge,
        CASE WHEN bin = 49 THEN hi ELSE lo + (bin + 1) * ((hi - lo) / 50) END AS upper_edge
    FROM (SELECT *, unnest(range(50)) AS bin FROM ranges))
SELECT b.*, count(score) AS n_rows
FROM bins b LEFT JOIN val ON val.model_name = b.model_name AND score >= lower_edge AND (score < upper_edge OR bin = 49)
GROUP BY ALL
"""

RECALL_THRESHOLDS = f"""{_SCORES}
SELECT model_name, target / 100 AS target_recall, score AS threshold, tp / frauds AS actual_recall,
    tp / (tp + fp) AS precision, 2 * tp / (tp + fp + frauds) AS f1, target = 50 AS is_operating_point
FROM (SELECT *, unnest(range(30, 61, 5)) AS target FROM points)
WHERE frauds > 0 AND 100 * tp >= target * frauds
QUALIFY row_number() OVER (PARTITION BY model_name, target ORDER BY tp / (tp + fp) DESC, score) = 1
"""

FBETA_THRESHOLDS = f"""{_SCORES}
SELECT model_name, beta, score AS threshold, tp / (tp + fp) AS precision, tp / frauds AS recall,
    (1 + beta * beta) * tp / ((1 + beta * beta) * tp + beta * beta * (frauds - tp) + fp) AS f_beta
FROM (SELECT *, CAST(unnest([0.5, 1, 2]) AS DOUBLE) AS beta FROM points) WHERE frauds > 0
QUALIFY row_number() OVER (PARTITION BY model_name, beta ORDER BY f_beta DESC, score) = 1
"""

COST_CURVE = f"""{_SCORES},
counts AS (
    SELECT model_name, threshold,
        count(*) FILTER (score >= threshold AND is_fraud = 0) AS fp,
        count(*) FILTER (score < threshold AND is_fraud = 1) AS fn,
        count(*) FILTER (score >= threshold AND is_fraud = 1) AS tp,
        count(*) FILTER (score < threshold AND is_fraud = 0) AS tn
    FROM (SELECT *, unnest(range(1, 100, 2)) / 100 AS threshold FROM val) GROUP BY ALL)
SELECT model_name, threshold, CAST(100 * fn + fp AS DOUBLE) AS total_cost, fp, fn, tp, tn,
    row_number() OVER (PARTITION BY model_name ORDER BY total_cost, threshold) = 1 AS is_cheapest
FROM counts
"""
