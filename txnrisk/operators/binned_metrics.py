"""Ranking metrics from a bounded number of score bins, for logs too large to sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from txnrisk.functions.sql import to_aliased_columns
from txnrisk.operators import metrics
from txnrisk.operators.metrics import BY_MODEL_AND_SPLIT
from txnrisk.runtime import broadcast_if_small, materialize


def binned_ranking_metrics(scores: DataFrame, n_quantiles: int = 2_000) -> DataFrame:
    """Estimate ROC-AUC and average precision per model and split; row and fraud counts are exact.

    The bin edges are sketched quantiles of the frauds' scores, so they follow the scores wherever these crowd.
    Every edge is a bin of its own, which keeps ties exact, and no bin between two edges holds more than about
    1/`n_quantiles` of the frauds, which bounds the error. With fewer frauds than that, the result is exact.
    Only the frauds are stored, so every row of `scores` is computed once.
    """
    fractions = ",".join(str(no / n_quantiles) for no in range(n_quantiles + 1))
    sketch = f"approx_percentile(score, cast(split('{fractions}', ',') as array<double>), {10 * n_quantiles})"
    frauds = materialize(scores.filter("is_fraud = 1"))
    edges = materialize(
        frauds.groupBy(*BY_MODEL_AND_SPLIT).agg(
            *to_aliased_columns(edges=f"array_distinct({sketch})")
        )
    )
    edges = broadcast_if_small(edges, edges.count() * n_quantiles)
    placed = frauds.unionByName(scores.filter("is_fraud = 0")).join(
        edges, list(BY_MODEL_AND_SPLIT), "left"
    )
    # A bisection, unrolled so that it stays in generated code, counts the edges that a score has reached.
    placed = placed.withColumn("reached", expr("if(get(edges, 0) <= score, 1, 0)"))
    for stride in (1 << bit for bit in reversed(range(n_quantiles.bit_length()))):
        further = f"if(get(edges, reached + {stride - 1}) <= score, reached + {stride}, reached)"
        placed = placed.withColumn("reached", expr(further))
    binned = placed.withColumn(
        "score", expr("2D * reached - int(get(edges, reached - 1) <=> score)")
    )
    steps = metrics.count_labels_by_score(binned, BY_MODEL_AND_SPLIT)
    curve = metrics.accumulate_label_counts(steps, BY_MODEL_AND_SPLIT, sliced=False)
    return metrics.curve_metrics(curve, BY_MODEL_AND_SPLIT).select(
        *BY_MODEL_AND_SPLIT, "n_rows", "n_fraud", "roc_auc", "avg_precision"
    )
