"""Model comparison on a scoring log. Ties are broken by model name in code point order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row

from txnrisk.functions.sql import to_aliased_columns
from txnrisk.models.stacking import stack_members
from txnrisk.operators.metrics import (
    BY_MODEL_AND_SPLIT,
    MAX_MODELS,
    select_best_key,
    score_metrics,
)
from txnrisk.runtime import collect_bounded, create_small_df


def _collect_by_model_name(df: DataFrame) -> dict[str, Row]:
    rows = collect_bounded(df, MAX_MODELS, "models")
    return {row.model_name: row for row in sorted(rows, key=lambda row: row.model_name)}


def _select_best_model(model_metrics: Mapping[str, Row]) -> str | None:
    avg_precisions = {
        name: row.avg_precision
        for name, row in model_metrics.items()
        if row.avg_precision is not None
    }
    return select_best_key(avg_precisions) if avg_precisions else None


def metrics_by_model(scores: DataFrame) -> dict[str, Row]:
    """Return metrics keyed by model name for a score table containing a single split."""
    return _collect_by_model_name(score_metrics(scores))


def find_best_model(scores: DataFrame) -> str | None:
    """Return the model with the highest average precision on one split, or None if there are no fraud rows."""
    return _select_best_model(metrics_by_model(scores))


def build_comparison_table(scores: DataFrame) -> DataFrame:
    """Return each model's validation metrics, train-validation gaps, stack membership and best-model flag."""

    def metric_expr(split: str, metric: str) -> str:
        return f"max(if(split_name = '{split}', {metric}, null))"

    agg_exprs = {
        **{
            metric: metric_expr("val", metric)
            for metric in ("roc_auc", "avg_precision", "f1")
        },
        **{
            f"{metric}_gap": f"{metric_expr('train', metric)} - {metric_expr('val', metric)}"
            for metric in ("roc_auc", "avg_precision")
        },
    }
    split_metrics = score_metrics(scores, BY_MODEL_AND_SPLIT, flag_ties=True)
    model_metrics = _collect_by_model_name(
        split_metrics.groupBy("model_name")
        .agg(*to_aliased_columns(**agg_exprs))
        .filter("f1 is not null")
    )
    members = stack_members({name: row.roc_auc for name, row in model_metrics.items()})
    best_model = _select_best_model(model_metrics)
    schema = f"model_name string, {', '.join(f'{name} double' for name in agg_exprs)}, in_stack boolean, is_best boolean"
    rows = [
        (*row, name in members, name == best_model)
        for name, row in model_metrics.items()
    ]
    return create_small_df(scores.sparkSession, rows, schema)
