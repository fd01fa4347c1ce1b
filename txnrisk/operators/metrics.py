"""Exact classification metrics for score tables.

A score table has the columns `score` and `is_fraud` (0 or 1), plus grouping keys that identify each model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame

from txnrisk.functions.measures import ROW_COUNT, Sum
from txnrisk.functions.sql import (
    bucket_index,
    literal,
    literals,
    to_aliased_columns,
    safe_divide,
)
from txnrisk.operators.running import running
from txnrisk.runtime import broadcast_if_small, materialize

Key = TypeVar("Key")

MAX_MODELS = 10_000

BY_MODEL = ("model_name",)
BY_MODEL_AND_SPLIT = ("model_name", "split_name")

# NaN sorts above every number in Spark, so this predicate excludes it along with null and -1.
VALID_SCORE = "score between 0 and 1"
ALERT_SCORE = 0.5

F1 = safe_divide("2 * tp", "2 * tp + fp + fn")


def is_better(candidate: float | None, best: float | None) -> bool:
    """Return whether `candidate` exceeds `best` by more than rounding error. None ranks below any value."""
    return candidate is not None and (best is None or candidate > best + 1e-12)


def select_best_key(metric_by_key: Mapping[Key, float | None]) -> Key:
    """Return the key with the highest metric, breaking ties by iteration order."""
    return reduce(
        lambda best, key: (
            key if is_better(metric_by_key[key], metric_by_key[best]) else best
        ),
        metric_by_key,
    )


def filter_valid_scores(scoring_log: DataFrame, *split_names: str) -> DataFrame:
    """Return the deduplicated rows in the given splits that have a valid score."""
    return scoring_log.filter(
        f"split_name in ({literals(split_names)}) and {VALID_SCORE}"
    ).distinct()


def filter_labelled_scores(scoring_log: DataFrame, *split_names: str) -> DataFrame:
    """Apply `filter_valid_scores` to the rows with a known label."""
    return filter_valid_scores(scoring_log.filter("is_fraud in (0, 1)"), *split_names)


def count_labels_by_score(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count fraud and legitimate rows for each group and distinct score."""
    return scores.groupBy(*keys, "score").agg(
        *to_aliased_columns(new_fraud="sum(is_fraud)", new_legit="sum(1 - is_fraud)")
    )


def accumulate_label_counts(
    label_counts: DataFrame, keys: Sequence[str], *, sliced: bool = True
) -> DataFrame:
    """Compute running totals of `count_labels_by_score` output by descending score; see `build_score_curve`."""
    fraud_sum = Sum("new_fraud")
    legit_sum = Sum("new_legit")
    return running(
        label_counts,
        keys,
        ["-score"],
        through={"point_no": ROW_COUNT, "tp": fraud_sum, "fp": legit_sum},
        overall={"n_fraud": fraud_sum, "n_legit": legit_sum},
        sliced=sliced,
    )


def build_score_curve(scores: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return one point per distinct score, with `tp` and `fp` using that score as an inclusive threshold.

    Every ranking metric and threshold selection is a simple aggregation of this table.
    """
    return accumulate_label_counts(count_labels_by_score(scores, keys), keys)


def curve_metrics(
    curve: DataFrame, keys: Sequence[str] = BY_MODEL, flag_ties: bool = False
) -> DataFrame:
    """Compute ROC-AUC and average precision, plus confusion counts and F1 when scores above 0.5 are flagged.

    `flag_ties` also flags scores of exactly 0.5. A metric is null if a class it requires is absent.
    """
    is_flagged = f"score {'>=' if flag_ties else '>'} {literal(ALERT_SCORE)}"
    return (
        curve.groupBy(*keys, "n_fraud", "n_legit")
        .agg(
            *to_aliased_columns(
                pairs_won="sum(new_legit * (tp - new_fraud / 2))",
                precision_sum="sum(new_fraud * (tp / (tp + fp)))",
                tp=f"max(if({is_flagged}, tp, 0))",
                fp=f"max(if({is_flagged}, fp, 0))",
            )
        )
        .selectExpr(
            *keys,
            "n_fraud + n_legit as n_rows",
            "n_fraud",
            "try_divide(pairs_won, double(n_fraud) * n_legit) as roc_auc",
            "try_divide(precision_sum, n_fraud) as avg_precision",
            "tp",
            "fp",
            "n_fraud - tp as fn",
            "n_legit - fp as tn",
        )
        .selectExpr("*", f"{F1} as f1")
    )


def score_metrics(
    scores: DataFrame, keys: Sequence[str] = BY_MODEL, flag_ties: bool = False
) -> DataFrame:
    """Compute `curve_metrics` from a score table."""
    return curve_metrics(build_score_curve(scores, keys), keys, flag_ties)


def curve_points(curve: DataFrame) -> DataFrame:
    """Return each model's precision-recall and ROC points, including a point 0 at which nothing is flagged."""
    return curve.selectExpr(
        "*", "explode(if(point_no = 1, array(true, false), array(false))) as origin"
    ).selectExpr(
        "model_name",
        "if(origin, 0, point_no) as point_no",
        "if(origin, null, score) as threshold",
        "if(origin, 0, tp) as tp",
        "if(origin, 0, fp) as fp",
        "if(origin, 1D, tp / (tp + fp)) as precision",
        "if(origin, 0D, try_divide(tp, n_fraud)) as recall",
        "if(origin, 0D, try_divide(fp, n_legit)) as false_positive_rate",
    )


def confusion_counts(scores: DataFrame) -> DataFrame:
    """Count each model's tp, fp, fn and tn when scores above 0.5 are flagged."""
    is_flagged = f"(score > {literal(ALERT_SCORE)})"
    return scores.groupBy("model_name").agg(
        *to_aliased_columns(
            tp=f"count_if({is_flagged} and is_fraud = 1)",
            fp=f"count_if({is_flagged} and is_fraud = 0)",
            fn=f"count_if(not {is_flagged} and is_fraud = 1)",
            tn=f"count_if(not {is_flagged} and is_fraud = 0)",
        )
    )


def class_report(confusion_matrix: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages and accuracy."""
    n_rows = "(tp + fp + fn + tn)"
    legit = (
        safe_divide("tn", "tn + fn"),
        safe_divide("tn", "tn + fp"),
        safe_divide("2 * tn", "2 * tn + fp + fn"),
    )
    fraud = (safe_divide("tp", "tp + fp"), safe_divide("tp", "tp + fn"), F1)
    entries = {
        "legit": (*legit, "tn + fp"),
        "fraud": (*fraud, "tp + fn"),
        "macro_avg": (*[f"({a} + {b}) / 2" for a, b in zip(legit, fraud)], n_rows),
        "weighted_avg": (
            *[
                f"({a} * (tn + fp) + {b} * (tp + fn)) / {n_rows}"
                for a, b in zip(legit, fraud)
            ],
            n_rows,
        ),
        "accuracy": ("null", "null", f"(tp + tn) / {n_rows}", n_rows),
    }
    stack_args = ", ".join(
        f"'{entry}', {', '.join(values)}" for entry, values in entries.items()
    )
    return confusion_matrix.selectExpr(
        "model_name",
        f"stack({len(entries)}, {stack_args}) as (entry, precision, recall, f1, support)",
    )


def score_histogram(scores: DataFrame, n_bins: int = 50) -> DataFrame:
    """Count each model's scores in equal-width bins between its min and max score, including empty bins."""
    padding = "if(min(score) = max(score), 0.5D, 0D)"
    ranges = materialize(
        scores.groupBy("model_name")
        .agg(
            *to_aliased_columns(
                lo=f"min(score) - {padding}", hi=f"max(score) + {padding}"
            )
        )
        .selectExpr("*", f"(hi - lo) / {n_bins} as width")
    )
    bin_expr = bucket_index(
        "score", [f"lo + {edge} * width" for edge in range(1, n_bins)]
    )
    counts = (
        scores.join(broadcast_if_small(ranges, ranges.count()), "model_name")
        .groupBy("model_name", *to_aliased_columns(bin=bin_expr))
        .count()
    )
    return (
        ranges.selectExpr("*", f"explode(sequence(0, {n_bins - 1})) as bin")
        .join(counts, ["model_name", "bin"], "left")
        .selectExpr(
            "model_name",
            "bin",
            "lo + bin * width as lower_edge",
            f"if(bin = {n_bins - 1}, hi, lo + (bin + 1) * width) as upper_edge",
            "coalesce(count, 0) as n_rows",
        )
    )
