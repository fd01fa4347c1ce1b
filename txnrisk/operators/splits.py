"""Train/validation splits and cross-validation folds."""

from __future__ import annotations

from fractions import Fraction
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame

from txnrisk.functions.sql import literal
from txnrisk.operators.ranks import (
    first_n_predicates,
    approx_value_at_rank,
    with_positions,
)
from txnrisk.schema import SEED

VALIDATION_FRACTION = Fraction(1, 5)
CUTOFF_RANK_ERROR = Fraction(1, 1000)
TIME_FOLDS = 3
RANDOM_FOLDS = 5

CASE_ORDER = ("booked_at is null", "booked_at", "case_id")


def filter_labelled(cases: DataFrame, *split_names: str) -> DataFrame:
    """Return the labelled cases, optionally restricted to the given splits."""
    cases = cases.filter("is_fraud in (0, 1)")
    return cases.filter(cases.split_name.isin(*split_names)) if split_names else cases


def count_classes(cases: DataFrame) -> tuple[int, int]:
    """Return the counts of legitimate and fraudulent cases."""
    return tuple(
        cases.selectExpr("count_if(is_fraud = 0)", "count_if(is_fraud = 1)").first()
    )


def random_order(salt: str, seed: int = SEED) -> tuple[str, str]:
    """Return deterministic pseudo-random sort keys based on case IDs, independent of storage and partitioning."""
    return f"xxhash64(case_id, {seed}, {literal(salt)})", "case_id"


def booking_order(transactions: DataFrame) -> tuple[str, str, str]:
    """Return sort keys on booking time, falling back to authorisation time if that column is missing."""
    time_col = (
        "txntimestamp" if "txntimestamp" in transactions.columns else "authtimestamp"
    )
    return f"{time_col} is null", time_col, "row_id"


def _training_count_expr(val_fraction: Fraction) -> str:
    train_fraction = 1 - val_fraction
    return f"(n_rows * {train_fraction.numerator} div {train_fraction.denominator})"


def split_by_time(
    transactions: DataFrame, val_fraction: Fraction = VALIDATION_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Split transactions chronologically into (train, validation), holding out the latest `val_fraction`."""
    (is_training,) = first_n_predicates(
        transactions, booking_order(transactions), [_training_count_expr(val_fraction)]
    )
    return transactions.filter(is_training), transactions.filter(f"not {is_training}")


def with_time_split(
    transactions: DataFrame, val_fraction: Fraction = VALIDATION_FRACTION
) -> DataFrame:
    """Add the chronological `pos`, the `split_name` matching `split_by_time`, and `val_half` for validation rows."""
    n_train = _training_count_expr(val_fraction)
    return (
        with_positions(transactions, booking_order(transactions))
        .selectExpr(
            "*",
            f"if(pos < {n_train}, 'train', 'val') as split_name",
            f"case when pos >= {n_train} + (n_rows - {n_train}) div 2 then 'evaluation' "
            f"when pos >= {n_train} then 'calibration' end as val_half",
        )
        .drop("n_rows")
    )


def with_cutoff_split(
    transactions: DataFrame, val_fraction: Fraction = VALIDATION_FRACTION
) -> DataFrame:
    """Split at an approximate booking-time quantile, `cutoff`, keeping equal timestamps in the same split."""
    n_rows = transactions.count()
    rank = max(int(n_rows * (1 - val_fraction)), 1)
    cutoff = literal(
        approx_value_at_rank(
            transactions.select("txntimestamp"), rank, int(n_rows * CUTOFF_RANK_ERROR)
        )
    )
    return transactions.selectExpr(
        "*",
        f"if(txntimestamp <= {cutoff}, 'train', 'val') as split_name",
        f"string({cutoff}) as cutoff",
    )


class Fold(NamedTuple):
    """The training and test sets of one cross-validation fold."""

    fit: DataFrame
    test: DataFrame


def _test_block_start(fold: str | int, n_folds: int) -> str:
    return f"(n_rows - ({n_folds + 1} - {fold}) * (n_rows div {n_folds + 1}))"


def time_folds(cases: DataFrame, n_folds: int = TIME_FOLDS) -> dict[int, Fold]:
    """Build expanding-window folds, numbered from 1. Each tests on one block and trains on all earlier cases."""
    predicates = first_n_predicates(
        cases,
        CASE_ORDER,
        [_test_block_start(fold, n_folds) for fold in range(1, n_folds + 2)],
    )
    return {
        fold: Fold(
            cases.filter(predicates[fold - 1]),
            cases.filter(f"{predicates[fold]} and not {predicates[fold - 1]}"),
        )
        for fold in range(1, n_folds + 1)
    }


def time_fold_roles(cases: DataFrame, n_folds: int = TIME_FOLDS) -> DataFrame:
    """Return the `time_folds` assignments as a DataFrame of fold, case_id, pos and fold_role."""
    return (
        with_positions(cases.select("case_id", "booked_at"), CASE_ORDER)
        .selectExpr("*", f"explode(sequence(1, {n_folds})) as fold")
        .filter(
            f"n_rows > {n_folds} and pos < {_test_block_start('(fold + 1)', n_folds)}"
        )
        .selectExpr(
            "fold",
            "case_id",
            "pos",
            f"if(pos < {_test_block_start('fold', n_folds)}, 'fit', 'test') as fold_role",
        )
    )


def with_stratified_split(
    cases: DataFrame,
    val_fraction: Fraction = VALIDATION_FRACTION,
    n_folds: int = RANDOM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified random `draw` ('train' or 'val') and `fold`; both preserve the fraud rate to within one row."""
    n_legit, n_fraud = count_classes(cases)
    n_val = ceil((n_legit + n_fraud) * val_fraction)
    n_val_fraud = round(Fraction(n_val * n_fraud, max(n_legit + n_fraud, 1)))
    return with_positions(
        cases, random_order("stratified", seed), ["is_fraud"]
    ).selectExpr(
        *cases.columns,
        f"if(pos < if(is_fraud = 1, {n_val_fraud}, {n_val - n_val_fraud}), 'val', 'train') as draw",
        f"int(pos % {n_folds}) + 1 as fold",
    )
