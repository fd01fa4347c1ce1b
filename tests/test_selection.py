"""Tests for model comparison, cross-validation and hyperparameter tuning."""

import threading

import numpy as np
import pytest

from tests import brute_force
from tests.support import values
from txnrisk.operators.metrics import select_best_key
from txnrisk.operators.splits import filter_labelled
from txnrisk.schema import CATEGORY_FEATURES, NUMERIC_FEATURES


def logistic_scores(train_cases: list[dict], eval_cases: list[dict]) -> np.ndarray:
    vectors = brute_force.build_design_matrix(
        train_cases, train_cases + eval_cases, NUMERIC_FEATURES, CATEGORY_FEATURES
    )
    return brute_force.predict_balanced_logistic(
        vectors[: len(train_cases)],
        values(train_cases, "is_fraud"),
        vectors[len(train_cases) :],
    )


def logistic_average_precision(
    train_cases: list[dict], eval_cases: list[dict]
) -> float:
    return brute_force.average_precision(
        logistic_scores(train_cases, eval_cases), values(eval_cases, "is_fraud")
    )


def time_series_splits(cases: list[dict]) -> list[tuple[list[dict], list[dict]]]:
    fold_size = len(cases) // 4
    return [
        (cases[:start], cases[start : start + fold_size])
        for start in range(len(cases) - 3 * fold_size, len(cases), fold_size)
    ]


def get_best_row(rows: list[dict]) -> dict:
    (best_row,) = (row for row in rows if row["is_best"])
    return best_row


def test_selects_first_model_when_metrics_are_tied_or_undefined():
    assert select_best_key({"a": None, "b": 0.3, "c": 0.3 + 1e-15, "d": None}) == "b"
    assert select_best_key({"a": None, "b": None}) == "a"
