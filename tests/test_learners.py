"""Tests for the three classifier types and model persistence."""

import threading
from dataclasses import replace

import numpy as np
import pytest
from tests.support import collect_records, values
from txnrisk.models.examples import Examples
from txnrisk.models.saved import with_prediction
from txnrisk.runtime import create_small_df


def collect_features_and_labels(examples: Examples) -> tuple[np.ndarray, np.ndarray]:
    rows = collect_records(examples.rows, "case_id")
    return np.array(values(rows, "features")), np.array(values(rows, "is_fraud"))


def get_leaf_mask(model) -> np.ndarray:
    return model.nodes["left"] == np.arange(len(model.nodes))


def test_uncalibrated_score_is_flagged_at_or_above_one_half(spark):
    scores_df = create_small_df(
        spark, [(0.4999999999995,), (0.5,)], "fraud_probability double"
    )
    assert values(
        collect_records(with_prediction(scores_df), "fraud_probability"),
        "fraud_prediction",
    ) == [0, 1]
