"""Tests for feature semantics on handcrafted rows, data leakage and query plan shape."""

import re
from functools import partial

import pytest

from tests import builders
from tests.builders import format_timestamp
from tests.support import column, get_executed_plan, collect_records
from txnrisk.features import card_history
from txnrisk.features.card_history import with_card_history
from txnrisk.features.skew import feature_skew
from txnrisk.operators.cleaning import clean_training
from txnrisk.plans.features import training_serving_skew
from txnrisk.runtime import materialize, create_small_df
from txnrisk.schema import CATEGORY_FEATURES
from txnrisk.sources import tables


def make_payment(
    card: str | None,
    amount: float | None = None,
    merchant: str | None = None,
    **offset: float
) -> dict:
    timestamps = dict.fromkeys(
        ("authtimestamp", "txntimestamp"),
        format_timestamp(**offset) if offset else None,
    )
    return {
        "saltedhash": card,
        "euramount": str(amount),
        "merchant": merchant,
        **timestamps,
    }


def clean_payments(spark, *payments: dict):
    return materialize(clean_training(builders.messages(spark, *payments)))


@pytest.fixture(scope="module")
def history(spark, awkward_data):
    return materialize(
        clean_training(tables.read_training_messages(spark, awkward_data))
    )


def test_velocity_includes_window_boundary_and_breaks_ties_by_row_order(spark):
    df = clean_payments(
        spark,
        make_payment("a", days=0),
        make_payment("a", days=0),
        make_payment("a", days=2),
        make_payment("a", days=2, seconds=1),
        make_payment("a"),
        make_payment(None, days=2),
    )
    actual = collect_records(
        with_card_history(df, partial(card_history.add_velocity_features, days=[2])),
        "row_id",
    )
    assert [row["card_txn_2d"] for row in actual] == [0, 1, 2, 1, 0, 0]
    assert [row["hours_since_last_txn"] for row in actual] == [
        None,
        0,
        48,
        1 / 3600,
        None,
        None,
    ]


def test_unskewed_card_features_share_one_shuffle(history):
    steps = (
        card_history.add_merchant_diversity_features,
        card_history.add_spending_features,
        card_history.add_velocity_features,
    )
    assert get_executed_plan(with_card_history(history, *steps)).count("Exchange") == 1


@pytest.mark.usefixtures("as_if_large")
def test_feature_skew_matches_hand_computed_values(spark):
    schema = "euramount double, channel string"
    train_df = create_small_df(
        spark, [(1, "web"), (2, "web"), (3, "web"), (4, "pos"), (None, None)], schema
    )
    serving_dfs = {
        "val": create_small_df(spark, [(3.0000001, "web"), (9, "app")], schema),
        "test": train_df.limit(0),
    }
    actual = collect_records(
        feature_skew(train_df, serving_dfs, ["euramount", "channel"]),
        "feature",
        "split_name",
    )
    assert [tuple(row.values()) for row in actual] == [
        ("channel", "test", 5, 0, 0.2, None, None, None, None),
        ("channel", "val", 5, 2, 0.2, 0, None, None, 0.5),
        ("euramount", "test", 5, 0, 0.2, None, 2.5, None, None),
        (
            "euramount",
            "val",
            5,
            2,
            0.2,
            0,
            2.5,
            pytest.approx(6.00000005, abs=1e-12),
            0.5,
        ),
    ]


def test_skew_report_includes_every_feature_for_empty_input(spark, empty_data):
    rows = collect_records(training_serving_skew(spark, empty_data))
    assert len(rows) == 2 * 47 and {
        (row["n_train"], row["distance"]) for row in rows
    } == {(0, None)}
