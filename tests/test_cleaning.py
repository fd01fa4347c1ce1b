"""Tests for parsing, deduplication and profiling. All dirty values are synthetic."""

import datetime as dt

import pytest

from tests import builders
from tests.support import column, get_executed_plan
from txnrisk.operators.cleaning import clean_holdout, clean_training
from txnrisk.sources import tables

NOON = dt.datetime(2024, 2, 29, 12, tzinfo=dt.UTC)

PARSING_CASES = {
    "merchant": {
        "　 ÅSA's\xa0\t": "åsa's",
        "a  b": "a  b",
        " N/A ": None,
        "NA": None,
        " ": None,
        "nah": "nah",
    },
    "cvvused": {"True": 1, " FALSE": 0, "yes": None, "1": None},
    "euramount": {
        "+9.65": 9.65,
        "24.73E-1": 2.473,
        ".5": 0.5,
        "5.": 5.0,
        "-0": 0.0,
        **dict.fromkeys(
            ["17,80", "1.5d", "1f", "inf", "1e999", "0x10", "١٢", ".", "1 2"]
        ),
    },
    "authtimestamp": {
        **dict.fromkeys(
            [
                "2024-02-29 12:00:00",
                "2024-02-29T12:00:00Z",
                "2024-02-29t17:30:00+05:30",
            ],
            NOON,
        ),
        "2024-02-29 07:00:00.000123-05:00": NOON.replace(microsecond=123),
        **dict.fromkeys(
            [
                "2023-02-29 12:00:00",
                "2024-02-29",
                "2024-02-29 24:00:00",
                "2024-2-9 12:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-02-29 12:00:60",
                "2024-02-29 12:00:00.1234567",
                "2024-02-29 12:00:00 UTC",
                "now",
            ]
        ),
    },
    "responsecode": {
        "LimitГјberschritten,doch-FunktionmГ¶glich": "limit_exceeded_possible",
        "Approved": "approved",
    },
}


@pytest.mark.parametrize("name", PARSING_CASES)
def test_parses_valid_values_and_nulls_invalid_values(spark, name):
    raw_df = builders.messages(spark, *({name: text} for text in PARSING_CASES[name]))
    assert column(
        clean_training(raw_df).select("row_id", name), name, "row_id"
    ) == list(PARSING_CASES[name].values())


def test_deduplication_ranks_by_fraud_flag_then_message_type_then_row_order(spark):
    raw_df = builders.messages(
        spark,
        {"transactionid": "a", "transactiontype": "refund"},
        {"transactionid": " A", "transactiontype": "void", "cb_fraudflag": "1.0"},
        {"transactionid": "b", "transactiontype": "auth"},
        {"transactionid": "b", "transactiontype": "CAPTURE"},
        {"transactionid": None},
        {"transactionid": "n/a", "transactiontype": "credit"},
    )
    assert sorted(clean_training(raw_df).select("row_id", "label").collect()) == [
        (2, 1),
        (4, 0),
        (5, 0),
    ]


def test_holdout_ids_are_sanitized_after_deduplication(spark):
    raw_df = builders.messages(
        spark,
        *({"transactionid": text} for text in ['A"1,', "a1", None]),
        name="txn_holdout"
    )
    assert column(clean_holdout(raw_df), "transactionid", "row_id") == [
        "a1",
        "a1",
        "nan",
    ]


@pytest.mark.parametrize(
    "name", ["transactionid", "transactiontype", "responsecode", "cb_fraudflag"]
)
def test_missing_column_error_includes_column_name(spark, name):
    with pytest.raises(ValueError, match=name):
        clean_training(builders.messages(spark).drop(name))


def test_plan_deduplicates_before_shuffle_and_prunes_unused_columns(
    spark, awkward_data
):
    plan = get_executed_plan(
        clean_training(tables.read_training_messages(spark, awkward_data)).select(
            "label"
        )
    )
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan.split("Exchange")[1]
    assert "merchant" not in plan
