"""Tests for temporal splits, cross-validation folds and stratified sampling."""

import math
from collections import Counter

import pytest

from tests.support import assert_same_rows, column, collect_records
from txnrisk.operators import splits
from txnrisk.plans.splits import approx_temporal_split, stratified_split
from txnrisk.runtime import create_small_df
from txnrisk.sources import tables


@pytest.mark.usefixtures("as_if_large")
def test_fold_filters_match_fold_assignments(spark, awkward_data):
    cases = splits.filter_labelled(tables.read_cases(spark, awkward_data), "train")
    assignments = collect_records(splits.time_fold_roles(cases), "case_id")
    for fold_id, fold in splits.time_folds(cases).items():
        for role, df in fold._asdict().items():
            expected = [
                row["case_id"]
                for row in assignments
                if (row["fold"], row["fold_role"]) == (fold_id, role)
            ]
            assert column(df.select("case_id"), "case_id", "case_id") == expected


def test_too_few_cases_produce_no_folds(spark):
    cases = spark.range(3).selectExpr(
        "id as case_id", "timestamp_seconds(id) as booked_at"
    )
    assert splits.time_fold_roles(cases).count() == 0


@pytest.mark.usefixtures("as_if_large")
def test_cutoff_keeps_equal_timestamps_in_same_split(spark, awkward_data):
    rows = collect_records(approx_temporal_split(spark, awkward_data))
    (cutoff,) = {row["cutoff"] for row in rows}
    timestamps = [row["txntimestamp"] for row in rows if row["txntimestamp"]]
    assert (
        sum(ts < cutoff for ts in timestamps)
        < len(rows) * 4 // 5
        <= sum(ts <= cutoff for ts in timestamps)
    )
    assert all(
        (row["split_name"] == "train") == ((row["txntimestamp"] or "~") <= cutoff)
        for row in rows
    )


def test_cutoff_is_max_timestamp_when_most_are_null(spark):
    df = create_small_df(spark, [("a",), ("b",), *[(None,)] * 8], "txntimestamp string")
    assert set(column(splits.with_cutoff_split(df), "cutoff")) == {"b"}


def test_stratified_split_preserves_fraud_rate(spark, medium_data):
    rows = collect_records(stratified_split(spark, medium_data), "case_id")
    val = [row for row in rows if row["draw"] == "val"]
    assert len(val) == math.ceil(len(rows) / 5)
    for label, size in Counter(row["is_fraud"] for row in rows).items():
        assert sum(row["is_fraud"] == label for row in val) == pytest.approx(
            len(val) * size / len(rows), abs=1
        )
        fold_sizes = Counter(row["fold"] for row in rows if row["is_fraud"] == label)
        assert sorted(fold_sizes) == [1, 2, 3, 4, 5]
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    first_quarter = rows[: len(rows) // 4]
    assert sum(row["draw"] == "val" for row in first_quarter) == pytest.approx(
        len(val) / 4, rel=0.3
    )


def test_stratified_split_is_independent_of_row_order(spark, awkward_data, request):
    expected = stratified_split(spark, awkward_data).toArrow()
    request.getfixturevalue("as_if_large")
    shuffled = (
        splits.filter_labelled(tables.read_cases(spark, awkward_data))
        .select("case_id", "is_fraud")
        .repartition(7)
    )
    assert_same_rows(splits.with_stratified_split(shuffled), expected)
