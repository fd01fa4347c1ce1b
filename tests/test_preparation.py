"""Tests for feature preprocessing, nearest neighbours and resampling."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.support import read_labelled_cases, collect_records, read_records, values
from txnrisk.catalog import FeatureCatalog
from txnrisk.operators.preprocessing import Preprocessor
from txnrisk.plans import preparation
from txnrisk.runtime import create_small_df
from txnrisk.schema import CATEGORY_FEATURES, NUMERIC_FEATURES


def vectors_by_id(data_dir: str, cases: list[dict]) -> dict[int, np.ndarray]:
    vectors = brute_force.build_design_matrix(
        read_labelled_cases(data_dir, "train"),
        cases,
        NUMERIC_FEATURES,
        CATEGORY_FEATURES,
    )
    return dict(zip(values(cases, "case_id"), vectors))


def fraud_vectors(data_dir: str) -> dict[int, np.ndarray]:
    return vectors_by_id(
        data_dir,
        [case for case in read_labelled_cases(data_dir, "train") if case["is_fraud"]],
    )


def make_points_df(spark, points: dict):
    rows = [(case_id, list(vector)) for case_id, vector in points.items()]
    return create_small_df(spark, rows, "case_id bigint, features array<double>")


def assert_nearest_neighbours(result_df, points: dict, k: int = 5):
    expected = [
        (case_id, rank, neighbour_id, pytest.approx(distance))
        for case_id, neighbours in sorted(
            brute_force.find_nearest_neighbours(points, k).items()
        )
        for rank, (distance, neighbour_id) in enumerate(neighbours, start=1)
    ]
    assert [
        tuple(row.values())
        for row in collect_records(result_df, "case_id", "neighbour_rank")
    ] == expected


def test_design_matrix(spark, awkward_data, out):
    expected = vectors_by_id(awkward_data, read_records(awkward_data, "feature_rows"))
    actual = collect_records(
        preparation.design_matrix(spark, awkward_data, out.path), "case_id"
    )
    np.testing.assert_allclose(
        values(actual, "features"),
        [expected[case_id] for case_id in sorted(expected)],
        atol=1e-9,
    )
    slot_names = out.read_json("models/preprocessor.json")["slot_names"]
    assert len(slot_names) == len(actual[0]["features"])
    assert "hour_cos" not in slot_names
    assert slot_names[38:43] == [
        f"cardbrand={level}" for level in ("Z", "a", "it's", "missing", "é")
    ]


def test_approx_quantiles_are_within_rank_tolerance(spark, medium_data):
    cases = read_labelled_cases(medium_data, "train")
    actual = collect_records(preparation.approx_feature_quantiles(spark, medium_data))
    assert len(actual) == 2 * len(NUMERIC_FEATURES)
    for row in actual:
        non_missing = np.array(
            [
                value
                for value in values(cases, row["feature"])
                if not brute_force.is_missing(value)
            ]
        )
        rank = row["quantile"] * len(non_missing)
        assert row["n_values"] == len(non_missing)
        assert (
            (non_missing < row["estimate"]).sum() - 2
            <= rank
            <= (non_missing <= row["estimate"]).sum() + 2
        )


def test_minority_neighbours(spark, awkward_data):
    assert_nearest_neighbours(
        preparation.minority_neighbours(spark, awkward_data),
        fraud_vectors(awkward_data),
    )


def test_approx_minority_neighbours_are_exact_for_small_minority_class(
    spark, awkward_data
):
    assert_nearest_neighbours(
        preparation.approx_minority_neighbours(spark, awkward_data),
        fraud_vectors(awkward_data),
    )


def test_one_hot_encodes_high_cardinality_feature(spark):
    df = spark.range(5_001).selectExpr(
        "id as case_id", "format_string('l%04d', id) as channel"
    )
    preprocessor = Preprocessor.fit(df.filter("case_id < 5000"), FeatureCatalog())
    vectors = values(
        collect_records(
            preprocessor.transform(df.filter("case_id % 1250 = 0"), "case_id"),
            "case_id",
        ),
        "features",
    )
    assert np.shape(vectors) == (5, 5_000) and np.sum(vectors) == 4
    assert np.argwhere(vectors).tolist() == [[row, 1_250 * row] for row in range(4)]


def test_smote_interpolates_between_neighbours_and_balances_classes(
    spark, awkward_data, out
):
    minority_vectors = fraud_vectors(awkward_data)
    neighbours = brute_force.find_nearest_neighbours(minority_vectors, 5)
    samples = collect_records(
        preparation.smote_oversample(spark, awkward_data, out.path), "sample_no"
    )
    n_legit = len(read_labelled_cases(awkward_data, "train")) - len(minority_vectors)
    assert values(samples, "sample_no") == list(
        range(1, n_legit - len(minority_vectors) + 1)
    )
    ranks = Counter(
        [case_id for _, case_id in neighbours[row["base_id"]]].index(
            row["neighbour_id"]
        )
        for row in samples
    )
    assert len(ranks) == 5
    assert np.mean(values(samples, "fraction")) == pytest.approx(0.5, abs=0.1)
    for row in samples:
        base = minority_vectors[row["base_id"]]
        neighbour = minority_vectors[row["neighbour_id"]]
        assert 0 <= row["fraction"] < 1
        np.testing.assert_allclose(
            row["features"], base + row["fraction"] * (neighbour - base), atol=1e-9
        )
    balanced_df = spark.read.parquet(
        f"{out.path}/balanced_training_set"
    ).dropDuplicates(["case_id"])
    assert dict(balanced_df.groupBy("is_fraud").count().collect()) == {
        0: n_legit,
        1: n_legit,
    }


@pytest.mark.usefixtures("as_if_large")
def test_undersampling_keeps_twenty_legitimate_cases_per_fraud(
    spark, medium_data, awkward_data, out
):
    result_df = preparation.random_undersample(spark, medium_data, out.path)
    counts = Counter((row.is_fraud, row.is_kept) for row in result_df.collect())
    assert (counts[1, False], counts[0, True]) == (0, 20 * counts[1, True])
    assert (
        spark.read.parquet(f"{out.path}/thinned_training_set").count()
        == 21 * counts[1, True]
    )
    assert (
        preparation.random_undersample(spark, awkward_data, out.path)
        .filter("not is_kept")
        .count()
        == 0
    )
