"""Tests for Shapley values against brute-force enumeration of all feature subsets."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests import brute_force
from tests.support import collect_records, read_records, values
from txnrisk.models.imported import ImportedModel
from txnrisk.plans import inference
from txnrisk.sources import tables


@pytest.fixture(scope="module")
def enumerated(awkward_data) -> dict[int, tuple[float, dict[str, float]]]:
    nodes = [
        node
        for node in read_records(awkward_data, "tree_nodes")
        if node["model_name"] == "boosted"
    ]
    val_cases = [
        case
        for case in read_records(awkward_data, "feature_rows")
        if case["split_name"] == "val"
    ]
    return {
        case["case_id"]: brute_force.shapley_values(nodes, case) for case in val_cases
    }


def test_shapley_values_are_exact(spark, awkward_data, enumerated):
    expected = [
        (case_id, feature, pytest.approx(value, abs=1e-12), pytest.approx(base_value))
        for case_id, (base_value, contributions) in sorted(enumerated.items())
        for feature, value in contributions.items()
    ]
    assert (
        sorted(map(tuple, inference.shapley_values(spark, awkward_data).collect()))
        == expected
    )


def test_importance_is_mean_absolute_shapley_value(spark, awkward_data, enumerated):
    actual = collect_records(
        inference.shapley_importance(spark, awkward_data), "importance_rank"
    )
    expected = [
        np.mean([abs(contribs[row["feature"]]) for _, contribs in enumerated.values()])
        for row in actual
    ]
    assert len(actual) == 4
    assert values(actual, "mean_abs_shapley") == pytest.approx(
        sorted(expected, reverse=True)
    )


def test_dependence_pairs_feature_values_with_shapley_values(
    spark, awkward_data, enumerated
):
    cases_by_id = {
        case["case_id"]: case for case in read_records(awkward_data, "feature_rows")
    }
    actual = collect_records(
        inference.shapley_dependence(spark, awkward_data),
        "importance_rank",
        "sample_no",
    )
    assert values(actual, "case_id") == 4 * sorted(enumerated)
    for row in actual:
        value = cases_by_id[row["case_id"]][row["feature"]]
        assert row["feature_value"] == (
            None if brute_force.is_missing(value) else value
        )
        assert row["shapley_value"] == pytest.approx(
            enumerated[row["case_id"]][1][row["feature"]], abs=1e-12
        )


def test_load_rejects_model_with_unavailable_features(spark, awkward_data):
    with pytest.raises(ValueError, match="aren't built: cvvused, merchant_te"):
        ImportedModel.load(
            tables.tree_nodes(spark, awkward_data),
            "boosted",
            ["euramount", "card_txn_1d"],
        )


def test_predict_raises_for_missing_model(spark, awkward_data):
    model = ImportedModel.load(
        tables.tree_nodes(spark, awkward_data).filter("false"), "boosted"
    )
    with pytest.raises(PythonException, match="has no trees"):
        model.predict(tables.read_cases(spark, awkward_data)).collect()
