"""Tests for rule formatting, evaluation and mining against a set-based reference implementation."""

import pytest

from tests import brute_force, builders
from tests.support import (
    read_csv_rows,
    read_labelled_cases,
    collect_records,
    read_records,
    values,
)
from txnrisk.plans import rules
from txnrisk.rules import conditions


@pytest.fixture(scope="module", params=["awkward_data", "medium_data"])
def judged(request) -> tuple[str, dict[int, set[int]], set[int]]:
    """Return the data directory, the validation case IDs flagged by each rule, and the validation fraud IDs."""
    data_dir = request.getfixturevalue(request.param)
    val_cases = read_labelled_cases(data_dir, "val")
    candidates = read_records(data_dir, "candidate_rules")
    rule_hits = {
        rule["rule_id"]: brute_force.get_flagged_case_ids(rule["conditions"], val_cases)
        for rule in candidates
    }
    return (
        data_dir,
        rule_hits,
        {case["case_id"] for case in val_cases if case["is_fraud"]},
    )


def challenger_scores(data_dir: str) -> dict[int, float]:
    score_rows = [
        row
        for row in read_records(data_dir, "model_scores")
        if row["model_name"] == "challenger"
    ]
    return {
        row["case_id"]: row["score"]
        for row in score_rows
        if row["score"] is not None and 0 <= row["score"] <= 1
    }


def assert_coverage(
    rows: list[dict],
    ordered_rule_ids: list[int],
    rule_hits: dict[int, set[int]],
    fraud_ids: set[int],
):
    assert values(rows, "rule_id") == ordered_rule_ids
    for n_rules, row in enumerate(rows, start=1):
        flagged_ids = set().union(
            *(rule_hits[rule_id] for rule_id in ordered_rule_ids[:n_rules])
        )
        assert row["n_rules"] == n_rules
        assert (row["n_flagged"], row["n_fraud_hit"]) == (
            len(flagged_ids),
            len(flagged_ids & fraud_ids),
        )
        assert row["recall"] == pytest.approx(
            len(flagged_ids & fraud_ids) / len(fraud_ids)
        )
        assert len(row["last_rule"]) <= 80


def test_rule_text_formatting(spark, tmp_path):
    expected = {
        (("euramount", ">", 5.0), ("euramount", ">", 100.0)): ["Amount (€) > 100"] * 2,
        (("card_txn_7d", "<=", 2.675), ("hour_sin", ">", 0.125)): [
            "Card Txn 7D <= 2.67 AND Hour Sin > 0.12"
        ]
        * 2,
        (("euramount", "<=", 1e6), ("euramount", ">", -0.0)): [
            "Amount (€) <= 1000000.00 AND Amount (€) > 0"
        ]
        * 2,
        (("cvvused", "<=", 0.5), ("success", ">", 7.0)): [
            "Cvvused = No AND Success = Yes",
            "Success = Yes",
        ],
        (("cvvused", "<=", 0.25),): ["Cvvused = No"] * 2,
        (("cvvused", "<=", 1.0),): ["(no conditions)"] * 2,
        (): ["(no conditions)"] * 2,
    }
    candidates = [
        builders.make_rule(rule_id, *rule) for rule_id, rule in enumerate(expected)
    ]
    tables = {
        "candidate_rules": candidates,
        "feature_catalog": builders.make_catalog_rows(),
    }
    actual = collect_records(
        rules.rule_text(spark, builders.write_tables(tmp_path, tables)), "rule_id"
    )
    assert [[row["rule"], row["legacy_rule"]] for row in actual] == list(
        expected.values()
    )


def test_summary_report(spark, judged, out):
    data_dir, rule_hits, fraud_ids = judged
    shortlist_ids = brute_force.shortlist(rule_hits, fraud_ids)
    actual = collect_records(
        rules.rule_summary_report(spark, data_dir, out.path), "rule_rank"
    )
    assert [(row["rule_id"], row["n_flagged"]) for row in actual] == [
        (i, len(rule_hits[i])) for i in shortlist_ids
    ]
    assert values(read_csv_rows(f"{out.path}/reports/rules_summary"), "rule") == values(
        actual, "rule"
    )


def test_leaderboard(spark, judged):
    data_dir, rule_hits, fraud_ids = judged
    actual = collect_records(
        rules.rule_leaderboard(spark, data_dir, top_n=5), "rule_rank"
    )
    assert values(actual, "rule_id") == brute_force.shortlist(rule_hits, fraud_ids)[:5]


def test_combined_coverage(spark, judged, out):
    data_dir, rule_hits, fraud_ids = judged
    actual = collect_records(
        rules.rule_combined_coverage(spark, data_dir, out.path), "n_rules"
    )
    assert_coverage(
        actual, brute_force.shortlist(rule_hits, fraud_ids)[:15], rule_hits, fraud_ids
    )


def test_greedy_cover(spark, judged, out):
    data_dir, rule_hits, fraud_ids = judged
    actual = collect_records(
        rules.rule_greedy_cover(spark, data_dir, out.path), "n_rules"
    )
    assert_coverage(
        actual, brute_force.greedy_cover(rule_hits, fraud_ids), rule_hits, fraud_ids
    )
    assert sum(values(actual, "marginal_fraud")) == actual[-1]["n_fraud_hit"]


def test_rules_versus_model(spark, judged):
    data_dir, rule_hits, fraud_ids = judged
    rule_hit_ids = set().union(
        *(
            rule_hits[rule_id]
            for rule_id in brute_force.greedy_cover(rule_hits, fraud_ids)
        )
    )
    val_ids = set(values(read_labelled_cases(data_dir, "val"), "case_id"))
    scores = {
        case_id: score
        for case_id, score in challenger_scores(data_dir).items()
        if case_id in val_ids
    }
    threshold = brute_force.operating_threshold(
        list(scores.values()), [int(case_id in fraud_ids) for case_id in scores]
    )
    cells = collect_records(
        rules.rules_versus_model(spark, data_dir).filter("model_name = 'challenger'")
    )
    assert len(cells) == 4
    for cell in cells:
        flags = cell["by_model"], cell["by_rules"]
        expected_ids = {
            case_id
            for case_id, score in scores.items()
            if (score >= threshold, case_id in rule_hit_ids) == flags
        }
        assert (cell["n_rows"], cell["n_fraud"]) == (
            len(expected_ids),
            len(expected_ids & fraud_ids),
        )


def test_surrogate_tree_counts_rows_per_node(spark, medium_data, tmp_path):
    nodes = collect_records(
        rules.surrogate_tree_fit(spark, medium_data, str(tmp_path)), "node_no"
    )
    alerts = {
        case_id: score >= 0.5
        for case_id, score in challenger_scores(medium_data).items()
    }
    cases_by_node = {
        0: [
            case
            for case in read_labelled_cases(medium_data, "train")
            if case["case_id"] in alerts
        ]
    }
    n_correct = [0, 0]
    for node in nodes:
        cases = cases_by_node[node["node_no"]]
        assert (node["n_rows"], node["n_positive"]) == (
            len(cases),
            sum(alerts[case["case_id"]] for case in cases),
        )
        assert len(cases) >= 30
        for case in cases:
            if node["feature"] is None:
                n_correct[node["predicted_class"]] += (
                    alerts[case["case_id"]] == node["predicted_class"]
                )
            else:
                value = case[node["feature"]]
                goes_left = (
                    node["missing_left"]
                    if brute_force.is_missing(value)
                    else value <= node["threshold"]
                )
                cases_by_node.setdefault(
                    node["left_no" if goes_left else "right_no"], []
                ).append(case)
    root = nodes[0]
    assert (
        n_correct[1] / root["n_positive"]
        + n_correct[0] / (root["n_rows"] - root["n_positive"])
        > 1.7
    )
    assert (
        (tmp_path / "models" / "surrogate_tree.txt")
        .read_text()
        .startswith(f"|--- {root['feature']} <= ")
    )


def test_backtest_cleans_only_feature_input_columns(spark, awkward_data, out):
    result_df = rules.rule_backtest_raw(spark, awkward_data, out.path)
    assert result_df.count() == 2 * len(read_records(awkward_data, "candidate_rules"))
    assert not {"city", "customer_ref"} & set(
        spark.read.parquet(f"{out.path}/tables/clean_train").columns
    )
