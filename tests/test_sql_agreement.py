"""Check that every job with a reference SQL query returns the same result as that query."""

import pytest

from tests.support import assert_matches_sql
from txnrisk.cli import discover_jobs
from txnrisk.plans import (
    cleaning_sql,
    evaluation_sql,
    features_sql,
    inference_sql,
    preparation_sql,
    rules_sql,
    splits_sql,
)

JOBS = discover_jobs()
SQL_QUERIES = {
    name: getattr(module, name.upper())
    for module in (
        cleaning_sql,
        splits_sql,
        features_sql,
        preparation_sql,
        evaluation_sql,
        inference_sql,
        rules_sql,
    )
    for name in JOBS
    if hasattr(module, name.upper())
}
END_TO_END_JOBS = (
    "build_training_features",
    "score_holdout_saved_model",
    "evaluate_models",
    "rule_scores",
)


@pytest.mark.parametrize("name", SQL_QUERIES)
@pytest.mark.usefixtures("as_if_large")
def test_large_data_code_paths_match_sql_on_edge_cases(spark, awkward_data, name):
    assert_matches_sql(JOBS[name](spark, awkward_data), SQL_QUERIES[name], awkward_data)


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_end_to_end_jobs_match_sql_on_typical_data(spark, small_data, name):
    assert_matches_sql(JOBS[name](spark, small_data), SQL_QUERIES[name], small_data)
