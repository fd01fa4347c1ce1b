"""Tests that feature jobs avoid redundant scans of their stored tables. All payments are synthetic."""

from collections import defaultdict
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, udf

from tests.support import assert_matches_sql, assert_same_rows, column
from txnrisk.features.skew import feature_skew
from txnrisk.operators.running import SKEW_THRESHOLD_SETTING, running
from txnrisk.plans import features, features_sql, rules, rules_sql
from txnrisk.runtime import materialize
from txnrisk.sources.output import OutputFolder


@pytest.fixture
def passes(spark, monkeypatch) -> Callable[[str], float]:
    """Return a function giving an output table's scan count (rows read / row count) since the test began."""
    rows_read = defaultdict(lambda: spark.sparkContext.accumulator(0))
    row_counts = {}

    def with_read_counter(
        open_table: Callable[..., DataFrame],
    ) -> Callable[..., DataFrame]:
        def wrapper(folder: OutputFolder, name: str, *args) -> DataFrame:
            df = open_table(folder, name, *args)
            counter = rows_read[name]
            row_counts[name] = df.count()
            return df.filter(
                udf(lambda _: counter.add(1) or True, "boolean").asNondeterministic()(
                    lit(0)
                )
            )

        return wrapper

    for method in ("write_table", "read_table"):
        monkeypatch.setattr(
            OutputFolder, method, with_read_counter(getattr(OutputFolder, method))
        )
    return lambda name: rows_read[name].value / row_counts[name]


def test_backtest_avoids_redundant_history_scans(
    spark, awkward_data, configure, passes
):
    configure(SKEW_THRESHOLD_SETTING, 25)
    assert_matches_sql(
        rules.rule_backtest_raw(spark, awkward_data),
        rules_sql.RULE_BACKTEST_RAW,
        awkward_data,
    )
    # Two scans for the split, five for the lookups, and one each for unskewed cards, skewed cards and validation rows.
    assert passes("clean_train") <= 10


def test_skew_report_computes_both_splits_in_one_scan(spark, awkward_data, passes):
    assert features.training_serving_skew(spark, awkward_data).count() == 2 * 47
    # One scan to detect skewed card keys and one to compute velocity.
    assert passes("recent_card_times") <= 2
    assert passes("card_merchant_pairs") == 1 and passes("clean_train") <= 9


def test_both_scoring_tables_share_one_lookup_scan(spark, awkward_data, out, passes):
    result_df = features.build_scoring_features(spark, awkward_data, out.path)
    assert_matches_sql(result_df, features_sql.BUILD_SCORING_FEATURES, awkward_data)
    assert (
        passes("card_lookup") == passes("card_merchant_pairs") == 1
        and passes("clean_train") <= 8
    )
    for split_name in ("val", "test"):
        written_df = spark.read.parquet(f"{out.path}/tables/{split_name}_features")
        assert_same_rows(
            written_df,
            result_df.filter(result_df.split_name == split_name).drop("split_name"),
        )
