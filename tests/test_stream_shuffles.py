"""Check that streaming jobs avoid unnecessary shuffles. All messages are synthetic."""

import pyarrow.parquet as pq

from tests import builders
from tests.support import assert_same_rows, get_executed_plan
from txnrisk.sources.batch_tables import UpsertTable
from txnrisk.sources.buckets import BUCKETS_SETTING
from txnrisk.streaming import cleaning
from txnrisk.streaming.inbox import FileStreamSource


def test_full_cleaned_rows_are_not_shuffled_on_write_or_read(
    spark, tmp_path, out, monkeypatch
):
    input_dir, hints = tmp_path / "inbox", []
    input_dir.mkdir()
    pq.write_table(
        builders.table("txn_train", [{"transactionid": txn_id} for txn_id in "aab"]),
        input_dir / "0.parquet",
    )
    monkeypatch.setattr(
        type(spark.range(0)), "hint", lambda df, name, *_: hints.append(name) or df
    )
    cleaned_df = cleaning.upsert_clean_transactions(
        spark, FileStreamSource(str(input_dir)), out.path
    )
    assert "rebalance" not in hints and "hashpartitioning" not in get_executed_plan(
        cleaned_df
    )
    assert cleaned_df.count() == 2


def test_read_in_place_matches_read(spark, out, configure):
    configure(BUCKETS_SETTING, 1)
    table = UpsertTable(out, "key bigint, id bigint", ["key"], ["id desc"])
    assert table.read_in_place().count() == 0
    table.upsert(
        0,
        spark.range(33_000, numPartitions=1).selectExpr("nullif(id, 7) as key", "id"),
        shuffled=True,
    )
    table.upsert(
        1, spark.range(0, 34_000, 7).selectExpr("nullif(id, 7) as key", "id + 1 as id")
    )
    assert_same_rows(table.read_in_place(), table.read())
