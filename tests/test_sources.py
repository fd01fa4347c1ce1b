"""Tests for source data ingestion. All file contents are synthetic, and malformed inputs are intentional."""

import csv
import io
import json

import pytest
from tests.support import column
from txnrisk.runtime import create_small_df
from txnrisk.schema import MESSAGE_COLUMNS
from txnrisk.sources.batch_tables import AppendTable, UpsertTable

EDGE_CASE_VALUES = [
    " padded ",
    "N/A",
    "null",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "carriage\rreturn",
    "\n",
    "#hash",
    "\t",
    "Ελληνικά 商店 💳",
    "\u3000",
    "nul,\0",
    "x" * 5_000,
]


def test_upserts_are_correct_after_replay_and_compaction(spark, out):
    schema = "key string, n int"
    table = UpsertTable(out, schema, ["key"], max_parts=1)
    batches = [[("a", 1), (None, 1)], [("b", 2)], [("a", 3)], [(None, 4)], []]
    for batch_id in (0, 1, 2, 2, 3, 3, 4):
        table.upsert(batch_id, create_small_df(spark, batches[batch_id], schema))
    assert dict(table.read().collect()) == {"a": 3, "b": 2, None: 4}
    assert dict(table.read(before=2).collect()) == {"a": 1, "b": 2, None: 1}
    assert not any("batch-000000000" in path for path in table.read().inputFiles())


def test_single_key_batch_reads_and_rewrites_only_its_bucket(spark, out):
    table = UpsertTable(out, "id bigint", ["id"], max_parts=2)
    single_key_df = spark.range(7, 8)
    for batch_id, batch_df in enumerate(
        [spark.range(800), single_key_df, single_key_df]
    ):
        table.upsert(batch_id, batch_df)
    (input_file,) = table.versions(near=single_key_df).inputFiles()
    assert (
        "batch-000000002" in input_file
        and 50 < spark.read.parquet(f"{out.path}/batch-000000002").count() < 150
    )
    assert table.read().count() == 800 and table.read(
        matching=single_key_df
    ).collect() == [(7,)]


def test_compaction_skips_part_spanning_more_batches_than_newer_parts(spark, out):
    schema = "key string, n int"
    table = UpsertTable(out, schema, ["key", "n"], max_parts=2)
    for batch_id in range(6):
        table.upsert(batch_id, create_small_df(spark, [("a", batch_id)], schema))
    row_counts = [
        spark.read.parquet(f"{out.path}/batch-00000000{batch_id}").count()
        for batch_id in range(6)
    ]
    assert row_counts == [1, 1, 3, 1, 2, 6]
    assert sorted(n for _, n in table.read(before=5).collect()) == [0, 1, 2, 3, 4]


def test_read_ignores_uncommitted_batch(spark, out):
    table = AppendTable(out, "id bigint")
    table.append(0, spark.range(2))
    out.write_table("batch-000000001", spark.range(5))
    assert table.read().count() == 2
