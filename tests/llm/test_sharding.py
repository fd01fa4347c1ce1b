"""Tests for Hilbert curve invariants, shard balance and data locality."""

import random
import zlib
from itertools import groupby, pairwise, product
from operator import itemgetter

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df
from tests.support import get_executed_plan, collect_records, read_records, values
from txnrisk.llm import queries
from txnrisk.llm.sharding import hilbert_index, hilbert_shards, write_shards
from txnrisk.runtime import create_small_df


def assert_contiguous_shards(shards_df):
    """Assert that shards are contiguous Hilbert curve ranges with consecutive slots, and return each shard's rows."""
    rows = collect_records(shards_df, "shard", "slot")
    assert rows == sorted(rows, key=itemgetter("curve_index", "text_crc32", "doc_id"))
    shards = [list(shard) for _, shard in groupby(rows, itemgetter("shard"))]
    assert all(values(shard, "slot") == list(range(len(shard))) for shard in shards)
    return shards


@pytest.mark.parametrize(
    ("axes", "bits"), [("a", 3), ("ab", 4), ("abc", 3), ("abcd", 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    grid = [(list(cell), *cell) for cell in product(range(2**bits), repeat=len(axes))]
    cells_df = create_small_df(
        spark, grid, ", ".join(["cell array<int>", *(f"{axis} int" for axis in axes)])
    )
    path = collect_records(
        cells_df.withColumn(
            "curve_index", hilbert_index([cells_df[axis] for axis in axes], bits)
        ),
        "curve_index",
    )
    assert values(path, "curve_index") == list(range(len(grid)))
    assert all(
        sum(abs(a - b) for a, b in zip(*step)) == 1
        for step in pairwise(values(path, "cell"))
    )


@pytest.mark.parametrize("balance", ["rows", "bytes"])
def test_shards_are_balanced_on_skewed_data(spark, as_if_large, balance):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *["copy"] * 700,
        *("é" * rng.randrange(400) for _ in range(1300)),
    ]
    docs = make_documents_df(spark, texts).selectExpr(
        "*",
        "if(doc_id < 800, 'hot', nullif(string(doc_id % 7), '3')) as source",
        "length(text) as n",
        "int(null) as z",
    )
    shards = assert_contiguous_shards(
        hilbert_shards(docs, ["source", "n", "z", "size"], 12, balance=balance)
    )
    actual = sorted(
        (row["doc_id"], row["size"], row["text_crc32"])
        for shard in shards
        for row in shard
    )
    contents = [(text or "").encode() for text in texts]
    assert actual == [
        (doc_id, len(content) + 16, zlib.crc32(content))
        for doc_id, content in enumerate(contents)
    ]
    shard_sizes = [
        len(shard) if balance == "rows" else sum(values(shard, "size"))
        for shard in shards
    ]
    assert len(shard_sizes) == 12 and all(
        abs(size - sum(shard_sizes) / 12) < (1 if balance == "rows" else 5016)
        for size in shard_sizes
    )


def test_filter_on_either_dimension_skips_most_written_shards(spark, tmp_path):
    docs = spark.range(4096).selectExpr(
        "id as doc_id", "'text' as text", "id % 64 as x", "id div 64 as y", "0 as slot"
    )
    write_shards(docs, hilbert_shards(docs, ["x", "y"], 16), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    shard_counts = [
        written_df.where(predicate).select("shard").distinct().count()
        for predicate in ("x = 5", "y = 40", "true")
    ]
    assert shard_counts == [4, 4, 16] and written_df.count() == 4096


def test_empty_input_returns_no_rows(spark):
    assert hilbert_shards(make_documents_df(spark, []), ["key"], 4).collect() == []


def test_query_builds_40_balanced_shards_without_python_udfs(spark, small_data):
    shards_df = queries.document_shards(spark, small_data)
    row_counts = [len(shard) for shard in assert_contiguous_shards(shards_df)]
    assert (
        len(row_counts) == 40
        and max(row_counts) - min(row_counts) <= 1
        and sum(row_counts) == len(read_records(small_data, "documents"))
    )
    assert not any(
        keyword in get_executed_plan(shards_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
