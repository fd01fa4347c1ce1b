"""Tests that byte-pair encoding matches tiktoken and that decoding round-trips exactly."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_prose
from tests.support import column, collect_records, read_records, values
from txnrisk.llm import queries
from txnrisk.llm.byte_pairs import BytePairCodec
from txnrisk.llm.tokenization import SPLIT_PATTERN, resolve_tokenizer_path
from txnrisk.runtime import create_small_df

SINGLE_BYTE_RANKS = {bytes([code]): code for code in range(256)}


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))


def encode_with_tiktoken(codec, texts):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


@pytest.mark.parametrize("frequent_words", [0, 300])
def test_encoding_matches_tiktoken_and_round_trips(spark, codec, frequent_words):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(rng, 50_000),
        "".join(rng.choices("acgt", k=100_000)),
        "ab" * 256,
        " " * 700 + "x",
    ]
    texts += [
        "".join(rng.choices(" \n\t  'stl1é.漢🙂", k=rng.randrange(15)))
        for _ in range(500)
    ]
    encoded_df = codec.encode(
        make_documents_df(spark, texts), frequent_words=frequent_words
    )
    rows = collect_records(
        encoded_df.withColumn("decoded", codec.decode("ids")), "doc_id"
    )
    assert values(rows, "ids") == encode_with_tiktoken(codec, texts)
    assert values(rows, "decoded") == [(text or "").encode() for text in texts]


def test_merges_lowest_rank_first_and_leftmost_on_ties(spark):
    codec = BytePairCodec(
        SINGLE_BYTE_RANKS
        | {b"bc": 256, b"ab": 257, b"aa": 258, b"abc": 259, b"xyz": 260}
    )
    words_df = create_small_df(
        spark,
        enumerate(["a", "aaa", "abcd", "aab", "xyz", "xyzx"]),
        "no int, word string",
    )
    actual = column(
        words_df.withColumn("ids", codec.encode_word(col("word"))), "ids", "no"
    )
    assert actual == [
        [97],
        [258, 97],
        [259, 100],
        [97, 257],
        [260],
        [120, 121, 122, 120],
    ]


def test_decoding_preserves_invalid_utf8_and_skips_unknown_ids(spark):
    ids_df = create_small_df(
        spark,
        enumerate([[0xE6, 0xBC], [97, 999, None, -1, 98], [], None]),
        "no int, ids array<int>",
    )
    decoded_df = ids_df.withColumn(
        "bytes", BytePairCodec(SINGLE_BYTE_RANKS).decode("ids")
    )
    assert column(decoded_df, "bytes", "no") == [b"\xe6\xbc", b"ab", b"", None]


def test_empty_input_returns_no_rows_and_incomplete_vocabulary_raises(spark):
    assert (
        BytePairCodec(SINGLE_BYTE_RANKS).encode(make_documents_df(spark, [])).collect()
        == []
    )
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


def test_query_checksums_match_reference_for_all_documents(spark, small_data, codec):
    texts = values(read_records(small_data, "documents"), "text")
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, (text, ids) in enumerate(
            zip(texts, encode_with_tiktoken(codec, texts))
        )
    ]
    assert sorted(queries.byte_pair_round_trip(spark, small_data).collect()) == expected
