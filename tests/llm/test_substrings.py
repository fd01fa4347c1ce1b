"""Tests for repeated passage removal against a brute-force count of all sliding windows."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_words,
    random_words,
)
from tests.support import assert_matches_sql, collect_records
from txnrisk.llm import queries, queries_sql
from txnrisk.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages


def reference_retained_words(texts, window):
    word_lists = list(map(split_words, texts))
    ngram_lists = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in word_lists
    ]
    counts = Counter(ngram for ngrams in ngram_lists for ngram in ngrams)
    removed_positions = [
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        for ngrams in ngram_lists
    ]
    return [
        [word for i, word in enumerate(words) if i not in removed]
        for words, removed in zip(word_lists, removed_positions)
    ]


def make_edge_case_corpus(window):
    rng = random.Random(window)
    source = random_words(rng, 200_000)
    frequent_passage = random_words(rng, window + 20)
    duplicate_doc = random_words(rng, 300)
    texts = [
        source,
        duplicate_doc,
        duplicate_doc,
        duplicate_doc[100 : 100 + window],
        ["again"] * (window + 1),
        ["only"] * window,
        ["a", "b"] * 99,
    ]
    # Add passages close to the window size, at every alignment and at document boundaries.
    for i in range(240):
        start = 800 * i + rng.randrange(80)
        length = window + rng.choice([-1, 0, 0, 1, 60])
        texts.append(
            random_words(rng, i % 40)
            + source[start : start + length]
            + random_words(rng, rng.choice([0, 1, 30]))
        )
    texts += [
        random_words(rng, i % 25) + frequent_passage + random_words(rng, i % 3)
        for i in range(120)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *(rng.choice([" ", "\n", " \t"]).join(text) for text in texts),
    ]


@pytest.mark.parametrize("window", [1, 4, 35, 50])
def test_passage_removal_matches_reference(spark, as_if_large, window):
    texts = make_edge_case_corpus(window)
    rows = collect_records(
        remove_repeated_passages(make_documents_df(spark, texts), window=window),
        "doc_id",
    )
    for row, text, expected_words in zip(
        rows, texts, reference_retained_words(texts, window), strict=True
    ):
        assert split_words(row["text"]) == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            len(split_words(text)),
            row["n_words"] - len(expected_words),
        )
        assert (
            sum(span["end"] - span["start"] for span in row["removed"])
            == row["n_removed"]
        )
        assert row["n_removed"] or row["text"] == (text or "")


def test_preserves_whitespace_in_remaining_text(spark):
    rows = collect_records(
        remove_repeated_passages(
            make_documents_df(spark, ["A\n\nx y z B\tC", "x  y\nz"]), window=3
        ),
        "doc_id",
    )
    assert [(row["text"], row["removed"]) for row in rows] == [
        ("A\n\nB\tC", [{"start": 1, "end": 4}]),
        ("", [{"start": 0, "end": 3}]),
    ]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.repeated_passages(spark, medium_data),
        queries_sql.REPEATED_PASSAGES,
        medium_data,
    )
