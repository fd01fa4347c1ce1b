"""Tests for Merkle tree fingerprints: root hashes detect equal texts and subtree hashes locate edits."""

import random

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_prose
from tests.support import collect_records
from txnrisk.llm.fingerprints import changed_documents, fingerprint_documents


def collect_changes(spark, old_texts, new_texts):
    fingerprint_dfs = (
        fingerprint_documents(make_documents_df(spark, texts))
        for texts in (old_texts, new_texts)
    )
    return {
        row["doc_id"]: row
        for row in collect_records(changed_documents(*fingerprint_dfs))
    }


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a\nb\n",
        "b\na\n",
        "a\nb",
        "ab",
        "a\n\nb",
    ]
    rows = collect_records(
        fingerprint_documents(make_documents_df(spark, texts)), "doc_id"
    )
    pairs = {
        (row["fingerprint"], text or "") for row, text in zip(rows, texts, strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len({text or "" for text in texts})
    assert [sum(row["tree"]["sentence_sizes"]) for row in rows] == [
        len(text or "") for text in texts
    ]


def test_insertion_in_long_text_is_located_and_changes_one_section(spark):
    old_text = random_prose(random.Random(1), 300_000)
    offset = old_text.index("\n", 500_000) + 1
    new_text = f"{old_text[:offset]}Añadido.\n{old_text[offset:]}"
    change = collect_changes(spark, [old_text], [new_text])[0]
    assert (change["removed"], change["added"]) == (
        [],
        [{"start": offset, "end": offset + 9}],
    )
    assert 0.999 < change["likeness"] < 1
    old_hashes, new_hashes = (
        {
            row["tree"]["sections"][i : i + 16]
            for i in range(0, len(row["tree"]["sections"]), 16)
        }
        for row in collect_records(
            fingerprint_documents(make_documents_df(spark, [old_text, new_text])),
            "doc_id",
        )
    )
    assert len(old_hashes) > 500 and len(old_hashes - new_hashes) == 1


def test_edit_within_paragraph_is_reported_at_sentence_level(spark):
    old_texts = [
        "It rains. Is it cold? Stay in!",
        "下雨了。很冷。别出门",
        "...so. One two\n",
    ]
    new_texts = [
        "It rains. Is it warm now? Stay in!",
        "下雨了。不冷。别出门",
        "...so. One\ntwo\n",
    ]
    changes = collect_changes(spark, old_texts, new_texts)
    for texts, change_type, expected in (
        (old_texts, "removed", ["Is it cold? ", "很冷。", "One two\n"]),
        (new_texts, "added", ["Is it warm now? ", "不冷。", "One\ntwo\n"]),
    ):
        assert [
            texts[doc_id][span["start"] : span["end"]]
            for doc_id in range(3)
            for span in changes[doc_id][change_type]
        ] == expected


def test_similarity_is_fraction_of_unchanged_content(spark):
    old_texts = ["same", "aa\nbb\ncc\n", "x\nx\nx\n", "a\nb\n", None, "dropped"]
    new_texts = ["same", "aa\nBB\ncc\n", "x\n", "b\na\n", "new"]
    changes = collect_changes(spark, old_texts, new_texts)
    assert {
        doc_id: row["likeness"] for doc_id, row in changes.items()
    } == pytest.approx({1: 0.6, 2: 0.4, 3: 0.8, 4: 0, 5: 0})
    assert changes[1]["removed"] == changes[1]["added"] == [{"start": 3, "end": 6}]
    assert (changes[5]["removed"], changes[5]["added"]) == (
        [{"start": 0, "end": 7}],
        [],
    )


def test_empty_tables_have_no_changes(spark):
    assert collect_changes(spark, [], []) == {}
