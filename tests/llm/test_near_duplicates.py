"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_words,
    random_words,
)
from tests.support import collect_records, read_records, values
from txnrisk.llm import queries
from txnrisk.llm.components import connected_components
from txnrisk.llm.minhash import Banding
from txnrisk.llm.near_duplicates import find_near_duplicate_groups
from txnrisk.runtime import create_small_df


def reference_component_ids(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]


def reference_duplicate_groups(texts, width):
    word_lists = [split_words((text or "").encode().lower().decode()) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * (n_shared := len(a & b)) >= 80 * (len(a) + len(b) - n_shared)
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for doc_id, component_id in enumerate(
            reference_component_ids(len(texts), edges)
        )
    ]


def make_edge_case_corpus():
    rng = random.Random(1)
    long_doc = random_words(rng, 60_000)
    base_doc = random_words(rng, 150)
    boilerplate = random_words(rng, 100)
    chain_source = random_words(rng, 600)
    texts = [long_doc, long_doc[:50_000], *[base_doc] * 30]
    texts += [
        [word if rng.random() > rate / 800 else "edit" for word in base_doc]
        for rate in range(60)
    ]
    texts += [boilerplate + random_words(rng, n) for n in range(5, 45)]
    texts += [chain_source[start : start + 100] for start in range(0, 500, 9)]
    # For each width, one pair shares four of five shingles, which is exactly the similarity threshold.
    texts += [list("abcde"), list("abcdef"), list("qrstuvwx"), list("qrstuvwxy")]
    rng.shuffle(texts)
    return [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(" ".join, texts)]


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_pairwise_reference(spark, as_if_large, width):
    texts = make_edge_case_corpus()
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), shingle_words=width
    )
    assert collect_records(groups_df, "doc_id") == reference_duplicate_groups(
        texts, width
    )


def test_query_matches_reference_for_all_documents(spark, small_data):
    texts = values(read_records(small_data, "documents"), "text")
    assert collect_records(
        queries.near_duplicates(spark, small_data), "doc_id"
    ) == reference_duplicate_groups(texts, 2)


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_empty_input_and_blank_documents_have_no_duplicates(spark, texts):
    assert collect_records(
        find_near_duplicate_groups(make_documents_df(spark, texts)), "doc_id"
    ) == reference_duplicate_groups(texts, 5)


def test_connected_components_match_reference_on_random_graph(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    component_by_node = dict(
        connected_components(
            create_small_df(spark, edges, "doc_id long, other_id long")
        ).collect()
    )
    assert [
        component_by_node.get(node, node) for node in range(300)
    ] == reference_component_ids(300, edges)


def test_lsh_tensoring_meets_miss_probability_with_few_minhashes():
    banding = Banding.for_threshold(0.8, 1e-6)
    assert banding == Banding(half_keys=28, minhashes=4)
    assert (
        banding.miss_probability(0.8) <= 1e-6 and banding.miss_probability(0.2) > 0.998
    )
    with pytest.raises(ValueError, match="too low"):
        Banding.for_threshold(0.1, 1e-6)
