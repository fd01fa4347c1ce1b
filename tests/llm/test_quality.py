"""Tests for text statistics, the kernel approximation, and quality classifier accuracy on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_low_quality_text,
    labels,
    random_prose,
)
from tests.support import column, collect_records, read_records
from txnrisk.llm import queries
from txnrisk.llm.quality import FourierFeatures, fit_quality
from txnrisk.llm.statistics import STATISTICS, text_statistics


def random_labelled_texts(seed, n):
    rng = random.Random(seed)
    quality_labels = [int(rng.random() < 0.75) for _ in range(n)]
    return [
        (random_prose if is_good else random_low_quality_text)(
            rng, rng.randint(15, 500)
        )
        for is_good in quality_labels
    ], quality_labels


def test_text_statistics_match_hand_computed_values():
    empty_stats, text_stats, blank_stats = text_statistics(
        pa.array(["", "Go go go.\nGo go go.\n#1", " "])
    )
    actual = dict(zip(STATISTICS, text_stats, strict=True))
    expected = {
        "upper_case": 2 / 22,
        "symbols": 1 / 22,
        "repeated_words": 3 / 7,
        "commonest_word": 1 / 7,
    }
    expected |= {
        "repeated_triples": 1 / 7,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
        "log_words": np.log(8),
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert (
        not empty_stats.any()
        and blank_stats.sum() == 1
        and not text_statistics(pa.array([""])).any()
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 4))
    features = FourierFeatures.draw(np.zeros(4), np.ones(4), 20_000, 2.0, seed=0)(
        points
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_fit_solves_ridge_regression_and_classifies_unseen_texts(spark):
    train_texts, train_labels = random_labelled_texts(1, 400)
    model = fit_quality(
        make_documents_df(spark, train_texts), labels(spark, [*train_labels, None])
    )
    design_matrix = model.features(text_statistics(pa.array(train_texts)))
    gradient = (
        design_matrix.T
        @ (design_matrix @ model.weights - (train_labels - np.mean(train_labels)))
        + 0.1 * model.weights
    )
    assert np.abs(gradient).max() < 1e-9 and (np.diff(model.chances) >= 0).all()

    holdout_texts, holdout_labels = random_labelled_texts(2, 200)
    scored_df = model.assess(
        make_documents_df(
            spark,
            [*holdout_texts, random_prose(random.Random(3), 300_000), *EDGE_CASE_TEXTS],
        )
    )
    scores = column(scored_df, "score", "doc_id")
    assert [int(score >= 0.3) for score in scores[:201]] == [*holdout_labels, 1]
    assert all(0 <= score <= 1 for score in scores) and scores[201] == scores[202]


@pytest.mark.parametrize(
    ("known", "expected"), [([], 0.5), ([0], 0.0), ([1, 1, 1], 1.0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, known, expected):
    docs = make_documents_df(spark, ["some words", "Other text.", None])
    model = fit_quality(docs, labels(spark, known))
    assert column(model.assess(docs), "score") == [expected] * 3
    assert model.assess(make_documents_df(spark, [])).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_records(medium_data, "labels")
    }
    rows = collect_records(queries.quality_scores(spark, medium_data))
    is_correct = [
        row["predicted"] == labels_by_id[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    assert (
        len(rows) == len(read_records(medium_data, "documents"))
        and sum(is_correct) / len(is_correct) > 0.96
    )
