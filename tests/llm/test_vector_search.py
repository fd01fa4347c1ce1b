"""Tests for block-based nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.support import assert_matches_sql
from txnrisk.llm import queries, queries_sql
from txnrisk.llm.vector_search import QuantizedBlock, nearest_neighbours
from txnrisk.runtime import create_small_df

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_search(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = [
            math.sumprod(vectors[query_id], v)
            / (math.hypot(*vectors[query_id]) * math.hypot(*v))
            for v in vectors
        ]
        top_k_ids = sorted(
            (i for i in range(len(vectors)) if i != query_id),
            key=lambda i: (-scores[i], i),
        )[:k]
        results += [
            (query_id, rank, i, pytest.approx(scores[i], abs=1e-12))
            for rank, i in enumerate(top_k_ids, 1)
        ]
    return results


@pytest.mark.parametrize("length", [16, 1100])
def test_search_is_exact_with_duplicates_and_tight_clusters(spark, as_if_large, length):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(450, length)) * rng.uniform(0.01, 100, (450, 1))
    vectors[::3] = vectors[0]
    # These vectors differ by less than the quantization resolution.
    vectors[1:150:3] = vectors[1] * (1 + rng.normal(size=(50, length)) / 1000)
    df = create_small_df(spark, enumerate(vectors.tolist()), SCHEMA).selectExpr(
        "*", "0 as id", "0 as length"
    )
    result_df = nearest_neighbours(df.filter("vec_id % 5 = 0"), df, 5, block_rows=64)
    assert sorted(result_df.collect()) == brute_force_search(
        vectors.tolist(), range(0, 450, 5), 5
    )


def test_search_ignores_invalid_vectors(spark):
    vectors = [
        [1, 0],
        [1e300, 1e300],
        [-1e-300, 0],
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1.0],
    ]
    df = create_small_df(
        spark, [*enumerate(vectors), (0, [1, 0]), (None, [1, 0])], SCHEMA
    )
    result_df = nearest_neighbours(
        df.filter("vec_id not in (1, 2)"), df, 5, block_rows=1
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, pytest.approx(0.5**0.5)),
        (0, 2, 2, -1.0),
    ]
    assert nearest_neighbours(df, create_small_df(spark, [], SCHEMA), 5).collect() == []


def test_quantization_error_matches_reported_error():
    vectors = np.random.default_rng(2).normal(size=(200, 64))
    block = QuantizedBlock.unpack(
        QuantizedBlock.quantise(np.arange(200), vectors).pack()[0]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert np.linalg.norm(
        unit_vectors - block.codes * block.scales[:, None], axis=1
    ) == pytest.approx(block.errors)
    assert block.errors.max() < 0.02


def test_embedding_neighbours_matches_sql(spark, medium_data):
    assert_matches_sql(
        queries.embedding_neighbours(spark, medium_data),
        queries_sql.EMBEDDING_NEIGHBOURS,
        medium_data,
    )
