"""Tests for the forest's row layout and for batch scoring with many trees."""

import numpy as np
from txnrisk.models.trees import NODE_DTYPE, TreeEnsemble
from txnrisk.runtime import materialize


def test_margins_accumulate_across_tree_and_row_batches():
    rng = np.random.default_rng(1)
    roots = np.arange(0, 60, 3)
    nodes = np.zeros(60, NODE_DTYPE)
    vectors = rng.normal(size=(5_000, 4))
    vectors[::7, 2] = np.nan
    nodes["left"] = nodes["right"] = np.arange(60)
    nodes["left"][roots], nodes["right"][roots] = roots + 1, roots + 2
    nodes["slot"], nodes["missing_left"] = rng.integers(0, 4, 60), rng.random(60) < 0.5
    nodes["threshold"], nodes["value"] = rng.normal(size=(2, 60))
    features = vectors[:, nodes["slot"][roots]]
    goes_left = np.where(
        np.isnan(features),
        nodes["missing_left"][roots],
        features <= nodes["threshold"][roots],
    )
    expected = np.column_stack(
        [np.zeros(5_000), nodes["value"][roots + 2 - goes_left]]
    ).cumsum(axis=1)
    actual = TreeEnsemble(nodes, roots, averaged=False).margins_after(
        range(21), vectors
    )
    assert np.array_equal(actual, expected)
