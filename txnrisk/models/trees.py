"""Tree ensembles stored as node tables, a format shared by saved, boosted and forest models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.sql import to_aliased_columns, safe_divide
from txnrisk.models.logistic import sigmoid
from txnrisk.runtime import create_small_df
from txnrisk.schema import TREE_NODES_SCHEMA

# Large enough for a forest of 300 full trees of depth 15.
MAX_NODES = 20_000_000

TOP_FEATURES = 20

# Evaluate about this many (row, tree) pairs per batch so that the nodes stay in the CPU cache.
_POSITIONS_PER_BATCH = 16_384
_ROWS_PER_BATCH = 2_048

# `left` and `right` are indices into the node array; for a leaf, both are its own index.
NODE_DTYPE = np.dtype(
    [
        ("slot", np.int32),
        ("missing_left", np.bool_),
        ("threshold", np.float64),
        ("left", np.int32),
        ("right", np.int32),
        ("gain", np.float64),
        ("n_samples", np.int64),
        ("value", np.float64),
    ],
    align=True,
)


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A tree ensemble that sums leaf log-odds or, if `averaged` is set, averages leaf probabilities.

    Each tree's nodes are stored contiguously, starting at its offset in `roots`.
    """

    nodes: np.ndarray
    roots: np.ndarray
    averaged: bool

    @classmethod
    def from_table(
        cls, node_table: DataFrame, feature_names: Sequence[str], averaged: bool
    ) -> TreeEnsemble:
        """Load one model's node table. Raise ValueError if it splits on a feature not in `feature_names`."""
        nodes_pdf = (
            node_table.limit(MAX_NODES + 1)
            .toArrow()
            .to_pandas()
            .sort_values(["tree_no", "node_no"])
        )
        if len(nodes_pdf) > MAX_NODES:
            raise ValueError(f"expected at most {MAX_NODES} tree nodes")
        is_split = (nodes_pdf["left_no"] != -1).to_numpy()
        missing_features = sorted(
            set(nodes_pdf["feature"][is_split]) - set(feature_names)
        )
        if missing_features:
            raise ValueError(
                f"the model needs features that aren't built: {', '.join(missing_features)}"
            )
        nodes = np.zeros(len(nodes_pdf), NODE_DTYPE)
        # Pack tree and node numbers into a sortable composite key, since node numbers may have gaps.
        tree_base = nodes_pdf["tree_no"].to_numpy(np.int64) << 32
        node_keys = tree_base + nodes_pdf["node_no"].to_numpy()
        for side in ("left", "right"):
            children = node_keys.searchsorted(
                tree_base + nodes_pdf[f"{side}_no"].to_numpy()
            )
            nodes[side] = np.where(is_split, children, np.arange(len(nodes_pdf)))
        nodes["slot"][is_split] = nodes_pdf["feature"][is_split].map(
            {name: i for i, name in enumerate(feature_names)}
        )
        nodes["value"] = nodes_pdf["node_value"]
        for name in ("threshold", "missing_left", "gain", "n_samples"):
            nodes[name] = nodes_pdf[name]
        return cls(nodes, np.flatnonzero(nodes_pdf["node_no"] == 0), averaged)

    def to_table(self, model_name: str, feature_names: Sequence[str]) -> pa.Table:
        """Serialise the model to the node table format read by `from_table`."""
        nodes = self.nodes
        node_indices = np.arange(len(self.nodes))
        tree_no = self.roots.searchsorted(node_indices, "right") - 1
        is_split = nodes["left"] != node_indices
        root = self.roots[tree_no]
        return pa.table(
            {
                "model_name": pa.repeat(model_name, len(nodes)),
                "tree_no": tree_no.astype(np.int32),
                "node_no": (node_indices - root).astype(np.int32),
                "left_no": np.where(is_split, nodes["left"] - root, -1).astype(
                    np.int32
                ),
                "right_no": np.where(is_split, nodes["right"] - root, -1).astype(
                    np.int32
                ),
                "feature": pa.array([*feature_names, ""]).take(
                    np.where(is_split, nodes["slot"], len(feature_names))
                ),
                **{
                    name: nodes[name].copy()
                    for name in ("threshold", "missing_left", "gain", "n_samples")
                },
                "node_value": nodes["value"].copy(),
            }
        )

    def margins_after(
        self, tree_counts: Sequence[int], vectors: np.ndarray
    ) -> np.ndarray:
        """Sum each row's leaf values over the first n trees, returning one column per n in `tree_counts`."""
        counts = np.asarray(tree_counts)
        margins = np.zeros((len(vectors), len(tree_counts)))
        trees_per_group = _POSITIONS_PER_BATCH // min(
            max(len(vectors), 1), _ROWS_PER_BATCH
        )
        row_slices = [
            slice(start, start + _ROWS_PER_BATCH)
            for start in range(0, len(vectors), _ROWS_PER_BATCH)
        ]
        columnar_batches = [
            np.ascontiguousarray(vectors[rows].T) for rows in row_slices
        ]
        totals = np.zeros(len(vectors))
        has_missing = bool(np.isnan(vectors).any())
        for start_tree in range(0, len(self.roots), trees_per_group):
            group = _TreeGroup(self, start_tree, start_tree + trees_per_group)
            output_indices = np.flatnonzero(
                (counts > start_tree) & (counts <= start_tree + trees_per_group)
            )
            for rows, columnar_batch in zip(row_slices, columnar_batches):
                running_sums = np.vstack(
                    [totals[rows], group.leaf_values(columnar_batch, has_missing)]
                ).cumsum(axis=0)
                totals[rows], margins[rows, output_indices] = (
                    running_sums[-1],
                    running_sums[counts[output_indices] - start_tree].T,
                )
        return margins

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's fraud probability, treating NaN features as missing."""
        if not self.roots.size:
            raise ValueError(
                "the model has no trees; is it missing from the node table?"
            )
        total = self.margins_after([len(self.roots)], vectors)[:, 0]
        return total / len(self.roots) if self.averaged else sigmoid(total)


class _TreeGroup:
    """Consecutive trees of an ensemble, with each node field stored in its own contiguous array."""

    def __init__(self, model: TreeEnsemble, start_tree: int, stop_tree: int):
        offset = model.roots[start_tree]
        nodes = model.nodes[
            offset : model.roots[stop_tree] if stop_tree < len(model.roots) else None
        ]
        self._roots = model.roots[start_tree:stop_tree] - offset
        self._slots = nodes["slot"].astype(np.intp)
        self._children = (
            np.column_stack([nodes["right"], nodes["left"]]).astype(np.intp) - offset
        )
        self._thresholds, self._missing_left, self._values = (
            nodes[name].copy() for name in ("threshold", "missing_left", "value")
        )
        self._depth, level = 0, self._roots
        while (level := level[self._children[level, 1] != level]).size:
            self._depth, level = self._depth + 1, np.unique(self._children[level])

    def leaf_values(self, columnar_batch: np.ndarray, has_missing: bool) -> np.ndarray:
        """Return the leaf value for every (tree, row) pair using a vectorised, level-by-level traversal."""
        row_indices = np.arange(columnar_batch.shape[1])
        feature_offsets = self._slots * columnar_batch.shape[1]
        node_indices = np.repeat(self._roots[:, None], len(row_indices), axis=1)
        for _ in range(self._depth):
            feature_values = columnar_batch.take(
                feature_offsets.take(node_indices) + row_indices
            )
            goes_left = feature_values <= self._thresholds.take(node_indices)
            if has_missing:
                goes_left |= np.isnan(feature_values) & self._missing_left.take(
                    node_indices
                )
            node_indices = self._children.take(node_indices + node_indices + goes_left)
        return self._values.take(node_indices)


def build_node_table(
    spark: SparkSession,
    models: Mapping[str, TreeEnsemble],
    feature_names: Sequence[str],
) -> DataFrame:
    """Build a single node table from zero or more named ensembles that share the same features."""
    tables = [model.to_table(name, feature_names) for name, model in models.items()]
    return (
        spark.createDataFrame(pa.concat_tables(tables))
        if tables
        else create_small_df(spark, [], TREE_NODES_SCHEMA)
    )


def get_top_features(nodes: DataFrame, limit: int = TOP_FEATURES) -> DataFrame:
    """Return each model's most important features, ranked by their share of its total split gain."""
    by_model = "partition by model_name"
    return (
        nodes.where("left_no <> -1")
        .groupBy("model_name", "feature")
        .agg(*to_aliased_columns(gain="sum(gain)", n_splits="count(*)"))
        .selectExpr(
            "*", f"{safe_divide('gain', f'sum(gain) over ({by_model})')} as importance"
        )
        .selectExpr(
            "model_name",
            "feature",
            f"row_number() over ({by_model} order by importance desc, feature) as importance_rank",
            "importance",
            "n_splits",
        )
        .where(f"importance_rank <= {limit}")
    )
