"""Labelled feature vectors, partitioned and materialized for iterative training."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from math import ceil, log
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from txnrisk.functions.vectors import to_matrix
from txnrisk.operators.splits import count_classes
from txnrisk.runtime import materialize, ship_package

# Use the default partition count unless partition sizes would fall outside these bounds. Always use at least two.
DEFAULT_PARTITIONS = 64
MIN_PARTITION_ROWS = 5_000
MAX_PARTITION_ROWS = 250_000

_REDUCE_FAN_IN = 32


class ClassWeights(NamedTuple):
    """Sample weight for each class, indexed by label."""

    legit: float = 1.0
    fraud: float = 1.0


UNWEIGHTED = ClassWeights()


class Chunk(NamedTuple):
    """A batch of rows from one partition. `keys` are uniformly distributed hashes of the case ids."""

    keys: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class Examples:
    """A materialized dataset with columns case_id, is_fraud and features.

    Rows are partitioned and sorted by case_id, so training doesn't depend on the input's physical layout.
    """

    rows: DataFrame
    n_legit: int
    n_fraud: int

    @classmethod
    def of(cls, vectors: DataFrame) -> Examples:
        """Count rows per class, then repartition, sort and materialize the labelled vectors."""
        n_legit, n_fraud = count_classes(vectors)
        min_partitions, max_partitions = (
            ceil((n_legit + n_fraud) / size)
            for size in (MAX_PARTITION_ROWS, MIN_PARTITION_ROWS)
        )
        partitioned = vectors.repartition(
            max(2, min_partitions, min(max_partitions, DEFAULT_PARTITIONS)), "case_id"
        )
        return cls(
            materialize(partitioned.sortWithinPartitions("case_id")), n_legit, n_fraud
        )

    @property
    def n_rows(self) -> int:
        """The number of examples."""
        return self.n_legit + self.n_fraud

    @cached_property
    def n_slots(self) -> int:
        """The feature vector length."""
        return self.rows.selectExpr("size(features)").first()[0]

    @property
    def has_both_classes(self) -> bool:
        """Whether both classes are present, as required to fit a classifier."""
        return self.n_legit > 0 and self.n_fraud > 0

    @property
    def balanced_weights(self) -> ClassWeights:
        """Class weights that give each class a total weight of `n_rows / 2`."""
        return ClassWeights(
            self.n_rows / (2 * self.n_legit), self.n_rows / (2 * self.n_fraud)
        )

    @property
    def fraud_scaled_weights(self) -> ClassWeights:
        """Class weights that keep legitimate rows at 1 and scale fraud rows to the same total weight."""
        return ClassWeights(1.0, self.n_legit / self.n_fraud)

    def in_at_most(self, max_partitions: int) -> Examples:
        """Cap the partition count at `max_partitions`, repartitioning and sorting by case_id if needed."""
        if self.rows.rdd.getNumPartitions() <= max_partitions:
            return self
        return replace(
            self,
            rows=self.rows.repartition(max_partitions, "case_id").sortWithinPartitions(
                "case_id"
            ),
        )

    def chunks(self, label_expr: str = "is_fraud") -> RDD[Chunk]:
        """Return an RDD of NumPy batches. An array-typed `label_expr` yields one label column per element."""
        ship_package(self.rows.sparkSession)
        df = self.rows.selectExpr("xxhash64(case_id)", label_expr, "features")
        return df.mapInArrow(_pack_chunks, "chunk binary").rdd.map(
            lambda row: pickle.loads(row.chunk)
        )


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, labels, vectors = batch.columns
        labels = (
            to_matrix(labels) if pa.types.is_list(labels.type) else labels.to_numpy()
        )
        chunk = Chunk(
            keys.to_numpy().view(np.uint64), labels.astype(np.int8), to_matrix(vectors)
        )
        yield pa.record_batch({"chunk": [pickle.dumps(chunk)]})


def sum_arrays(rdd: RDD[np.ndarray] | RDD[list]) -> np.ndarray | list:
    """Sum equally shaped arrays or concatenate lists, using a tree reduction deep enough to limit fan-in."""
    return rdd.treeReduce(
        add, depth=max(ceil(log(rdd.getNumPartitions(), _REDUCE_FAN_IN)), 1)
    )
