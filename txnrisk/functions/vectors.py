"""Convert `array<double>` columns to and from NumPy, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from txnrisk.runtime import get_or_create_broadcast, ship_package


def assemble_vector(columns: Iterable[str]) -> Column:
    """Combine the given columns into a single `array<double>` column."""
    return expr(
        f"cast(array({', '.join(f'`{name}`' for name in columns)}) as array<double>)"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length arrays to a matrix with one row per array. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_vectors(
    spark: SparkSession,
    func: Callable[..., np.ndarray],
    vectors: Column,
    *models: object,
) -> Column:
    """Apply `func(*models, matrix)`, which returns a matrix, to a vector column.

    Each model is broadcast once and reused across calls. The broadcast size depends only on the model's parameters.
    """
    ship_package(spark)
    broadcast_models = [get_or_create_broadcast(spark, model) for model in models]

    @arrow_udf("array<double>")
    def apply_model(batch: pa.Array) -> pa.Array:
        return from_matrix(
            func(*(model.value for model in broadcast_models), to_matrix(batch))
        )

    return apply_model(vectors)
