"""Exact nearest-neighbour search by cosine similarity, using a block matrix join over int8-quantized vectors.

Queries and candidates are packed into blocks, and each pair of blocks forms a tile. Multiplying a tile's quantized
codes estimates every similarity within a known error bound. Only pairs that could still be in a query's top k are
rescored from the original vectors, so the result matches a brute-force search. Tile results are merged per query
with a heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from txnrisk.llm.corpus import deduplicate_by_id
from txnrisk.llm.words import segment_positions
from txnrisk.runtime import ship_package

BLOCK_SCHEMA = "ids binary, vectors binary, codes binary, scales binary, errors binary"
MAX_BLOCK_VALUES = 1 << 21
MAX_WORKING_VALUES = 1 << 20
MAX_CODE = 127
# Integer sums are exact in float32 up to this limit, so the codes can use the fast BLAS path.
MAX_EXACT_FLOAT32 = 1 << 24
ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class QuantizedBlock:
    """A block of vectors and their int8 codes. The L2-normalized vectors are within `errors` of `scales * codes`."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> QuantizedBlock:
        """Quantize vectors to int8. They must be finite and nonzero."""
        # Scaling by a power of two preserves cosine similarity exactly and avoids overflow or underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = (np.abs(unit_vectors).max(axis=1) / MAX_CODE).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1).astype(
            np.float32
        )
        return cls(ids, vectors, codes, scales, errors)

    def pack(self) -> pa.StructArray:
        """Serialize the block to a single-element struct array matching `BLOCK_SCHEMA`."""
        return pa.record_batch(
            {name: [values.tobytes()] for name, values in vars(self).items()}
        ).to_struct_array()

    @classmethod
    def unpack(cls, packed: pa.StructScalar) -> QuantizedBlock:
        """Deserialize a block from a struct matching `BLOCK_SCHEMA`."""
        dtypes = (np.int64, np.float64, np.int8, np.float32, np.float32)
        ids, vectors, codes, scales, errors = (
            np.frombuffer(packed[i].as_buffer(), t) for i, t in enumerate(dtypes)
        )
        return cls(
            ids,
            vectors.reshape(len(ids), -1),
            codes.reshape(len(ids), -1),
            scales,
            errors,
        )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    block_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's `k` most similar candidates, or all if there are fewer.

    `score` is the cosine similarity in double precision, ranks start at 1, and ties go to the smaller id. Candidates
    with the query's id or a different dimension are skipped. Rows are dropped if the id is null or the vector is
    null, empty, all zeros, or contains a null or non-finite value. Duplicate ids are resolved by keeping the
    greatest vector. Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_package(queries.sparkSession)
    query_blocks, n_query_blocks = _build_blocks(
        _filter_valid_vectors(queries, id_col, vector_col), block_rows, None
    )
    # A query needs at most k copies of a vector; keep one more because the self-match is excluded.
    candidate_blocks, n_candidate_blocks = _build_blocks(
        _filter_valid_vectors(candidates, id_col, vector_col), block_rows, k + 1
    )

    def replicate_blocks(
        blocks: DataFrame, block_col: str, axis: str, other_axis: str, n_replicas: int
    ) -> DataFrame:
        explode_expr = f"explode(sequence(0, {n_replicas - 1})) as {other_axis}"
        return blocks.selectExpr(
            "length", f"number as {axis}", explode_expr, f"block as {block_col}"
        )

    tiles = replicate_blocks(
        query_blocks, "queries", "row", "column", n_candidate_blocks
    ).join(
        replicate_blocks(
            candidate_blocks, "candidates", "column", "row", n_query_blocks
        ).hint("merge"),
        ["length", "row", "column"],
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in zip(batch["queries"], batch["candidates"]):
                yield from _search_tile(*map(QuantizedBlock.unpack, packed), k)

    matches = tiles.select("queries", "candidates").mapInArrow(
        search_tiles, "query_id long, vec_id long, score double"
    )
    by_query = matches.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        lambda batches: _merge_top_k(batches, k),
        "query_id long, rank int, vec_id long, score double",
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    projected = df.select(
        col(id_col).cast("long"), col(vector_col).cast("array<double>")
    ).toDF("id", "vector")
    is_finite = "forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    return deduplicate_by_id(projected, "id", "vector").filter(
        f"{is_finite} and exists(vector, x -> x != 0)"
    )


def _build_blocks(
    df: DataFrame, block_rows: int, max_copies: int | None
) -> tuple[DataFrame, int]:
    """Return (length, number, block) rows and the bucket count. Hashing by id avoids skew from duplicate vectors."""
    n_rows, n_values = df.agg(count("*"), F.sum(size("vector"))).first()
    n_blocks = 1 + max(n_rows // block_rows, (n_values or 0) // MAX_BLOCK_VALUES)

    def pack_block(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids = group["id"].to_numpy()
        vectors = group["vector"].combine_chunks().flatten().to_numpy()
        vectors = vectors.reshape(len(ids), -1)
        selection = (
            slice(None)
            if max_copies is None
            else _first_occurrence_indices(vectors, max_copies)
        )
        block = QuantizedBlock.quantise(ids[selection], vectors[selection])
        return (
            group.select(["length", "number"])
            .slice(0, 1)
            .append_column("block", block.pack())
        )

    bucketed = df.selectExpr(
        "*", "size(vector) as length", f"int(pmod(xxhash64(id), {n_blocks})) as number"
    )
    schema = f"length int, number int, block struct<{BLOCK_SCHEMA}>"
    return (
        bucketed.groupBy("length", "number").applyInArrow(pack_block, schema),
        n_blocks,
    )


def _first_occurrence_indices(vectors: np.ndarray, n: int) -> np.ndarray:
    """Return the row indices of the first `n` occurrences of each distinct vector."""
    as_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.itemsize * vectors.shape[1]}")
        .ravel()
    )
    _, groups, counts = np.unique(as_bytes, return_inverse=True, return_counts=True)
    return np.argsort(groups, kind="stable")[segment_positions(counts) < n]


def _search_tile(
    queries: QuantizedBlock, candidates: QuantizedBlock, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top k matches within one candidate block."""
    dim = queries.codes.shape[1]
    exact_dtype = np.float32 if dim * MAX_CODE**2 <= MAX_EXACT_FLOAT32 else np.float64
    candidate_codes = candidates.codes.T.astype(exact_dtype)
    for query_slice in _batch_slices(len(queries.ids), len(candidates.ids)):
        estimates = queries.codes[query_slice].astype(exact_dtype) @ candidate_codes
        estimates *= queries.scales[query_slice, None] * candidates.scales
        # For unit vectors q = q' + d and c = c' + e, |q.c - q'.c'| is at most |d| + |e| + |d| |e|.
        query_errors = queries.errors[query_slice, None]
        error_bounds = (1 + query_errors) * candidates.errors + (
            query_errors + ROUNDING_TOLERANCE
        )
        is_not_self = queries.ids[query_slice, None] != candidates.ids
        lower_bounds = np.where(is_not_self, estimates - error_bounds, -np.inf)
        kth = max(len(candidates.ids) - k, 0)
        rows, columns = np.nonzero(
            is_not_self
            & (
                estimates + error_bounds
                >= np.partition(lower_bounds, kth)[:, kth, None]
            )
        )
        rows += query_slice.start
        scores = np.zeros(len(rows))
        for pair_slice in _batch_slices(len(rows), dim):
            scores[pair_slice] = _cosine_similarities(
                queries.vectors[rows[pair_slice]],
                candidates.vectors[columns[pair_slice]],
            )
        top_k = np.lexsort((candidates.ids[columns], -scores, rows))[
            segment_positions(np.bincount(rows)) < k
        ]
        yield pa.record_batch(
            {
                "query_id": queries.ids[rows[top_k]],
                "vec_id": candidates.ids[columns[top_k]],
                "score": scores[top_k],
            }
        )


def _batch_slices(n_rows: int, values_per_row: int) -> list[slice]:
    batch_size = 1 + MAX_WORKING_VALUES // values_per_row
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Select and rank each query's top k matches with a heap. A query's rows must be contiguous in the input."""
    matches = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy().tolist() for column in batch.columns))
    )
    ranked = (
        {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": score}
        for _, group in groupby(matches, itemgetter(0))
        for rank, (query_id, vec_id, score) in enumerate(
            heapq.nsmallest(k, group, lambda row: (-row[2], row[1])), 1
        )
    )
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "rank": pa.int32(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
        }
    )
    return (
        pa.RecordBatch.from_pylist(list(rows), schema)
        for rows in batched(ranked, 10_000)
    )
