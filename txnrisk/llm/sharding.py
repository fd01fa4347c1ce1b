"""Shard documents along a Hilbert curve over multiple metadata columns, using only DataFrame operations.

Rows that are close on the curve are close in every dimension, so each shard has a small bounding box. Readers
that filter on any of these columns can skip most files using min/max statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    get,
    length,
    lit,
    spark_partition_id,
    struct,
    transform,
    when,
)

from txnrisk.llm.corpus import deduplicate_by_id
from txnrisk.runtime import run_concurrently, materialize

ROW_OVERHEAD_BYTES = 16
MAX_BITS = 12


def hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    *,
    balance: Literal["bytes", "rows"] = "bytes",
    bits: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (doc_id, size, text_crc32, curve_index, shard, slot) for every document.

    Each dimension, a column of any orderable type, is quantised into 2 ** `bits` equal-frequency cells. Rows are
    sorted by curve index and split into contiguous ranges, balanced by `rows` (to within one row) or `bytes` (to
    within one document). `size` is the text's UTF-8 byte length plus 16, and `slot` is the zero-based position
    within a shard.

    Ties on the curve are broken by text checksum and id, so duplicate texts with identical metadata are adjacent
    and a skewed cell can be split across shards. Nulls sort first in each dimension, and null text counts as
    zero bytes. Null and duplicate ids, extra columns and empty tables follow the package conventions.
    """
    if n_shards < 1 or balance not in ("bytes", "rows"):
        raise ValueError(
            "n_shards must be positive, and balance either 'bytes' or 'rows'"
        )
    if not 1 <= bits <= MAX_BITS or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            f"the curve takes 1 to {MAX_BITS} bits per dimension, and 1 to 63 in all"
        )
    text_bytes = coalesce(col(text_col), lit("")).cast("binary")
    axes = [f"axis{i}" for i in range(len(dimensions))]
    metadata_df = materialize(
        deduplicate_by_id(docs, id_col, text_col).select(
            col(id_col).cast("long").alias("doc_id"),
            (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            *(col(dimension).alias(axis) for dimension, axis in zip(dimensions, axes)),
        )
    )
    cells = run_concurrently(
        docs.sparkSession,
        {
            axis: lambda axis=axis: _quantile_cell(metadata_df, axis, bits)
            for axis in axes
        },
    )
    indexed_df = metadata_df.withColumn(
        "curve_index", hilbert_index(list(cells.values()), bits)
    ).drop(*axes)
    weights = {"rows": lit(1), "bytes": col("size")}
    ranked_df = _with_prefix_sums(
        indexed_df, ["curve_index", "text_crc32", "doc_id"], weights
    )
    shard = expr(
        f"cast(cast({balance}_before as decimal(20)) * {n_shards} div {balance}_total as int)"
    )
    sharded_df = ranked_df.withColumn("shard", shard)
    shard_starts_df = sharded_df.groupBy("shard").agg(
        F.min("rows_before").alias("shard_start")
    )
    return sharded_df.join(broadcast(shard_starts_df), "shard").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "curve_index",
        "shard",
        "rows_before - shard_start as slot",
    )


def write_shards(
    docs: DataFrame,
    shards: DataFrame,
    path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write documents to new `shard=N` Parquet partitions in slot order, using assignments from `hilbert_shards`.

    Existing `shard` and `slot` columns are replaced.
    """
    assignments_df = shards.select(col("doc_id").alias(id_col), "shard", "slot")
    sharded_df = (
        deduplicate_by_id(docs, id_col, text_col)
        .drop("shard", "slot")
        .join(assignments_df, id_col)
    )
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates are integers below 2 ** `bits`.

    Uses Skilling's transform (2004). Starting from the most significant bit, each axis contributes one bit of the
    Gray-coded index. If that bit is set, the lower bits of the first axis are inverted; otherwise they are
    swapped with those of the current axis.
    """

    def apply_step(state: Column, step: Column) -> Column:
        bit_pos = step[0]
        axis = step[1]
        low_mask = step[2]
        bit = bit_get(state.cells[axis], bit_pos)
        xor_mask = when(bit == 1, low_mask).otherwise(
            state.cells[0].bitwiseXOR(state.cells[axis]).bitwiseAND(low_mask)
        )

        def invert_or_swap(cell: Column, i: Column) -> Column:
            return when(
                (i == 0) | (i == axis) & (bit == 0), cell.bitwiseXOR(xor_mask)
            ).otherwise(cell)

        index = 2 * state["index"] + (state["index"] + bit) % 2
        return struct(
            transform(state.cells, invert_or_swap).alias("cells"), index.alias("index")
        )

    steps = [
        [bit_pos, axis, (1 << bit_pos) - 1]
        for bit_pos in reversed(range(bits))
        for axis in range(len(cells))
    ]
    initial_state = struct(
        array(*cells).alias("cells"), lit(0).cast("long").alias("index")
    )
    return aggregate(lit(steps), initial_state, apply_step)["index"]


def _quantile_cell(metadata_df: DataFrame, axis: str, bits: int) -> Column:
    """Map each value of `axis` to its exact quantile cell, based on the midpoint rank of rows with that value."""
    counts_df = metadata_df.groupBy(col(axis).alias("value")).count()
    ranked_df = _with_prefix_sums(counts_df, ["value"], {"rows": col("count")}).filter(
        "value is not null"
    )
    quantile = expr(
        f"int((2 * rows_before + count) * {1 << bits} div (2 * rows_total))"
    )
    boundaries = sorted(
        ranked_df.groupBy(quantile).agg(F.min("value")).collect(),
        key=lambda row: row[0],
    )
    if not boundaries:
        return lit(0)
    cells, lower_bounds = (lit(list(values)) for values in zip(*boundaries))
    search_steps = lit([1 << bit_pos for bit_pos in range(bits, -1, -1)])
    insertion_index = aggregate(
        search_steps,
        lit(0),
        lambda n, step: when(
            get(lower_bounds, n + step - 1) <= col(axis), n + step
        ).otherwise(n),
    )
    return coalesce(get(cells, insertion_index - 1), lit(0))


def _with_prefix_sums(
    df: DataFrame, sort_cols: Sequence[str], weights: dict[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum (`<name>_before`) and a grand total (`<name>_total`) for each weight.

    Sums are computed within range partitions. Only one summary row per partition is combined and broadcast.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*sort_cols).withColumn("range", spark_partition_id())
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    total_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals_df = partitioned_df.groupBy("range").agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    offsets_df = subtotals_df.select(
        "range",
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"{name}_before")
            for name in weights
        ),
        *(F.sum(name).over(total_window).alias(f"{name}_total") for name in weights),
    )
    return partitioned_df.join(broadcast(offsets_df), "range").withColumns(
        {
            f"{name}_before": col(f"{name}_before") + F.sum(w).over(running_window) - w
            for name, w in weights.items()
        }
    )
