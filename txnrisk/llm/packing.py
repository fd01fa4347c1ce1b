"""Pack tokenised documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Open bins are counted by fill level. Each document is assigned to the level that minimises the sum of squared
counts, which keeps a range of gap sizes available for later documents. The algorithm is online, so each
partition is packed independently in a single pass, without a shuffle.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    sort_array,
    struct,
)

from txnrisk.llm.corpus import prepare_texts
from txnrisk.llm.tokenization import TOKENIZATION_BATCH_BYTES, Encoder, load_encoder
from txnrisk.llm.words import to_list_array, counts_to_offsets, iter_batch_slices
from txnrisk.runtime import ship_package

PIECE_METADATA_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset `start`."""

    doc_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Piece, Piece]:
        """Split the piece into its first `length` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


PackingBin = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer that tracks the open bins for a stream of pieces."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.n_open = 0
        self._windows: dict[int, list[PackingBin]] = {}
        # Adding a bin to a level with n bins increases the sum of squares by 2n + 1. Full bins aren't counted.
        self._entry_costs = np.append(np.ones(capacity), 0.0)
        # Removing one changes it by 1 - 2n. New bins (level 0) cost nothing; levels with no bins can't be chosen.
        self._exit_costs = np.append(0.0, np.full(capacity, np.inf))

    def place(self, piece: Piece) -> Iterator[PackingBin]:
        """Add a piece to the lowest-cost bin, preferring the fullest on ties. Yield the bin if it becomes full."""
        size = len(piece.ids)
        cost_deltas = (
            self._exit_costs[: self.capacity + 1 - size] + self._entry_costs[size:]
        )
        level = self.capacity - size - int(cost_deltas[::-1].argmin())
        packing_bin = self._take(level) if level else []
        packing_bin.append(piece)
        if level + size == self.capacity:
            yield packing_bin
        else:
            self._windows.setdefault(level + size, []).append(packing_bin)
            self._recount(level + size, 1)

    def close(self, top_up: bool) -> Iterator[PackingBin]:
        """Flush all open bins. With `top_up`, fill all but the last by splitting pieces from the emptiest bins."""
        levels = sorted(
            (level for level, bins in self._windows.items() for _ in bins), reverse=True
        )
        pending_bins = deque(map(self._take, levels))
        while pending_bins:
            packing_bin = pending_bins.popleft()
            remaining_capacity = self.capacity - sum(
                len(piece.ids) for piece in packing_bin
            )
            while top_up and remaining_capacity and pending_bins:
                head, tail = pending_bins[-1].pop().split(remaining_capacity)
                packing_bin.append(head)
                remaining_capacity -= len(head.ids)
                if len(tail.ids):
                    pending_bins[-1].append(tail)
                elif not pending_bins[-1]:
                    pending_bins.pop()
            yield packing_bin

    def _take(self, level: int) -> PackingBin:
        packing_bin = self._windows[level].pop()
        self._recount(level, -1)
        return packing_bin

    def _recount(self, level: int, delta: int) -> None:
        count = len(self._windows[level])
        self.n_open += delta
        self._entry_costs[level] = 2 * count + 1
        self._exit_costs[level] = 1 - 2 * count if count else np.inf


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 1024,
    top_up: bool = True,
    max_open: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset and ids.

    Each document is encoded with the `tokenizers` file and terminated with `end_id`. Documents longer than
    `capacity` are split into full bins and a remainder. Open bins are flushed at the end of a partition, or when
    their count reaches `max_open`. With `top_up`, a flush splits a few more documents so that at most one of its
    bins needs padding. Sequence ids are unique but not consecutive. Each partition is packed in document id
    order, so task retries are deterministic.

    Null or empty text is encoded as just `end_id`. Null and duplicate ids, extra columns and empty tables follow
    the package conventions.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def iter_packed_bins(pieces: Iterable[Piece]) -> Iterator[PackingBin]:
        packer = SumOfSquaresPacker(capacity)
        for piece in pieces:
            yield from packer.place(piece)
            if packer.n_open >= max_open:
                yield from packer.close(top_up)
        yield from packer.close(top_up)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _iter_pieces(
            batches, load_encoder(tokenizer_broadcast.value), end_id, capacity
        )
        numbered_bins = enumerate(
            iter_packed_bins(pieces), TaskContext.get().partitionId() << 32
        )
        return map(
            _to_record_batch, batched(numbered_bins, 1 + TOKENS_PER_BATCH // capacity)
        )

    ship_package(spark)
    schema = ", ".join(
        [*(f"{name} long" for name in PIECE_METADATA_COLUMNS), "ids array<int>"]
    )
    return (
        prepare_texts(docs, id_col, text_col)
        .sortWithinPartitions("doc_id")
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Group packed pieces into rows (sequence_id, doc_ids, offsets, n_tokens, input_ids), padded to `capacity`."""
    sequences_df = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
        F.sum("length").cast("int").alias("n_tokens"),
    )
    input_ids = concat(
        flatten("pieces.ids"), array_repeat(lit(pad_id), capacity - col("n_tokens"))
    )
    return sequences_df.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        input_ids.alias("input_ids"),
    )


def _iter_pieces(
    batches: Iterable[pa.RecordBatch], encode: Encoder, end_id: int, capacity: int
) -> Iterator[Piece]:
    end_token = np.array([end_id], "<i4")
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], TOKENIZATION_BATCH_BYTES):
            encoded = encode(batch["text"][batch_slice])
            all_ids = encoded.values.to_numpy()
            doc_bounds = pairwise(encoded.offsets.to_pylist())
            for doc_id, (doc_start, doc_end) in zip(
                batch["doc_id"][batch_slice].to_pylist(), doc_bounds
            ):
                ids = np.concatenate((all_ids[doc_start:doc_end], end_token))
                for start in range(0, len(ids), capacity):
                    yield Piece(
                        doc_id, len(ids), start, ids[start : start + capacity].copy()
                    )


def _to_record_batch(
    numbered_windows: Iterable[tuple[int, PackingBin]],
) -> pa.RecordBatch:
    rows, all_ids = [], []
    for sequence_id, packing_bin in numbered_windows:
        offset = 0
        for doc_id, doc_tokens, start, ids in packing_bin:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    zlib.crc32(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                )
            )
            all_ids.append(ids)
            offset += len(ids)
    metadata = dict(zip(PIECE_METADATA_COLUMNS, np.array(rows, np.int64).T))
    return pa.record_batch(
        {
            **metadata,
            "ids": to_list_array(
                np.concatenate(all_ids), counts_to_offsets(metadata["length"])
            ),
        }
    )
