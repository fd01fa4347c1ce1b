"""Exact substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted onto the set by
a common offset smaller than the period. Two copies of a long passage therefore share a shorter word n-gram, an
anchor, that starts at a cover position in both, so only about a quarter of all positions need to be shuffled.

Anchors that occur more than once are then extended. If all occurrences have the same context (the words that a
window around the anchor can cover), the whole context is a duplicate. Otherwise every window around the anchor is
hashed and counted. Occurrences are only counted, never compared pairwise.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count, inline, struct, when

from txnrisk.llm.corpus import Columns, map_text_batches, make_text_udf, prepare_texts
from txnrisk.llm.words import (
    MIX_MULTIPLIER_2,
    SequenceHasher,
    Words,
    to_list_array,
    mix64,
    segment_positions,
    segment_sums,
)

# Perfect difference covers, keyed by period: the smallest sets whose differences cover every residue.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Bit flags for an anchor's state: it repeats with an identical context, or with differing contexts.
RECURS_WHOLE, RECURS_IN_PART = 1, 2


@dataclass(frozen=True)
class AnchorScheme:
    """Anchor positions and length, chosen so that two identical windows always share an anchor."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> AnchorScheme:
        """Choose the sparsest cover with anchors at least a third of the window; shorter ones would match by chance."""
        if window < 1:
            raise ValueError("a window needs at least one word")
        return cls(
            window,
            max(
                period
                for period in DIFFERENCE_COVERS
                if 3 * (window - period + 1) >= window
            ),
        )

    @property
    def length(self) -> int:
        """The number of words in an anchor."""
        return self.window - self.period + 1

    def anchors(self, words: Words) -> np.ndarray:
        """Return the word indices at which anchors start. Texts shorter than a window have no anchors."""
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        positions = segment_positions(words.counts)
        max_positions = np.where(
            words.counts >= self.window, words.counts - self.length, -1
        )
        return np.flatnonzero(
            in_cover[positions % self.period]
            & (positions <= max_positions[words.owners])
        )

    def surroundings(
        self, words: Words, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's context: the word range covered by the windows that contain it."""
        text_indices = words.owners[anchors]
        starts = np.maximum(anchors - self.period + 1, words.firsts[text_indices])
        return starts, np.minimum(anchors + self.window, words.firsts[text_indices + 1])


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove repeated passages and return (doc_id, n_words, n_removed, removed, text) for every document.

    A word is removed if it is part of a sequence of `window` words that also occurs elsewhere, in the same document
    or another. All copies are removed. Words are split on ASCII whitespace and compared without normalization,
    using 128-bit hashes. `removed` lists the (start, end) word index ranges, and `text` is the remaining text with
    its original whitespace.

    Nothing is removed from null, empty or short texts. Null and duplicate ids, extra columns and empty inputs follow
    the package conventions, so a duplicate row doesn't count as a repeated passage.
    """
    scheme = AnchorScheme.for_window(window)
    documents = prepare_texts(docs, id_col, text_col)
    # Both joins reuse the same shuffle of the texts.
    with_anchors = documents.join(_find_repeated_anchors(documents, scheme), "doc_id")
    with_ranges = documents.join(
        _find_repeated_ranges(with_anchors, scheme), "doc_id", "left"
    )
    remove_udf = make_text_udf(
        _remove_ranges,
        "n_words long, n_removed long, removed array<struct<start: int, end: int>>, text string",
    )
    # The generator blocks predicate pushdown, which would evaluate the UDF a second time for every text.
    return with_ranges.select("doc_id", inline(array(remove_udf("text", "ranges"))))


def _collect_by_document(df: DataFrame, output_col: str, *fields: str) -> DataFrame:
    """Collect rows into one list per document. They span partitions, so map-side aggregation wouldn't help."""
    return (
        df.select("doc_id", *fields)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct(*fields)).alias(output_col))
    )


def _find_repeated_anchors(documents: DataFrame, scheme: AnchorScheme) -> DataFrame:
    """Return each document's `anchors` (place, state) that occur more than once in the corpus."""

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        hasher = SequenceHasher(words)
        anchors = scheme.anchors(words)
        starts, ends = scheme.surroundings(words, anchors)
        keys = hasher(anchors, anchors + scheme.length)
        contexts = hasher(starts, ends) + (anchors - starts)
        representatives, n_copies = _select_representatives(keys)
        contexts_differ = (
            np.bincount(
                representatives, contexts != contexts[representatives], len(keys)
            )[representatives]
            > 0
        )
        states = np.where(
            contexts_differ, RECURS_IN_PART, np.where(n_copies > 1, RECURS_WHOLE, 0)
        )
        text_indices = words.owners[anchors]
        doc_ids = batch["doc_id"].to_numpy()[text_indices]
        is_representative = representatives == np.arange(len(keys))
        return {
            "key": np.where(is_representative, keys, _salt(doc_ids) + states),
            "context": np.where(is_representative, contexts, 0),
            "place": (anchors - words.firsts[text_indices]).astype(np.int32),
            "state": states.astype(np.int8),
            "doc_id": doc_ids,
        }

    key_window = Window.partitionBy("key")
    contexts_differ = (
        F.min("context").over(key_window) != F.max("context").over(key_window)
    ) | (F.max("state").over(key_window) == RECURS_IN_PART)
    global_state = (
        when(contexts_differ, RECURS_IN_PART)
        .when(count("*").over(key_window) > 1, RECURS_WHOLE)
        .otherwise(0)
    )
    # Sort so that a retried task forms the same batches and selects the same representatives.
    sorted_docs = documents.sortWithinPartitions("doc_id")
    anchors = map_text_batches(
        sorted_docs,
        extract_anchors,
        "key long, context long, place int, state byte, doc_id long",
    )
    repeated = anchors.withColumn("state", col("state").bitwiseOR(global_state)).filter(
        "state > 0"
    )
    return _collect_by_document(repeated, "anchors", "place", "state")


def _find_repeated_ranges(with_anchors: DataFrame, scheme: AnchorScheme) -> DataFrame:
    """Extend repeated anchors into each document's repeated word `ranges` (start, length)."""

    def extend_anchors(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        flat_anchors = batch["anchors"].flatten()
        anchors = _to_global_word_indices(words, batch["anchors"], "place")
        states = flat_anchors.field("state").to_numpy()
        context_starts, context_ends = scheme.surroundings(words, anchors)
        is_full = states & RECURS_WHOLE > 0
        is_partial = states & RECURS_IN_PART > 0
        confirmed_starts, confirmed_ends = _merge_ranges(
            words, context_starts[is_full], context_ends[is_full]
        )
        window_starts = np.flatnonzero(
            _range_mask(
                words,
                context_starts[is_partial],
                context_ends[is_partial] - scheme.window + 1,
            )
        )
        keys = SequenceHasher(words)(window_starts, window_starts + scheme.window)
        checksums = SequenceHasher(words, MIX_MULTIPLIER_2)(
            window_starts, window_starts + scheme.window
        )
        representatives, n_copies = _select_representatives(keys)

        def pad_for_confirmed(values: np.ndarray, fill_value: int | bool) -> np.ndarray:
            return np.append(values, np.full(len(confirmed_starts), fill_value))

        starts = np.append(window_starts, confirmed_starts)
        text_indices = words.owners[starts]
        doc_ids = batch["doc_id"].to_numpy()[text_indices]
        is_representative = pad_for_confirmed(
            representatives == np.arange(len(keys)), False
        )
        return {
            "key": np.where(
                is_representative, pad_for_confirmed(keys, 0), _salt(doc_ids)
            ),
            "check": np.where(is_representative, pad_for_confirmed(checksums, 0), 0),
            "start": (starts - words.firsts[text_indices]).astype(np.int32),
            "length": (
                np.append(window_starts + scheme.window, confirmed_ends) - starts
            ).astype(np.int32),
            "repeats": pad_for_confirmed(n_copies > 1, True),
            "doc_id": doc_ids,
        }

    ranges = map_text_batches(
        with_anchors,
        extend_anchors,
        "key long, check long, start int, length int, repeats boolean, doc_id long",
    )
    repeated = ranges.withColumn(
        "n", count("*").over(Window.partitionBy("key", "check"))
    ).filter("repeats or n > 1")
    return _collect_by_document(repeated, "ranges", "start", "length")


def _select_representatives(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one representative occurrence and the occurrence count for each key in a batch.

    Only the representative is shuffled by its key. The other rows are known duplicates and get a salted key to
    avoid skew, so even a passage shared by a third of all documents sends only one row per batch to its task.
    """
    _, groups, counts = np.unique(keys, return_inverse=True, return_counts=True)
    representatives = np.empty(len(counts), np.int64)
    representatives[groups] = np.arange(len(keys))
    return representatives[groups], counts[groups]


def _salt(doc_ids: np.ndarray) -> np.ndarray:
    return mix64(doc_ids).view(np.int64)


def _to_global_word_indices(
    words: Words, lists: pa.ListArray, field: str
) -> np.ndarray:
    """Convert the text-relative positions in `field` to batch-wide word indices. `lists` has one list per text."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return (
        np.repeat(words.firsts[:-1], counts) + lists.flatten().field(field).to_numpy()
    )


def _range_mask(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words covered by at least one range."""
    size = len(words.starts) + 1
    return (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )[:-1]
        > 0
    )


def _merge_ranges(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent word ranges into sorted ranges that don't cross text boundaries."""
    mask = np.pad(_range_mask(words, starts, ends), 1)
    before, after = mask[:-1], mask[1:]
    is_boundary = before != after
    is_boundary[words.firsts] = True
    return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)


def _remove_ranges(originals: pa.Array, ranges: pa.ListArray) -> Columns:
    """Remove word ranges and their trailing whitespace from the texts."""
    words = Words.of(originals)
    starts = _to_global_word_indices(words, ranges, "start")
    starts, ends = _merge_ranges(
        words, starts, starts + ranges.flatten().field("length").to_numpy()
    )
    text_indices = words.owners[starts]
    offsets = np.searchsorted(starts, words.firsts)
    gap_starts = words.starts[starts].tolist()
    gap_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends],
        words.text_offsets[text_indices + 1],
    ).tolist()
    data, cleaned_texts = words.data.tobytes(), []
    for (start, end), (first_gap, end_gap) in zip(
        pairwise(words.text_offsets.tolist()), pairwise(offsets.tolist())
    ):
        retained_spans = zip(
            [start, *gap_ends[first_gap:end_gap]], [*gap_starts[first_gap:end_gap], end]
        )
        cleaned_texts.append(
            b"".join(data[left:right] for left, right in retained_spans)
        )
    positions = [
        (indices - words.firsts[text_indices]).astype(np.int32)
        for indices in (starts, ends)
    ]
    return {
        "n_words": words.counts,
        "n_removed": segment_sums(ends - starts, offsets),
        "removed": to_list_array(
            pa.StructArray.from_arrays(positions, ["start", "end"]), offsets
        ),
        "text": cleaned_texts,
    }
