"""Byte-level BPE implemented with Spark higher-order functions over a literal rank map.

`aggregate` folds over a word's bytes, merging the lowest-ranked pair at each step. This is too expensive to run
for every word occurrence, so frequent words are encoded once per corpus and rare words once per document that
contains them. Python only pre-tokenizes the text and looks up the frequent words.
Document text and ids are never shuffled.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    flatten,
    from_json,
    get,
    length,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    substring,
    transform,
    when,
    zip_with,
)

from txnrisk.llm.corpus import Columns, map_text_batches, prepare_texts
from txnrisk.llm.tokenization import (
    TOKENIZATION_BATCH_BYTES,
    concat_lists,
    split_by_pattern,
    strings,
)
from txnrisk.llm.words import Words, byte_set, to_list_array
from txnrisk.runtime import materialize

# Spark map lookups are linear scans, so the ranks are hash-partitioned by token into many small maps.
RANKS_PER_MAP = 4
# The fold is quadratic in word length. Longer words, such as gene sequences, fall back to tiktoken.
MAX_FOLD_WORD_BYTES = 512
POSITION_BITS = (2 * MAX_FOLD_WORD_BYTES).bit_length()
NO_RANK = (1 << 31 - POSITION_BITS) - 1
FOLD_WORDS_PER_TASK = 50_000
LOOKUP_BATCH_BYTES = 1 << 21


class _FrequentWords(NamedTuple):
    """Lookup table of (word, ids), sorted by word hash."""

    hashes: np.ndarray
    encoded: pa.Table


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated only once, even if `body` references it multiple times."""
    return transform(array(value), body)[0]


def _literal(value: list, data_type: str) -> Column:
    """Build a large literal from JSON. The optimiser parses it once and constant-folds it into the plan."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def concat_token_bytes(ids: Column | str, tokens: Sequence[bytes]) -> Column:
    """Look up each id in `tokens` and concatenate the bytes. Null and out-of-range ids are skipped."""
    vocab = _literal(
        [base64.b64encode(token).decode() for token in tokens], "array<binary>"
    )
    # Spark only concatenates strings in linear time. Binary/string casts preserve the bytes, even for invalid UTF-8.
    return array_join(
        transform(ids, lambda token_id: get(vocab.cast("array<string>"), token_id)), ""
    ).cast("binary")


@dataclass(frozen=True)
class BytePairCodec:
    """Byte-level BPE codec. `ranks` maps each token to its rank, which is also its id, and must cover all 256 bytes."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        if max(self.ranks.values()) >= NO_RANK:
            raise ValueError(f"ranks must be below {NO_RANK}")

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load a tiktoken rank file, which has one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode_word(self, word: Column) -> Column:
        """Encode a non-empty word as token ids. When pairs tie on rank, the leftmost is merged first."""
        buckets: list[dict[str, int]] = [
            {} for _ in range(len(self.ranks) // RANKS_PER_MAP)
        ]
        for token, rank in self.ranks.items():
            key = token.hex().upper()
            buckets[zlib.crc32(key.encode()) % len(buckets)][key] = rank

        def encode_with_ranks(rank_map: Column) -> Column:
            def get_rank(key: Column) -> Column:
                return rank_map[(crc32(key) % len(buckets)).cast("int")][
                    key.cast("string")
                ]

            hex_word = F.hex(word.cast("binary")).cast("binary")
            return _let(hex_word, lambda hex_word: _fold_merges(hex_word, get_rank))

        return _let(_literal(buckets, "array<map<string, int>>"), encode_with_ranks)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes, skipping unknown and null ids. A null array returns null."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return concat_token_bytes(
            ids, [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
        )

    def encode(
        self,
        docs: DataFrame,
        *,
        frequent_words: int = 1 << 20,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return (doc_id, ids) for every document, matching tiktoken's output without special tokens.

        Up to `frequent_words` of the most frequent words are pre-encoded and broadcast. This limit affects only
        performance, never the result. Null or empty text produces an empty array. See `txnrisk.llm` for how null
        and duplicate document ids, extra columns and empty input are handled.
        """
        texts_df = prepare_texts(docs, id_col, text_col)
        broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
            (self._frequent(texts_df, frequent_words), self.ranks)
        )
        pa.default_memory_pool().release_unused()
        partially_encoded_df = map_text_batches(
            texts_df,
            lambda batch: {
                "doc_id": batch["doc_id"],
                **_lookup_token_ids(batch["text"], *broadcast_lookup.value),
            },
            "doc_id long, runs array<array<int>>, gaps array<int>, rare array<string>",
            LOOKUP_BATCH_BYTES,
        )

        def fill_gaps(rare_ids: Column) -> Column:
            return zip_with(
                "runs",
                "gaps",
                lambda run, gap: array(run, coalesce(rare_ids[gap], array())),
            )

        nested_ids = _let(transform("rare", self.encode_word), fill_gaps)
        return partially_encoded_df.select(
            "doc_id", flatten(flatten(nested_ids)).alias("ids")
        )

    def _frequent(self, texts_df: DataFrame, max_words: int) -> _FrequentWords:
        """Build the frequent-word lookup table. Words longer than the longest token are excluded to bound its size."""
        counts_df = map_text_batches(
            texts_df, _count_words, "word string, n long", TOKENIZATION_BATCH_BYTES
        )
        short_df = counts_df.filter(octet_length("word") <= max(map(len, self.ranks)))
        # Bucket counts on a log scale. A histogram of a few hundred levels gives the frequency cutoff without a sort.
        levels_df = materialize(
            short_df.groupBy("word")
            .agg(expr("floor(8 * log2(sum(n))) as level"))
            .filter("level > 0")
        )
        sizes = dict(levels_df.groupBy("level").count().collect())
        top_levels = [
            level
            for level in sizes
            if sum(n for other, n in sizes.items() if other >= level) <= max_words
        ]
        n_partitions = 2 + sum(map(sizes.get, top_levels)) // FOLD_WORDS_PER_TASK
        frequent_df = levels_df.filter(col("level").isin(top_levels)).repartition(
            n_partitions
        )
        encoded = frequent_df.select(
            "word", self.encode_word(col("word")).alias("ids")
        ).toArrow()
        hashes = pa.chunked_array(
            map(_hash_words, encoded["word"].chunks), pa.uint64()
        ).to_numpy()
        return _FrequentWords(np.sort(hashes), encoded.take(hashes.argsort()))


def _fold_merges(hex_word: Column, get_rank: Callable[[Column], Column]) -> Column:
    """Apply BPE merges to a hex-encoded word (two digits per byte) and return its token ids.

    The accumulator holds one integer per token boundary, including both ends of the word. Each packs the rank of
    the adjacent pair into the high bits and the offset into the low bits, so the minimum is the next boundary to
    merge, or the start of the word if no pair has a rank. A word that is already a token skips the fold, so any
    other word needs at most `n_bytes - 2` steps.
    """
    no_rank = lit(NO_RANK)
    n_bytes = shiftright(length(hex_word), 1)

    def get_offset(bound: Column) -> Column:
        return bound.bitwiseAND((1 << POSITION_BITS) - 1)

    def slice_word(start: Column, end: Column) -> Column:
        return substring(hex_word, start + 1, end - start)

    def pack_bounds(keys: Column, offsets: Column) -> Column:
        return zip_with(
            keys,
            offsets,
            lambda key, pos: shiftleft(coalesce(get_rank(key), no_rank), POSITION_BITS)
            + pos,
        )

    def merge_at(bounds: Column, index: Column) -> Column:
        far_left, left, right, far_right = (
            get_offset(get(bounds, index + delta)) for delta in (-3, -2, 0, 1)
        )
        neighbours = pack_bounds(
            array(slice_word(far_left, right), slice_word(left, far_right)),
            array(left, right),
        )
        return concat(
            F.slice(bounds, 1, index - 2),
            neighbours,
            F.slice(bounds, index + 2, MAX_FOLD_WORD_BYTES),
        )

    def merge_best_pair(bounds: Column, _: Column) -> Column:
        best_index = array_position(bounds, array_min(bounds)).cast("int")
        return _let(
            best_index,
            lambda index: when(index == 1, bounds).otherwise(merge_at(bounds, index)),
        )

    def to_token_ids(bounds: Column) -> Column:
        tokens = transform(
            F.slice(bounds, 2, MAX_FOLD_WORD_BYTES),
            lambda end, i: slice_word(get_offset(bounds[i]), get_offset(end)),
        )
        return transform(tokens, get_rank)

    offsets = sequence(lit(0), length(hex_word), lit(2))
    pairs = transform(
        offsets,
        lambda pos: when(
            (pos > 0) & (pos < length(hex_word)), substring(hex_word, pos - 1, 4)
        ),
    )
    merged_ids = aggregate(
        array_repeat(lit(0), n_bytes - 2),
        pack_bounds(pairs, offsets),
        merge_best_pair,
        to_token_ids,
    )
    return when(get_rank(hex_word).isNull(), merged_ids).otherwise(
        array(get_rank(hex_word))
    )


def _count_words(batch: pa.RecordBatch) -> Columns:
    words, _ = split_by_pattern(batch["text"])
    return {"word": words.dictionary, "n": np.bincount(words.indices.to_numpy())}


def _hash_words(words: pa.Array) -> np.ndarray:
    return Words.of(words, byte_set(b"")).hashes


def _encode_known_words(
    words: pa.Array, lookup: _FrequentWords, ranks: Mapping[bytes, int]
) -> pa.ListArray:
    """Return token ids for frequent words and words too long for the fold, and null for all others."""
    indices = lookup.hashes.searchsorted(_hash_words(words))
    candidates = lookup.encoded.take(
        pa.array(indices, mask=indices == len(lookup.hashes))
    )
    ids = pc.if_else(
        pc.equal(candidates["word"], words), candidates["ids"], None
    ).combine_chunks()
    is_too_long = pc.greater(pc.binary_length(words), MAX_FOLD_WORD_BYTES)
    if not is_too_long.true_count:
        return ids
    encode = tiktoken.Encoding(
        "", pat_str="(?s).+", mergeable_ranks=dict(ranks), special_tokens={}
    ).encode_ordinary
    long_words = strings(pc.if_else(is_too_long, words, None))
    return pc.coalesce(
        ids, pa.array((word and encode(word) for word in long_words), ids.type)
    )


def _lookup_token_ids(
    texts: pa.Array, lookup: _FrequentWords, ranks: Mapping[bytes, int]
) -> Columns:
    """Return each text's distinct `rare` words, `runs` of known ids, and `gaps` between runs as indices into `rare`."""
    words, word_offsets = split_by_pattern(texts)
    ids = _encode_known_words(words.dictionary, lookup, ranks)
    word_indices = words.indices.to_numpy()
    gaps = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False)[word_indices])
    gap_offsets = np.searchsorted(gaps, word_offsets)
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(gap_offsets))
    rare_keys, rare_indices = np.unique(
        doc_indices << 32 | word_indices[gaps], return_inverse=True
    )
    rare_offsets = np.searchsorted(rare_keys >> 32, np.arange(len(word_offsets)))
    runs = concat_lists(ids.take(word_indices), np.sort(np.append(word_offsets, gaps)))
    return {
        "runs": to_list_array(runs, gap_offsets + np.arange(len(word_offsets))),
        "gaps": to_list_array(
            (rare_indices - rare_offsets[doc_indices]).astype(np.int32), gap_offsets
        ),
        "rare": to_list_array(
            words.dictionary.take(rare_keys & 0xFFFFFFFF), rare_offsets
        ),
    }
