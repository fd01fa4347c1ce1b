"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from txnrisk.llm.words import (
    SequenceHasher,
    Words,
    byte_set,
    counts_to_offsets,
    segment_sums,
)

PUNCTUATION = ".,;:'\"()-"
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "punctuation": PUNCTUATION,
    "exclamations": "!?",
    "symbols": "".join(sorted(set(string.punctuation) - set(PUNCTUATION + "!?"))),
}
OTHER_CLASS = len(BYTE_CLASSES)
BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(BYTE_CLASSES.values())
            if chr(byte) in chars
        ),
        OTHER_CLASS,
    )
    for byte in range(256)
)
STATISTICS = (
    *BYTE_CLASSES,
    "other_bytes",
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
    "repeated_lines",
    "finished_lines",
)
LINE_BREAK = byte_set(b"\n")
SENTENCE_END = byte_set(b".!?\"'")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. All but the two log features are ratios; empty text gives zeros."""
    words = Words.of(texts)
    lines = Words.of(texts, LINE_BREAK)
    n_bytes = np.diff(words.text_offsets)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    n_texts, n_classes = len(texts), OTHER_CLASS + 1
    class_ids = np.frombuffer(words.data.tobytes().translate(BYTE_TO_CLASS), np.uint8)
    class_counts = np.bincount(
        np.repeat(np.arange(n_texts) * n_classes, n_bytes) + class_ids,
        minlength=n_texts * n_classes,
    )
    word_lengths = words.ends - words.starts
    word_indices = np.arange(len(words.starts))
    trigram_hashes = SequenceHasher(words)(
        word_indices, np.minimum(word_indices + 3, words.firsts[words.owners + 1])
    )
    repeated_words, max_word_repeats = _count_repeats(words, words.hashes)
    return np.column_stack(
        (
            class_counts.reshape(n_texts, n_classes) / np.maximum(n_bytes, 1)[:, None],
            np.log1p(words.counts),
            np.log1p(segment_sums(word_lengths, words.firsts) / n_words),
            segment_sums(word_lengths <= 3, words.firsts) / n_words,
            segment_sums(word_lengths > 24, words.firsts) / n_words,
            repeated_words / n_words,
            max_word_repeats / n_words,
            _count_repeats(words, trigram_hashes.view(np.uint64))[0] / n_words,
            _count_repeats(lines, lines.hashes)[0] / n_lines,
            segment_sums(SENTENCE_END[lines.data[lines.ends - 1]], lines.firsts)
            / n_lines,
        )
    )


def _count_repeats(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate hashes per text, in total and for the most frequent hash, excluding first occurrences."""
    keys = np.sort(words.owners.view(np.uint64) << 40 | hashes >> 24)
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    n_distinct = np.diff(np.searchsorted(run_starts, words.firsts))
    max_repeats = np.zeros(len(n_distinct))
    non_empty = n_distinct > 0
    max_repeats[non_empty] = (
        np.maximum.reduceat(
            np.diff(run_starts, append=len(keys)),
            counts_to_offsets(n_distinct)[:-1][non_empty],
        )
        - 1
    )
    return words.counts - n_distinct, max_repeats
