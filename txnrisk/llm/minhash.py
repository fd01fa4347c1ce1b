"""Text shingling and MinHash half keys for locality-sensitive hashing (LSH) with tensored banding."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnrisk.llm.words import (
    SequenceHasher,
    Words,
    mix64,
    counts_to_offsets,
    segment_positions,
    segment_sums,
)

# The half keys of both collections must fit in a single 64-bit mask, one bit each.
MAX_HALF_KEYS = 32
MAX_MINHASHES_PER_HALF = 8


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme with two collections of `half_keys` half keys, each built from `minhashes` minhashes.

    Each pairing of one half key from each collection is the key of an LSH table. This gives m * m tables from
    2 * m * r minhashes, whereas independent bands of the same width would need 2 * m * m * r.
    """

    half_keys: int
    minhashes: int

    @classmethod
    def for_threshold(cls, threshold: float, max_miss: float) -> Banding:
        """Return the most selective banding whose false negative rate at `threshold` is at most `max_miss`."""
        for minhashes in range(MAX_MINHASHES_PER_HALF, 0, -1):
            for half_keys in range(1, MAX_HALF_KEYS + 1):
                if (banding := cls(half_keys, minhashes)).miss_probability(
                    threshold
                ) <= max_miss:
                    return banding
        raise ValueError(
            f"a threshold of {threshold} is too low for a chance of {max_miss} to miss a pair"
        )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity do not collide in any LSH table."""
        p_no_half_match = (1 - similarity**self.minhashes) ** self.half_keys
        return 1 - (1 - p_no_half_match) ** 2

    def halves(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the half keys of both collections, one row per set. Each key is seeded with its column position."""
        n_halves = 2 * self.half_keys
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        # Multiplying by an odd number permutes the odd 32-bit integers.
        values = shingles.astype(np.uint32) | 1
        multipliers = (
            mix64(np.arange(1, n_halves * self.minhashes + 1)).astype(np.uint32) | 1
        )
        signatures = np.zeros((len(multipliers), len(offsets) - 1), np.uint64)
        permuted = np.empty_like(values)
        for row, multiplier in zip(signatures, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        keys = mix64(np.arange(1, n_halves + 1))[:, None]
        for block in signatures.reshape(self.minhashes, n_halves, -1):
            keys = mix64(keys + block)
        return np.ascontiguousarray(keys.T).view(np.int64)


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct 64-bit shingle hashes, and the offsets of each text's set.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words produces a single shingle, and a
    text with no words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    positions = segment_positions(counts)
    shingle_starts = np.repeat(words.firsts[:-1], counts) + positions
    shingles = SequenceHasher(words)(
        shingle_starts, shingle_starts + np.repeat(widths, counts)
    )
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = (positions == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_first_occurrence], counts_to_offsets(
        segment_sums(is_first_occurrence, offsets)
    )
