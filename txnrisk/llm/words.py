"""Vectorized word splitting and hashing on the byte buffers of Arrow string arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BATCH_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def byte_set(members: bytes) -> np.ndarray:
    """Build a boolean lookup table that marks the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = byte_set(b" \t\n\v\f\r")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(MIX_MULTIPLIER_1)
    values ^= values >> 27
    values *= np.uint64(MIX_MULTIPLIER_2)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment: 0, 1, ..., n - 1 for each n in `counts`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate((np.zeros(1, prefix_sums.dtype), prefix_sums))[offsets]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices that exceed `batch_bytes` by at most one text, to bound memory usage."""
    byte_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    batch_starts = np.flatnonzero(
        np.diff(byte_offsets // batch_bytes, prepend=-1)
    ).tolist()
    yield from (
        slice(start, end) for start, end in pairwise([*batch_starts, len(texts)])
    )
    # Python workers are reused across tasks, and Arrow's pool would otherwise hold on to its peak allocation.
    pa.default_memory_pool().release_unused()


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and each text's offsets into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a zero-copy Arrow string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed across the whole batch. Word i is `data[starts[i]:ends[i]]`."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
        """Split texts into words, the maximal runs of bytes that aren't `separators`."""
        data, offsets = to_utf8_buffers(texts)
        is_word_byte = np.zeros(len(data) + 2, bool)
        is_word_byte[1:-1] = np.frombuffer(
            data.tobytes().translate((~separators).tobytes()), bool
        )
        before = is_word_byte[:-1]
        after = is_word_byte[1:]
        is_boundary = before != after
        is_boundary[offsets] = True
        return cls(
            data,
            offsets,
            np.flatnonzero(is_boundary & after),
            np.flatnonzero(is_boundary & before),
        )

    @cached_property
    def firsts(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.firsts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, computed in 8-byte chunks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
            return mix64(
                (uint64_view[starts] << excess_bits)
                + remaining.view(np.uint64) * np.uint64(GOLDEN_GAMMA)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * segment_positions(n_extra_chunks) + 8
        hashes[long_words] += segment_sums(
            hash_chunks(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            ),
            counts_to_offsets(n_extra_chunks),
        )
        return hashes

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as an Arrow string array."""
        interleaved_offsets = np.append(
            np.column_stack((self.starts, self.ends)), len(self.data)
        )
        return (
            to_string_array(self.data, interleaved_offsets)
            .take(2 * indices)
            .cast(pa.string())
        )


class SequenceHasher:
    """Polynomial rolling hash of any sequence of consecutive words in constant time. `base` must be odd."""

    def __init__(self, words: Words, base: int = GOLDEN_GAMMA) -> None:
        n_words = len(words.starts)
        self._prefixes = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            words.hashes * np.cumprod(np.full(n_words, base, np.uint64)),
            out=self._prefixes[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(n_words, pow(base, -1, 1 << 64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a signed 64-bit hash of each half-open word range [start, end)."""
        return mix64(
            (self._prefixes[ends] - self._prefixes[starts])
            * self._inverse_powers[starts]
        ).view(np.int64)
