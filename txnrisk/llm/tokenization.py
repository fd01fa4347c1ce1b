"""Load public tokenizers, with a fast path for byte-level BPE that encodes each distinct word once."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Regex, Tokenizer, normalizers

from txnrisk.llm.words import (
    to_string_array,
    to_list_array,
    iter_batch_slices,
    to_utf8_buffers,
)

# Pre-tokenization regex that byte-level BPE uses to split text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
LETTER, NUMBER, BLANK, OTHER = range(4)
# Tokenizer files store these bytes as is and map the others to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Larger batches have a lower proportion of distinct words.
TOKENIZATION_BATCH_BYTES = 1 << 22

Encoder = Callable[[pa.Array], pa.ListArray]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def split_by_pattern(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all `SPLIT_PATTERN` matches as a flat dictionary array, and each text's offsets into it.

    Match boundaries depend only on the surrounding character classes, so the split is vectorized across all texts.
    """
    data, offsets = to_utf8_buffers(texts)
    data = np.append(data, np.zeros(4, np.uint8))
    char_classes = _classify_bytes(data)
    is_text_start = np.zeros(len(data), bool)
    is_text_start[offsets] = True
    is_boundary = is_text_start | (char_classes != np.roll(char_classes, 1))

    # Split off the last whitespace character before non-whitespace. If it is a space, attach it to the next word.
    after_whitespace = (
        np.flatnonzero(
            is_boundary[1:] & ~is_text_start[1:] & (char_classes[:-1] == BLANK)
        )
        + 1
    )
    last_whitespace = after_whitespace - 1
    for _ in range(2):
        last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
    is_boundary[last_whitespace], is_boundary[after_whitespace] = True, data[
        last_whitespace
    ] != ord(" ")

    apostrophes = np.flatnonzero(is_boundary & (data == ord("'")))
    for suffix in CONTRACTIONS:
        positions = apostrophes[:, None] + np.arange(1, len(suffix) + 1)
        matches = apostrophes[
            ((data[positions] == list(suffix)) & ~is_text_start[positions]).all(axis=1)
        ]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    boundaries = np.flatnonzero(is_boundary[: offsets[-1] + 1])
    return to_string_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class for each UTF-8 byte. The last three bytes must be padding."""
    char_classes = np.frombuffer(
        bytearray(data).translate(
            bytes(_classify_character(chr(code)) for code in range(256))
        ),
        np.uint8,
    )
    lead_indices = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0)
    packed = (
        np.ndarray(len(data) - 3, "<u4", data, strides=(1,))[lead_indices]
        & (1 << 8 * widths) - 1
    )
    encoded = pa.array(packed).dictionary_encode()
    characters = (
        code.to_bytes(4, "little").decode(errors="replace")[0]
        for code in encoded.dictionary.to_pylist()
    )
    multibyte_classes = np.fromiter(map(_classify_character, characters), np.uint8)[
        encoded.indices.to_numpy()
    ]
    for offset in range(4):
        char_classes[lead_indices[widths > offset] + offset] = multibyte_classes[
            widths > offset
        ]
    return char_classes


@cache
def _classify_character(character: str) -> int:
    """Classify a character with `tokenizers`, whose Unicode version matches tiktoken's, unlike Python's."""
    patterns = {LETTER: r"\p{L}", NUMBER: r"\p{N}", BLANK: r"\s"}
    return next(
        (
            char_class
            for char_class, pattern in patterns.items()
            if not _make_pattern_remover(pattern)(character)
        ),
        OTHER,
    )


@cache
def _make_pattern_remover(pattern: str) -> Callable[[str], str]:
    return normalizers.Replace(Regex(pattern), "").normalize_str


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive offsets without copying their values."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def load_encoder(tokenizer_json: str) -> Encoder:
    """Build a function that encodes texts as token ids from the contents of a `tokenizers` JSON file.

    No special tokens are added, and any that appear in the input are encoded as ordinary text. Plain byte-level
    BPE tokenizers encode only the distinct words, using tiktoken, which is faster and produces the same ids.
    """
    ids_type = pa.list_(pa.int32())
    if ranks := _extract_merge_ranks(json.loads(tokenizer_json)):
        encode = tiktoken.Encoding(
            "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

        def encode_batch(texts: pa.Array) -> pa.ListArray:
            words, offsets = split_by_pattern(texts)
            return concat_lists(
                pa.array(map(encode, strings(words.dictionary)), ids_type).take(
                    words.indices
                ),
                offsets,
            )

        return encode_batch
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda texts: pa.concat_arrays(
        pa.array(
            (
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in strings(texts[batch_slice])
            ),
            ids_type,
        )
        for batch_slice in iter_batch_slices(texts)
    )


def strings(texts: pa.Array) -> np.ndarray:
    """Convert to a NumPy array of Python strings, which is several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False)


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is plain byte-level BPE with merges in id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required_options = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    if (
        config["normalizer"]
        or any(
            pre_tokenizer.get(option) != value
            for option, value in required_options.items()
        )
        or model.get("type") != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or not all(token["special"] for token in config["added_tokens"])
    ):
        return None
    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    char_to_byte = {chr(code): code for code in PRINTABLE_BYTES}
    char_to_byte |= {
        chr(code_point): code for code_point, code in enumerate(unprintable, 0x100)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if not char_to_byte.keys() <= model["vocab"].keys() or any(
        np.diff([model["vocab"][token] for token in merged_tokens]) <= 0
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in (*char_to_byte, *merged_tokens)
    }
