"""Merkle trees over the paragraphs and sections of a text.

Matching root hashes indicate identical texts. When the roots differ, the diff descends only into changed sections
and paragraphs, then locates the edits at sentence level. Diffing needs only the two trees, so old texts do not
have to be stored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_digest

from txnrisk.llm.corpus import Columns, make_text_udf, prepare_texts
from txnrisk.runtime import ship_package

DIGEST_BYTES = 16
MEAN_SECTION_PARAGRAPHS = 8
SENTENCE_PATTERN = re.compile(r"(?=.)[^.!?。！？]*[.!?。！？]*\s*", re.DOTALL)
# Each level stores its digests concatenated. Sizes are child counts, except sentence sizes, which are in code points.
TREE_SCHEMA = (
    "root string, sections binary, section_sizes array<int>, paragraphs binary, paragraph_sizes array<int>, "
    "sentences binary, sentence_sizes array<int>"
)
SPANS_TYPE = "array<struct<start: long, end: long>>"

Nodes = dict[int, bytes | int]


class MerkleTree(NamedTuple):
    """Python representation of a `TREE_SCHEMA` struct."""

    root: str
    sections: bytes
    section_sizes: list[int]
    paragraphs: bytes
    paragraph_sizes: list[int]
    sentences: bytes
    sentence_sizes: list[int]


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree as a `TREE_SCHEMA` struct. Null and empty text both produce the empty tree.

    A paragraph is one line, including its line break. A section ends at a blank line or at a content-defined
    boundary, about every eight paragraphs. This chunks long texts without markup, and an insertion does not shift
    other boundaries. A sentence extends through the next full stop, question mark or exclamation mark and any
    trailing whitespace. Its 64-bit checksum is used only to locate edits; paragraph digests hash the text directly.
    """

    def build_trees(texts: pa.Array) -> Columns:
        return dict(zip(MerkleTree._fields, zip(*map(_build_tree, texts.to_pylist()))))

    return make_text_udf(build_trees, TREE_SCHEMA)(text)


def fingerprint_documents(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return (doc_id, fingerprint, tree) for every document. See `txnrisk.llm` for the input rules."""
    trees_df = prepare_texts(docs, id_col, text_col).select(
        "doc_id", merkle_tree("text").alias("tree")
    )
    return trees_df.select("doc_id", col("tree.root").alias("fingerprint"), "tree")


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two trees and return a (likeness, removed, added) struct. A null tree is treated as the empty tree.

    `removed` and `added` are the code point spans of sentences found only in the old or new text, respectively.
    `likeness` is the fraction of both texts outside these spans. Each root adds one code point to the denominator,
    so only identical texts score 1. Duplicate nodes are matched in document order.
    """
    return_type = StructType.fromDDL(
        f"likeness double, removed {SPANS_TYPE}, added {SPANS_TYPE}"
    )

    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        return pa.array(
            map(_diff_trees, _iter_trees(old_trees), _iter_trees(new_trees)),
            to_arrow_type(return_type),
        )

    ship_package(SparkSession.active())
    return arrow_udf(compare, return_type)(old, new)


def changed_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return (doc_id, likeness, removed, added) for documents that differ between two `fingerprint_documents` outputs."""
    joined_df = old.selectExpr("doc_id", "tree as old").join(
        new.selectExpr("doc_id", "tree as new"), "doc_id", "full"
    )
    changed_df = joined_df.where("not (old.root <=> new.root)")
    return changed_df.select(
        "doc_id", compare_trees("old", "new").alias("change")
    ).select("doc_id", "change.*")


def _digest(content: bytes, level: bytes) -> bytes:
    return blake2b(content, digest_size=DIGEST_BYTES, person=level).digest()


def _build_tree(text: str) -> MerkleTree:
    *lines, last_line = text.split("\n")
    paragraphs = [f"{line}\n" for line in lines] + [last_line] * bool(last_line)
    leaves = [_digest(paragraph.encode(), b"paragraph") for paragraph in paragraphs]
    boundaries = [
        index
        for index, (paragraph, leaf) in enumerate(zip(paragraphs, leaves), 1)
        if leaf[0] % MEAN_SECTION_PARAGRAPHS == 0
        or paragraph.isspace()
        or index == len(leaves)
    ]
    ranges = list(pairwise([0, *boundaries]))
    sections = b"".join(
        _digest(b"".join(leaves[start:end]), b"section") for start, end in ranges
    )
    sentences_by_paragraph = list(map(SENTENCE_PATTERN.findall, paragraphs))
    sentences = list(chain.from_iterable(sentences_by_paragraph))
    return MerkleTree(
        root=_digest(sections, b"root").hex(),
        sections=sections,
        section_sizes=[end - start for start, end in ranges],
        paragraphs=b"".join(leaves),
        paragraph_sizes=list(map(len, sentences_by_paragraph)),
        sentences=b"".join(map(xxh3_64_digest, map(str.encode, sentences))),
        sentence_sizes=list(map(len, sentences)),
    )


def _iter_trees(column: pa.StructArray) -> Iterator[MerkleTree]:
    """Yield a `MerkleTree` per row. Converting field by field is much faster than converting each struct."""
    for root, *fields in zip(
        *(
            pc.struct_field(column, name).to_numpy(zero_copy_only=False)
            for name in MerkleTree._fields
        )
    ):
        values = (
            field.tolist() if isinstance(field, np.ndarray) else field
            for field in fields
        )
        yield MerkleTree(root, *values) if root else _build_tree("")


def _diff_trees(old: MerkleTree, new: MerkleTree) -> tuple[float, list, list]:
    if old.root == new.root:
        return 1.0, [], []
    trees = old, new
    sections = _find_unmatched_nodes(
        *(_get_nodes(tree.sections, range(len(tree.section_sizes))) for tree in trees)
    )
    paragraphs = _find_unmatched_nodes(*map(_get_paragraph_nodes, trees, sections))
    sentences = _find_unmatched_nodes(*map(_get_sentence_nodes, trees, paragraphs))
    removed, added = map(_sentence_spans, trees, sentences)
    total_length = sum(old.sentence_sizes) + sum(new.sentence_sizes)
    return (
        (total_length - sum(end - start for start, end in removed + added))
        / (total_length + 2),
        removed,
        added,
    )


def _get_nodes(digests: bytes, indices: Iterable[int]) -> Nodes:
    return {
        index: digests[index * DIGEST_BYTES : (index + 1) * DIGEST_BYTES]
        for index in indices
    }


def _children(parents: list[int], sizes: list[int]) -> Iterator[int]:
    offsets = [0, *accumulate(sizes)]
    return chain.from_iterable(
        range(offsets[start], offsets[end])
        for start, end in _consecutive_ranges(parents)
    )


def _get_paragraph_nodes(tree: MerkleTree, sections: list[int]) -> Nodes:
    return _get_nodes(tree.paragraphs, _children(sections, tree.section_sizes))


def _get_sentence_nodes(tree: MerkleTree, paragraphs: list[int]) -> Nodes:
    checksums = memoryview(tree.sentences).cast("Q")
    return {
        index: checksums[index] for index in _children(paragraphs, tree.paragraph_sizes)
    }


def _find_unmatched_nodes(old: Nodes, new: Nodes) -> Iterator[list[int]]:
    """Yield the indices of nodes left unmatched after pairing equal digests, first for `old` and then for `new`."""
    for nodes, other_nodes in ((old, new), (new, old)):
        remaining_counts = Counter(other_nodes.values())
        unmatched = []
        for index, digest in nodes.items():
            if remaining_counts.get(digest):
                remaining_counts[digest] -= 1
            else:
                unmatched.append(index)
        yield unmatched


def _consecutive_ranges(indices: list[int]) -> list[tuple[int, int]]:
    """Collapse ascending indices into half-open (start, end) ranges of consecutive values."""
    run_starts = [i for i in range(1, len(indices)) if indices[i] > indices[i - 1] + 1]
    return [
        (indices[start], indices[end - 1] + 1)
        for start, end in pairwise([0, *run_starts, len(indices)])
        if end
    ]


def _sentence_spans(tree: MerkleTree, sentences: list[int]) -> list[tuple[int, int]]:
    offsets = [0, *accumulate(tree.sentence_sizes)]
    return [
        (offsets[start], offsets[end]) for start, end in _consecutive_ranges(sentences)
    ]
