"""Small test corpora. All texts, insults and chat turns in this directory are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from txnrisk.runtime import create_small_df

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "tra", "ven", "qué", "ßo", "di", "por", "an")
INSULTS = ("nitwit", "dolt", "buffoon", "grumblewort", "grumblesnout", "grumblefoot")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    " one\n",
    "Émile émile",
    "no break　wide\x00nul\x1fseparator\u0085next",
    "漢字かな交じり文。 emoji 🙂🙂 é ꟎'s",
    "it's  they'll 've\n\n\n  12345  tabs\t\tend  ",
    "<|endoftext|> is plain text",
    "line\r\nline\r\n\r\nline ",
    "x" * 5000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count",
    "id",
    "row",
    "key",
    "score",
    "size",
    "shard",
    "slot",
    "kept",
    "label",
    "range",
    "n_words",
    "cut",
)


def random_words(rng: random.Random, n: int) -> list[str]:
    """Generate synthetic words. Any given short word is far more frequent than any given long one."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def random_prose(rng: random.Random, n_words: int) -> str:
    """Generate twelve-word sentences with a newline after every third sentence."""
    words = random_words(rng, n_words)
    sentences = (
        " ".join(words[start : start + 12]).capitalize()
        for start in range(0, n_words, 12)
    )
    return "".join(
        f"{sentence}.{' ' if i % 3 else '\n'}"
        for i, sentence in enumerate(sentences, 1)
    ).strip()


def insert_insults(rng: random.Random, text: str, n: int = 4) -> str:
    """Insert `n` insults at random positions in the text."""
    parts = text.split(" ")
    for _ in range(n):
        parts.insert(rng.randrange(len(parts)), rng.choice(INSULTS))
    return " ".join(parts)


def random_low_quality_text(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    words = random_words(rng, n_words)
    return rng.choice(
        ["!! ".join(words).upper(), "### ".join(words), " ".join(words[:1] * n_words)]
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build documents with ids from 0 in three partitions, adding duplicates, a null id and conflicting columns."""
    rows = list(enumerate(texts))
    if rows:
        rows += [rows[0], rows[-1], (rows[-1][0], None), (None, "a row without an id")]
    conflicting_exprs = (f"'x' as {name}" for name in CONFLICTING_COLUMNS)
    return (
        create_small_df(spark, rows, "doc_id long, text string")
        .repartition(3)
        .selectExpr("*", *conflicting_exprs)
    )


def labels(spark: SparkSession, values: Iterable[int | None]) -> DataFrame:
    """Build a DataFrame of labels with document ids starting at 0."""
    return create_small_df(spark, enumerate(values), "doc_id long, label int")


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
