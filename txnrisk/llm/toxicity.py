"""Detect toxic passages as maximal-scoring segments of token log-odds.

Each token is scored by its log-odds of toxic versus clean text, estimated under a Dirichlet prior. Neutral tokens
score slightly below zero, so the cumulative sum rises only where toxic tokens are dense. The linear-time algorithm
of Ruzzo and Tompa (1999) finds every maximal segment. Following Karlin and Altschul (1990), a clean text of n tokens
contains a segment scoring at least S with the extreme-value probability 1 - exp(-K n exp(-S)), which makes texts of
different lengths comparable.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    count,
    exp,
    explode,
    expm1,
    expr,
    greatest,
    lit,
    log,
    log1p,
    size,
    transform,
    when,
    zip_with,
)

from txnrisk.llm.corpus import (
    MAX_LABELLED,
    Columns,
    join_labels,
    map_text_batches,
    make_text_udf,
    prepare_texts,
)
from txnrisk.llm.minhash import Banding, compute_shingle_sets
from txnrisk.llm.words import Words, byte_set, to_list_array, counts_to_offsets
from txnrisk.operators.sigmoid import fit_sigmoid
from txnrisk.runtime import materialize

SEPARATORS = byte_set(bytes(code for code in range(128) if not chr(code).isalnum()))
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
# A token that is too rare to score falls back to its longest known stem, written like "stupi*".
STEM_LENGTHS = (4, 5, 6, 7)
COUNTING_BATCH_BYTES = 1 << 21
DEDUP_BANDING = Banding(half_keys=3, minhashes=3)
# Fallback for K when no clean training text has a segment to estimate it from.
DEFAULT_K = 0.01


class Segment(NamedTuple):
    """A span from one positive score to another, with the cumulative sum before and after it."""

    first: int
    last: int
    low: float
    high: float


def maximal_segments(lows: Sequence[float], highs: Sequence[float]) -> list[Segment]:
    """Find all maximal-scoring segments, given the cumulative sum before and after each positive score."""
    segments: list[Segment] = []
    prev_lower: list[int] = []
    for index, (low, high) in enumerate(zip(lows, highs)):
        first, candidate = index, len(segments) - 1
        while True:
            while candidate >= 0 and segments[candidate].low >= low:
                candidate = prev_lower[candidate]
            if candidate < 0 or segments[candidate].high >= high:
                break
            merge_start = candidate
            first = segments[candidate].first
            low = segments[candidate].low
            candidate = prev_lower[candidate]
            del segments[merge_start:], prev_lower[merge_start:]
        segments.append(Segment(first, index, low, high))
        prev_lower.append(candidate)
    return segments


@dataclass(frozen=True)
class ToxicityModel:
    """A `lexicon` (token, log_odds), the log-odds for out-of-vocabulary tokens, and calibration parameters."""

    lexicon: pa.Table
    background: float
    log_k: float = math.log(DEFAULT_K)
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score as having no toxic tokens."""
        return self._chance(self._evidence(self._scan(text)))

    def assess(
        self,
        docs: DataFrame,
        *,
        max_p_value: float = 0.05,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return (doc_id, score, evidence, passages) for every document, following the package's input conventions.

        `passages` (start, end, log_odds, p_value) lists the significant segments, with zero-based code point offsets.
        """
        scan = col("scan")
        expected = exp(lit(self.log_k)) * scan.n_tokens
        with_p_values = transform(
            scan.segments,
            lambda s: s.withField("p_value", -expm1(-expected * exp(-s.log_odds))),
        )
        return (
            prepare_texts(docs, id_col, text_col)
            .select("doc_id", self._scan("text").alias("scan"))
            .select(
                "doc_id",
                self._chance(self._evidence(scan)).alias("score"),
                self._evidence(scan).alias("evidence"),
                F.filter(
                    with_p_values, lambda passage: passage.p_value <= max_p_value
                ).alias("passages"),
            )
        )

    def _scan(self, text: Column | str) -> Column:
        schema = "n_tokens long, segments array<struct<start: long, end: long, log_odds: double>>"
        return make_text_udf(self._segments, schema)(text)

    def _segments(self, texts: pa.Array) -> Columns:
        words, tokens = _tokenize(texts)
        scores = np.full(len(tokens.dictionary), self.background)
        for forms in _iter_token_forms(tokens.dictionary):
            lexicon_scores = (
                self.lexicon["log_odds"]
                .take(pc.index_in(forms, self.lexicon["token"]))
                .to_numpy()
            )
            scores = np.where(np.isnan(lexicon_scores), scores, lexicon_scores)
        scores = scores[tokens.indices.to_numpy()]
        segments: list[list[tuple]] = [[] for _ in words.counts]
        for text_index in np.unique(words.owners[scores > 0]).tolist():
            word_slice = slice(*words.firsts[text_index : text_index + 2])
            prefix_sums, positive_indices = np.cumsum(
                np.append(0.0, scores[word_slice])
            ), np.flatnonzero(scores[word_slice] > 0)
            text_start, text_end = words.text_offsets[text_index : text_index + 2]
            char_offsets = counts_to_offsets(
                words.data[text_start:text_end] & 0xC0 != 0x80
            )
            starts, ends = (
                char_offsets[
                    byte_offsets[word_slice][positive_indices] - text_start
                ].tolist()
                for byte_offsets in (words.starts, words.ends)
            )
            for first, last, low, high in maximal_segments(
                prefix_sums[positive_indices].tolist(),
                prefix_sums[positive_indices + 1].tolist(),
            ):
                segments[text_index].append((starts[first], ends[last], high - low))
        return {"n_tokens": words.counts, "segments": segments}

    def _evidence(self, scan: Column) -> Column:
        """Compute the sum statistic: the segments' total excess over ln(K n), the top score expected by chance."""
        baselines = array_repeat(self.log_k + log(scan.n_tokens), size(scan.segments))
        excesses = zip_with(
            scan.segments,
            baselines,
            lambda segment, baseline: segment.log_odds - baseline,
        )
        return aggregate(
            excesses, lit(0.0), lambda total, excess: total + greatest(excess, lit(0.0))
        )

    def _chance(self, evidence: Column) -> Column:
        return 1 / (1 + exp(-self.intercept - self.slope * log1p(evidence)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    prior_count: float = 1.0,
    min_log_odds: float = 1.5,
    max_lexicon: int = 100_000,
    max_labelled: int = MAX_LABELLED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on a sample of at most `max_labelled` rows of `labels` (doc_id, label).

    The prior adds a pseudocount of `prior_count` per token, split between the classes in proportion to their sizes.
    A token enters the lexicon if its absolute log-odds reach `min_log_odds` and are significant given the vocabulary
    size; the model keeps the `max_lexicon` most significant. If either class is missing, every text scores the
    smoothed fraction of toxic labels, which is 0.5 if there are no labels at all.
    """
    documents = prepare_texts(docs, id_col, text_col)
    deduplicated_labels = _deduplicate_examples(
        join_labels(documents, labels, max_labelled)
    )
    examples = join_labels(documents, deduplicated_labels, max_labelled)
    model = _fit_log_odds(examples, prior_count, min_log_odds, max_lexicon)
    scans = materialize(examples.select("label", model._scan("text").alias("scan")))
    model = replace(
        model, log_k=_estimate_log_k(scans.filter("label = 0").select("scan.*"))
    )
    slope, intercept = fit_sigmoid(
        scans.select(log1p(model._evidence(col("scan"))).alias("score"), "label")
    )
    return replace(model, slope=slope, intercept=intercept)


def _tokenize(texts: pa.Array) -> tuple[Words, pa.DictionaryArray]:
    """Split texts into lowercase alphanumeric tokens, preserving code point offsets."""
    words = Words.of(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), NON_ASCII_SEPARATOR_PATTERN, " "
        ),
        SEPARATORS,
    )
    return words, words.strings(np.arange(len(words.starts))).dictionary_encode()


def _iter_token_forms(tokens: pa.Array) -> Iterator[pa.Array]:
    """Yield the tokens' stems from shortest to longest (null where a token is too short), then the full tokens."""
    lengths = pc.utf8_length(tokens)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(tokens, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)
    yield tokens


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return one label row per group of near-duplicate texts, whose rare words would otherwise all look toxic."""

    def compute_lsh_keys(batch: pa.RecordBatch) -> Columns:
        keys = DEDUP_BANDING.halves(*compute_shingle_sets(batch["text"], 2))
        offsets = np.arange(len(keys) + 1) * keys.shape[1]
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "keys": to_list_array(keys.ravel(), offsets),
        }

    sketches = materialize(
        map_text_batches(
            examples, compute_lsh_keys, "doc_id long, label int, keys array<long>"
        )
    )
    representatives = (
        sketches.withColumn("key", explode("keys"))
        .groupBy("key", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return materialize(
        representatives.groupBy("doc_id", "label")
        .count()
        .filter(col("count") == 2 * DEDUP_BANDING.half_keys)
    )


def _count_token_forms(batch: pa.RecordBatch) -> Columns:
    """Compute the per-class document frequency of each token and stem. Repeats within a text add no information."""
    words, tokens = _tokenize(batch["text"])
    is_toxic = batch["label"].to_numpy() == 1

    def deduplicate_pairs(
        text_indices: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.sort(text_indices << 32 | codes)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return pairs >> 32, pairs & 0xFFFFFFFF

    text_indices, codes = deduplicate_pairs(words.owners, tokens.indices.to_numpy())
    count_batches = []
    for forms in map(pc.dictionary_encode, _iter_token_forms(tokens.dictionary)):
        form_codes = forms.indices.fill_null(-1).to_numpy()[codes]
        pair_text_indices, pair_codes = deduplicate_pairs(
            text_indices[form_codes >= 0], form_codes[form_codes >= 0]
        )
        counts = np.bincount(
            2 * pair_codes + is_toxic[pair_text_indices],
            minlength=2 * len(forms.dictionary),
        )
        count_batches.append(
            pa.record_batch(
                {"token": forms.dictionary, "clean": counts[::2], "toxic": counts[1::2]}
            )
        )
    return dict(
        zip(count_batches[0].schema.names, pa.concat_batches(count_batches).columns)
    )


def _fit_log_odds(
    examples: DataFrame, prior_count: float, min_log_odds: float, max_lexicon: int
) -> ToxicityModel:
    """Estimate the lexicon and background log-odds, and return an uncalibrated model."""
    partial_counts = map_text_batches(
        examples,
        _count_token_forms,
        "token string, clean long, toxic long",
        COUNTING_BATCH_BYTES,
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    toxic = col("toxic")
    clean = col("clean")
    is_word = ~col("token").endswith("*")
    n_toxic, n_clean, n_words = (
        counts.filter(is_word).agg(F.sum(toxic), F.sum(clean), count("*")).first()
    )
    if not n_toxic or not n_clean:
        return ToxicityModel(
            pa.schema({"token": pa.string(), "log_odds": pa.float64()}).empty_table(),
            0.0,
        )

    prior_rate = prior_count / (n_toxic + n_clean)
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    log_odds = log((toxic / n_toxic + prior_rate) / (clean / n_clean + prior_rate))
    # A log-likelihood ratio threshold of ln(n_words) keeps the expected number of false positives well below one.
    significance = sum(
        when(observed > 0, observed * log(observed / total / pooled_rate)).otherwise(
            0.0
        )
        for observed, total in ((toxic, n_toxic), (clean, n_clean))
    )
    lexicon = (
        counts.filter(
            (F.abs(log_odds) >= min_log_odds) & (significance >= math.log(n_words))
        )
        .orderBy(significance.desc(), "token")
        .limit(max_lexicon)
        .select(
            "token",
            log_odds.alias("log_odds"),
            is_word.alias("is_word"),
            "toxic",
            "clean",
        )
        .toArrow()
    )
    lexicon_words = lexicon.filter(lexicon["is_word"])
    toxic_oov_rate, clean_oov_rate = (
        1 - lexicon_words[name].to_numpy().sum() / total + prior_rate
        for name, total in (("toxic", n_toxic), ("clean", n_clean))
    )
    return ToxicityModel(
        lexicon.select(["token", "log_odds"]),
        min(math.log(toxic_oov_rate / clean_oov_rate), 0.0),
    )


def _estimate_log_k(clean_scans: DataFrame) -> float:
    """Estimate ln(K) from clean texts, where K n exp(-c) segments score above c with a mean excess of 1."""
    total_score = expr(
        "sum(aggregate(segments.log_odds, 0D, (sum, score) -> sum + score))"
    )
    n_tokens, n_segments, total_score = clean_scans.agg(
        F.sum("n_tokens"), F.sum(size("segments")), total_score
    ).first()
    return (
        min(math.log(n_segments / n_tokens) + total_score / n_segments - 1, 0.0)
        if n_segments
        else math.log(DEFAULT_K)
    )
