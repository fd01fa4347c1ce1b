"""Groups of near-duplicate documents, by MinHash with tensored banding.

No step lists the pairs within a bucket, so a group of copies may be of any size:

1. Documents with equal shingle sets are replaced by one representative.
2. Each member of a bucket is compared with the bucket's smallest id, its pivot, on their full sets.
3. A bucket whose members are now all connected holds no further link that matters. The members of the other
   buckets go through an exact prefix filter, which finds every remaining link between different groups.

Aggregates are stored before they are joined back, because only then can adaptive execution split a hot key.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    expr,
    least,
    max_by,
    row_number,
    struct,
)

from txnrisk.llm.components import connected_components
from txnrisk.llm.corpus import Columns, map_text_batches, prepare_texts
from txnrisk.llm.minhash import Banding, compute_shingle_sets
from txnrisk.llm.words import to_list_array, mix64, segment_sums
from txnrisk.runtime import broadcast_if_small, materialize

# The shingles of a portion are permuted hundreds of times, so they should stay in the processor's cache.
SIGNATURE_BATCH_BYTES = 1 << 19
SET_DIGEST_COLUMNS = ["set_sum", "set_check"]


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_miss: float = 1e-6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every document.

    Two documents are linked if the Jaccard similarity of their sets of word shingles is at least `threshold`.
    `component_id` is the smallest id that links lead to, and that document is the one `kept`. Every link is
    confirmed on the full sets of 64-bit shingle hashes. A pair right at the threshold is overlooked with a
    chance of at most `max_miss`, and more similar pairs far less often.

    A null or wordless text has no shingles and is linked with nothing. A text shorter than a shingle is one
    shingle. Missing and repeated ids, other columns and empty tables follow the rules of the package.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    documents = prepare_texts(docs, id_col, text_col)
    banding = Banding.for_threshold(threshold, max_miss)
    bar = Fraction(threshold).limit_denominator(10_000)
    signatures = materialize(_compute_signatures(documents, shingle_words, banding))
    equal_sets = signatures.filter("n_shingles > 0").groupBy(SET_DIGEST_COLUMNS)
    representatives = materialize(equal_sets.agg(F.min("doc_id").alias("stand_in")))
    distinct_sets = signatures.join(
        representatives.selectExpr("stand_in as doc_id"), "doc_id", "left_semi"
    )

    candidates = materialize(
        _find_pivot_pairs(distinct_sets.select("doc_id", "halves"), banding)
    )
    sets = materialize(
        _shingle_documents(_distinct_doc_ids(candidates), documents, shingle_words)
    )
    components = connected_components(_verify_pairs(candidates, sets, bar))
    unsettled = _find_unresolved_documents(candidates, components, sets)
    further = materialize(
        _verify_pairs(
            _prefix_filter_pairs(unsettled, bar), unsettled.drop("component"), bar
        )
    )
    if not further.isEmpty():
        components = connected_components(further.union(components))

    component_id = coalesce("component_id", "stand_in", "doc_id")
    return (
        signatures.join(representatives, SET_DIGEST_COLUMNS, "left")
        .withColumn("stand_in", coalesce("stand_in", "doc_id"))
        .join(components.withColumnRenamed("doc_id", "stand_in"), "stand_in", "left")
        .select("doc_id", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def _compute_signatures(
    documents: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Per document: the size of its set, a 128-bit digest of the set, and its half keys."""

    def sign(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = compute_shingle_sets(batch["text"], shingle_words)
        halves = banding.halves(shingles, offsets)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "set_sum": segment_sums(shingles, offsets),
            "set_check": segment_sums(mix64(shingles).view(np.int64), offsets),
            "halves": to_list_array(
                halves.ravel(), np.arange(len(offsets)) * halves.shape[1]
            ),
        }

    schema = (
        "doc_id long, n_shingles long, set_sum long, set_check long, halves array<long>"
    )
    return map_text_batches(documents, sign, schema, SIGNATURE_BATCH_BYTES)


def _build_bucket_keys(signatures: DataFrame, banding: Banding) -> DataFrame:
    """Rows (doc_id, key) for each pair of a first and a second half key of a document.

    A half that no other document has can't be part of a shared key, so such halves are left out beforehand.
    """
    # An outer explode adds no filter to this branch, which can therefore share its shuffle with the join below.
    lonely = (
        signatures.selectExpr("doc_id", "posexplode_outer(halves) as (slot, half)")
        .groupBy("half")
        .agg(
            count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min("slot").alias("slot"),
        )
        .filter("n = 1")
        .groupBy("doc_id")
        .agg(expr("bit_or(shiftleft(1L, slot)) as lonely"))
    )

    def shared(first_slot: int) -> str:
        collection = f"slice(halves, {first_slot + 1}, {banding.half_keys})"
        return f"filter({collection}, (half, i) -> bit_get(coalesce(lonely, 0L), {first_slot} + i) = 0)"

    shared_halves = materialize(
        signatures.join(lonely, "doc_id", "left").selectExpr(
            "doc_id",
            f"{shared(0)} as firsts",
            f"{shared(banding.half_keys)} as seconds",
        )
    )
    return (
        shared_halves.selectExpr("doc_id", "explode(firsts) as first", "seconds")
        .selectExpr("doc_id", "first", "explode(seconds) as second")
        .selectExpr("doc_id", "xxhash64(first, second) as key")
    )


def _find_pivot_pairs(signatures: DataFrame, banding: Banding) -> DataFrame:
    """Distinct pairs (doc_id, other_id) of a bucket's member and that bucket's pivot."""
    keys = _build_bucket_keys(signatures, banding)
    pivots = (
        keys.groupBy("key")
        .agg(F.min("doc_id").alias("other_id"), count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        keys.join(materialize(pivots), "key")
        .filter("doc_id != other_id")
        .select("doc_id", "other_id")
        .distinct()
    )


def _distinct_doc_ids(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(doc_id, other_id)) as doc_id").distinct()


def _shingle_documents(
    ids: DataFrame, documents: DataFrame, shingle_words: int
) -> DataFrame:
    """Rows (doc_id, shingles). Sets are larger than their texts, so they are made anew for these ids only."""

    def shingle(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "shingles": to_list_array(
                *compute_shingle_sets(batch["text"], shingle_words)
            ),
        }

    ids = materialize(ids)
    wanted = documents.join(broadcast_if_small(ids, ids.count()), "doc_id", "left_semi")
    return map_text_batches(wanted, shingle, "doc_id long, shingles array<long>")


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, bar: Fraction
) -> Column:
    """Whether overlap / (size + other_size - overlap) reaches the bar, in whole numbers."""
    return (
        overlap.cast("long") * (bar.numerator + bar.denominator)
        >= (size.cast("long") + other_size) * bar.numerator
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, bar: Fraction) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    both = pairs.join(sets.toDF("other_id", "others"), "other_id").join(sets, "doc_id")
    overlap = F.size(array_intersect("shingles", "others"))
    return both.filter(
        _meets_jaccard_threshold(overlap, F.size("shingles"), F.size("others"), bar)
    ).select("doc_id", "other_id")


def _with_component(
    rows: DataFrame, components: DataFrame, id_col: str, name: str
) -> DataFrame:
    return rows.join(components.toDF(id_col, name), id_col, "left").withColumn(
        name, coalesce(name, id_col)
    )


def _find_unresolved_documents(
    candidates: DataFrame, components: DataFrame, sets: DataFrame
) -> DataFrame:
    """Rows (doc_id, shingles, component) of the documents that share a pivot with one of another component."""
    members = _with_component(candidates, components, "doc_id", "component")
    mixed = (
        members.groupBy("other_id")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    open_members = (
        members.join(materialize(mixed), "other_id", "left_semi")
        .select("doc_id", "component")
        .distinct()
    )
    return materialize(sets.join(open_members, "doc_id"))


def _prefix_filter_pairs(members: DataFrame, bar: Fraction) -> DataFrame:
    """Pairs from different components that may be linked, judged by the rarest shingle that they share.

    With all sets in the same order, rarest first, two sets overlap by no more than what remains of either from
    their first common shingle on. Boilerplate sorts last, where too little remains, and so proposes no pairs.
    """
    entries = members.selectExpr(
        "doc_id", "component", "size(shingles) as size", "explode(shingles) as shingle"
    )
    frequencies = entries.groupBy("shingle").count().filter("count > 1")
    commonest_first = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    prefixes = materialize(
        entries.join(materialize(frequencies), "shingle")
        .select(
            "shingle",
            "doc_id",
            "component",
            "size",
            row_number().over(commonest_first).alias("remaining"),
        )
        .filter(f"remaining * {bar.denominator}L >= size * {bar.numerator}L")
    )
    contested = (
        prefixes.groupBy("shingle", "component")
        .agg(count("*").alias("n"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            max_by("component", struct("n", "component")).alias("majority"),
            F.min("size").alias("least_size"),
            count("*").alias("n_components"),
        )
        .filter("n_components > 1")
    )
    hopeful = _meets_jaccard_threshold(
        col("remaining"), col("size"), col("least_size"), bar
    )
    holders = materialize(
        prefixes.join(materialize(contested), "shingle").filter(hopeful)
    )
    # A shingle's largest component is kept off one side, so its members are never paired with each other.
    pairs = (
        holders.filter("component != majority")
        .alias("a")
        .join(holders.alias("b"), "shingle")
    )
    return (
        pairs.filter("b.component = b.majority or a.component < b.component")
        .filter(
            _meets_jaccard_threshold(
                least("a.remaining", "b.remaining"), col("a.size"), col("b.size"), bar
            )
        )
        .selectExpr(
            "greatest(a.doc_id, b.doc_id) as doc_id",
            "least(a.doc_id, b.doc_id) as other_id",
        )
        .distinct()
    )
