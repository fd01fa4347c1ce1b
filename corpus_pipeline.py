"""Corpus pipeline: quality and toxicity filtering, document and passage deduplication, and sequence packing.

Each stage takes (spark, docs, sf_dir) and processes all of `docs`. The classifiers are trained on the labelled
documents in the data directory `sf_dir`. Every stage except the last preserves its input columns, regardless of
their names. Rows with a null id are dropped, and duplicate ids are resolved by keeping the row with the maximum text.
Null text is treated as empty, nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from txnrisk.llm import queries
from txnrisk.llm.corpus import deduplicate_by_id
from txnrisk.llm.near_duplicates import find_near_duplicate_groups
from txnrisk.llm.substrings import remove_repeated_passages
from txnrisk.runtime import broadcast_if_small, materialize, ensure_parallelism
from txnrisk.session import build_session
from txnrisk.sources.output import OutputFolder


def filter_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose predicted probability of good quality is at least 0.3."""
    return _deduplicate_documents(docs).filter(
        queries.train_quality_model(spark, sf_dir).score("text") >= queries.MIN_QUALITY
    )


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose predicted probability of toxicity is below 0.7."""
    return _deduplicate_documents(docs).filter(
        queries.train_toxicity_model(spark, sf_dir).score("text")
        < queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each connected component of near-duplicates (five-word shingle similarity >= 0.8)."""
    groups_df = find_near_duplicate_groups(docs, shingle_words=5, threshold=0.8)
    duplicate_ids_df = materialize(groups_df.filter("not kept").select("doc_id"))
    deduplicated_df = _deduplicate_documents(docs).join(
        broadcast_if_small(duplicate_ids_df, duplicate_ids_df.count()),
        "doc_id",
        "left_anti",
    )
    return deduplicated_df.to(docs.schema.toNullable())


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of at least 50 words, and drop documents that had every word removed."""
    cleaned_df = remove_repeated_passages(docs, window=50).filter(
        "n_removed = 0 or n_removed < n_words"
    )
    updated_text_df = cleaned_df.select(
        "doc_id", "text", length("text").alias("n_chars")
    )
    return updated_text_df.join(
        _deduplicate_documents(docs).drop("text", "n_chars"), "doc_id"
    ).to(docs.schema.toNullable())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens. Returns one row per document chunk."""
    return queries.pack_for_training(docs)


STAGES = [
    ("quality", filter_low_quality),
    ("toxicity", filter_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_duplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each writes a Parquet table, named after it, that the next reads.

    Tables are written to `out_dir`, which defaults to a new subdirectory of the cluster's shared directory.
    """
    output_folder = OutputFolder.for_job(spark, out_dir, "corpus_pipeline")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output_folder.write_table(
            name, stage(spark, ensure_parallelism(docs), sf_dir)
        )
    return docs


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs, "doc_id", "text")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("out", help="folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.out)
