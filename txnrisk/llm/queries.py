"""Queries that run each operator on a full table in a data directory, with production settings.

A data directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic) and
`embeddings` (vec_id, embedding), each stored as `<name>.parquet`. Large outputs are reported as hash digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_replace, sha2, size, trim

from txnrisk.llm.byte_pairs import BytePairCodec, concat_token_bytes
from txnrisk.llm.near_duplicates import find_near_duplicate_groups
from txnrisk.llm.packing import pack_documents
from txnrisk.llm.quality import QualityModel, fit_quality
from txnrisk.llm.sharding import hilbert_shards
from txnrisk.llm.substrings import remove_repeated_passages
from txnrisk.llm.tokenization import resolve_tokenizer_path
from txnrisk.llm.toxicity import ToxicityModel, fit_toxicity
from txnrisk.llm.vector_search import nearest_neighbours
from txnrisk.runtime import ensure_parallelism

MIN_QUALITY = 0.3
TOXICITY_THRESHOLD = 0.7
# Predicates that select the documents held out from training for model evaluation.
QUALITY_HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"
TOXICITY_HELD_OUT = "crc32(binary(string(doc_id))) % 3 = 1"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 0
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    return fit_quality(
        read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    return fit_toxicity(
        read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT),
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1024-token sequences and return the pieces with their token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        docs, tokenizer_path, end_id=END_OF_DOCUMENT_ID, capacity=SEQUENCE_TOKENS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with a word-bigram Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=2, threshold=0.8
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label at threshold 0.7, and toxic passages."""
    scored_df = train_toxicity_model(spark, data_dir).assess(
        read_documents(spark, data_dir)
    )
    return scored_df.select(
        *_prediction_columns(TOXICITY_HELD_OUT, TOXICITY_THRESHOLD),
        "evidence",
        "passages",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    return pack_for_training(read_documents(spark, data_dir)).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label at threshold 0.3."""
    scored_df = train_quality_model(spark, data_dir).assess(
        read_documents(spark, data_dir)
    )
    return scored_df.select(*_prediction_columns(QUALITY_HELD_OUT, MIN_QUALITY))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by row count and clustered by language, source and length.

    `grown_shard` is null because Hilbert range sharding doesn't guarantee stable assignments when shards are added.
    """
    shards_df = hilbert_shards(
        read_table(spark, data_dir, "documents"),
        ["lang", "source", "n_chars"],
        40,
        balance="rows",
    )
    return shards_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
        "curve_index",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50, excluding self-matches."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings_df.filter("vec_id % 50 = 0"), embeddings_df, 5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; return word counts and a digest of the remaining words joined by spaces."""
    deduplicated_df = remove_repeated_passages(
        read_documents(spark, data_dir), window=35
    )
    retained_text = trim(regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2(retained_text, 256).alias("kept_sha256")
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids (32-bit little-endian) and decoded bytes."""
    codec = BytePairCodec.from_file(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    id_bytes = [
        token_id.to_bytes(4, "little")
        for token_id in range(max(codec.ranks.values()) + 1)
    ]
    return codec.encode(read_documents(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_token_bytes("ids", id_bytes), 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout_expr: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(f"not ({holdout_expr})")
        .select("doc_id", col(label_col).alias("label"))
    )


def _prediction_columns(holdout_expr: str, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        expr(holdout_expr).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
