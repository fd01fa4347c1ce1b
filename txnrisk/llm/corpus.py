"""Input preparation for the corpus operators: one row per document, optionally labelled."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.llm.words import TEXT_BATCH_BYTES, iter_batch_slices
from txnrisk.runtime import ship_package

MAX_LABELLED = 500_000

Columns = Mapping[str, Any]


def deduplicate_by_id(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the largest `value_col`.

    Ties go to the row whose JSON sorts last. The duplicate check reads only the id column, so full rows are not
    shuffled when the ids are already unique.
    """
    df = df.where(col(id_col).isNotNull())
    if (
        df.select(col(id_col).alias("id"))
        .groupBy("id")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return df
    max_row = max_by(struct("*"), struct(value_col, to_json(struct("*"))))
    return df.groupBy(col(id_col).alias("id")).agg(max_row.alias("row")).select("row.*")


def prepare_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one (doc_id, text) row per document, dropping null ids and replacing null text with an empty string."""
    text = coalesce(col(text_col).cast("string"), lit(""))
    texts_df = docs.select(col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    return deduplicate_by_id(texts_df, "doc_id", "text")


def join_labels(
    texts_df: DataFrame, labels_df: DataFrame, max_labelled: int
) -> DataFrame:
    """Join (doc_id, text) with at most `max_labelled` (doc_id, label) rows, sampled by a hash of the id.

    The limit keeps the labels small enough to broadcast, which avoids shuffling the text. Labels other than 0 and 1
    are ignored, and a document with both is labelled 1.
    """
    sampled_labels_df = (
        labels_df.select(col("doc_id").cast("long"), col("label").cast("int"))
        .where("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    return texts_df.join(broadcast(sampled_labels_df), "doc_id")


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to Arrow batches with about `batch_bytes` of `text` each. It must return the columns in `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], batch_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[batch_slice]), arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def make_text_udf(func: Callable[..., Columns], schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column, plus any extra columns, to a struct with the given `schema`.

    `func` is called on each batch slice with one Arrow array per argument. Null texts are passed as empty strings.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        columns = (columns[0].fill_null(""), *columns[1:])
        results = (
            func(*(column[batch_slice] for column in columns))
            for batch_slice in iter_batch_slices(columns[0])
        )
        batches = [
            pa.RecordBatch.from_pydict(result, arrow_schema) for result in results
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    ship_package(SparkSession.active())
    return arrow_udf(process_batch, return_type)
