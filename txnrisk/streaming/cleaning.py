"""Streaming upserts of authorisations, captures, refunds and fraud flags into a cleaned transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.cleaning import (
    LABELLED_PRECEDENCE,
    deduplicate_transactions,
    parse_messages,
    with_label,
)
from txnrisk.schema import TRAINING_MESSAGES_SCHEMA
from txnrisk.sources.batch_tables import UpsertTable
from txnrisk.sources.output import OutputFolder
from txnrisk.streaming.inbox import FileStreamSource


def upsert_clean_transactions(
    spark: SparkSession, inbox: FileStreamSource, out_dir: str
) -> DataFrame:
    """Upsert the highest-precedence message per transaction, however late it arrives, and return the table.

    The table deduplicates by the same precedence as batch cleaning rather than by arrival order, so a batch can be
    written without looking up existing rows.
    """
    output = OutputFolder(spark, out_dir)
    messages = parse_messages(with_label(inbox.read(spark, TRAINING_MESSAGES_SCHEMA)))
    messages = messages.select(
        "row_id", "transactionid", *messages.drop("row_id", "transactionid").columns
    )
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in messages.dtypes)
    table = UpsertTable(
        output / "clean_transactions", schema, ["transactionid"], LABELLED_PRECEDENCE
    )

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        table.upsert(
            batch_no,
            deduplicate_transactions(batch_df, LABELLED_PRECEDENCE),
            shuffled=True,
        )

    inbox.process(messages, output, upsert_batch)
    return table.read_in_place()
