"""Streaming source for a directory of incoming Parquet files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnrisk.session import use_rocksdb_state_store
from txnrisk.sources.output import OutputFolder


@dataclass(frozen=True)
class FileStreamSource:
    """Parquet file source for Structured Streaming.

    `poll_every` is the trigger interval, such as '1 minute'. If unset, the query processes all available files
    and stops.
    """

    path: str
    files_per_batch: int = 1_000
    poll_every: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the directory as a streaming DataFrame with the given schema."""
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.path)
        )

    def process(
        self,
        stream_df: DataFrame,
        output: OutputFolder,
        batch_handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call `batch_handler` with each micro-batch and its ID, resuming from any checkpoint in `output`.

        On restart, Spark replays the uncommitted batch with the same ID, so a handler that overwrites the
        output for that ID gets exactly-once semantics.
        """
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", f"{output.path}/checkpoint"
        )
        with use_rocksdb_state_store(output.spark):
            query = writer.foreachBatch(batch_handler).trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
