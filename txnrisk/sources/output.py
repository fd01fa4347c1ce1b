"""Output directory for a job's tables and reports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from txnrisk.runtime import materialize, get_checkpoint_dir
from txnrisk.sources import files

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files aren't splittable, so cap the rows per file to limit what one task has to read.
CSV_FILE_ROWS = 100_000


@dataclass(frozen=True)
class OutputFolder:
    """A directory of named outputs. Each write overwrites only the output with the same name."""

    spark: SparkSession
    path: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, out_dir: str | None, job_name: str
    ) -> OutputFolder:
        """Return an OutputFolder for `out_dir`, defaulting to a unique path under the checkpoint directory."""
        return cls(
            spark,
            str(
                out_dir
                or f"{get_checkpoint_dir(spark)}/txnrisk/{job_name}-{uuid.uuid4().hex[:12]}"
            ),
        )

    def __truediv__(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame over the written files."""
        df.write.mode("overwrite").parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def read_table(self, name: str, schema: str) -> DataFrame:
        """Read a previously written Parquet table."""
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def write_csv(
        self, name: str, df: DataFrame, file_rows: int = CSV_FILE_ROWS
    ) -> None:
        """Write `df` as CSV files, each with a header and at most `file_rows` rows (0 for no limit)."""
        df.write.mode("overwrite").options(
            **CSV_OPTIONS, maxRecordsPerFile=file_rows
        ).csv(f"{self.path}/{name}")

    def write_report(self, name: str, df: DataFrame, *sort_cols: str) -> DataFrame:
        """Write a summary as a single sorted CSV file and return it. Its size must not grow with the data."""
        report = materialize(df)
        self.write_csv(
            name, report.coalesce(1).sortWithinPartitions(*sort_cols), file_rows=0
        )
        return report

    def write_text(self, name: str, text: str) -> None:
        """Write a UTF-8 text file."""
        files.write_bytes(self.spark, f"{self.path}/{name}", text.encode())

    def write_json(self, name: str, content: Any) -> None:
        """Write a JSON file."""
        files.write_json(self.spark, f"{self.path}/{name}", content)

    def read_json(self, name: str) -> Any:
        """Read a previously written JSON file."""
        return files.read_json(self.spark, f"{self.path}/{name}")

    @contextmanager
    def replacing(self) -> Iterator[None]:
        """Mark the directory as incomplete while a set of related outputs is being overwritten."""
        self.write_json("status.json", {"complete": False})
        yield
        self.write_json("status.json", {"complete": True})

    def is_complete(self) -> bool:
        """Return whether the last `replacing` block completed, meaning old and new outputs aren't mixed."""
        has_status = files.exists(self.spark, f"{self.path}/status.json")
        return has_status and self.read_json("status.json")["complete"]

    def require_complete(self) -> None:
        """Raise FileNotFoundError if the output is missing or only partially written."""
        if not self.is_complete():
            raise FileNotFoundError(
                f"{self.path} is missing or was only partly written"
            )
