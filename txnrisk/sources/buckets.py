"""Hash-bucketed tables with one directory per bucket, so that key lookups scan only the relevant buckets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from txnrisk.sources.output import OutputFolder

BUCKETS_SETTING = "spark.txnrisk.keyBuckets"
DEFAULT_BUCKETS = 8

# Up to this many buckets, writing one file per task and bucket is cheaper than an extra full shuffle.
MAX_FILES_PER_TASK = 16


@dataclass(frozen=True)
class BucketSpec:
    """Hash partitioning of the column `key` into `count` buckets."""

    key: str
    count: int

    @classmethod
    def as_configured(cls, spark: SparkSession, key: str) -> BucketSpec:
        """Create a spec with the bucket count from `spark.txnrisk.keyBuckets`."""
        return cls(key, int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))))

    @property
    def number(self) -> Column:
        """The column expression for a row's bucket number."""
        return expr(f"int(pmod(xxhash64({self.key}), {self.count}))")

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct bucket numbers of the keys in `df`."""
        return sorted(
            bucket for (bucket,) in df.select(self.number).distinct().collect()
        )

    def write(
        self,
        df: DataFrame,
        folder: OutputFolder,
        sort_cols: Sequence[str] = (),
        shuffled: bool = False,
    ) -> DataFrame:
        """Write `bucket=N` partitions and return a DataFrame over them. A skewed bucket is written by several tasks.

        Set `shuffled` if a shuffle has already sized the partitions well; with few buckets, this skips the rebalance.
        """
        bucketed = df.withColumn("bucket", self.number)
        balanced = (
            bucketed
            if shuffled and self.count <= MAX_FILES_PER_TASK
            else bucketed.hint("rebalance", "bucket")
        )
        sorted_df = balanced.sortWithinPartitions("bucket", *sort_cols)
        writer = sorted_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(folder.path, mode="overwrite", partitionBy="bucket")
        return folder.spark.read.schema(bucketed.schema).parquet(folder.path)
