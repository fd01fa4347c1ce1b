"""Parquet tables written in numbered batches, so that replaying a batch after a restart is idempotent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from txnrisk.functions.sql import to_aliased_columns
from txnrisk.runtime import materialize, create_small_df
from txnrisk.sources import files
from txnrisk.sources.buckets import BucketSpec
from txnrisk.sources.output import OutputFolder

_PARTS_MANIFEST = "_parts.json"

# A bitmap takes 4 KB and covers up to 32,768 rows of one file.
MAX_BROADCAST_BITMAPS = 16_384


def _batch_name(batch_no: int) -> str:
    return f"batch-{batch_no:09d}"


def _commit_batch(folder: OutputFolder, batch_no: int) -> None:
    folder.write_text(f"committed/{batch_no}", "")


def _list_committed_batches(folder: OutputFolder) -> list[int]:
    return sorted(map(int, files.list_names(folder.spark, f"{folder.path}/committed")))


def _read(folder: OutputFolder, schema: str, subdirs: Sequence[str]) -> DataFrame:
    paths = [f"{folder.path}/{subdir}" for subdir in subdirs]
    return (
        folder.spark.read.schema(schema).parquet(*paths)
        if paths
        else create_small_df(folder.spark, [], schema)
    )


def _count_parts_to_skip(parts: Sequence[int], batch_no: int) -> int:
    """Count a bucket's oldest parts that compaction skips because each spans more batches than have followed it."""
    spans = enumerate(pairwise([-1, *parts[:-1]]))
    return next(
        (index for index, (start, end) in spans if end - start <= batch_no - end),
        len(parts) - 1,
    )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one directory per batch. Readers see only committed batches."""

    folder: OutputFolder
    schema: str

    def append(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Write and commit one batch, overwriting any earlier attempt, and return a DataFrame over its files."""
        written = self.folder.write_table(_batch_name(batch_no), df)
        _commit_batch(self.folder, batch_no)
        return written

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return _read(
            self.folder,
            self.schema,
            [
                _batch_name(batch_no)
                for batch_no in _list_committed_batches(self.folder)
            ],
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table. Batches append only changed rows; readers keep each key's first row by `precedence`.

    Rows are bucketed by the first key column. Each batch writes a manifest of every bucket's parts (the batches
    that hold its rows), so key lookups scan only the relevant buckets. A batch that would take a bucket over
    `max_parts` compacts that bucket's newer parts. An old part is included only once that would double its span of
    batches, so a row is rewritten a logarithmic number of times. Files are sorted by `file_order`, which lets filters
    on those columns skip row groups. Directories that the last two manifests no longer reference may be archived.
    """

    folder: OutputFolder
    schema: str
    keys: Sequence[str]
    precedence: Sequence[str] = ("batch_no desc",)
    max_parts: int = 16
    file_order: Sequence[str] = ()

    def upsert(self, batch_no: int, changes: DataFrame, shuffled: bool = False) -> None:
        """Write and commit the new and changed rows of one batch, overwriting any earlier attempt.

        Set `shuffled` if `changes` was just shuffled by key, to avoid a second shuffle.
        """
        (bucket_spec, parts), batch_dir = self._layout(
            batch_no
        ), self.folder / _batch_name(batch_no)
        df = changes.selectExpr("*", f"{batch_no}L as batch_no")
        full_buckets = {
            bucket
            for bucket, bucket_parts in enumerate(parts)
            if len(bucket_parts) >= self.max_parts
        }
        if full_buckets:
            df, parts_to_compact = materialize(df), {}
            for bucket in full_buckets.intersection(bucket_spec.touched_by(df)):
                n_skipped = _count_parts_to_skip(parts[bucket], batch_no)
                parts[bucket], parts_to_compact[bucket] = (
                    parts[bucket][:n_skipped],
                    parts[bucket][n_skipped:],
                )
            df = self._winners(self._read_parts(parts_to_compact).unionByName(df))
        bucket_spec.write(df, batch_dir, self.file_order, shuffled)
        written_names = set(files.list_names(batch_dir.spark, batch_dir.path))
        for bucket, bucket_parts in enumerate(parts):
            if f"bucket={bucket}" in written_names:
                bucket_parts.append(batch_no)
        self.folder.write_json(f"{_batch_name(batch_no)}/{_PARTS_MANIFEST}", parts)
        _commit_batch(self.folder, batch_no)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch `before`.

        If given, `matching` filters the rows with a semi join. It holds the first key column and optionally others.
        """
        versions = self.versions(before, near=matching)
        if matching is not None:
            versions = versions.join(matching, matching.columns, "left_semi").select(
                *versions.columns
            )
        return self._winners(versions).drop("batch_no")

    def read_in_place(self) -> DataFrame:
        """Return the same rows as `read`, shuffling only the key and `precedence` columns. Use for wide tables.

        The file positions of the deduplicated rows are encoded as bitmaps, which filter a plain scan. Falls back
        to `read` if there are too many bitmaps to broadcast.
        """
        versions = self.versions()
        if not versions.inputFiles():
            return self.read()
        indexed = versions.selectExpr(
            "*",
            "xxhash64(_metadata.file_path) as _file",
            "bitmap_bucket_number(_metadata.row_index + 1) as _stretch",
            "int(bitmap_bit_position(_metadata.row_index + 1)) as _bit",
        )
        by_row_range = self._winners(indexed).groupBy("_file", "_stretch")
        bitmaps = materialize(
            by_row_range.agg(*to_aliased_columns(_winners="bitmap_construct_agg(_bit)"))
        )
        if bitmaps.count() > MAX_BROADCAST_BITMAPS:
            return self.read()
        byte_expr = (
            "int(conv(hex(substring(_winners, shiftright(_bit, 3) + 1, 1)), 16, 10))"
        )
        deduplicated = indexed.join(broadcast(bitmaps), ["_file", "_stretch"]).filter(
            f"getbit({byte_expr}, _bit % 8) = 1"
        )
        return deduplicated.select(*versions.drop("batch_no").columns)

    def versions(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read all stored row versions with their `batch_no`, optionally pruned to the buckets of the keys in `near`."""
        bucket_spec, parts = self._layout(before)
        should_prune = near is not None and any(parts)
        buckets = (
            bucket_spec.touched_by(near) if should_prune else range(bucket_spec.count)
        )
        return self._read_parts({bucket: parts[bucket] for bucket in buckets})

    def _layout(self, before: int | None) -> tuple[BucketSpec, list[list[int]]]:
        """Return the bucket spec, which is fixed by the first batch, and the batches that hold each bucket's rows."""
        batches = [
            batch_no
            for batch_no in _list_committed_batches(self.folder)
            if before is None or batch_no < before
        ]
        if batches:
            parts = self.folder.read_json(
                f"{_batch_name(batches[-1])}/{_PARTS_MANIFEST}"
            )
            return BucketSpec(self.keys[0], len(parts)), parts
        bucket_spec = BucketSpec.as_configured(self.folder.spark, self.keys[0])
        return bucket_spec, [[] for _ in range(bucket_spec.count)]

    def _read_parts(self, parts: Mapping[int, Sequence[int]]) -> DataFrame:
        subdirs = [
            f"{_batch_name(batch_no)}/bucket={bucket}"
            for bucket, bucket_parts in parts.items()
            for batch_no in bucket_parts
        ]
        return _read(self.folder, f"{self.schema}, batch_no bigint", subdirs)

    def _winners(self, df: DataFrame) -> DataFrame:
        window = (
            f"partition by {', '.join(self.keys)} order by {', '.join(self.precedence)}"
        )
        return (
            df.selectExpr("*", f"row_number() over ({window}) as _place")
            .filter("_place = 1")
            .drop("_place")
        )
