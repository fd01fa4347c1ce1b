"""Spark runtime helpers for shared storage, checkpoints, bounded collects and concurrent jobs."""

from __future__ import annotations

import gc
import io
import sys
import tempfile
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, reduce
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.sources import files

Key = TypeVar("Key")
Value = TypeVar("Value")

MAX_BROADCAST_ROWS = 500_000
MAX_CONCURRENT_JOBS = 8

_setup_lock = threading.RLock()
_applications_with_package: set[str] = set()
_model_broadcasts: dict[tuple[str, int], Broadcast] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared directory configured by `spark.checkpoint.dir`, setting it on the context if needed.

    All executors must be able to access it. Only a local session may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
        if checkpoint_dir is None:
            if sc.master.split("[")[0] != "local":
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="txnrisk-")
        if active_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan or checkpoint that has fewer partitions than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ValueError instead of truncating if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `n_rows` is small enough; otherwise allow a shuffle join."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def get_or_create_broadcast(spark: SparkSession, model: Value) -> Broadcast[Value]:
    """Return a broadcast of `model`, cached for the model's lifetime. The model must not be mutated."""
    key = spark.sparkContext.applicationId, id(model)
    with _setup_lock:
        if key not in _model_broadcasts:
            weakref.finalize(model, _model_broadcasts.pop, key, None)
            _model_broadcasts[key] = spark.sparkContext.broadcast(model)
        return _model_broadcasts[key]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as one per model, without triggering a Spark job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def run_concurrently(
    spark: SparkSession,
    tasks: Mapping[Key, Callable[[], Value]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> dict[Key, Value]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    wrap_target = inheritable_thread_target(spark)
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = {key: pool.submit(wrap_target(task)) for key, task in tasks.items()}
        return {key: future.result() for key, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def run_in_background(
    spark: SparkSession, task: Callable[[], Value]
) -> Iterator[Future[Value]]:
    """Run a Spark action in a background thread and wait for it when the `with` block exits."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(task))


def freeze_worker_gc() -> None:
    """Exclude the worker's imported objects from garbage collection. Call from tasks that number in the thousands.

    A reused Python worker runs garbage collection after every task. Scanning all objects of the imported libraries
    each time takes longer than a short task itself.
    """
    _freeze_objects(len(sys.modules))


@cache
def _freeze_objects(n_modules: int) -> None:
    """Freeze live objects once per module count, so the frozen set grows only with new imports, not every task."""
    if TaskContext.get() is not None:
        gc.collect()
        gc.freeze()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _setup_lock:
        if sc.applicationId in _applications_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        get_checkpoint_dir(spark)
        path = f"{sc.getCheckpointDir()}/{package_dir.name}-sources.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _applications_with_package.add(sc.applicationId)
