"""Tests for shared storage, bounded collects and SQL literals."""

import math
import weakref

import pytest

from tests.support import get_executed_plan
from txnrisk import runtime
from txnrisk.functions.sql import (
    WIDE_PROJECTION_THRESHOLD,
    split_for_codegen,
    bucket_index,
    literal,
)
from txnrisk.models.logistic import LinearModel


def test_materialize_checkpoints_to_shared_directory(spark):
    checkpointed_df = runtime.materialize(spark.range(5))
    assert checkpointed_df.count() == 5
    assert runtime.get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()
    assert "ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString().decode()


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        runtime.collect_bounded(spark.range(4), 3, "things")


def test_run_concurrently_preserves_keys_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, {n: spark.range(n).count for n in (3, 1, 2)}
    ) == {3: 3, 1: 1, 2: 2}
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, {"fine": lambda: 1, "broken": lambda: 1 / 0})


def test_broadcast_is_cached_and_released_with_model(spark):
    model = LinearModel([1.0], 0.0)
    other_model = LinearModel([2.0], 0.0)
    broadcast_ref = weakref.ref(runtime.get_or_create_broadcast(spark, model))
    assert runtime.get_or_create_broadcast(spark, model) is broadcast_ref()
    assert runtime.get_or_create_broadcast(spark, other_model).value == other_model
    del model
    assert broadcast_ref() is None


def test_sql_literals_round_trip(spark):
    constants = [
        "it's",
        "a\\b",
        "${env:HOME}",
        "商店\n",
        "",
        -1e-300,
        0.1 + 0.2,
        math.inf,
        -(2**63),
        True,
        None,
    ]
    assert (
        list(spark.range(1).selectExpr(*map(literal, constants)).first()) == constants
    )


def test_bucket_index_lower_bound_is_inclusive(spark):
    rows = spark.range(7).selectExpr(bucket_index("id", ["1", "3", "3", "5"])).collect()
    assert [bucket for (bucket,) in rows] == [0, 1, 1, 3, 3, 4, 4]


def test_output_folder_is_incomplete_after_interrupted_overwrite(out):
    with out.replacing():
        out.write_json("figure.json", 1)
    assert out.is_complete()
    with pytest.raises(InterruptedError), out.replacing():
        raise InterruptedError
    with pytest.raises(FileNotFoundError, match="partly written"):
        out.require_complete()


def test_wide_projection_skips_whole_stage_codegen(spark):
    exprs = [f"id + {i}" for i in range(WIDE_PROJECTION_THRESHOLD)]
    assert get_executed_plan(spark.range(1).selectExpr(*exprs)).startswith(
        "*(1) Project"
    )
    assert get_executed_plan(
        spark.range(1).selectExpr(*split_for_codegen(exprs))
    ).startswith("Project")
