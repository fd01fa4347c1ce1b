"""Tests that running aggregates, row positions and quantiles agree between sliced and unsliced execution."""

import random
import statistics

import numpy as np
import pytest

from tests.support import column, get_executed_plan, collect_records
from txnrisk.functions.measures import ROW_COUNT, Max, SummaryStats, Sum
from txnrisk.operators.ranks import (
    exact_quantiles,
    first_n_predicates,
    approx_value_at_rank,
    with_positions,
)
from txnrisk.operators.running import (
    LookbackAggregate,
    apply_with_skew_handling,
    with_lookback_aggregates,
    running,
)
from txnrisk.runtime import create_small_df

pytestmark = pytest.mark.usefixtures("as_if_large")

_RANDOM = random.Random(1)
EVENTS = [
    (
        event_id,
        _RANDOM.choice(["hot", "hot", "hot", None, f"k{event_id % 7}"]),
        _RANDOM.choice(
            [None, 10, 10, _RANDOM.randrange(-20, 20), _RANDOM.randrange(-20, 20)]
        ),
        _RANDOM.choice([None, 1e9 + _RANDOM.randrange(8) / 4]),
    )
    for event_id in range(200)
]


@pytest.fixture
def events(spark):
    return create_small_df(
        spark, EVENTS, "id bigint, key string, time bigint, x double"
    )


def _std(amounts):
    non_null = [amount for amount in amounts if amount is not None]
    return statistics.stdev(non_null) if len(non_null) > 1 else 0


@pytest.mark.parametrize("sliced", [False, True])
def test_running_aggregates(events, sliced):
    result_df = running(
        events,
        ["key"],
        ["id"],
        through={"spread": SummaryStats("x")},
        before={"earlier": ROW_COUNT, "previous": Max("id")},
        overall={"ids": Sum("id")},
        sliced=sliced,
    )
    for row in collect_records(
        result_df.selectExpr("*", f"{SummaryStats.std('spread')} as std")
    ):
        group = [event for event in EVENTS if event[1] == row["key"]]
        preceding_ids = [event_id for event_id, *_ in group if event_id < row["id"]]
        assert (row["earlier"], row["previous"]) == (
            len(preceding_ids),
            max(preceding_ids, default=None),
        )
        assert row["ids"] == sum(event_id for event_id, *_ in group)
        assert row["std"] == pytest.approx(
            _std(x for event_id, *_, x in group if event_id <= row["id"]), rel=1e-5
        )


@pytest.mark.parametrize("sliced", [False, True])
def test_lookback_aggregates(events, sliced):
    offsets = {"with_ties": -1, "strictly": 0, "long_ago": 5}
    non_null_count = Sum("if(time is null, 0, 1)")
    result_df = with_lookback_aggregates(
        events,
        ["key"],
        "time",
        {
            name: LookbackAggregate(non_null_count, offset)
            for name, offset in offsets.items()
        },
        sliced=sliced,
    )
    rows = collect_records(result_df)
    assert len(rows) == len(EVENTS)
    for row in rows:
        has_key_and_time = row["key"] is not None and row["time"] is not None
        times = [
            time
            for _, key, time, _ in EVENTS
            if has_key_and_time and key == row["key"] and time is not None
        ]
        for name, offset in offsets.items():
            assert row[name] == sum(time < row["time"] - offset for time in times)


def test_hot_key_is_split_across_partitions(spark):
    df = spark.range(4_000).selectExpr("id", "'hot' as key")
    result_df = with_positions(df, ["id"], ["key"]).selectExpr(
        "spark_partition_id() as task", "pos = id as right"
    )
    partition_sizes = result_df.groupBy("task", "right").count().collect()
    assert all(row.right and row["count"] < 2_000 for row in partition_sizes)


def test_only_hot_keys_are_sliced(events):
    result_df = apply_with_skew_handling(
        events, "key", lambda df, sliced: df.selectExpr("key", f"{sliced} as sliced")
    )
    assert result_df.count() == len(EVENTS)
    assert {row.key for row in result_df.filter("sliced").collect()} == {"hot", None}


def test_global_positions_avoid_single_partition_sort(events):
    result_df = with_positions(events, ["-id"])
    assert column(result_df, "pos", "id") == list(range(199, -1, -1))
    stream_side_plan = get_executed_plan(result_df).split("BroadcastExchange")[0]
    assert "SinglePartition" not in stream_side_plan


def test_first_n_predicates_handle_ties_and_nulls(events):
    events = events.selectExpr("id", "timestamp_seconds(time) as at")
    counts = {"0": 0, "n_rows div 2": 100, "n_rows - 3": 197, "n_rows": 200, "999": 200}
    ordered_ids = [
        event_id
        for event_id, *_ in sorted(
            EVENTS, key=lambda event: (event[2] is None, event[2] or 0, event[0])
        )
    ]
    for predicate, count in zip(
        first_n_predicates(events, ["at is null", "at", "id"], list(counts)),
        counts.values(),
    ):
        assert column(events.filter(predicate), "id", "id") == sorted(
            ordered_ids[:count]
        )


def test_exact_quantiles_interpolate(spark, events):
    times = [time for _, _, time, _ in EVENTS if time is not None]
    specs = {
        "even": (create_small_df(spark, [(1,), (2,), (3,), (10,)], "n int"), 0.5),
        "tail": (events.select("time"), 0.995),
        "nothing": (events.filter("time is null").select("time"), 0.5),
    }
    assert exact_quantiles(specs) == {
        "even": 2.5,
        "tail": pytest.approx(np.quantile(times, 0.995)),
        "nothing": None,
    }


def test_approx_value_at_rank_is_within_error_bound_for_strings(spark):
    df = spark.range(100_003, numPartitions=7).selectExpr(
        "format_string('%06d', id * 7919 % 100003 + 1)"
    )
    assert all(
        rank <= int(approx_value_at_rank(df, rank, 100)) <= rank + 100
        for rank in (1, 80_000, 99_990)
    )
    assert (
        approx_value_at_rank(df, 200_000, 100) == "100003"
        and approx_value_at_rank(df.limit(0), 1, 0) is None
    )
