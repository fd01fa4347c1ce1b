"""Running aggregates over ordered groups of any size.

A window function sorts an entire group in one task, which does not scale to all of a model's scores, a global
time ordering, or a skewed key such as a card with a third of all rows. This module range-partitions such groups
into consecutive slices. Each slice is aggregated independently, and only one summary row per slice is
propagated to subsequent slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from txnrisk.functions.measures import MergedAggregate, Aggregate
from txnrisk.functions.sql import array_literal, to_aliased_columns, with_columns
from txnrisk.runtime import broadcast_if_small, materialize

SKEW_THRESHOLD_SETTING = "spark.txnrisk.heavyKeyRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 10_000

_CUMULATIVE_FRAME = "rows between unbounded preceding and current row"
_PRECEDING_FRAME = "rows between unbounded preceding and 1 preceding"
_UNBOUNDED_FRAME = "rows between unbounded preceding and unbounded following"


def _over_clause(keys: Sequence[str], order: Sequence[str], frame: str) -> str:
    return f"over (partition by {', '.join(keys)} order by {', '.join(order)} {frame})"


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    through: Mapping[str, Aggregate] | None = None,
    before: Mapping[str, Aggregate] | None = None,
    overall: Mapping[str, Aggregate] | None = None,
    sliced: bool = True,
) -> DataFrame:
    """Add per-group aggregates `through` the current row, strictly `before` it, or over the group (`overall`).

    `keys` are grouping column names; null is treated as a regular key value. `order` holds ascending SQL sort
    expressions that together must be unique within a group. `sliced=False` skips range partitioning and uses
    a plain window, for groups known to be small.
    """
    agg_specs = [
        (name, agg, frame)
        for frame, aggregates in (
            (_CUMULATIVE_FRAME, through),
            (_PRECEDING_FRAME, before),
            (_UNBOUNDED_FRAME, overall),
        )
        for name, agg in (aggregates or {}).items()
    ]

    def apply_windows(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        window_exprs = {
            name: agg.of_rows(_over_clause(partition_keys, order, frame))
            for name, agg, frame in agg_specs
        }
        return with_columns(df, window_exprs)

    if not sliced:
        return apply_windows(rows, keys)

    # Range boundaries are sampled, so materialize the slice IDs to keep them stable for downstream steps.
    sliced_df = materialize(
        rows.repartitionByRange(*map(expr, [*keys, *order])).selectExpr(
            "*", "spark_partition_id() as _slice", "true as _everything"
        )
    )
    keys = list(keys) or ["_everything"]
    n_slices = sliced_df.rdd.getNumPartitions()
    # Hash partitioning on the slice ID would assign several slices to some tasks and leave others empty.
    result = apply_windows(
        sliced_df.repartitionById(max(n_slices, 2), "_slice"), ["_slice", *keys]
    )
    if n_slices > 1:
        join_key = struct("_slice", *keys)
        # Only a slice's first and last groups can span slices, so this broadcasts at most two rows per slice.
        offsets_df = broadcast(_compute_slice_offsets(sliced_df, keys, agg_specs))
        merge_exprs = {
            name: (
                f"coalesce(_carried.{name}, {name})"
                if frame == _UNBOUNDED_FRAME
                else agg.merge(f"_carried.{name}", name)
            )
            for name, agg, frame in agg_specs
        }
        result = with_columns(
            result.withColumn("_piece", join_key).join(offsets_df, "_piece", "left"),
            merge_exprs,
        )
    return result.drop("_slice", "_everything", "_piece", "_carried")


def _compute_slice_offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    agg_specs: Sequence[tuple[str, Aggregate, str]],
) -> DataFrame:
    """Compute per-slice running offsets and overall totals for groups that span multiple slices."""
    offset_fields = ", ".join(
        f"'{name}', {agg.of_parts(name, _over_clause(keys, ['_slice'], frame if frame == _UNBOUNDED_FRAME else _PRECEDING_FRAME))}"
        for name, agg, frame in agg_specs
    )
    return (
        sliced_df.groupBy("_slice", *keys)
        .agg(*to_aliased_columns(**{name: agg.of_rows() for name, agg, _ in agg_specs}))
        .selectExpr(
            f"struct(_slice, {', '.join(keys)}) as _piece",
            f"named_struct({offset_fields}) as _carried",
            f"count(*) {_over_clause(keys, ['_slice'], _UNBOUNDED_FRAME)} as _n_pieces",
        )
        .filter("_n_pieces > 1")
        .drop("_n_pieces")
    )


class LookbackAggregate(NamedTuple):
    """An aggregate over rows that are more than `age` older than the current row.

    Age 0 covers strictly earlier rows; age -1 also includes rows with the same timestamp.
    """

    measure: Aggregate
    age: int = 0


def with_lookback_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookbacks: Mapping[str, LookbackAggregate],
    *,
    sliced: bool,
) -> DataFrame:
    """Add aggregates over the earlier rows in each row's group. `time_col` must be an integer column.

    A sliding count is the difference of two lookback aggregates, which takes one pass instead of recomputing
    a sliding frame for every row. Aggregates must ignore rows with a null time. Rows with a null time or key
    get the aggregate's value for empty input.
    """
    not_null_predicate = " and ".join(
        f"{name} is not null" for name in (*keys, time_col)
    )
    if sliced:
        lookback_df = _compute_lookbacks_per_timestamp(
            rows.filter(not_null_predicate), keys, time_col, lookbacks
        )
        rows = rows.join(lookback_df, [*keys, time_col], "left")
    else:
        window_exprs = {
            name: agg.of_rows(
                _over_clause(
                    keys,
                    [time_col],
                    f"range between unbounded preceding and {age + 1} preceding",
                )
            )
            for name, (agg, age) in lookbacks.items()
        }
        rows = with_columns(
            rows,
            {
                name: f"if({not_null_predicate}, {sql}, null)"
                for name, sql in window_exprs.items()
            },
        )
    # Merging with a typed null replaces a missing result with the aggregate's value for empty input.
    return with_columns(
        rows,
        {
            name: agg.merge(name, f"if(false, {name}, null)")
            for name, (agg, _) in lookbacks.items()
        },
    )


def _compute_lookbacks_per_timestamp(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookbacks: Mapping[str, LookbackAggregate],
) -> DataFrame:
    """Compute lookbacks by evaluating running aggregates at one probe row per key, timestamp and age."""
    partial_cols = {
        agg: f"_part{i}"
        for i, agg in enumerate(dict.fromkeys(a for a, _ in lookbacks.values()))
    }
    ages = sorted({0, *(age for _, age in lookbacks.values())})
    probes_df = (
        rows.groupBy(*keys, time_col)
        .agg(
            *to_aliased_columns(
                **{col: agg.of_rows() for agg, col in partial_cols.items()}
            )
        )
        .selectExpr("*", f"explode({array_literal(ages)}) as _age")
    )
    # The age-0 probe holds the timestamp's partial aggregates and sorts after other probes at the same time.
    running_df = running(
        with_columns(
            probes_df,
            {col: f"if(_age = 0, {col}, null)" for col in partial_cols.values()},
        ),
        keys,
        [f"{time_col} - _age", "_age = 0"],
        before={
            f"{col}_before": MergedAggregate(agg, col)
            for agg, col in partial_cols.items()
        },
    )
    lookback_exprs = {
        name: f"any_value(if(_age = {age}, {partial_cols[agg]}_before, null), true)"
        for name, (agg, age) in lookbacks.items()
    }
    return materialize(
        running_df.groupBy(*keys, time_col).agg(*to_aliased_columns(**lookback_exprs))
    )


def apply_with_skew_handling(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame, bool], DataFrame],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform(rows, sliced)` with range partitioning for skewed keys and plain windows for the rest.

    Non-skewed keys are shuffled once, however many windows `transform` uses. A key is skewed if it has at least
    `spark.txnrisk.heavyKeyRows` rows. `rows` is read more than once, so it should be materialized.
    Pass a precomputed `count` per key as `key_counts` to save a scan.
    """
    skew_threshold = int(
        rows.sparkSession.conf.get(
            SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD_ROWS)
        )
    )
    if key_counts is None:
        key_counts = rows.groupBy(key).count()
    skewed_keys = materialize(
        key_counts.filter(f"count >= {skew_threshold}").selectExpr(f"{key} as _heavy")
    )
    n_skewed = skewed_keys.count()
    if n_skewed == 0:
        return transform(rows.repartition(key), False)
    skewed_keys = broadcast_if_small(skewed_keys, n_skewed)
    join_condition = expr(f"{key} <=> _heavy")
    non_skewed_result = transform(
        rows.join(skewed_keys, join_condition, "left_anti").repartition(key), False
    )
    # Range partitioning reads its input twice, so materialize the skewed rows to avoid repeating the full scan.
    skewed_df = materialize(rows.join(skewed_keys, join_condition, "left_semi"))
    return non_skewed_result.unionByName(transform(skewed_df, True))
