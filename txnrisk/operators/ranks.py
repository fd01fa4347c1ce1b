"""Row positions and quantiles, computed without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from txnrisk.functions.measures import ROW_COUNT, Aggregate, Sum
from txnrisk.functions.sql import literal, to_aliased_columns
from txnrisk.operators.running import running
from txnrisk.runtime import materialize, union_all


def with_positions(
    df: DataFrame, order: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add `pos`, the zero-based row position within each group, and `n_rows`, the group size."""
    return running(
        df, keys, order, before={"pos": ROW_COUNT}, overall={"n_rows": ROW_COUNT}
    )


def first_n_predicates(
    df: DataFrame, order: Sequence[str], count_exprs: Sequence[str]
) -> list[str]:
    """Return, for each count N, a SQL predicate matching exactly the first N rows in `order`.

    Counts are SQL expressions over `n_rows`, the total row count. Only the sort keys are ranked, and the
    predicates are applied as plain filters, so the remaining columns are never shuffled.
    """
    key_types = [sql_type for _, sql_type in df.selectExpr(*order).dtypes]
    key_exprs = [
        f"unix_micros({expr}) as k{i}" if sql_type == "timestamp" else f"{expr} as k{i}"
        for i, (expr, sql_type) in enumerate(zip(order, key_types))
    ]
    sort_keys = df.selectExpr(*key_exprs)
    boundaries = (
        with_positions(sort_keys, sort_keys.columns)
        .filter(f"pos in ({', '.join(count_exprs)})")
        .selectExpr(
            "*",
            f"array({', '.join(f'pos = {count}' for count in count_exprs)}) as is_boundary",
        )
        .collect()
    )
    predicates = ["true"] * len(count_exprs)
    for row in boundaries:
        values = ", ".join(
            f"cast({literal(row[name])} as {dtype}) as {name}"
            for name, dtype in sort_keys.dtypes
        )
        for i, is_boundary in enumerate(row.is_boundary):
            if is_boundary:
                predicates[i] = f"(struct({', '.join(key_exprs)}) < struct({values}))"
    return predicates


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], overall: Mapping[str, Aggregate] | None = None
) -> DataFrame:
    """For each distinct `value` in a group, count the rows equal to it (`n`) and less than it (`n_below`).

    `n_values` is the group's non-null count. Nulls get an output row but are excluded from the ranking.
    """
    non_null_count = Sum("if(value is null, 0, n)")
    value_counts = df.groupBy(*keys, "value").agg(*to_aliased_columns(n="count(*)"))
    return running(
        value_counts,
        keys,
        ["value"],
        before={"n_below": non_null_count},
        overall={"n_values": non_null_count, **(overall or {})},
    )


def quantile_expr(fraction: str) -> str:
    """Build a SQL aggregate over `rank_distinct_values` that interpolates linearly at rank fraction * (n - 1)."""
    rank = f"({fraction} * (n_values - 1))"
    lower, upper = (
        f"max(if(n_below <= {round_fn}({rank}), value, null))"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * max({rank} - floor({rank})))"


def exact_quantiles(
    quantile_specs: Mapping[str, tuple[DataFrame, float]],
) -> dict[str, float | None]:
    """Compute the requested quantile of each single-column DataFrame in one job; None if it has no values."""
    values_df = union_all(
        df.toDF("value").selectExpr(
            f"{literal(name)} as name",
            f"{literal(fraction)} as fraction",
            "double(value) as value",
        )
        for name, (df, fraction) in quantile_specs.items()
    )
    ranked_df = rank_distinct_values(values_df, ["name", "fraction"])
    quantiles = (
        ranked_df.groupBy("name")
        .agg(*to_aliased_columns(quantile=quantile_expr("fraction")))
        .collect()
    )
    return {**dict.fromkeys(quantile_specs), **dict(quantiles)}


def approx_value_at_rank(column_df: DataFrame, rank: int, max_error: int) -> Any:
    """Return a value whose one-based rank is in [rank, rank + max_error], falling back to the maximum.

    Supports any orderable type, whereas Spark's quantile sketch only accepts numbers. Each partition sorts its
    non-null values and emits every n-th one (Manku et al., 1998), so the size of the merged sketch depends on
    the error tolerance rather than the row count.
    """
    values_df = column_df.toDF("value").dropna()
    step = 1 + max_error // max(values_df.rdd.getNumPartitions(), 1)
    local_rank_expr = f"monotonically_increasing_id() % {1 << 33} + 1 as place"
    sketch = materialize(
        values_df.sortWithinPartitions("value")
        .selectExpr("value", local_rank_expr)
        .filter(f"place % {step} = 0")
    )
    row = (
        sketch.orderBy("value").offset((rank - 1) // step).first()
        or values_df.selectExpr("max(value)").first()
    )
    return row[0]
