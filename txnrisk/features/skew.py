"""Measure training-serving skew in feature distributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from txnrisk.functions.measures import Sum
from txnrisk.functions.sql import (
    array_literal,
    literal,
    to_aliased_columns,
    with_columns,
)
from txnrisk.functions.vectors import assemble_vector
from txnrisk.operators.running import running
from txnrisk.runtime import broadcast_if_small, materialize, create_small_df, union_all
from txnrisk.schema import NUMERIC_FEATURES

# Training and serving compute features differently, so values are compared only to this many decimal places.
DECIMALS = 6

# Numeric values are first compared in log-scale bins, each about 0.1% of the value's magnitude wide.
_RANGE = "signum(number) * rint(log1p(abs(number)) * 1024)"


def _fast_round(value: str) -> str:
    """Build an equivalent of `round` that uses its slow decimal arithmetic only for near ties and very large values."""
    scaled = f"({value} * 1e{DECIMALS})"
    can_use_rint = f"abs({scaled}) < 1e12 and abs({scaled} - rint({scaled})) < 0.499D"
    return (
        f"if({can_use_rint}, rint({scaled}) / 1e{DECIMALS}, round({value}, {DECIMALS}))"
    )


def _value_counts(
    dfs: Sequence[DataFrame],
    split_ids: range,
    numbers: Sequence[str],
    categories: Sequence[str],
) -> DataFrame:
    """Compute each split's row count (`n<side>`) and value sum (`sum<side>`) per feature value.

    Groups by feature index (`place`) and numeric value (`number`) or category (`level`).
    Placeholder rows ensure that every feature appears, even if the inputs are empty.
    """
    levels = f"cast(array({', '.join(categories)}) as array<string>)"
    unpivoted = [
        df.select(
            "side",
            assemble_vector(numbers).alias("numbers"),
            *to_aliased_columns(levels=levels),
        )
        .selectExpr(
            "side",
            "levels",
            f"posexplode(concat(numbers, array_repeat(double(null), {len(categories)})))",
        )
        .selectExpr(
            "side",
            "pos as place",
            "col as value",
            f"get(levels, pos - {len(numbers)}) as level",
        )
        for df in dfs
    ]
    placeholders = [
        (None, feature_index, None, None)
        for feature_index in range(len(numbers) + len(categories))
    ]
    unpivoted.append(
        create_small_df(
            dfs[0].sparkSession,
            placeholders,
            "side int, place int, value double, level string",
        )
    )
    counts = {f"n{i}": f"count_if(side = {i})" for i in split_ids}
    sums = {f"sum{i}": f"sum(if(side = {i}, value, null))" for i in split_ids}
    by_value = union_all(unpivoted).groupBy(
        "place", "level", *to_aliased_columns(number=_fast_round("value"))
    )
    return materialize(by_value.agg(*to_aliased_columns(**counts, **sums)))


def _collapse_pruned_ranges(counts: DataFrame, split_ids: range) -> DataFrame:
    """Collapse the `_value_counts` output to one row for each numeric bin that can't contain the largest CDF gap.

    Within a bin, each split's CDF is bounded by its values at the bin edges. If those bounds rule out a gap above
    the largest one at any bin edge, the bin's individual values can't affect the Kolmogorov-Smirnov distance.
    """
    counts = counts.selectExpr("*", f"{_RANGE} as range")
    totals = to_aliased_columns(
        **{
            f"{prefix}{i}": f"sum({prefix}{i})"
            for prefix in ("n", "sum")
            for i in split_ids
        }
    )
    bins = counts.filter("number is not null").groupBy("place", "range").agg(*totals)
    cdf_bounds = {}
    feature_window = "over (partition by place)"
    for i in split_ids:
        running_count = f"sum(n{i}) over (partition by place order by range)"
        n_values = f"sum(n{i}) {feature_window}"
        cdf_bounds[f"start{i}"] = f"try_divide({running_count} - n{i}, {n_values})"
        cdf_bounds[f"end{i}"] = f"try_divide({running_count}, {n_values})"
    may_exceed_max = [
        f"greatest(end0 - start{i}, end{i} - start0) > max(abs(end0 - end{i})) {feature_window}"
        for i in split_ids[1:]
    ]
    flagged_bins = with_columns(bins, cdf_bounds).selectExpr(
        "place", "range", f"{' or '.join(may_exceed_max)} as is_open"
    )
    candidate_bins = materialize(flagged_bins.filter("is_open"))
    return (
        counts.join(
            broadcast_if_small(candidate_bins, candidate_bins.count()),
            ["place", "range"],
            "left",
        )
        .groupBy(
            "place",
            "level",
            "range",
            *to_aliased_columns(own_number="if(is_open, number, null)"),
        )
        .agg(*to_aliased_columns(number="max(number)"), *totals)
        .drop("range", "own_number")
    )


def feature_skew(
    training: DataFrame,
    serving: Mapping[str, DataFrame] | DataFrame,
    features: Sequence[str],
    split_names: Sequence[str] = ("val", "test"),
) -> DataFrame:
    """Return training and serving row counts, null rates, means and exact `distance` per feature and serving split.

    The distance is the Kolmogorov-Smirnov statistic for numeric features and the total variation distance for
    categorical ones. It ignores nulls, and is null if either side has no non-null values.
    `serving` maps split names to DataFrames, or is one DataFrame whose `split_name` column identifies `split_names`.
    """
    if isinstance(serving, Mapping):
        split_names = list(serving)
        serving_dfs = [
            df.select(*features, *to_aliased_columns(side=str(i)))
            for i, df in enumerate(serving.values(), start=1)
        ]
    else:
        when_clauses = " ".join(
            f"when {literal(name)} then {i}"
            for i, name in enumerate(split_names, start=1)
        )
        serving_dfs = [
            serving.select(
                *features,
                *to_aliased_columns(side=f"case split_name {when_clauses} end"),
            )
        ]
    dfs = [training.select(*features, *to_aliased_columns(side="0")), *serving_dfs]
    split_ids = range(1 + len(split_names))
    n_non_null = [f"if(number is null and level is null, 0L, n{i})" for i in split_ids]
    numbers = [name for name in features if name in NUMERIC_FEATURES]
    categories = [name for name in features if name not in NUMERIC_FEATURES]
    cumulative_counts = running(
        _collapse_pruned_ranges(
            _value_counts(dfs, split_ids, numbers, categories), split_ids
        ),
        ["place"],
        ["number", "level"],
        through={f"up_to{i}": Sum(n_non_null[i]) for i in split_ids},
        overall={f"n_values{i}": Sum(n_non_null[i]) for i in split_ids},
    )

    def build_comparison(split_id: int, split_name: str) -> str:
        def proportion_diff(training_count: str, serving_count: str) -> str:
            return f"abs(try_divide({training_count}, n_values0) - try_divide({serving_count}, n_values{split_id}))"

        ks_distance = f"max(if(number is null, null, {proportion_diff('up_to0', f'up_to{split_id}')}))"
        tv_distance = f"sum({proportion_diff(n_non_null[0], n_non_null[split_id])}) / 2"
        sides = {"train": 0, "serving": split_id}
        metrics = {
            "split_name": literal(split_name),
            **{f"n_{name}": f"sum(n{side})" for name, side in sides.items()},
            **{
                f"{name}_null_share": f"try_divide(sum(n{i} - {n_non_null[i]}), sum(n{i}))"
                for name, i in sides.items()
            },
            **{
                f"{name}_mean": f"try_divide(sum(sum{side}), sum({n_non_null[side]}))"
                for name, side in sides.items()
            },
            "distance": f"coalesce({ks_distance}, if({tv_distance} > 1, 1D, {tv_distance}))",
        }
        return (
            f"struct({', '.join(f'{sql} as {name}' for name, sql in metrics.items())})"
        )

    comparisons = ", ".join(
        build_comparison(i, split_name)
        for i, split_name in enumerate(split_names, start=1)
    )
    by_feature = cumulative_counts.groupBy("place").agg(
        *to_aliased_columns(comparisons=f"array({comparisons})")
    )
    return by_feature.selectExpr(
        f"{array_literal([*numbers, *categories])}[place] as feature",
        "inline(comparisons)",
    )
