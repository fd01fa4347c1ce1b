"""Features derived from each card's transaction history.

Each step takes a DataFrame and a `sliced` flag, which is set for hot card keys that are split to handle data skew.
`with_card_history` runs any selection of steps with a single shuffle by card. Steps can use `_time` (the
authorisation timestamp in microseconds) and `_untimed` (whether that timestamp is null).
Columns they add with a leading underscore are temporary and are dropped at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from txnrisk.functions.measures import ROW_COUNT, Max, SummaryStats, Sum
from txnrisk.functions.row_features import AUTH_MICROS, hours_since
from txnrisk.functions.sql import DAY_MICROS, floor_div, with_columns
from txnrisk.operators.running import (
    LookbackAggregate,
    apply_with_skew_handling,
    with_lookback_aggregates,
    running,
)
from txnrisk.operators.splits import booking_order
from txnrisk.schema import CARD_COLUMN, VELOCITY_DAYS

FeatureStep = Callable[[DataFrame, bool], DataFrame]

_TIME_ORDER = ("_untimed", "_time", "row_id")
_TIMESTAMPED_ROW_COUNT = Sum("if(_untimed, 0, 1)")
_AMOUNT_STATS = SummaryStats("euramount")

# Per-card aggregates in time order, keyed by the window frame argument of `running` they are passed to.
_TIME_ORDER_AGGREGATES = {
    "before": {"_rows_before": ROW_COUNT, "_time_before": Max("_time")},
    "through": {"_so_far": _AMOUNT_STATS},
    "overall": {
        "_ever": _AMOUNT_STATS,
        "_merchants": Sum("if(_visits = 0 and merchant is not null, 1, 0)"),
    },
}
VELOCITY_AGGREGATES = ("_rows_before", "_time_before")
SPENDING_AGGREGATES = ("_so_far", "_ever")


def _with_history(
    rows: DataFrame,
    key: str,
    steps: Sequence[FeatureStep],
    counts: DataFrame | None = None,
) -> DataFrame:
    def apply_steps(df: DataFrame, sliced: bool) -> DataFrame:
        df = df.selectExpr(
            "*", f"{AUTH_MICROS} as _time", "authtimestamp is null as _untimed"
        )
        for step in steps:
            df = step(df, sliced)
        return df.drop(
            *[
                name
                for name in df.columns
                if name.startswith("_") and name not in rows.columns
            ]
        )

    return apply_with_skew_handling(rows, key, apply_steps, counts)


def with_card_history(
    transactions: DataFrame, *steps: FeatureStep, card_counts: DataFrame | None = None
) -> DataFrame:
    """Apply feature steps to materialised, cleaned transactions. `card_counts` holds optional row counts per card."""
    return _with_history(transactions, CARD_COLUMN, steps, card_counts)


def _with_running_aggregates(
    rows: DataFrame, sliced: bool, names: Sequence[str]
) -> DataFrame:
    """Add the named `_TIME_ORDER_AGGREGATES` in one pass, skipping any that an earlier step already added."""
    missing = set(names) - set(rows.columns)
    aggregates_by_frame = {
        frame: {
            name: aggregate for name, aggregate in aggregates.items() if name in missing
        }
        for frame, aggregates in _TIME_ORDER_AGGREGATES.items()
    }
    return (
        running(rows, [CARD_COLUMN], _TIME_ORDER, **aggregates_by_frame, sliced=sliced)
        if missing
        else rows
    )


def add_velocity_features(
    rows: DataFrame, sliced: bool, days: Sequence[int] = VELOCITY_DAYS
) -> DataFrame:
    """Add the card's prior transaction count per lookback window and the hours since its previous transaction.

    Timestamp ties are broken by ascending row_id.
    """
    rows = _with_running_aggregates(rows, sliced, VELOCITY_AGGREGATES)
    expired = {
        f"_expired_{span}": LookbackAggregate(_TIMESTAMPED_ROW_COUNT, span * DAY_MICROS)
        for span in days
    }
    rows = with_lookback_aggregates(
        rows, [CARD_COLUMN], "_time", expired, sliced=sliced
    )
    counts = {
        f"card_txn_{span}d": f"if({CARD_COLUMN} is null or _untimed, 0, _rows_before - _expired_{span})"
        for span in days
    }
    recency = f"if({CARD_COLUMN} is null, null, {hours_since('_time_before')})"
    return with_columns(rows, {**counts, "hours_since_last_txn": recency})


def add_strict_velocity_features(
    rows: DataFrame, sliced: bool, counts: str = "true"
) -> DataFrame:
    """Like `add_velocity_features`, but use only strictly earlier rows that match the SQL predicate `counts`."""
    matching_count = Sum(f"if({counts} and not _untimed, 1, 0)")
    aggregates = {
        f"_older_{span}": LookbackAggregate(matching_count, span * DAY_MICROS)
        for span in (0, *VELOCITY_DAYS)
    }
    aggregates["_previous"] = LookbackAggregate(Max(f"if({counts}, _time, null)"))
    features = {
        f"card_txn_{span}d": f"_older_0 - _older_{span}" for span in VELOCITY_DAYS
    }
    features["hours_since_last_txn"] = hours_since("_previous")
    return with_columns(
        with_lookback_aggregates(
            rows, [CARD_COLUMN], "_time", aggregates, sliced=sliced
        ),
        features,
    )


def add_spending_features(
    rows: DataFrame, sliced: bool, expanding: bool = True
) -> DataFrame:
    """Add the card's overall mean amount and its expanding-window standard deviation and max/min ratio.

    The window includes the current row. With `expanding=False`, for data without timestamps, all three
    statistics cover the card's full history.
    """
    rows = _with_running_aggregates(rows, sliced, SPENDING_AGGREGATES)
    stats_col = "_so_far" if expanding else "_ever"
    return with_columns(
        rows,
        {
            "card_avg_amount": f"if({CARD_COLUMN} is null, null, {SummaryStats.mean('_ever')})",
            "amount_std_7d": f"if({CARD_COLUMN} is null, null, {SummaryStats.std(stats_col)})",
            "amount_max_min_ratio": f"if({CARD_COLUMN} is null, 1D, {SummaryStats.ratio(stats_col)})",
        },
    )


def add_merchant_diversity_features(
    rows: DataFrame, sliced: bool, also: Sequence[str] = ()
) -> DataFrame:
    """Flag the card's first booking at each merchant and add the card's distinct merchant count.

    `also` names aggregates to compute in the same pass for later steps, so that hot card keys aren't sliced again.
    """
    rows = running(
        rows,
        [CARD_COLUMN, "merchant"],
        booking_order(rows),
        before={"_visits": ROW_COUNT},
        sliced=sliced,
    )
    rows = _with_running_aggregates(rows, sliced, ["_merchants", *also])
    n_merchants = f"if({CARD_COLUMN} is null, null, _merchants)"
    return with_columns(
        rows,
        {
            "card_merchant_first": "int(_visits = 0)",
            "card_unique_merchants": n_merchants,
            "distinct_merchants_1d": n_merchants,
        },
    )


def add_rolling_7d_amount_stats(rows: DataFrame, sliced: bool) -> DataFrame:
    """Add the card's rolling 7-day prior transaction count, amount standard deviation and max/min ratio.

    Unlike counts, rolling minima can't be derived by subtracting cumulative values. Instead, time is bucketed
    into tumbling weeks: a trailing window is a prefix of the current week plus a suffix of the previous one.
    Each row is duplicated one week later (`_echo`), so both parts become running aggregates within a single week.
    """
    week_micros = 7 * DAY_MICROS
    counts = {
        "_earlier": LookbackAggregate(_TIMESTAMPED_ROW_COUNT),
        "_expired": LookbackAggregate(_TIMESTAMPED_ROW_COUNT, week_micros),
    }
    rows = (
        with_lookback_aggregates(rows, [CARD_COLUMN], "_time", counts, sliced=sliced)
        .selectExpr("*", "explode(array(false, true)) as _echo")
        .selectExpr("*", f"_time + if(_echo, {week_micros}, 0) as _forward")
        .selectExpr(
            "*",
            "-_forward as _backward",
            f"{floor_div('_forward', week_micros)} as _week",
        )
    )
    current_week = {
        "_head": LookbackAggregate(SummaryStats("if(_echo, null, euramount)"), age=-1)
    }
    previous_week = {
        "_tail": LookbackAggregate(SummaryStats("if(_echo, euramount, null)"), age=-1)
    }
    rows = with_lookback_aggregates(
        rows, [CARD_COLUMN, "_week"], "_forward", current_week, sliced=sliced
    )
    rows = with_lookback_aggregates(
        rows, [CARD_COLUMN, "_week"], "_backward", previous_week, sliced=sliced
    )
    return with_columns(
        rows.filter("not _echo").selectExpr(
            "*", f"{_AMOUNT_STATS.merge('_head', '_tail')} as _trailing"
        ),
        {
            "prior_txn_7d": "_earlier - _expired",
            "amount_std_7d": SummaryStats.std("_trailing"),
            "amount_max_min_ratio": SummaryStats.ratio("_trailing"),
        },
    )


def add_rolling_24h_merchant_count(rows: DataFrame, sliced: bool) -> DataFrame:
    """Add the card's distinct merchant count over the last 24 hours.

    Transactions are sessionised per card and merchant with a one-day gap. A merchant is in the window from the
    session's first transaction until a day after its last, so the count is sessions started minus sessions expired.
    """
    partition_keys = [CARD_COLUMN, "merchant"]
    rows = running(
        rows,
        partition_keys,
        _TIME_ORDER,
        before={"_last_visit": Max("_time")},
        sliced=sliced,
    )
    rows = running(
        rows,
        partition_keys,
        ["-_time", "~row_id"],
        before={"_minus_next_visit": Max("-_time")},
        sliced=sliced,
    )

    def count_session_boundaries(gap: str) -> Sum:
        return Sum(f"if(merchant is null or _untimed or {gap} <= {DAY_MICROS}, 0, 1)")

    session_counts = {
        "_begun": LookbackAggregate(
            count_session_boundaries("_time - _last_visit"), age=-1
        ),
        "_ended": LookbackAggregate(
            count_session_boundaries("-_minus_next_visit - _time"), DAY_MICROS
        ),
    }
    rows = with_lookback_aggregates(
        rows, [CARD_COLUMN], "_time", session_counts, sliced=sliced
    )
    return with_columns(rows, {"distinct_merchants_1d": "_begun - _ended"})


def add_prior_card_features(rows: DataFrame, sliced: bool) -> DataFrame:
    """Add the card's mean amount and distinct merchant count, using only strictly earlier transactions."""
    rows = running(
        rows,
        [CARD_COLUMN, "merchant"],
        _TIME_ORDER,
        before={"_visits": ROW_COUNT},
        sliced=sliced,
    )
    aggregates = {
        "_past": LookbackAggregate(SummaryStats("if(_untimed, null, euramount)")),
        "prior_card_merchants": LookbackAggregate(
            Sum("if(_visits > 0 or merchant is null or _untimed, 0, 1)")
        ),
    }
    rows = with_lookback_aggregates(
        rows, [CARD_COLUMN], "_time", aggregates, sliced=sliced
    )
    return with_columns(rows, {"prior_card_avg_amount": SummaryStats.mean("_past")})


def with_prior_merchant_txns(transactions: DataFrame) -> DataFrame:
    """Add `prior_merchant_txns`, the count of the merchant's strictly earlier transactions across all cards."""

    def add_txn_count(rows: DataFrame, sliced: bool) -> DataFrame:
        return with_lookback_aggregates(
            rows,
            ["merchant"],
            "_time",
            {"prior_merchant_txns": LookbackAggregate(_TIMESTAMPED_ROW_COUNT)},
            sliced=sliced,
        )

    return _with_history(transactions, "merchant", [add_txn_count])
