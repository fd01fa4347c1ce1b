"""Streaming card velocity features that remain exact for late-arriving payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.features.card_history import (
    add_strict_velocity_features,
    with_card_history,
)
from txnrisk.functions.row_features import AUTH_MICROS
from txnrisk.functions.sql import DAY_MICROS, to_aliased_columns
from txnrisk.operators.cleaning import parse_messages
from txnrisk.runtime import broadcast_if_small, run_concurrently, materialize
from txnrisk.schema import CARD_COLUMN, TRAINING_MESSAGES_SCHEMA, VELOCITY_DAYS
from txnrisk.sources.batch_tables import UpsertTable
from txnrisk.sources.output import OutputFolder
from txnrisk.streaming.inbox import FileStreamSource

PAYMENT_COLUMNS = ("transactionid", CARD_COLUMN, "authtimestamp")

_COUNT_COLUMNS = [f"card_txn_{days}d" for days in VELOCITY_DAYS]
_FEATURES_STRUCT = f"struct({', '.join(_COUNT_COLUMNS)}, hours_since_last_txn)"
_VELOCITY_SCHEMA = (
    f"transactionid string, {CARD_COLUMN} string, authtimestamp timestamp, "
    f"{', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, hours_since_last_txn double, auth_day bigint"
)
_MAX_LOOKBACK_MICROS = max(VELOCITY_DAYS) * DAY_MICROS
_PREVIOUS_TIME = f"timestamp_micros({AUTH_MICROS} - bigint(rint(hours_since_last_txn * {DAY_MICROS // 24})))"


def _get_payments_to_recompute(
    incoming_df: DataFrame, versions_df: DataFrame, last_times_df: DataFrame
) -> DataFrame:
    """Return incoming payments and the existing ones they depend on or affect, with their `stored` features.

    Before the longest lookback window, only a card's latest timestamp is needed, to compute recency. It is derived
    from the next payment's recency or, if there is none, taken from `last_times_df`, so older days are not scanned.
    """
    card_starts_df = materialize(
        incoming_df.groupBy(CARD_COLUMN).agg(
            *to_aliased_columns(first_arrival=f"min({AUTH_MICROS})")
        )
    )
    n_cards, min_auth_micros = card_starts_df.selectExpr(
        "count(*)", "coalesce(min(first_arrival), 0)"
    ).first()
    first_day = (min_auth_micros - _MAX_LOOKBACK_MICROS) // DAY_MICROS
    recent_df = versions_df.filter(f"auth_day >= {first_day}")
    known_times_df = recent_df.selectExpr(
        CARD_COLUMN, f"{_PREVIOUS_TIME} as authtimestamp"
    ).unionByName(last_times_df)
    # Timestamps on or after first_day already have a full payment row in recent_df.
    older_times_df = known_times_df.filter(f"{AUTH_MICROS} < {first_day * DAY_MICROS}")
    in_lookback = f"{AUTH_MICROS} >= first_arrival - {_MAX_LOOKBACK_MICROS}"
    payment_key = to_aliased_columns(
        payment=f"if({in_lookback}, struct(transactionid, authtimestamp), null)"
    )
    return materialize(
        recent_df.unionByName(incoming_df, allowMissingColumns=True)
        .unionByName(older_times_df, allowMissingColumns=True)
        .join(broadcast_if_small(card_starts_df, n_cards), CARD_COLUMN)
        .filter(f"transactionid is not null or not ({in_lookback})")
        .groupBy(CARD_COLUMN, "first_arrival", *payment_key)
        .agg(
            *to_aliased_columns(
                authtimestamp="max(authtimestamp)",
                stored=f"max_by({_FEATURES_STRUCT}, batch_no)",
            )
        )
        .select(
            "payment.transactionid",
            CARD_COLUMN,
            "authtimestamp",
            "first_arrival",
            "stored",
        )
    )


def _compute_velocity_upserts(
    incoming_df: DataFrame, versions_df: DataFrame, last_times_df: DataFrame
) -> DataFrame:
    recomputed_df = with_card_history(
        _get_payments_to_recompute(incoming_df, versions_df, last_times_df),
        add_strict_velocity_features,
    )
    changed_df = recomputed_df.filter(
        f"{AUTH_MICROS} >= first_arrival and not ({_FEATURES_STRUCT} <=> stored)"
    )
    auth_day_expr = f"({AUTH_MICROS} - pmod({AUTH_MICROS}, {DAY_MICROS})) div {DAY_MICROS} as auth_day"
    return changed_df.drop("first_arrival", "stored").selectExpr("*", auth_day_expr)


def track_card_velocity(
    spark: SparkSession, inbox: FileStreamSource, out_dir: str
) -> DataFrame:
    """Incrementally update the velocity features of every payment and return the table.

    Payments can arrive arbitrarily late, so history never expires. History is read from the output table because
    keyed streaming state would store all of a high-volume card's payments in a single value. Each micro-batch
    recomputes only the cards it contains and scans only their buckets, starting 30 days before its oldest payment.
    """
    output = OutputFolder(spark, out_dir)
    keys = [CARD_COLUMN, "transactionid", "authtimestamp"]
    velocity_table = UpsertTable(
        output / "card_velocity", _VELOCITY_SCHEMA, keys, file_order=["auth_day"]
    )
    last_times_table = UpsertTable(
        output / "last_times",
        f"{CARD_COLUMN} string, authtimestamp timestamp",
        [CARD_COLUMN],
        ["authtimestamp desc"],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch_df)

        def upsert_velocity() -> None:
            versions_df, last_times_df = (
                table.versions(before=batch_id, near=incoming_df)
                for table in (velocity_table, last_times_table)
            )
            velocity_table.upsert(
                batch_id,
                _compute_velocity_upserts(
                    incoming_df, versions_df, last_times_df.drop("batch_no")
                ),
                shuffled=True,
            )

        def upsert_last_times() -> None:
            last_times_df = incoming_df.groupBy(CARD_COLUMN).agg(
                *to_aliased_columns(authtimestamp="max(authtimestamp)")
            )
            last_times_table.upsert(batch_id, last_times_df, shuffled=True)

        run_concurrently(
            spark, {"velocity": upsert_velocity, "last_times": upsert_last_times}
        )

    inbox.process(
        parse_messages(
            inbox.read(spark, TRAINING_MESSAGES_SCHEMA).select(*PAYMENT_COLUMNS)
        ).dropna(),
        output,
        upsert_batch,
    )
    return velocity_table.read().drop("auth_day")
