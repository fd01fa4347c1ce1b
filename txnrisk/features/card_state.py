"""A card lookup table that is updated incrementally, without rereading historical transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnrisk.features import cards
from txnrisk.functions.measures import SummaryStats
from txnrisk.functions.sql import to_aliased_columns
from txnrisk.runtime import broadcast_if_small, materialize
from txnrisk.schema import CARD_COLUMN
from txnrisk.sources.batch_tables import UpsertTable
from txnrisk.sources.output import OutputFolder

_SUMMARY_SCHEMA = (
    f"{CARD_COLUMN} string, n_txn bigint, last_authtimestamp timestamp, card_unique_merchants bigint, "
    f"amounts {SummaryStats.TYPE}, first_delivery int, last_delivery int"
)
_COMMIT_LOG_FILE = "deliveries.json"


class CardState:
    """Mergeable card summaries, known card-merchant pairs and a commit log of merged batches.

    A batch is committed only once its name is in the commit log, which is written last. A retry after a failure
    starts from the last committed state and overwrites any partial output. Assumes a single writer.
    """

    def __init__(self, folder: OutputFolder):
        self._folder = folder
        self._summaries = UpsertTable(
            folder / "summaries", _SUMMARY_SCHEMA, [CARD_COLUMN]
        )
        self._pairs = UpsertTable(
            folder / "pairs", cards.CARD_MERCHANT_PAIRS, [CARD_COLUMN, "merchant"]
        )

    def rebuild(self, history: DataFrame) -> None:
        """Reset the state and rebuild it from cleaned transactions."""
        self._folder.write_json(_COMMIT_LOG_FILE, [])
        self.merge(history, "history")

    def merge(self, batch_df: DataFrame, batch_name: str) -> None:
        """Merge a batch of cleaned transactions, skipping it if `batch_name` is already committed."""
        committed_batches = self._folder.read_json(_COMMIT_LOG_FILE)
        if batch_name in committed_batches:
            return
        batch_id = len(committed_batches)
        batch_df = materialize(
            batch_df.select(
                CARD_COLUMN, "merchant", "authtimestamp", "euramount"
            ).filter(f"{CARD_COLUMN} is not null")
        )
        batch_summaries = materialize(
            cards.card_summaries(batch_df).drop("card_unique_merchants")
        )
        affected_cards = broadcast_if_small(
            batch_summaries.select(CARD_COLUMN), batch_summaries.count()
        )
        new_pairs = materialize(
            cards.card_merchant_pairs(batch_df.filter("merchant is not null")).join(
                self._pairs.read(batch_id, matching=affected_cards),
                [CARD_COLUMN, "merchant"],
                "left_anti",
            )
        )
        partial_summaries = (
            self._summaries.read(batch_id, matching=affected_cards)
            .unionByName(
                batch_summaries.selectExpr("*", f"{batch_id} as first_delivery"),
                allowMissingColumns=True,
            )
            .unionByName(
                new_pairs.selectExpr(CARD_COLUMN, "1L as card_unique_merchants"),
                allowMissingColumns=True,
            )
        )
        aggregates = to_aliased_columns(
            n_txn="sum(n_txn)",
            last_authtimestamp="max(last_authtimestamp)",
            card_unique_merchants="coalesce(sum(card_unique_merchants), 0)",
            amounts=SummaryStats("euramount").of_parts("amounts"),
            first_delivery="min(first_delivery)",
            last_delivery=str(batch_id),
        )
        self._summaries.upsert(
            batch_id, partial_summaries.groupBy(CARD_COLUMN).agg(*aggregates)
        )
        self._pairs.upsert(batch_id, new_pairs)
        self._folder.write_json(_COMMIT_LOG_FILE, [*committed_batches, batch_name])

    def read(self) -> DataFrame:
        """Return the card lookup table, with each card's change type from the latest batch in `change`."""
        latest_batch_id = len(self._folder.read_json(_COMMIT_LOG_FILE)) - 1
        change_type = (
            f"case {latest_batch_id} when first_delivery then 'inserted' when last_delivery then 'updated' "
            "else 'unchanged' end as change"
        )
        return self._summaries.read(before=latest_batch_id + 1).selectExpr(
            *cards.LOOKUP_FROM_SUMMARY, change_type
        )
