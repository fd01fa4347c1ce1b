"""Streaming inference on gateway messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.features.history import fit_on_all_history, lookup_store
from txnrisk.features.lookups import Lookups, load_lookups
from txnrisk.models.imported import BOOSTED, ImportedModel
from txnrisk.models.inference import PREDICTIONS, Predictor, predict_transactions
from txnrisk.operators.cleaning import parse_messages, with_sanitised_id
from txnrisk.schema import HOLDOUT_MESSAGES_SCHEMA
from txnrisk.sources.batch_tables import AppendTable
from txnrisk.sources.output import OutputFolder
from txnrisk.streaming.inbox import FileStreamSource


def score_messages(
    spark: SparkSession,
    inbox: FileStreamSource,
    out_dir: str,
    lookups: Lookups,
    model: Predictor,
) -> DataFrame:
    """Append one prediction per message using static, saved lookups and return all predictions.

    Features are computed independently for each message, so batch boundaries and arrival order don't matter.
    """
    output = OutputFolder(spark, out_dir)
    table, lookups = AppendTable(output / "predictions", PREDICTIONS), lookups.bucketed(
        output / "bucketed_lookups"
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            batch_id,
            predict_transactions(batch_df, lookups.narrowed_to(batch_df), model),
        )

    inbox.process(
        with_sanitised_id(parse_messages(inbox.read(spark, HOLDOUT_MESSAGES_SCHEMA))),
        output,
        score_batch,
    )
    return table.read()


def score_with_imported_model(
    spark: SparkSession,
    inbox: FileStreamSource,
    out_dir: str,
    history_df: DataFrame,
    nodes_df: DataFrame,
) -> DataFrame:
    """Fit and save lookups from the labelled `history_df`, then score with the boosted model in `nodes_df`.

    A restarted job reuses the saved lookups instead of refitting them.
    """
    output = OutputFolder(spark, out_dir)
    store = lookup_store(output)
    lookups = (
        load_lookups(store)
        if store.is_complete()
        else fit_on_all_history(history_df, output)
    )
    return score_messages(
        spark,
        inbox,
        out_dir,
        lookups,
        ImportedModel.load(nodes_df, BOOSTED, lookups.features),
    )
