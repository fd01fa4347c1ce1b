"""Daily model health metrics computed from the scoring log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.sql import literal, to_aliased_columns, utc_date
from txnrisk.operators.metrics import ALERT_SCORE, VALID_SCORE
from txnrisk.operators.thresholds import FALSE_ALERT_COST, MISSED_FRAUD_COST
from txnrisk.schema import SCORE_LOG_SCHEMA
from txnrisk.sources.batch_tables import UpsertTable
from txnrisk.sources.output import OutputFolder
from txnrisk.streaming.inbox import FileStreamSource


def daily_model_health(score_log_df: DataFrame) -> DataFrame:
    """Aggregate score, failure, alert and error counts, error cost and Brier score per model and UTC day.

    Accepts a batch or streaming DataFrame. No watermark is set because duplicates and late rows can arrive
    at any time.
    """
    is_alert = f"valid >= {literal(ALERT_SCORE)}"
    fp_count = f"count_if({is_alert} and is_fraud = 0)"
    fn_count = f"count_if(not {is_alert} and is_fraud = 1)"
    return (
        score_log_df.filter("booked_at is not null")
        .dropDuplicates(["case_id", "model_name"])
        .selectExpr(
            "*",
            f"if({VALID_SCORE}, score, null) as valid",
            f"{utc_date('booked_at')} as booked_date",
        )
        .groupBy("model_name", "booked_date")
        .agg(
            *to_aliased_columns(
                n_scored="count(valid)",
                n_failed="count_if(valid is null)",
                n_alerts=f"count_if({is_alert})",
                tp=f"count_if({is_alert} and is_fraud = 1)",
                fp=fp_count,
                fn=fn_count,
                total_cost=f"{literal(MISSED_FRAUD_COST)} * {fn_count} + {literal(FALSE_ALERT_COST)} * {fp_count}",
                brier="avg(if(is_fraud in (0, 1), pow(valid - is_fraud, 2), null))",
            )
        )
    )


def monitor_scores(
    spark: SparkSession, inbox: FileStreamSource, out_dir: str
) -> DataFrame:
    """Upsert `daily_model_health` metrics for each micro-batch of the scoring log and return the table."""
    output = OutputFolder(spark, out_dir)
    health_df = daily_model_health(inbox.read(spark, SCORE_LOG_SCHEMA))
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in health_df.dtypes)
    table = UpsertTable(
        output / "daily_model_health", schema, ["model_name", "booked_date"]
    )
    inbox.process(
        health_df,
        output,
        lambda updates_df, batch_id: table.upsert(batch_id, updates_df),
        mode="update",
    )
    return table.read()
