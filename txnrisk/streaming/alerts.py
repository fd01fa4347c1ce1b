"""Streaming rule alerts, with daily alert and fraud counts per rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.sql import to_aliased_columns, utc_date
from txnrisk.rules.conditions import generate_alerts, collect_rules
from txnrisk.runtime import materialize
from txnrisk.schema import CASES_SCHEMA
from txnrisk.sources.batch_tables import AppendTable, UpsertTable
from txnrisk.sources.output import OutputFolder
from txnrisk.streaming.inbox import FileStreamSource

_DAILY_KEYS = ("rule_id", "booked_date")
_COUNTERS = {
    "n_flagged": "count(*)",
    "n_labelled": "count_if(is_fraud in (0, 1))",
    "n_fraud_hit": "count_if(is_fraud = 1)",
}


def alert_table(output: OutputFolder) -> AppendTable:
    """Return the alerts table written by `raise_rule_alerts`, with one row per flagged case."""
    schema = "case_id bigint, booked_date date, is_fraud int, rule_ids array<bigint>, n_rules int"
    return AppendTable(output / "alerts", schema)


def raise_rule_alerts(
    spark: SparkSession, inbox: FileStreamSource, out_dir: str, rules: DataFrame
) -> DataFrame:
    """Append an alert for every flagged case, upsert the daily counts per rule, and return those counts.

    Late-arriving cases count towards their booking date. Cases without a date raise alerts but aren't counted.
    """
    output = OutputFolder(spark, out_dir)
    rule_set = collect_rules(rules)
    schema = f"rule_id bigint, booked_date date, {', '.join(f'{name} bigint' for name in _COUNTERS)}"
    daily_table = UpsertTable(output / "daily_alerts", schema, _DAILY_KEYS)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        alerts = generate_alerts(
            batch_df,
            rule_set,
            "case_id",
            f"{utc_date('booked_at')} as booked_date",
            "is_fraud",
        )
        dated_alerts = (
            alert_table(output)
            .append(batch_no, alerts)
            .filter("booked_date is not null")
        )
        rule_matches = dated_alerts.selectExpr("*", "explode(rule_ids) as rule_id")
        batch_counts = materialize(
            rule_matches.groupBy(*_DAILY_KEYS).agg(*to_aliased_columns(**_COUNTERS))
        )
        previous_counts = daily_table.read(
            before=batch_no, matching=batch_counts.select(*_DAILY_KEYS)
        )
        sum_exprs = to_aliased_columns(**{name: f"sum({name})" for name in _COUNTERS})
        daily_table.upsert(
            batch_no,
            previous_counts.unionByName(batch_counts)
            .groupBy(*_DAILY_KEYS)
            .agg(*sum_exprs),
        )

    inbox.process(inbox.read(spark, CASES_SCHEMA), output, process_batch)
    return daily_table.read().selectExpr(
        "*", "try_divide(n_fraud_hit, n_labelled) as precision"
    )
