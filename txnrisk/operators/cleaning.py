"""Clean and deduplicate raw gateway messages into one typed row per transaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txnrisk.functions import parsing
from txnrisk.functions.sql import with_columns
from txnrisk.operators.columns import require_columns
from txnrisk.schema import CHARGEBACK_COLUMNS, IDENTIFIER_COLUMNS, LABEL_SOURCE_COLUMN

# Message types, ordered from most to least informative about the payment's final outcome.
TYPE_PREFERENCE = ("refund", "auth_capture", "capture", "auth")

TYPE_RANK = "case transactiontype {} else {} end".format(
    " ".join(
        f"when '{message_type}' then {rank}"
        for rank, message_type in enumerate(TYPE_PREFERENCE)
    ),
    len(TYPE_PREFERENCE),
)
UNLABELLED_PRECEDENCE = (TYPE_RANK, "row_id")
LABELLED_PRECEDENCE = ("-label", *UNLABELLED_PRECEDENCE)

_DEDUP_COLUMNS = ("transactionid", "transactiontype")
REQUIRED_COLUMNS = ("row_id", *_DEDUP_COLUMNS, "responsecode")


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, sql_type in df.dtypes if sql_type == "string"]


def normalise_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim and lowercase the given columns, and replace null tokens with null."""
    df = with_columns(
        df, {name: parsing.normalize_text(f"`{name}`") for name in columns}
    )
    return with_columns(
        df, {name: parsing.replace_null_tokens(f"`{name}`") for name in columns}
    )


def parse_columns(df: DataFrame) -> DataFrame:
    """Repair response codes and parse the numeric, flag and time columns of a normalised DataFrame."""
    parsers = {"responsecode": parsing.repair_response_code, **parsing.PARSERS}
    return with_columns(
        df,
        {
            name: parsers[name](name)
            for name in get_string_columns(df)
            if name in parsers
        },
    )


def with_label(messages: DataFrame) -> DataFrame:
    """Replace the fraud flag and the chargeback columns with `label`: 1 if marked as fraud, else 0."""
    keep_cols = messages.drop(
        "row_id", LABEL_SOURCE_COLUMN, *CHARGEBACK_COLUMNS
    ).columns
    label_expr = f"coalesce({parsing.parse_label(LABEL_SOURCE_COLUMN)}, 0) as label"
    return messages.selectExpr(
        "row_id", label_expr, *[f"`{name}`" for name in keep_cols]
    )


def with_sanitised_id(df: DataFrame) -> DataFrame:
    """Make transactionid safe for CSV consumers: remove double quotes and commas, and replace null with 'nan'."""
    return with_columns(
        df, {"transactionid": """translate(coalesce(transactionid, 'nan'), '",', '')"""}
    )


def deduplicate_transactions(messages: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first message per transactionid according to `order_by`; all null ids count as one transaction.

    Spark applies the row_number filter within each task before the shuffle, so even a heavily skewed id
    shuffles only one row per task.
    """
    window = f"partition by transactionid order by {', '.join(order_by)}"
    return (
        messages.selectExpr("*", f"row_number() over ({window}) as _place")
        .filter("_place = 1")
        .drop("_place")
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Normalise and parse every message without deduplicating. Also supports streaming DataFrames."""
    messages = messages.drop(*IDENTIFIER_COLUMNS)
    return parse_columns(normalise_text(messages, get_string_columns(messages)))


def _clean_messages(messages: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate first, then normalise and parse the remaining columns, to avoid processing discarded rows."""
    normalised = normalise_text(messages.drop(*IDENTIFIER_COLUMNS), _DEDUP_COLUMNS)
    deduplicated = deduplicate_transactions(normalised, order_by)
    return parse_columns(
        normalise_text(
            deduplicated,
            [
                name
                for name in get_string_columns(deduplicated)
                if name not in _DEDUP_COLUMNS
            ],
        )
    )


def clean_training(messages: DataFrame) -> DataFrame:
    """Return one typed, labelled row per transaction. Messages marked as fraud always take precedence."""
    require_columns(
        messages, (*REQUIRED_COLUMNS, LABEL_SOURCE_COLUMN), "the training messages"
    )
    return _clean_messages(with_label(messages), LABELLED_PRECEDENCE).drop(
        "transactionid"
    )


def clean_holdout(messages: DataFrame) -> DataFrame:
    """Return one typed row per unlabelled transaction, with a sanitised id for publishing predictions."""
    require_columns(messages, REQUIRED_COLUMNS, "the holdout messages")
    return with_sanitised_id(
        _clean_messages(
            messages.drop(LABEL_SOURCE_COLUMN, *CHARGEBACK_COLUMNS),
            UNLABELLED_PRECEDENCE,
        )
    )
