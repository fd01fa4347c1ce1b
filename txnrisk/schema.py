"""Column names and schemas for the payment data."""

SEED = 42

CARD_COLUMN = "saltedhash"
LABEL_SOURCE_COLUMN = "cb_fraudflag"

# String columns of a gateway message, in source order.
MESSAGE_COLUMNS = (
    "transactionid",
    "transactiontype",
    "txntimestamp",
    "authtimestamp",
    "saltedhash",
    "merchant",
    "issuingbank",
    "cardholderdomain",
    "euramount",
    "cardbin",
    "lastfourdigits",
    "cvvused",
    "recurring",
    "initialrecurring",
    "threedsused",
    "success",
    "cardholder_disposabledomain_boolean",
    "cardcountry",
    "billing_country",
    "geoip_country_code",
    "responsecode",
    "cardbrand",
    "cardtype",
    "channel",
    "terminaltype",
    "currencyname",
    "brandcardtype",
    "decline_type",
    "transactionip",
    "approval_code",
    "submerchant",
    "merchanturl",
    "ddresult",
    "maxmind_country_code",
    "city",
    "billing_state",
    "customer_ref",
    "eci",
    "mcccode",
    "currency",
    "merchantcountry",
    "acceptorcountry",
    "transactioncountry",
    "cardholder_disposabledomain",
)

# Populated only after a payment is confirmed as fraud, so using them would cause label leakage.
CHARGEBACK_COLUMNS = (
    "chargeback_bank_date",
    "chargeback_reason_code",
    "fraudimportdate",
)

# Identifiers, other than the transaction id, that no feature uses.
IDENTIFIER_COLUMNS = ("transactionip", "approval_code", "submerchant", "merchanturl")

# String columns that are parsed into numbers and 0/1 flags during cleaning.
NUMERIC_COLUMNS = ("euramount", "cardbin", "lastfourdigits")
FLAG_COLUMNS = (
    "cvvused",
    "recurring",
    "initialrecurring",
    "threedsused",
    "success",
    "cardholder_disposabledomain_boolean",
)

# Lookback windows for the card velocity features, in days.
VELOCITY_DAYS = (1, 3, 7, 14, 30)

# Input features, in the order the models expect.
NUMERIC_FEATURES = (
    "euramount",
    "euramount_capped",
    "log_euramount",
    "card_txn_1d",
    "card_txn_3d",
    "card_txn_7d",
    "card_txn_14d",
    "card_txn_30d",
    "hours_since_last_txn",
    "card_avg_amount",
    "merchant_txn_count",
    "amount_deviation",
    "hour_of_day",
    "dayofweek",
    "day_of_month",
    "is_weekend",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "card_billing_mismatch",
    "geoip_billing_mismatch",
    "domain_freq",
    *FLAG_COLUMNS,
    "card_merchant_first",
    "card_unique_merchants",
    "amount_velocity_7d",
    "amount_ratio",
    "velocity_accel",
    "merchant_te",
    "issuingbank_te",
    "amount_std_7d",
    "amount_max_min_ratio",
    "distinct_merchants_1d",
)
CATEGORY_FEATURES = (
    "cardbrand",
    "cardtype",
    "transactiontype",
    "channel",
    "terminaltype",
    "currencyname",
    "brandcardtype",
    "decline_type",
)

# The numeric features that are binary (0 or 1).
FLAG_FEATURES = (
    *FLAG_COLUMNS,
    "is_weekend",
    "card_billing_mismatch",
    "geoip_billing_mismatch",
    "card_merchant_first",
)


def _columns_ddl(names: tuple[str, ...], sql_type: str) -> str:
    return ", ".join(f"{name} {sql_type}" for name in names)


CONDITIONS_TYPE = "array<struct<feature: string, op: string, threshold: double>>"

HOLDOUT_MESSAGES_SCHEMA = f"row_id bigint, {_columns_ddl(MESSAGE_COLUMNS, 'string')}"
TRAINING_MESSAGES_SCHEMA = f"{HOLDOUT_MESSAGES_SCHEMA}, {_columns_ddl((LABEL_SOURCE_COLUMN, *CHARGEBACK_COLUMNS), 'string')}"
EXPORT_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line_bytes binary"
CASES_SCHEMA = (
    "case_id bigint, booked_at timestamp, split_name string, is_fraud int, "
    f"{_columns_ddl(NUMERIC_FEATURES, 'double')}, {_columns_ddl(CATEGORY_FEATURES, 'string')}"
)
SCORE_LOG_SCHEMA = "case_id bigint, model_name string, booked_at timestamp, split_name string, is_fraud int, score double"
RULES_SCHEMA = f"rule_id bigint, rule_source string, conditions {CONDITIONS_TYPE}"
TREE_NODES_SCHEMA = (
    "model_name string, tree_no int, node_no int, left_no int, right_no int, feature string, "
    "threshold double, missing_left boolean, gain double, n_samples bigint, node_value double"
)
FEATURE_CATALOG_SCHEMA = (
    "feature string, feature_no int, feature_kind string, display_name string"
)
