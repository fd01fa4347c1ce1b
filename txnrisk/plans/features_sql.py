"""What the feature jobs return, stated in plain DuckDB SQL for cross-checking.

The fragments read `history`, the transactions that statistics come from, and `unseen`, those to be scored.
They compare each row with its card's other rows directly, unlike the running aggregates of the jobs.
"""

from txnrisk.plans.cleaning_sql import CLEAN_HOLDOUT_SET, CLEAN_TRAINING_SET
from txnrisk.plans.splits_sql import SPLIT_TRANSACTIONS
from txnrisk.schema import (
    CATEGORY_FEATURES,
    FLAG_COLUMNS,
    NUMERIC_FEATURES,
    VELOCITY_DAYS,
)


def _calendar_features_sql(rows: str) -> str:
    return f"""
    SELECT row_id, CAST(hour(authtimestamp) AS INT) AS hour_of_day,
        CAST(isodow(authtimestamp) - 1 AS INT) AS dayofweek, CAST(day(authtimestamp) AS INT) AS day_of_month,
        CASE WHEN isodow(authtimestamp) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
        sin(2 * pi() * hour_of_day / 24) AS hour_sin, cos(2 * pi() * hour_of_day / 24) AS hour_cos,
        sin(2 * pi() * dayofweek / 7) AS dow_sin, cos(2 * pi() * dayofweek / 7) AS dow_cos,
        CASE WHEN cardcountry = billing_country THEN 0 ELSE 1 END AS card_billing_mismatch,
        CASE WHEN geoip_country_code = billing_country THEN 0 ELSE 1 END AS geoip_billing_mismatch
    FROM {rows}"""


def _binned_features_sql(rows: str) -> str:
    levels = ", ".join(
        f"""CASE WHEN {name} IN (SELECT {name} FROM history GROUP BY 1 HAVING count(*) >= 50)
            THEN {name} ELSE '__other__' END AS {name}"""
        for name in CATEGORY_FEATURES
    )
    return f"SELECT row_id, {levels} FROM {rows}"


def _stddev_sql(amount: str, over: str = "") -> str:
    return f"CASE WHEN min({amount}) {over} < max({amount}) {over} THEN stddev_samp({amount}) {over} ELSE 0 END"


def _range_ratio_sql(amount: str, over: str = "") -> str:
    return f"coalesce(max({amount}) {over} / nullif(min({amount}) {over}, 0), 1)"


_FRAUD_RATE = "(SELECT avg(label) FROM history)"
_CAP = "(SELECT quantile_cont(euramount, CAST(0.995 AS DOUBLE)) FROM history)"
_SCALED_AMOUNTS = f"""euramount, CASE WHEN euramount > {_CAP} THEN {_CAP} ELSE euramount END AS euramount_capped,
    ln(1 + CASE WHEN euramount < 0 THEN 0 ELSE euramount END) AS log_euramount"""
_AGAINST_MEAN = """card_mean AS card_avg_amount, euramount - card_mean AS amount_deviation,
    coalesce(euramount / nullif(card_mean, 0), 1) AS amount_ratio"""
WINDOW_COUNTS = ", ".join(
    f"count(*) FILTER (h.authtimestamp >= t.authtimestamp - to_hours({24 * days})) AS card_txn_{days}d"
    for days in VELOCITY_DAYS
)
_BURSTS = "t.euramount * card_txn_7d AS amount_velocity_7d, card_txn_1d - card_txn_7d / 7 AS velocity_accel"

_AMOUNTS = f"""
SELECT row_id, {_SCALED_AMOUNTS}, {_AGAINST_MEAN}
FROM history LEFT JOIN (SELECT saltedhash, avg(euramount) AS card_mean FROM history GROUP BY 1) USING (saltedhash)
"""

_VELOCITY = f"""
SELECT t.row_id, {WINDOW_COUNTS},
    (epoch_us(t.authtimestamp) - epoch_us(max(h.authtimestamp))) / 3.6e9 AS hours_since_last_txn, {_BURSTS}
FROM history t LEFT JOIN history h ON h.saltedhash = t.saltedhash AND h.authtimestamp <= t.authtimestamp
    AND (h.authtimestamp < t.authtimestamp OR h.row_id < t.row_id)
GROUP BY t.row_id, t.authtimestamp, t.euramount
"""

_MERCHANTS = """
SELECT row_id,
    CASE WHEN merchant IS NOT NULL THEN count(*) OVER (PARTITION BY merchant) END AS merchant_txn_count,
    CAST(row_number() OVER (PARTITION BY saltedhash, merchant ORDER BY txntimestamp NULLS LAST, row_id) = 1 AS INT)
        AS card_merchant_first,
    CASE WHEN saltedhash IS NOT NULL THEN count(DISTINCT merchant) OVER (PARTITION BY saltedhash) END
        AS card_unique_merchants,
    card_unique_merchants AS distinct_merchants_1d,
    count(cardholderdomain) OVER (PARTITION BY cardholderdomain) / greatest(count(cardholderdomain) OVER (), 1)
        AS domain_freq
FROM history
"""

_EXPANDING = f"""
SELECT row_id, CASE WHEN saltedhash IS NOT NULL THEN {_stddev_sql('euramount', 'OVER so_far')} END AS amount_std_7d,
    CASE WHEN saltedhash IS NULL THEN 1 ELSE {_range_ratio_sql('euramount', 'OVER so_far')} END AS amount_max_min_ratio
FROM history WINDOW so_far AS (PARTITION BY saltedhash ORDER BY authtimestamp NULLS LAST, row_id)
"""

_LEAVE_ONE_OUT = "SELECT row_id, {} FROM history".format(
    ", ".join(
        f"""CASE WHEN {name} IS NULL THEN {_FRAUD_RATE} ELSE
            (count(*) OVER (PARTITION BY {name}) * (sum(label) OVER (PARTITION BY {name}) - label)
                / greatest(count(*) OVER (PARTITION BY {name}) - 1, 1) + 20 * {_FRAUD_RATE})
            / (count(*) OVER (PARTITION BY {name}) + 20) END AS {name}_te"""
        for name in ("merchant", "issuingbank")
    )
)

_CARD_STATISTICS = f"""saltedhash, count(*) AS n_txn, max(authtimestamp) AS last_authtimestamp,
    count(DISTINCT merchant) AS card_unique_merchants, avg(euramount) AS card_avg_amount,
    {_stddev_sql('euramount')} AS amount_std, {_range_ratio_sql('euramount')} AS amount_max_min_ratio"""
_CARDS = f"SELECT {_CARD_STATISTICS} FROM history WHERE saltedhash IS NOT NULL GROUP BY saltedhash"

_CATEGORIES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS category, count(*) AS n_txn,
        count(*) FILTER (label = 1) AS n_fraud, n_txn / (SELECT count({name}) FROM history) AS frequency,
        {'NULL' if name == 'cardholderdomain' else f'(n_fraud + 20 * {_FRAUD_RATE}) / (n_txn + 20)'}
            AS target_encoding
        FROM history WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in ("merchant", "issuingbank", "cardholderdomain")
)

_RECENT = """
SELECT saltedhash, authtimestamp FROM history
WHERE saltedhash IS NOT NULL AND authtimestamp >= (SELECT max(authtimestamp) FROM history) - to_hours(720)
"""
_DEFAULT_MEAN = f"(SELECT median(card_avg_amount) FROM ({_CARDS}))"
_DEFAULT_VOLUME = (
    f"(SELECT median(n_txn) FROM ({_CATEGORIES}) WHERE column_name = 'merchant')"
)

_UNSEEN_VELOCITY = f"""
SELECT t.row_id, {WINDOW_COUNTS},
    (epoch_us(t.authtimestamp) - epoch_us(c.last_authtimestamp)) / 3.6e9 AS hours_since_last_txn, {_BURSTS}
FROM unseen t LEFT JOIN ({_CARDS}) c ON c.saltedhash = t.saltedhash
LEFT JOIN ({_RECENT}) h ON h.saltedhash = t.saltedhash AND h.authtimestamp < t.authtimestamp
GROUP BY t.row_id, t.authtimestamp, t.euramount, c.last_authtimestamp
"""

_UNSEEN_CARDS = f"""
SELECT row_id, {_SCALED_AMOUNTS}, {_AGAINST_MEAN}, coalesce(std, 0) AS amount_std_7d,
    coalesce(ratio, 1) AS amount_max_min_ratio, coalesce(variety, 1) AS card_unique_merchants,
    coalesce(variety, 0) AS distinct_merchants_1d,
    CAST(NOT EXISTS (SELECT 1 FROM history h WHERE h.saltedhash IS NOT DISTINCT FROM t.saltedhash
        AND h.merchant IS NOT DISTINCT FROM t.merchant) AS INT) AS card_merchant_first
FROM (SELECT unseen.*, coalesce(card_avg_amount, {_DEFAULT_MEAN}) AS card_mean, amount_std AS std,
          amount_max_min_ratio AS ratio, card_unique_merchants AS variety
      FROM unseen LEFT JOIN ({_CARDS}) USING (saltedhash)) t
"""

_UNSEEN_CATEGORIES = f"""
SELECT t.row_id, coalesce(m.n_txn, {_DEFAULT_VOLUME}) AS merchant_txn_count,
    coalesce(m.target_encoding, {_FRAUD_RATE}) AS merchant_te,
    coalesce(b.target_encoding, {_FRAUD_RATE}) AS issuingbank_te,
    coalesce(d.frequency, 0) AS domain_freq, levels.* EXCLUDE (row_id)
FROM unseen t JOIN ({_binned_features_sql('unseen')}) levels ON levels.row_id = t.row_id
LEFT JOIN ({_CATEGORIES}) m ON m.column_name = 'merchant' AND m.category = t.merchant
LEFT JOIN ({_CATEGORIES}) b ON b.column_name = 'issuingbank' AND b.category = t.issuingbank
LEFT JOIN ({_CATEGORIES}) d ON d.column_name = 'cardholderdomain' AND d.category = t.cardholderdomain
"""


def _feature_table_sql(keep: str, rows: str, *families: str) -> str:
    features = ", ".join(
        [
            *(f"CAST({name} AS DOUBLE) AS {name}" for name in NUMERIC_FEATURES),
            *CATEGORY_FEATURES,
        ]
    )
    joins = " ".join(
        f"JOIN ({family}) USING (row_id)"
        for family in (_calendar_features_sql(rows), *families)
    )
    return f"SELECT {keep}, {features} FROM (SELECT {keep}, {', '.join(FLAG_COLUMNS)} FROM {rows}) {joins}"


def scoring_features_sql(keep: str, history: str, unseen: str) -> str:
    """All features of the `unseen` rows against a `history`, after the columns in `keep`."""
    table = _feature_table_sql(
        keep, "unseen", _UNSEEN_VELOCITY, _UNSEEN_CARDS, _UNSEEN_CATEGORIES
    )
    return f"WITH history AS MATERIALIZED ({history}), unseen AS MATERIALIZED ({unseen}) {table}"


_ALL_HISTORY = f"WITH history AS MATERIALIZED ({CLEAN_TRAINING_SET})"
_WITH_HOLDOUT = f"{_ALL_HISTORY}, unseen AS MATERIALIZED ({CLEAN_HOLDOUT_SET})"
_TRAINING_SHARE = f"SELECT * FROM ({SPLIT_TRANSACTIONS}) WHERE split_name = 'train'"

CALENDAR_COUNTRY_FEATURES = f"{_ALL_HISTORY} {_calendar_features_sql('history')}"
AMOUNT_FEATURES = f"{_ALL_HISTORY} {_AMOUNTS}"
CARD_VELOCITY = f"{_ALL_HISTORY} {_VELOCITY}"
CARD_MERCHANT_DOMAIN_FEATURES = f"{_ALL_HISTORY} {_MERCHANTS}"
EXPANDING_AMOUNT_FEATURES = f"{_ALL_HISTORY} {_EXPANDING}"
LEAVE_ONE_OUT_ENCODING = f"{_ALL_HISTORY} {_LEAVE_ONE_OUT}"
RARE_CATEGORY_BINNING = f"{_ALL_HISTORY} {_binned_features_sql('history')}"
CARD_LOOKUP = f"{_ALL_HISTORY} {_CARDS}"
CATEGORY_LOOKUPS = f"{_ALL_HISTORY} {_CATEGORIES}"
HOLDOUT_VELOCITY = f"{_WITH_HOLDOUT} {_UNSEEN_VELOCITY}"
HOLDOUT_CARD_FEATURES = f"{_WITH_HOLDOUT} {_UNSEEN_CARDS}"
HOLDOUT_CATEGORY_FEATURES = f"{_WITH_HOLDOUT} {_UNSEEN_CATEGORIES}"

TRAILING_WINDOW_FEATURES = f"""{_ALL_HISTORY}
SELECT t.row_id, count(*) FILTER (h.authtimestamp < t.authtimestamp) AS prior_txn_7d,
    {_stddev_sql('h.euramount')} AS amount_std_7d, {_range_ratio_sql('h.euramount')} AS amount_max_min_ratio,
    count(DISTINCT h.merchant) FILTER (h.authtimestamp >= t.authtimestamp - to_hours(24)) AS distinct_merchants_1d
FROM history t LEFT JOIN history h ON h.saltedhash = t.saltedhash
    AND h.authtimestamp BETWEEN t.authtimestamp - to_hours(168) AND t.authtimestamp
GROUP BY t.row_id
"""

POINT_IN_TIME_FEATURES = f"""{_ALL_HISTORY}
SELECT t.row_id, avg(h.euramount) AS prior_card_avg_amount, count(DISTINCT h.merchant) AS prior_card_merchants,
    CASE WHEN t.merchant IS NULL OR t.authtimestamp IS NULL THEN 0
        ELSE rank() OVER (PARTITION BY t.merchant ORDER BY t.authtimestamp NULLS LAST) - 1 END AS prior_merchant_txns
FROM history t LEFT JOIN history h ON h.saltedhash = t.saltedhash AND h.authtimestamp < t.authtimestamp
GROUP BY t.row_id, t.merchant, t.authtimestamp
"""

CARD_LOOKUP_REFRESH = f"""{_WITH_HOLDOUT}
SELECT {_CARD_STATISTICS},
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS change
FROM (SELECT *, false AS is_new FROM history UNION ALL BY NAME SELECT *, true AS is_new FROM unseen)
WHERE saltedhash IS NOT NULL GROUP BY saltedhash
"""

_N_FREQUENT_LEVELS = " + ".join(
    f"(SELECT count({name}) FROM (SELECT {name} FROM history GROUP BY 1 HAVING count(*) >= 50))"
    for name in CATEGORY_FEATURES
)

FIT_LOOKUP_STORE = f"""{_ALL_HISTORY}
SELECT {_DEFAULT_MEAN} AS card_avg_amount_default, {_DEFAULT_VOLUME} AS merchant_txn_count_default,
    {_CAP} AS euramount_cap, avg(label) AS global_fraud_rate, max(authtimestamp) AS history_end,
    (SELECT count(*) FROM ({_RECENT})) AS n_history,
    (SELECT count(*) FROM (SELECT DISTINCT saltedhash, merchant FROM history)) AS n_pairs,
    count(DISTINCT saltedhash) AS n_cards, count(DISTINCT merchant) AS n_merchants,
    count(DISTINCT issuingbank) AS n_banks, count(DISTINCT cardholderdomain) AS n_domains,
    {_N_FREQUENT_LEVELS} AS n_frequent_levels
FROM history
"""

BUILD_TRAINING_FEATURES = (
    f"WITH history AS MATERIALIZED ({_TRAINING_SHARE}) "
    + _feature_table_sql(
        "row_id, label",
        "history",
        _AMOUNTS,
        _VELOCITY,
        _MERCHANTS,
        _EXPANDING,
        _LEAVE_ONE_OUT,
        _binned_features_sql("history"),
    )
)

VALIDATION_FEATURES = scoring_features_sql(
    "split_name, row_id, label",
    _TRAINING_SHARE,
    f"SELECT * FROM ({SPLIT_TRANSACTIONS}) WHERE split_name = 'val'",
)

_HOLDOUT_FEATURES = scoring_features_sql(
    "split_name, row_id, label",
    _TRAINING_SHARE,
    f"SELECT *, 'test' AS split_name, CAST(NULL AS INT) AS label FROM ({CLEAN_HOLDOUT_SET})",
)

BUILD_SCORING_FEATURES = f"({VALIDATION_FEATURES}) UNION ALL ({_HOLDOUT_FEATURES})"
