"""DuckDB reference queries for cross-checking the cleaning jobs."""

from txnrisk.schema import (
    CHARGEBACK_COLUMNS,
    FLAG_COLUMNS,
    IDENTIFIER_COLUMNS,
    LABEL_SOURCE_COLUMN,
    MESSAGE_COLUMNS,
    NUMERIC_COLUMNS,
)


def _strip_sql(column: str) -> str:
    return rf"regexp_replace({column}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def _normalise_sql(column: str) -> str:
    text = f"lower({_strip_sql(column)})"
    return f"CASE WHEN {text} NOT IN ('none', 'n/a', 'na', 'nan', 'null', '') THEN {text} END"


def _parse_sql(column: str) -> str:
    if column in FLAG_COLUMNS:
        return (
            f"CAST(CASE {column} WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS TINYINT)"
        )
    if column in NUMERIC_COLUMNS:
        return rf"""CASE WHEN regexp_full_match({column}, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
            AND isfinite(TRY_CAST({column} AS DOUBLE)) THEN TRY_CAST({column} AS DOUBLE) END"""
    if column == "authtimestamp":
        return r"""CASE WHEN regexp_full_match(authtimestamp,
            '\d{4}-\d\d-\d\d[ t]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(z|[+-](0\d|1[0-8]):[0-5]\d)?')
            THEN TRY_CAST(upper(regexp_replace(authtimestamp, '(z|[+-]\d\d:\d\d)$', '')) AS TIMESTAMP)
                - to_minutes(CASE WHEN regexp_matches(authtimestamp, '[+-]\d\d:\d\d$')
                    THEN CAST(authtimestamp[-6] || '1' AS INT)
                        * (60 * CAST(authtimestamp[-5:-4] AS INT) + CAST(authtimestamp[-2:] AS INT))
                    ELSE 0 END) END"""
    if column == "responsecode":
        return """CASE WHEN responsecode IN ('limitгјberschritten,doch-funktionmг¶glich', 'rahmenгјberzogen')
            THEN 'limit_exceeded_possible' ELSE responsecode END"""
    return column


def parse_label_sql(column: str) -> str:
    """Build a SQL expression that parses a raw label as 1 or 0, or null if it is neither."""
    return f"CASE WHEN {_strip_sql(column)} IN ('1', '1.0') THEN 1 WHEN {_strip_sql(column)} IN ('0', '0.0') THEN 0 END"


_KEPT = [name for name in MESSAGE_COLUMNS if name not in IDENTIFIER_COLUMNS]
_PARSED = (*NUMERIC_COLUMNS, "authtimestamp", *FLAG_COLUMNS)
_NORMALISED = ", ".join(f"{_normalise_sql(name)} AS {name}" for name in _KEPT)
_TYPED = ", ".join(f"{_parse_sql(name)} AS {name}" for name in _KEPT)
_TYPE_RANK = "coalesce(list_position(['refund', 'auth_capture', 'capture', 'auth'], transactiontype), 9)"

TYPED_TRAINING_MESSAGES = f"""
SELECT row_id, label, {_TYPED}
FROM (SELECT row_id, coalesce({parse_label_sql(LABEL_SOURCE_COLUMN)}, 0) AS label, {_NORMALISED} FROM txn_train)
"""

TYPED_HOLDOUT_MESSAGES = (
    f"SELECT row_id, {_TYPED} FROM (SELECT row_id, {_NORMALISED} FROM txn_holdout)"
)

SAFE_ID = """regexp_replace(coalesce(transactionid, 'nan'), '[",]', '', 'g')"""

CLEAN_TRAINING_SET = f"""
SELECT * EXCLUDE (transactionid) FROM ({TYPED_TRAINING_MESSAGES})
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY label DESC, {_TYPE_RANK}, row_id) = 1
"""

CLEAN_HOLDOUT_SET = f"""
SELECT * REPLACE ({SAFE_ID} AS transactionid) FROM (
    SELECT * FROM ({TYPED_HOLDOUT_MESSAGES})
    QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY {_TYPE_RANK}, row_id) = 1)
"""

QUALITY_PROFILE = f"WITH cleaned AS MATERIALIZED ({CLEAN_TRAINING_SET}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
        (count(*) - count({name})) / nullif(count(*), 0) AS null_share,
        {'NULL' if name in _PARSED else f'count(DISTINCT {name})'} AS n_distinct FROM cleaned"""
    for name in _KEPT[1:]
)

EXACT_CARDINALITIES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(value) AS n_filled, count(DISTINCT value) AS n_distinct
        FROM (SELECT {_normalise_sql(name)} AS value FROM txn_train)"""
    for name in (*MESSAGE_COLUMNS, LABEL_SOURCE_COLUMN, *CHARGEBACK_COLUMNS)
)

DATASET_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, count(*) AS n_raw, count(*) - count(transactionid) AS n_null_id,
        count(DISTINCT coalesce(transactionid, '')) AS n_clean,
        1 - n_clean / nullif(n_raw, 0) AS duplicate_share, avg(label) AS raw_fraud_rate,
        CASE WHEN count(label) > 0
            THEN count(DISTINCT coalesce(transactionid, '')) FILTER (label = 1) / n_clean END AS clean_fraud_rate
        FROM ({messages_sql})"""
    for dataset, messages_sql in (
        ("train", TYPED_TRAINING_MESSAGES),
        (
            "holdout",
            f"SELECT *, CAST(NULL AS INT) AS label FROM ({TYPED_HOLDOUT_MESSAGES})",
        ),
    )
)

DUPLICATE_AUDIT = f"""
SELECT row_id, transactionid, first_value(row_id) OVER same_id AS kept_row_id,
    CASE WHEN label <> first_value(label) OVER same_id THEN 'label'
         WHEN type_rank <> first_value(type_rank) OVER same_id THEN 'type' ELSE 'row_order' END AS reason
FROM (SELECT *, {_TYPE_RANK} AS type_rank FROM ({TYPED_TRAINING_MESSAGES}))
WINDOW same_id AS (PARTITION BY transactionid ORDER BY label DESC, type_rank, row_id)
QUALIFY row_id <> kept_row_id
"""

COERCION_AUDIT = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{name}' AS column_name, count(*) - count(raw) AS n_null,
        count(raw) - count({name}) AS n_null_word, count({_parse_sql(name)}) AS n_valid,
        count({name}) - n_valid AS n_unreadable
        FROM (SELECT {name} AS raw, {_normalise_sql(name)} AS {name} FROM txn_{dataset})"""
    for dataset in ("train", "holdout")
    for name in _PARSED
)

DROP_EMPTY_COLUMNS = (
    f"WITH cleaned AS MATERIALIZED ({CLEAN_TRAINING_SET}), holdout AS MATERIALIZED ({CLEAN_HOLDOUT_SET}) "
) + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, (SELECT count({name}) FROM holdout) AS n_holdout_lost
        FROM cleaned HAVING count({name}) = 0 AND count(*) > 0"""
    for name in _KEPT[1:]
)

_FIELD = '("(?:[^"]|"")*"|[^",]*),'

COLUMN_ALIGNMENT_CHECK = f"""
WITH headers AS (
    SELECT file_name, lower(ltrim(decode(line_bytes), chr(65279))) || ',' AS line FROM export_lines WHERE line_no = 1),
fields AS (
    SELECT file_name, unnest(regexp_extract_all(line, '{_FIELD}', 1)) AS field
    FROM headers WHERE regexp_full_match(line, '(?:{_FIELD})+')),
delivered AS (
    SELECT DISTINCT file_name, if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS column_name FROM fields),
expected AS (
    SELECT file_name, unnest({list(MESSAGE_COLUMNS)}) AS column_name
    FROM (SELECT DISTINCT file_name FROM export_lines))
SELECT *, 'missing' AS problem FROM (FROM expected EXCEPT FROM delivered)
UNION ALL
SELECT *, 'extra' FROM (FROM delivered EXCEPT FROM expected)
WHERE column_name NOT IN {(LABEL_SOURCE_COLUMN, *CHARGEBACK_COLUMNS)}
"""
