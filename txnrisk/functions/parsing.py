"""SQL expressions for cleaning and parsing raw strings. Malformed values become null instead of raising errors."""

from __future__ import annotations

from collections.abc import Callable

from txnrisk.functions.sql import array_literal, literal
from txnrisk.schema import FLAG_COLUMNS, NUMERIC_COLUMNS

# The characters with Unicode's White_Space property.
ASCII_WHITE_SPACE = "\t\n\v\f\r "
WHITE_SPACE = ASCII_WHITE_SPACE + (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that payment gateways use for missing values.
NULL_TOKENS = ("none", "n/a", "na", "nan", "null", "")

# Maps issuer response codes that arrive in the wrong character encoding to their canonical values.
RESPONSE_CODE_REPAIRS = {
    "limitгјberschritten,doch-funktionmг¶glich": "limit_exceeded_possible",
    "rahmenгјberzogen": "limit_exceeded_possible",
}

_DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+\z"
_LOCAL_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ t]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:z|[+-]\d\d:\d\d)"


def strip_whitespace(text: str) -> str:
    """Trim surrounding whitespace. Most text is ASCII, which uses a shorter, much faster character list."""
    is_ascii = f"octet_length({text}) = length({text})"
    return f"btrim({text}, if({is_ascii}, {literal(ASCII_WHITE_SPACE)}, {literal(WHITE_SPACE)}))"


def normalize_text(text: str) -> str:
    """Trim surrounding whitespace and convert to lowercase."""
    return f"lower({strip_whitespace(text)})"


def replace_null_tokens(text: str) -> str:
    """Replace normalised text with null if it is one of `NULL_TOKENS`."""
    is_short = f"octet_length({text}) <= {max(map(len, NULL_TOKENS))}"
    return f"if({is_short} and array_contains({array_literal(NULL_TOKENS)}, {text}), null, {text})"


def repair_response_code(code: str) -> str:
    """Replace known mis-encodings of a normalised response code with their canonical values."""
    when_clauses = " ".join(
        f"when {literal(bad)} then {literal(good)}"
        for bad, good in RESPONSE_CODE_REPAIRS.items()
    )
    return f"case {code} {when_clauses} else {code} end"


def parse_label(flag: str) -> str:
    """Parse the raw fraud flag as 1 or 0, or null if it is unrecognised."""
    return f"try_element_at(map('0', 0, '1', 1, '0.0', 0, '1.0', 1), {strip_whitespace(flag)})"


def parse_flag(text: str) -> str:
    """Parse the normalised text 'true' as 1 and 'false' as 0."""
    return f"case {text} when 'true' then 1Y when 'false' then 0Y end"


def parse_number(text: str) -> str:
    """Parse a finite decimal number. The regex rejects values that a plain cast would accept, such as '1.5d'."""
    number = f"try_cast({text} as double)"
    return f"if({text} rlike r'{_DECIMAL_PATTERN}' and abs({number}) < double('inf'), {number}, null)"


def parse_timestamp(text: str) -> str:
    """Parse a normalised ISO timestamp. Values without an offset are UTC, regardless of the session time zone."""
    with_offset = (
        rf"case when {text} rlike r'{_LOCAL_TIMESTAMP_PATTERN}\z' then concat({text}, 'z') "
        rf"when {text} rlike r'{_LOCAL_TIMESTAMP_PATTERN}{_TIMEZONE_PATTERN}\z' then {text} end"
    )
    return f"try_cast(upper({with_offset}) as timestamp_ltz)"


PARSERS: dict[str, Callable[[str], str]] = {
    **dict.fromkeys(NUMERIC_COLUMNS, parse_number),
    "authtimestamp": parse_timestamp,
    **dict.fromkeys(FLAG_COLUMNS, parse_flag),
}
