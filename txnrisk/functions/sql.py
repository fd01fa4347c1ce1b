"""Helpers for composing Spark SQL expressions."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS

WIDE_PROJECTION_THRESHOLD = 20

_SAFE_LITERAL_PATTERN = re.compile(r"[\w /.:-]*", re.ASCII)


def literal(value: bool | int | float | str | None) -> str:
    """Format a value as a SQL literal. Strings with special characters are hex-encoded to prevent SQL injection."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, int):
        return f"({value}L)"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return (
        f"'{value}'"
        if _SAFE_LITERAL_PATTERN.fullmatch(value)
        else f"string(x'{value.encode().hex()}')"
    )


def literals(values: Iterable) -> str:
    """Format values as comma-separated SQL literals, e.g. for an IN list."""
    return ", ".join(map(literal, values))


def array_literal(values: Iterable) -> str:
    """Format values as a SQL array literal."""
    return f"array({literals(values)})"


def nan_to_null(expression: str) -> str:
    """Replace NaN with null, since Spark treats NaN as larger than any other number."""
    return f"nanvl({expression}, null)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 when the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def floor_div(dividend: str, divisor: int) -> str:
    """Build an integer division expression that rounds toward negative infinity."""
    return f"(({dividend} - pmod({dividend}, {divisor})) div {divisor})"


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int({floor_div(f'unix_micros({timestamp})', DAY_MICROS)}))"


def bucket_index(value: str, edges: Sequence[str], _offset: int = 0) -> str:
    """Build a binary search expression that counts the ascending `edges` less than or equal to `value`.

    Comparing against the edges is exact, whereas dividing by a bin width can round a value into the wrong bucket.
    """
    if not edges:
        return str(_offset)
    middle = len(edges) // 2
    above = bucket_index(value, edges[middle + 1 :], _offset + middle + 1)
    below = bucket_index(value, edges[:middle], _offset)
    return f"if({value} >= {edges[middle]}, {above}, {below})"


def split_for_codegen(expressions: Iterable[str]) -> list[str]:
    """Return equivalent expressions that make Spark compile a wide projection into many small methods.

    Whole-stage codegen emits a projection as a single method. The JVM does not JIT-compile methods larger than
    8,000 bytes, so they run much slower. A single identity lambda disables whole-stage codegen for the projection.
    """
    expressions = list(expressions)
    if len(expressions) >= WIDE_PROJECTION_THRESHOLD:
        expressions[-1] = f"transform(array({expressions[-1]}), same -> same)[0]"
    return expressions


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for `agg` or `select`."""
    return [
        expr(f"{expression} as `{name}`") for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return df.withColumns(
        dict(zip(expressions, map(expr, split_for_codegen(expressions.values()))))
    )
