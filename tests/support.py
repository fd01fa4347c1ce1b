"""Shared test helpers."""

from __future__ import annotations

import csv
import datetime as dt
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the data directory."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


def _normalize_value(value):
    if isinstance(value, dt.datetime):
        return (
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
            if value.tzinfo
            else value
        )
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, float(f"{value:.6g}")
    return (0, 0) if value is None else (1, value)


def _is_close(got, expected) -> bool:
    if isinstance(got, tuple) and isinstance(expected, tuple):
        return len(got) == len(expected) and all(map(_is_close, got, expected))
    if isinstance(got, float) and expected is not None:
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    return got == expected


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns]),
        key=_sort_key,
    )


def assert_same_rows(got: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding."""
    expected = expected if isinstance(expected, pa.Table) else expected.toArrow()
    assert (
        got.columns == expected.column_names
    ), f"{got.columns} != {expected.column_names}"
    got_rows = _sorted_rows(got.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(got_rows) == len(
        expected_rows
    ), f"{len(got_rows)} rows instead of {len(expected_rows)}"
    for got_row, expected_row in zip(got_rows, expected_rows):
        if got_row != expected_row:
            mismatches = {
                name: pair
                for name, *pair in zip(got.columns, got_row, expected_row)
                if not _is_close(*pair)
            }
            assert (
                not mismatches
            ), f"row starting {got_row[:3]}: [got, expected] = {mismatches}"


def assert_matches_sql(got: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query on the same tables."""
    assert_same_rows(got, connect_duckdb(data_dir).sql(sql).to_arrow_table())


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dictionaries, sorted by the given columns."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in order_by]
    )


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by the given columns."""
    return [row[name] for row in collect_records(df, *order_by)]


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from the data directory as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_labelled_cases(data_dir: str, split_name: str) -> list[dict]:
    """Read the labelled cases of one split, sorted by booking time."""
    cases = [
        case
        for case in read_records(data_dir, "feature_rows")
        if case["split_name"] == split_name
    ]
    return sort_by_booking_time(
        [case for case in cases if case["is_fraud"] is not None]
    )


def sort_by_booking_time(cases: list[dict]) -> list[dict]:
    """Sort cases by booking time (nulls last), then by case ID."""
    return sorted(
        cases,
        key=lambda case: (
            case["booked_at"] is None,
            case["booked_at"] or 0,
            case["case_id"],
        ),
    )


def values(rows: list[dict], name: str) -> list:
    """Extract the named field from each row."""
    return [row[name] for row in rows]


def read_csv_rows(csv_dir: str | Path) -> list[dict]:
    """Read rows from all CSV part files in a directory, in file order."""
    rows = []
    for part_path in sorted(Path(csv_dir).glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
