"""Test helpers for order-insensitive result comparison and for querying a data directory with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("bank_panel", "raw_filings", "filing_amendments", "measure_series")


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as sorted tuples. Non-numeric columns sort first, so floating-point noise cannot reorder rows."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create(table)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def _is_number(value) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def _sort_key(row: tuple) -> tuple:
    non_numeric_key = tuple("" if _is_number(value) else repr(value) for value in row)
    numeric_key = [
        () if math.isnan(value) else (float(f"{value:.11g}"),)
        for value in filter(_is_number, row)
    ]
    return non_numeric_key, numeric_key


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and _is_number(expected):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected
