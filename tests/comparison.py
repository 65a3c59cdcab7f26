"""Helpers to run a SQL definition in DuckDB and compare a DataFrame with its result."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match in any order. Floats use a tolerance because summation order can vary."""
    assert sorted(actual.columns) == sorted(expected.column_names)
    columns = sorted(
        actual.columns, key=lambda name: dict(actual.dtypes)[name] == "double"
    )
    actual_rows = _sorted_rows(actual.toArrow(), columns)
    expected_rows = _sorted_rows(expected, columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            mismatches = {
                name: pair
                for name, *pair in zip(columns, actual_row, expected_row)
                if not _values_match(*pair)
            }
            assert (
                not mismatches
            ), f"row {actual_row[:3]} differs, as [actual, expected]: {mismatches}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    return sorted(zip(*(table[name].to_pylist() for name in columns)), key=repr)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
