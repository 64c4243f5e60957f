"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
    return connection


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same_rows(found, expected) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing for floating-point rounding."""
    found = _sort_rows(found)
    expected = _sort_rows(expected)
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
    for row, expected_row in zip(found, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    cursor = connect(data_dir).execute(sql)
    assert result.dtypes == [
        (name, _SPARK_TYPES[str(duckdb_type)])
        for name, duckdb_type, *_ in cursor.description
    ]
    assert_same_rows(result.collect(), cursor.fetchall())
