"""Helpers for comparing Spark results with DuckDB results and expected rows computed in Python."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from waybill.schemas import TABLES

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _sort_key(row: tuple) -> list:
    rounded = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is None, 0 if value is None else value) for value in rounded]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order and float rounding error."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        rows_match = len(left) == len(right) and all(map(_values_equal, left, right))
        assert (
            rows_match
        ), f"found {left}\nwanted {right}\n({len(actual_rows)} rows for {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the result of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        duckdb_types = (str(dtype).lower() for dtype in expected.types)
        expected_dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, duckdb_types)
        ]
        assert (
            actual.dtypes == expected_dtypes
        ), f"found {actual.dtypes}\nwanted {expected_dtypes}"
        assert_same_rows(actual, expected.fetchall())


def fetch_sql_rows(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dicts."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
