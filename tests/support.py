"""Test helpers for comparing Spark results with expected rows and SQL definitions."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from sojourn.sources.tables import SCHEMAS


def connect(folder: str, *extra_tables: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each plant table and extra table in ``folder``."""
    connection = duckdb.connect(config={"memory_limit": "8GB", "temp_directory": ""})
    for name in (*SCHEMAS, *extra_tables):
        if (path := Path(folder, f"{name}.parquet")).exists():
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows in any order, allowing for floating-point error."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _rows_approx_equal(
            actual_row, expected_row
        ), f"found {actual_row}, wanted {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus {actual_rows[len(expected_rows):][:3]}, lacking {expected_rows[len(actual_rows):][:3]}"


def assert_matches_sql(
    df: DataFrame, sql: str, connection: duckdb.DuckDBPyConnection
) -> int:
    """Assert that ``df`` has the same columns and rows as the result of ``sql``, and return the row count."""
    cursor = connection.execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    expected = cursor.fetchall()
    assert_rows(df, expected)
    return len(expected)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _rows_approx_equal(actual_row: tuple, expected_row: tuple) -> bool:
    return all(
        (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(actual, float) and isinstance(expected, float)
            else actual == expected
        )
        for actual, expected in zip(actual_row, expected_row, strict=True)
    )
