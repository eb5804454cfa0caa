"""Helpers for order-insensitive result comparison and for running the reference SQL on DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from pricelake.dataset import TABLE_SCHEMAS
from pricelake.sqltext import load_sql


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table present in the dataset."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def fetch_sql_rows(
    connection: duckdb.DuckDBPyConnection,
    query_name: str,
    select: str = "*",
    where: str = "true",
) -> list[tuple]:
    return connection.execute(
        f"SELECT {select} FROM ({load_sql(query_name)}) WHERE {where}"
    ).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as tuples in a deterministic order, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Doubles get a tolerance for summation order."""
    actual_rows, expected_rows = (
        collect_sorted_rows(data) if isinstance(data, DataFrame) else sort_rows(data)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, query_name: str
) -> int:
    """Assert that the columns and rows of ``df`` match the reference query, and return the row count."""
    cursor = connection.execute(load_sql(query_name))
    assert df.columns == [column[0] for column in cursor.description]
    expected = cursor.fetchall()
    assert_same_rows(df, expected)
    return len(expected)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
