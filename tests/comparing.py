"""Helpers for comparing Spark results with expected rows and reference SQL."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from trendlake.sources.export import EXPORT_SCHEMAS

_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_records(df: DataFrame) -> list[dict]:
    """Like `collect_rows`, but return dicts keyed by column name."""
    column_names = df.columns
    return [dict(zip(column_names, row)) for row in collect_rows(df)]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-10)
    return found == expected


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def open_export(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in an export."""
    connection = duckdb.connect()
    for table in EXPORT_SCHEMAS:
        path = Path(export_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_export(export_dir: str, sql: str) -> list[tuple]:
    """Run a SQL query against an export and return its rows."""
    with open_export(export_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, export_dir: str, sql: str) -> int:
    """Assert that the DataFrame matches the schema and rows of a SQL query on an export. Return the row count."""
    with open_export(export_dir) as connection:
        result = connection.execute(sql)
        expected_columns = [
            (name, str(data_type)) for name, data_type, *_ in result.description
        ]
        columns = [
            (name, _SQL_TYPES.get(data_type, data_type.upper()))
            for name, data_type in df.dtypes
        ]
        assert columns == expected_columns, f"{columns} != {expected_columns}"
        expected = result.fetchall()
    assert_rows(df, expected)
    return len(expected)
