"""Helpers for comparing a Spark result with a DuckDB query over the same Parquet files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    with open_tables(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    with open_tables(data_dir) as connection:
        expected = connection.execute(sql).fetchall()
        columns = [(name, str(dtype)) for name, dtype, *_ in connection.description]
    assert result_df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    actual = collect_sorted_rows(result_df)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, sorted(expected, key=_sort_key), strict=True):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def _sort_key(row: tuple) -> list[tuple]:
    """Build a sort key that compares floats last, so rounding errors do not determine row order."""
    values = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is not None, type(value).__name__, value) for value in values]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
