"""Assertions that compare DataFrames with DuckDB results or expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str):
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` has the expected rows in any order, comparing floats with a tolerance."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert matches, f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows), f"got {len(actual_rows)} rows"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, allow_empty: bool = True
) -> None:
    """Assert that `df` has the same columns, types and rows as a DuckDB query result."""
    connection = connect_duckdb(data_dir)
    duckdb_schema = connection.sql(f"DESCRIBE {sql}").fetchall()
    expected_dtypes = [
        (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in duckdb_schema
    ]
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    expected = connection.sql(sql).fetchall()
    assert expected or allow_empty, "the input gives this query nothing to return"
    assert_rows(df, expected)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_key(row: tuple) -> list:
    return [
        (value is None, float(f"{value:.6g}") if isinstance(value, float) else value)
        for value in row
    ]
