"""Helpers for comparing a job's result with a reference SQL query over the same tables."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tablesync.sql_files import prepend_ctes


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def query(data_dir: str, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(sql))


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a query that may reference the library's SQL statements as CTEs."""
    with connect(data_dir) as connection:
        return connection.sql(prepend_ctes(sql)).fetchall()


def comparable(value: object) -> object:
    """Normalize a value so that it is hashable and NaNs compare equal."""
    if isinstance(value, list):
        return tuple(map(comparable, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def to_multiset(table: pa.Table) -> Counter:
    columns = (map(comparable, column.to_pylist()) for column in table.columns)
    return Counter(zip(*columns, strict=True))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_rows(result_df.toArrow(), query(data_dir, sql))
