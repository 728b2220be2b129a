"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from collections.abc import Iterable, Sequence
from math import isclose, isnan
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view named after each Parquet table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def _column_to_list(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us")).to_numpy().tolist()
    return (
        column.to_numpy().tolist()
        if pa.types.is_string(column.type)
        else column.to_pylist()
    )


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(_column_to_list(table[name]) for name in columns or table.column_names))
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot change the order."""
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (isnan(v), 0.0 if isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return exact_keys, float_keys


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = isnan(found) and isnan(expected)
        return both_nan or isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(found) is type(expected) and found == expected


def assert_rows(
    found: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    found = collect_rows(found) if isinstance(found, DataFrame) else found
    left, right = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (found, expected)
    )
    for left_row, right_row in zip(left, right):
        assert len(left_row) == len(right_row) and all(
            map(_values_match, left_row, right_row)
        ), f"{left_row} != {right_row}"
    assert len(left) == len(
        right
    ), f"extra: {(left[len(right):] or right[len(left):])[:3]}"


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the Parquet tables and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return collect_rows(connection.sql(sql).to_arrow_table())


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert sorted(result_df.columns) == sorted(expected.column_names)
    assert_rows(result_df, collect_rows(expected, *result_df.columns))
