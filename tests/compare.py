"""Helpers for comparing a DataFrame with expected rows or DuckDB results, ignoring row order."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from artloom.sources.schemas import SCHEMAS


def get_data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_table_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def run_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(folder, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def assert_rows(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    _assert_rows_close(collect_sorted_rows(df), _sort_rows(expected), tolerance)


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    """Assert that the DataFrame and the DuckDB query result have the same column names, types and rows."""
    actual = df.toArrow()
    expected = run_sql(folder, query)
    assert _types(actual) == _types(expected)
    _assert_rows_close(
        _sort_rows(_to_tuples(actual)),
        _sort_rows(_to_tuples(expected.select(actual.column_names))),
        1e-9,
    )


def _assert_rows_close(
    actual: list[tuple], expected: list[tuple], tolerance: float
) -> None:
    for actual_row, expected_row in zip(actual, expected):
        if not _is_close(actual_row, expected_row, tolerance):
            raise AssertionError(
                f"got {actual_row!r:.600}, expected {expected_row!r:.600}"
            )
    assert len(actual) == len(expected)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:030.4f}" if isinstance(value, (int, float)) else str(value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return zip(*(column.to_pylist() for column in columns))


def _types(table: pa.Table) -> dict[str, str]:
    def normalize_type(data_type: pa.DataType) -> str:
        return (
            f"list of {normalize_type(data_type.value_type)}"
            if pa.types.is_list(data_type)
            else str(data_type).partition("[")[0]
        )

    return {field.name: normalize_type(field.type) for field in table.schema}
