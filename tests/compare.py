"""Order-insensitive result assertions and DuckDB views over the input tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from weightbook.queries.registry import load_equivalent_sql
from weightbook.sources.inputs import INPUT_SCHEMAS, get_table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def _sort_key(row: Sequence) -> tuple:
    exact_key = tuple(repr(value) for value in row if not isinstance(value, float))
    floats = (value for value in row if isinstance(value, float))
    return exact_key, tuple(
        math.inf if math.isnan(value) else round(value, 7) for value in floats
    )


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs hold the same multiset of rows, within floating-point tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(get_table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(actual: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the schema and rows of the named SQL query in DuckDB."""
    with connect(data_dir) as connection:
        expected = connection.sql(load_equivalent_sql(query_name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_same_rows(actual, expected.fetchall())
