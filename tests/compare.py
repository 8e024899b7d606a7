"""Helpers for comparing results as multisets of rows, ignoring row order."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flaresight.queries.catalog import equivalent_sql
from flaresight.schemas import TABLES
from flaresight.sources.tables import table_path


def to_records(result) -> list[dict]:
    """Convert a DataFrame, Arrow table or iterable of dicts to a list of dicts."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def column(result, name: str) -> list:
    """Return the sorted values of a column."""
    return sorted(row[name] for row in to_records(result))


def get_unique_value(series):
    """Return the single distinct value in a pandas Series."""
    (value,) = series.unique()
    return value


def _sort_key(value):
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, datetime):
        return 1, value.timestamp()
    return (0, 0) if value is None else (1, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return type(left) is type(right) and _sort_key(left) == _sort_key(right)


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same rows in any order, within floating-point tolerance."""
    actual = to_records(actual)
    expected = to_records(expected)
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []

    def sort_rows(rows):
        return sorted(rows, key=lambda row: [_sort_key(row[name]) for name in columns])

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert list(actual_row) == columns
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in columns
        ), f"{actual_row} != {expected_row}"


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's equivalent SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return pa.table(connection.sql(equivalent_sql(query_name)))
