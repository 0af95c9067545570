"""Helpers for comparing DataFrames with expected rows and DuckDB results."""

from __future__ import annotations

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from eventweir.plans.sql import with_shared_ctes
from eventweir.sources.dataset import TABLE_SCHEMAS


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples. Unlike ``collect``, this returns timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sort_rows(zip(*values))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(files).create_view(name)
        return connection.sql(query).to_arrow_table()


def sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a query that may reference the jobs' shared CTEs and return its sorted rows."""
    return collect_sorted(run_sql(with_shared_ctes(query), data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    for name in actual.column_names:
        actual_type = actual[name].type
        expected_type = expected[name].type
        assert (
            actual_type == expected_type
            or pa.types.is_timestamp(actual_type)
            and pa.types.is_timestamp(expected_type)
        ), name
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected)
    ):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _same_value(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12)
    return ours == theirs
