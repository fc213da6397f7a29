"""Helpers for running reference SQL in DuckDB and comparing results as multisets of rows."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from caremart.definitions import build_sql_definition
from caremart.schemas import INPUT_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view over each input table."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL definition in DuckDB and return its rows as dicts."""
    result = connect(data_dir).execute(build_sql_definition(name))
    columns = [column[0] for column in result.description]
    return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def assert_matches_sql(
    actual_df: DataFrame, data_dir: str, sql: str, may_be_empty: bool = False
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = connect(data_dir).execute(sql)
    duckdb_dtypes = [
        (name, str(dtype).lower()) for name, dtype, *_ in expected.description
    ]
    assert actual_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_dtypes
    ]
    expected_rows = expected.fetchall()
    assert expected_rows or may_be_empty, "the input does not exercise this query"
    assert_same_rows(actual_df.collect(), expected_rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions as a sorted list of tuples."""
    selected_df = df.selectExpr(
        *(f"{column} AS value_{index}" for index, column in enumerate(columns))
    )
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
