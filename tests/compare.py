"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from skymart.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(conn.sql(sql))


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, list[float]]:
        exact_values = [0 if isinstance(value, float) else value for value in row]
        return repr(exact_values), [
            value for value in row if isinstance(value, float) and not math.isnan(value)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    expected = run_sql(sql, data_dir)
    expected_dtypes = [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(expected.schema)
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} is not {expected_dtypes}"
    assert_same_rows(
        result_df.collect(), (row.values() for row in expected.to_pylist())
    )
