"""Test helpers for collecting results and comparing them with reference SQL or with each other."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        source = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
    return connection


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for multiple columns, with nulls first."""
    rows = [
        tuple(record.values()) for record in collect_records(df.selectExpr(*columns))
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats are compared with a small tolerance."""
    assert _get_column_types(actual) == _get_column_types(expected), set(
        _get_column_types(actual).items()
    ) ^ set(_get_column_types(expected).items())
    # Sort by non-float columns first so that floating-point error does not determine row order.
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    sorted_rows = (
        table.sort_by([(name, "ascending") for name in columns]).to_pylist()
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _close(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: (
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
        )
        for field in table.schema
    }


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
