"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from demandyard.schemas import TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the extract."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` against the extract in DuckDB and return an Arrow table."""
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(table: pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted by non-float columns first so that rounding errors do not reorder them."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} should be {expected_row}"


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def collect_tuples(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the space-separated ``columns`` as tuples, sorted with nulls last."""
    return to_sorted_tuples(df.select(*columns.split()).toArrow())
