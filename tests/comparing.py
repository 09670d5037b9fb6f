"""Helpers for comparing Spark results with DuckDB reference results on the same dataset."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from weirhouse.expected import expected_sql


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with every table of the dataset registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(query: Callable, spark: SparkSession, data_dir: str) -> None:
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(expected_sql(query), data_dir)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. JSON is normalized first."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for (actual_exact, actual_floats), (expected_exact, expected_floats) in zip(
        _normalize_rows(actual), _normalize_rows(expected)
    ):
        assert actual_exact == expected_exact
        if actual_floats != expected_floats:
            assert actual_floats == pytest.approx(
                expected_floats, rel=1e-9, abs=1e-12, nan_ok=True
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("=")[0]) for field in table.schema]


def _normalize_rows(table: pa.Table) -> list[tuple[list, list]]:
    exact_columns, float_columns = [], []
    for name, column in zip(table.column_names, table.columns):
        is_timestamp = pa.types.is_timestamp(column.type)
        values = (column.cast(pa.int64()) if is_timestamp else column).to_pylist()
        if name.endswith("_json"):
            values = [
                text and json.dumps(json.loads(text), sort_keys=True) for text in values
            ]
        (float_columns if pa.types.is_floating(column.type) else exact_columns).append(
            values
        )
    rows = [
        ([c[i] for c in exact_columns], [c[i] for c in float_columns])
        for i in range(table.num_rows)
    ]
    return sorted(rows, key=repr)
