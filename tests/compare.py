"""Assertions for comparing Spark results with DuckDB queries over the same Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a relative tolerance of 1e-9."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, _normalized_type(field)) for field in actual.schema] == [
        (f.name, _normalized_type(f)) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name].cast(actual[name].type)), name


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    assert_same_rows(actual, run_sql(sql, data_dir))


def _normalized_type(field: pa.Field) -> str:
    return "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_cols = {
        name: table[name]
        for name in table.column_names
        if not pa.types.is_floating(table[name].type)
    }
    rounded_cols = {
        name: table[name].cast(pa.float32())
        for name in table.column_names
        if name not in exact_cols
    }
    sort_keys = pa.table(exact_cols | rounded_cols)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
