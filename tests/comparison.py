"""Helpers for inspecting results and query plans, and checking results against DuckDB SQL on the same tables."""

from __future__ import annotations

import contextlib
import io
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def rows(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect the DataFrame, or the given SQL expressions over it, as tuples sorted by `sort_rows`."""
    arrow_table = (df.selectExpr(*exprs) if exprs else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in arrow_table.columns]))


def sort_rows(records) -> list[tuple]:
    """Sort rows in ascending order with nulls first."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Connect to an in-memory DuckDB database with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return sort_rows(create_duckdb_connection(data_dir).execute(sql).fetchall())


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the SQL result, ignoring row and column order and rounding in doubles."""
    connection = create_duckdb_connection(data_dir)
    expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows

    double_columns = [
        field.name for field in actual.schema if pa.types.is_float64(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in double_columns]
    connection.register("actual", actual.select(exact_columns + double_columns))
    connection.register("expected", expected.select(exact_columns + double_columns))
    select_list = ", ".join(f'"{name}"' for name in exact_columns)
    unexpected = connection.sql(
        f"SELECT {select_list} FROM actual EXCEPT ALL SELECT {select_list} FROM expected LIMIT 5"
    )
    assert unexpected.fetchall() == []

    for name in double_columns:
        actual_values, expected_values = (
            connection.table(view_name)
            .order("ALL")
            .to_arrow_table()[name]
            .cast(pa.float64())
            for view_name in ("actual", "expected")
        )
        assert actual_values.is_null().equals(expected_values.is_null())
        np.testing.assert_allclose(
            actual_values.to_numpy(), expected_values.to_numpy(), rtol=1e-9, atol=1e-9
        )
