"""Helpers for comparing a Spark job's output with its reference SQL run in DuckDB."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tideweir.tracker.expected import get_expected_sql
from tideweir.tracker.tables import SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str):
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by a null-safe key that excludes floats, so rounding errors cannot affect the order."""
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_equals_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    assert result_df.dtypes == [
        (name, SPARK_TYPES[dtype])
        for name, dtype, *_ in fetch(f"DESCRIBE {sql}", data_dir)
    ]
    actual = collect_sorted_rows(result_df)
    expected = sort_rows(fetch(sql, data_dir))
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert actual_row == approx_row, data_dir
    assert len(actual) == len(expected), data_dir


def assert_job_equals_sql(
    job: Callable[[SparkSession, str], DataFrame], spark: SparkSession, data_dir: str
) -> None:
    assert_equals_sql(job(spark, data_dir), get_expected_sql(job), data_dir)
