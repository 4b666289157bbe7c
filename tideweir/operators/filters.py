"""Request filters applied to DataFrames. Each is a simple predicate that can be pushed down to the scan."""

from __future__ import annotations

from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tideweir.functions.text import quoted
from tideweir.functions.times import days_before, utc_timestamp_literal


def filter_by_params(df: DataFrame, /, **params: Any) -> DataFrame:
    """Keep rows whose named columns equal the given values exactly. Nulls never match."""
    for name, value in params.items():
        df = df.where(col(quoted(name)) == value)
    return df


def filter_since(
    df: DataFrame, cursor_col: str, start_value: datetime | Column
) -> DataFrame:
    """Keep rows changed at or after ``start_value``.

    The bound is inclusive: a change made in the same second as the saved cursor would otherwise
    be lost, and merging a boundary row again is idempotent.
    """
    start = (
        start_value
        if isinstance(start_value, Column)
        else utc_timestamp_literal(start_value)
    )
    return df.where(col(quoted(cursor_col)) >= start)


def filter_by_lookback(
    df: DataFrame, cursor_col: str, as_of: date, days: int = 30
) -> DataFrame:
    """Keep rows changed since midnight UTC ``days`` before ``as_of``, the lookback window of an initial load."""
    return filter_since(df, cursor_col, days_before(as_of, days))
