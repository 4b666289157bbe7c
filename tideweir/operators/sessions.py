"""Sessionization based on an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, timestamp_diff


def merge_sessions(
    intervals: DataFrame, key: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap`` apart into sessions, summing the other columns.

    An interval runs from ``starts_at`` to ``ends_at``. An event is a zero-length interval, and a session is
    itself an interval, so new events can be merged into stored sessions.

    Intervals that start in the same ``gap``-sized time bucket always share a session and are pre-aggregated,
    so the window processes at most one row per key and bucket, even for hot keys.
    """
    sums = [
        F.sum(name).alias(name)
        for name in intervals.columns
        if name not in (*key, "starts_at", "ends_at")
    ]
    session_aggregates = [
        F.min("starts_at").alias("starts_at"),
        F.max("ends_at").alias("ends_at"),
        *sums,
    ]
    gap_micros = gap // timedelta(microseconds=1)
    start_micros_sql = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01', starts_at)"
    )
    window = Window.partitionBy(*key).orderBy("starts_at")
    max_previous_end = F.max("ends_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*key, expr(f"{start_micros_sql} div {gap_micros} AS _tick"))
        .agg(*session_aggregates)
        .withColumn(
            "_after_gap",
            timestamp_diff("MICROSECOND", max_previous_end, col("starts_at"))
            > gap_micros,
        )
        .withColumn("_session", count_if("_after_gap").over(window))
        .groupBy(*key, "_session")
        .agg(*session_aggregates)
        .drop("_session")
    )
