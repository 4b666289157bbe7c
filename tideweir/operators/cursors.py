"""Incremental load cursors stored as tables, with one high watermark per scope (e.g. per repository).

Cursors are joined to records and never collected to the driver, so the number of scopes is unbounded.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from tideweir.functions.text import quoted
from tideweir.functions.times import (
    format_timestamp,
    parse_timestamp,
    utc_timestamp_literal,
)
from tideweir.operators.joins import lookup_join


def parse_iso8601_cursor(df: DataFrame, cursor_col: str) -> DataFrame:
    """Add ``parsed_at``, the timestamp parsed from ``cursor_col``, and ``since_text``, its format for requests.

    ``since_text`` truncates fractional seconds, which can only widen the requested range.
    """
    parsed_df = df.withColumn("parsed_at", parse_timestamp(cursor_col))
    return parsed_df.withColumn(
        "since_text", format_timestamp(col("parsed_at"), whole_seconds=True)
    )


def get_high_watermarks(df: DataFrame, scope_col: str, cursor_col: str) -> DataFrame:
    """Return the maximum ``cursor_col`` value for each scope as ``cursor_at``."""
    return df.groupBy(scope_col).agg(F.max(quoted(cursor_col)).alias("cursor_at"))


def with_start_value(
    df: DataFrame, state_df: DataFrame | None, scope_col: str, initial: datetime
) -> DataFrame:
    """Add ``start_value``: the scope's latest saved ``cursor_at``, falling back to ``initial``.

    ``from_lookback`` flags rows that use ``initial``. ``state_df`` is ``None`` until a cursor has been saved.
    """
    if state_df is None:
        return df.withColumns(
            {"start_value": utc_timestamp_literal(initial), "from_lookback": lit(True)}
        )
    watermarks_df = get_high_watermarks(
        state_df, scope_col, "cursor_at"
    ).withColumnRenamed("cursor_at", "_saved")
    return (
        lookup_join(df, watermarks_df, scope_col, "left")
        .withColumns(
            {
                "start_value": coalesce("_saved", utc_timestamp_literal(initial)),
                "from_lookback": isnull("_saved"),
            }
        )
        .drop("_saved")
    )


def repaired_cursors(
    scopes_df: DataFrame,
    state_df: DataFrame,
    target_df: DataFrame,
    scope_col: str,
    cursor_col: str,
    initial: datetime,
) -> DataFrame:
    """Return each scope's ``saved_cursor_at``, its records' watermark ``stored_high_at``, and a safe ``cursor_at``.

    Cursors are capped at the stored watermark, or at ``initial`` if there are no records, and are never advanced.
    ``cursor_action`` is ``kept`` or ``rewound`` if a cursor was saved, and ``rebuilt`` or ``initial`` otherwise.
    """
    saved_df = get_high_watermarks(state_df, scope_col, "cursor_at").toDF(
        scope_col, "saved_cursor_at"
    )
    watermarks_df = get_high_watermarks(target_df, scope_col, cursor_col).toDF(
        scope_col, "stored_high_at"
    )
    upper_bound = coalesce("stored_high_at", utc_timestamp_literal(initial))
    action = (
        when(col("saved_cursor_at") <= upper_bound, "kept")
        .when(isnotnull("saved_cursor_at"), "rewound")
        .when(isnotnull("stored_high_at"), "rebuilt")
        .otherwise("initial")
    )
    joined_df = (
        scopes_df.select(scope_col)
        .distinct()
        .join(saved_df, scope_col, "left")
        .join(watermarks_df, scope_col, "left")
    )
    return joined_df.withColumns(
        {"cursor_at": least("saved_cursor_at", upper_bound), "cursor_action": action}
    )


def get_cursor_ranges_by_run(
    df: DataFrame,
    state_df: DataFrame | None,
    scope_col: str,
    cursor_col: str,
    initial: datetime,
) -> DataFrame:
    """Return each scope's ``start_value`` and ``end_value`` for every ``run_no`` in which it has records.

    Records older than the cursor cannot advance it, so the cursor is a running maximum and all runs are computed
    at once. Saved cursors have a null ``run_no`` and sort first. The window covers one row per scope and run.
    """
    cursors_df = df.select(
        scope_col, "run_no", col(quoted(cursor_col)).alias("cursor_at")
    )
    if state_df is not None:
        cursors_df = cursors_df.unionByName(
            state_df.select(scope_col, "cursor_at"), allowMissingColumns=True
        )
    prior_runs_window = (
        Window.partitionBy(scope_col)
        .orderBy("run_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    saved_cursor = coalesce(
        F.max(expr("if(run_no IS NULL, peak, NULL)")).over(prior_runs_window),
        utc_timestamp_literal(initial),
    )
    return (
        cursors_df.groupBy(scope_col, "run_no")
        .agg(F.max("cursor_at").alias("peak"))
        .withColumn(
            "start_value", greatest(saved_cursor, F.max("peak").over(prior_runs_window))
        )
        .where("run_no IS NOT NULL")
        .select(
            scope_col,
            "run_no",
            "start_value",
            greatest("start_value", "peak").alias("end_value"),
        )
    )
