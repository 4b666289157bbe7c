"""Change history derived from record versions: validity periods, array diffs and change feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from tideweir.operators.merge import matching
from tideweir.operators.timelines import RunningAggregate, Timeline


def build_validity_periods(
    versions_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    tracked: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 history, with one row per period in which a key's ``tracked`` columns are unchanged.

    ``versions_df`` must be unique by key and timestamp. Adds ``version_no``, ``valid_from`` and the
    exclusive ``valid_to``, which is null for the current period.
    """
    timeline = Timeline.hourly(key_cols, time_col)
    lagged_df = timeline.with_previous(
        versions_df.select(*key_cols, time_col, *tracked), *tracked
    )
    changes_df = lagged_df.where(~col("previous").eqNullSafe(struct(*tracked))).drop(
        "previous"
    )
    periods_df = timeline.with_running(
        changes_df,
        n_earlier=RunningAggregate("sum", lit(1)),
        valid_to=RunningAggregate("min", col(time_col), over="later"),
    )
    version_no = (col("n_earlier") + 1).cast("int").alias("version_no")
    return periods_df.select(
        *key_cols, version_no, *tracked, col(time_col).alias("valid_from"), "valid_to"
    )


def diff_array_versions(
    versions_df: DataFrame, key_cols: Sequence[str], time_col: str, array_col: str
) -> DataFrame:
    """Return one row per ``member`` ``added`` to or ``removed`` from an array since the previous version."""
    diff_template = """concat(
        transform(array_except({0}, previous.{0}), member -> struct(member, 'added' AS change_type)),
        transform(array_except(previous.{0}, {0}), member -> struct(member, 'removed' AS change_type)))"""
    return (
        Timeline.hourly(key_cols, time_col)
        .with_previous(versions_df.select(*key_cols, time_col, array_col), array_col)
        .selectExpr(
            *key_cols,
            time_col,
            f"inline({diff_template.format(array_col)}) AS (member, change_type)",
        )
        .where("member IS NOT NULL")
    )


def build_change_feed(
    source_df: DataFrame, target_df: DataFrame, key_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Return new and updated source rows, with ``change_type`` set to ``insert`` or ``update``.

    ``source_df`` must be unique by key and ``run_no``, and is read twice. An update must be strictly newer
    than the target row and all source rows for that key from earlier runs.
    """
    existing_df = matching(target_df, source_df, key_cols).select(
        *key_cols, col(time_col).alias("_stored_time")
    )
    prior_runs_window = (
        Window.partitionBy(*key_cols)
        .orderBy("run_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_watermark = greatest("_stored_time", F.max(time_col).over(prior_runs_window))
    change_type = when(high_watermark.isNull(), "insert").when(
        col(time_col) > high_watermark, "update"
    )
    return (
        source_df.join(existing_df, list(key_cols), "left")
        .withColumn("change_type", change_type)
        .where("change_type IS NOT NULL")
        .drop("_stored_time")
    )
