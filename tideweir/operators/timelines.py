"""Skew-resistant window operations that never process all rows of a key in one task.

A plain window sorts all rows of a key in one task. Here each key is first partitioned into time
slices, such as hours. Only the boundary rows (the first and last of each slice) are then
processed across slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from tideweir.functions.times import hour_start
from tideweir.operators.joins import lookup_join_null_safe

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINERS = {
    "sum": lambda a, b: coalesce(a + b, a, b, lit(0)),
    "min": least,
    "max": greatest,
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows of the same key that strictly precede or follow the current row.

    Over an empty frame, the sum is 0 and the minimum and maximum are null.
    """

    aggregate: Literal["sum", "min", "max"]
    value: Column
    over: Literal["earlier", "later"] = "earlier"


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``key``, ordered by ``order_by`` and split into slices by ``slice_by``.

    ``slice_by`` must be non-null and non-decreasing with respect to ``order_by``.
    """

    key: Sequence[str]
    order_by: Sequence[str]
    slice_by: Column

    @classmethod
    def hourly(cls, key: Sequence[str], time_col: str, *tie_breakers: str) -> Timeline:
        """Create a timeline ordered by a timestamp column and sliced by hour."""
        return cls(key, [time_col, *tie_breakers], hour_start(time_col))

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of the given columns from the preceding row (null for a key's first row)."""
        value = struct(*columns)
        slice_window = Window.partitionBy(*self.key, "_slice").orderBy(*self.order_by)
        # Interior rows stay partitioned by slice, while all boundary rows of a key share one partition.
        boundary_window = Window.partitionBy(*self.key, "_inner_slice").orderBy(
            *self.order_by
        )
        return (
            df.withColumn("_slice", self.slice_by)
            .withColumns(
                {
                    "previous": lag(value).over(slice_window),
                    "_next": lead("_slice").over(slice_window),
                }
            )
            .withColumn(
                "_inner_slice", expr("CASE WHEN previous IS NOT NULL THEN _next END")
            )
            .withColumn(
                "previous", coalesce("previous", lag(value).over(boundary_window))
            )
            .drop("_slice", "_next", "_inner_slice")
        )

    def with_running(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate.

        The first row of each slice holds the slice's partial aggregate. The partials of the preceding
        or following slices are aggregated and then combined with each row's result within its slice.
        """
        slice_window = Window.partitionBy(*self.key, "_slice")
        boundary_window = Window.partitionBy(*self.key, "_inner_slice")
        within_slice, cross_slice, combined = {}, {}, {}
        for name, spec in aggregates.items():
            agg_fn = _AGGREGATES[spec.aggregate]
            combine_fn = _COMBINERS[spec.aggregate]
            partial_col = f"_carried_{name}"
            within_slice[name] = agg_fn(spec.value).over(
                _build_exclusive_frame(slice_window, self.order_by, spec)
            )
            within_slice[partial_col] = when(
                isnull("_inner_slice"), agg_fn(spec.value).over(slice_window)
            )
            cross_slice[partial_col] = agg_fn(partial_col).over(
                _build_exclusive_frame(boundary_window, ["_slice"], spec)
            )
            combined[name] = combine_fn(
                col(name), F.max(partial_col).over(slice_window)
            )
        is_interior = row_number().over(slice_window.orderBy(*self.order_by)) > 1
        return (
            df.withColumn("_slice", self.slice_by)
            .withColumn("_inner_slice", when(is_interior, col("_slice")))
            .withColumns(within_slice)
            .withColumns(cross_slice)
            .withColumns(combined)
            .drop("_slice", "_inner_slice", *cross_slice)
        )


def _build_exclusive_frame(
    window: WindowSpec, order_by: Sequence[str], spec: RunningAggregate
) -> WindowSpec:
    """Exclude the current row. Reverse the sort for later rows, as unbounded-following frames are not linear-time."""
    direction = asc if spec.over == "earlier" else desc
    return window.orderBy(*map(direction, order_by)).rowsBetween(
        Window.unboundedPreceding, -1
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    event_time: str,
    version_order: Sequence[str],
) -> DataFrame:
    """Add ``version`` to each event: a struct of the version effective at the event time, or null if there is none.

    ``version_order`` lists the version's timestamp column followed by any tie-breakers. The versions
    are unioned with the distinct event timestamps and forward-filled, which avoids a range join and
    lets any number of events share a timestamp. ``events`` is read twice.
    """
    version_cols = [
        *version_order,
        *(name for name in versions.columns if name not in (*key, *version_order)),
    ]
    changes = versions.select(
        *key,
        col(version_order[0]).alias(event_time),
        struct(*version_cols).alias("_change"),
    )
    timeline_df = (
        events.select(*key, event_time)
        .unionByName(changes, allowMissingColumns=True)
        .where(isnotnull(event_time))
        .groupBy(*key, event_time)
        .agg(F.max("_change").alias("_change"))
    )
    effective_versions = (
        Timeline.hourly(key, event_time)
        .with_running(timeline_df, _earlier=RunningAggregate("max", col("_change")))
        .select(*key, event_time, greatest("_change", "_earlier").alias("version"))
    )
    return lookup_join_null_safe(events, effective_versions, [*key, event_time], "left")
