"""Exact percentiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, shiftright

from tideweir.operators.timelines import RunningAggregate, Timeline

# Each bucket holds at most 2^16 distinct values.
_BUCKET_BITS = 16


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``n_values``, ``mean`` and one column per entry of ``percentiles`` for each group.

    ``value_column`` must be a non-null integer column. Percentile p is the smallest value with at least
    p percent of the group at or below it. Spark's built-in exact percentile holds an entire group in
    memory; this function builds a histogram and computes cumulative counts bucket by bucket.
    """
    histogram = df.groupBy(*by, value_column).agg(expr("count(*) AS n"))
    cumulative_counts = Timeline(
        by, [value_column], shiftright(value_column, _BUCKET_BITS)
    ).with_running(
        histogram,
        n_below=RunningAggregate("sum", col("n")),
        n_above=RunningAggregate("sum", col("n"), over="later"),
    )
    return cumulative_counts.groupBy(*by).agg(
        expr("sum(n) AS n_values"),
        expr(
            f"cast(sum(cast({value_column} AS decimal(19)) * n) AS double) / sum(n) AS mean"
        ),
        *(
            expr(
                f"min({value_column}) FILTER (WHERE 100 * (n_below + n) >= {percent} * (n_below + n + n_above)) AS {name}"
            )
            for name, percent in percentiles.items()
        ),
    )
