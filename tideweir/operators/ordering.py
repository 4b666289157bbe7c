"""Global ordering and pagination of large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from tideweir.operators.joins import lookup_join
from tideweir.session import materialize

# Pages that end within this many rows use a per-partition top-N. Later pages require a full sort.
MAX_TOP_ROWS = 10_000

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], name: str = "sort_pos"
) -> DataFrame:
    """Add a 1-based global row number in the given order, without moving all rows to a single partition.

    Rows are range-partitioned, numbered within each partition and offset by the sizes of the preceding
    partitions. Range bounds are sampled, so the sorted rows are materialized before they are counted.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_serial", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", shiftright("_serial", _ROW_INDEX_BITS))
    # This unpartitioned window processes only one row per range partition.
    preceding_row_count = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        sorted_df.groupBy("_range")
        .count()
        .select("_range", preceding_row_count.alias("_offset"))
    )
    row_number = (
        col("_offset") + col("_serial").bitwiseAND((1 << _ROW_INDEX_BITS) - 1) + 1
    )
    return (
        lookup_join(sorted_df, offsets, "_range")
        .withColumn(name, row_number)
        .drop("_range", "_serial", "_offset")
    )


def sort_by_cursor(
    df: DataFrame, cursor: str, key: str, direction: str = "desc", per_page: int = 100
) -> DataFrame:
    """Add ``sort_pos`` and ``page_no``, ordering by ``cursor`` (nulls last) with ``key`` as the tiebreaker."""
    if direction not in ("asc", "desc"):
        raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
    cursor_order = (
        desc_nulls_last(cursor) if direction == "desc" else asc_nulls_last(cursor)
    )
    numbered_df = with_global_row_number(df, [cursor_order, asc(key)])
    return numbered_df.withColumn(
        "page_no", expr(f"(sort_pos - 1) div {per_page:d} + 1")
    )


def get_page(
    df: DataFrame, order_by: Sequence[Column], page: int, per_page: int = 100
) -> DataFrame:
    """Return one page of the sorted rows, with a 1-based ``page_pos``. ``order_by`` must not produce ties."""
    if page < 1 or per_page < 1:
        raise ValueError("page and per_page start at 1")
    offset = (page - 1) * per_page
    page_end = page * per_page
    if page_end <= MAX_TOP_ROWS:
        top_df = df.orderBy(*order_by).limit(page_end)
        numbered_df = top_df.withColumn(
            "page_pos", F.row_number().over(Window.orderBy(*order_by))
        )
    else:
        numbered_df = with_global_row_number(df, order_by, "page_pos")
    page_df = numbered_df.withColumn("page_pos", col("page_pos") - offset).where(
        f"page_pos BETWEEN 1 AND {per_page}"
    )
    return page_df.withColumn("page_pos", col("page_pos").cast("int"))
