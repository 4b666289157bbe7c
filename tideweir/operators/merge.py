"""Deduplication and upserts by primary key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from tideweir.functions.text import quoted, sql_string
from tideweir.operators.evolution import evolve_schema
from tideweir.session import estimate_size_bytes

# Minimum size of the stored key column for range pruning to apply, and the maximum number of ranges to filter on.
NARROW_FROM_BYTES = 8 << 20
MAX_KEY_RANGES = 256


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire row with the greatest ``order_by`` values (nulls sort first).

    This is an aggregation, so each task reduces its own rows before the shuffle and heavily
    duplicated keys do not cause skew. ``aggregates`` are computed over all rows of each key
    and added as columns.
    """
    non_key_columns = [quoted(name) for name in df.columns if name not in key]
    latest_row = max_by(struct(*non_key_columns), struct(*map(quoted, order_by))).alias(
        "_winner"
    )
    return (
        df.groupBy(*map(quoted, key))
        .agg(latest_row, *(column.alias(name) for name, column in aggregates.items()))
        .select(
            *(
                quoted(name) if name in key else f"_winner.{quoted(name)}"
                for name in df.columns
            ),
            *aggregates,
        )
    )


def get_latest_per_run(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], runs: Sequence[int]
) -> DataFrame:
    """Apply :func:`get_latest_per_key` within each of ``runs`` (ascending ``run_no`` values) in a single shuffle.

    Adds ``_run_before`` and ``_run_after``: the previous and next run that contain the key, or null.
    """
    non_key_sql = ", ".join(quoted(name) for name in df.columns if name not in key)
    latest_row_sql = (
        f"max_by(struct({non_key_sql}), struct({', '.join(map(quoted, order_by))}))"
    )
    latest_per_run_sql = ", ".join(
        f"{latest_row_sql} FILTER (WHERE run_no = {run_no})" for run_no in runs
    )
    return (
        df.groupBy(*map(quoted, key))
        .agg(expr(f"array_compact(array({latest_per_run_sql})) AS _winners"))
        .selectExpr(
            *map(quoted, key),
            "_winners.run_no AS _runs",
            "posexplode(_winners) AS (_n, _winner)",
        )
        .selectExpr(
            *(
                quoted(name) if name in key else f"_winner.{quoted(name)}"
                for name in df.columns
            ),
            "get(_runs, _n - 1) AS _run_before",
            "get(_runs, _n + 1) AS _run_after",
        )
    )


def require_non_null_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Fail the job on a null key. Null keys never match, so every merge would insert the row again."""
    return df.withColumns(
        {
            name: coalesce(col(quoted(name)), raise_error(f"null in key column {name}"))
            for name in key
        }
    )


def merge_upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``target``: replace matching rows, insert new keys and keep the rest.

    A batch row replaces the entire target row, even if it is older or contains nulls. ``batch`` must be
    unique by key (see :func:`get_latest_per_key`); its schema may differ from the target's.
    """
    unchanged_df = target.join(
        batch.select(*map(quoted, key)), list(key), "left_anti"
    ).select(*map(quoted, target.columns))
    return evolve_schema(unchanged_df, require_non_null_key(batch, key), key)


def prune_by_key_ranges(target: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Prune ``target`` to a superset of the rows whose ``column`` value occurs in ``batch``.

    The batch's values are covered by a few range predicates, which are pushed down to the Parquet scan. For files
    sorted by key, only pages within those ranges are read, so a small batch stays cheap regardless of table size.
    """
    column_sql = quoted(column)
    is_integer = isinstance(batch.schema[column].dataType, IntegralType)
    supports_pruning = is_integer or batch.schema[column].dataType == StringType()
    if (
        not supports_pruning
        or estimate_size_bytes(target.select(column_sql)) < NARROW_FROM_BYTES
    ):
        return target
    bounds = [F.min(column_sql), F.max(column_sql)]
    [(min_key, max_key)] = ranges = batch.agg(*bounds).collect()
    if min_key is None:
        return target.limit(0)
    if is_integer and min_key < max_key:
        bucket_width = (max_key - min_key) // MAX_KEY_RANGES + 1
        ranges = (
            batch.groupBy(expr(f"({column_sql} - {min_key}BD) div {bucket_width}"))
            .agg(*bounds)
            .collect()
        )
    to_literal = str if is_integer else sql_string
    predicates = [
        f"{column_sql} >= {to_literal(lower)} AND {column_sql} <= {to_literal(upper)}"
        for *_, lower, upper in ranges
    ]
    # Combine the predicates into a balanced OR tree to limit the optimizer's recursion depth.
    while len(predicates) > 1:
        predicates = [*predicates[2:], f"({predicates[0]} OR {predicates[1]})"]
    return target.where(predicates[0])


def matching(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``target`` whose key is in ``batch``. ``batch`` is read several times.

    Filtering the large side first lets Spark broadcast a batch it knows to be small, so the table gets a
    pruned scan (see :func:`prune_by_key_ranges`) and no shuffle. A large batch falls back to a shuffle join.
    """
    return prune_by_key_ranges(target, batch, key[0]).join(
        batch.select(*map(quoted, key)), list(key), "left_semi"
    )


def filter_new_keys(
    batch: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``target``. ``batch`` is read several times."""
    return batch.join(
        matching(target, batch, key).select(*map(quoted, key)), list(key), "left_anti"
    )


def plan_merge(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    version_columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``merge_action`` to each batch row: ``inserted``, ``replaced`` or ``skipped``.

    A row is skipped only if ``version_columns`` are given and the target row has a higher version.
    """
    row_version = struct(lit(0), *map(quoted, version_columns))
    stored_versions = matching(target, batch, key).select(
        *map(quoted, key), row_version.alias("_stored_version")
    )
    action = (
        when(col("_stored_version").isNull(), "inserted")
        .when(row_version >= col("_stored_version"), "replaced")
        .otherwise("skipped")
    )
    return (
        batch.join(stored_versions, list(key), "left")
        .withColumn("merge_action", action)
        .drop("_stored_version")
    )
