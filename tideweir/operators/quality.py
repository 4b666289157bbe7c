"""Data quality checks and column profiling for stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, stack
from pyspark.sql.types import StringType

from tideweir.functions.text import quoted, sql_string
from tideweir.operators.compare import to_comparison_key


def check_rows(df: DataFrame, failure_predicates: Mapping[str, str]) -> DataFrame:
    """Return ``check_name``, ``n_rows`` and ``n_failed`` for each named SQL predicate, using a single scan."""
    results_sql = ", ".join(
        f"struct({sql_string(name)}, count(*), count_if({predicate}))"
        for name, predicate in failure_predicates.items()
    )
    return df.selectExpr(f"array({results_sql}) AS results").selectExpr(
        "inline(results) AS (check_name, n_rows, n_failed)"
    )


def check_unique(check_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check uniqueness on ``columns``: all but one row of each duplicate group fail. Rows with a null in any of them pass."""
    all_non_null = expr(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
    )
    comparison_keys = (
        to_comparison_key(col(quoted(column)), df.schema[column].dataType)
        for column in columns
    )
    return _summarize_check(
        check_name,
        df.groupBy(all_non_null.alias("is_filled"), *comparison_keys).count(),
        "if(is_filled, count - 1, 0)",
    )


def check_reference(
    check_name: str,
    df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Check referential integrity: a row fails if ``foreign_key`` matches no ``parent_key``, which must be unique."""
    key_counts = df.groupBy(col(quoted(foreign_key)).alias("wanted")).count()
    parent_keys_df = parent_df.select(col(quoted(parent_key)).alias("found"))
    return _summarize_check(
        check_name,
        key_counts.join(parent_keys_df, expr("wanted = found"), "left"),
        "if(found IS NULL, count, 0)",
    )


def _summarize_check(
    check_name: str, group_counts: DataFrame, failed_count_sql: str
) -> DataFrame:
    return group_counts.selectExpr(
        f"{sql_string(check_name)} AS check_name",
        "coalesce(sum(count), 0) AS n_rows",
        f"coalesce(sum({failed_count_sql}), 0) AS n_failed",
    )


def count_non_null(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``data_type``, ``n_rows`` and the non-null count ``n_filled`` for each column."""
    counts = df.agg(
        expr("count(*) AS n_rows"),
        array(*map(count, map(quoted, df.columns))).alias("filled"),
    )
    stack_args = ", ".join(
        f"{sql_string(name)}, {sql_string(data_type)}, n_rows, filled[{column_index}]"
        for column_index, (name, data_type) in enumerate(df.dtypes)
    )
    return counts.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, data_type, n_rows, n_filled)"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: ``n_rows``, ``n_null``, exact ``n_distinct``, plus ``n_empty`` and ``max_length`` for strings.

    The table is scanned once and unpivoted to one row per cell. Equal values are aggregated before the shuffle.
    """
    stack_args, metadata_rows = [], []
    for column_index, field in enumerate(df.schema):
        value = col(quoted(field.name))
        is_string = isinstance(field.dataType, StringType)
        length = F.length(value) if is_string else lit(None)
        stack_args += [
            lit(column_index),
            to_comparison_key(value, field.dataType).cast("string"),
            length,
        ]
        metadata_rows.append(f"({column_index}, {sql_string(field.name)}, {is_string})")
    profiles = (
        df.select(
            stack(lit(len(metadata_rows)), *stack_args).alias(
                "column_no", "value", "length"
            )
        )
        .groupBy("column_no", "value", "length")
        .count()
        .groupBy("column_no")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS n_null"),
            expr("count(value) AS n_distinct"),
            expr("sum(count) FILTER (WHERE length = 0) AS n_empty"),
            expr("cast(max(length) AS bigint) AS max_length"),
        )
    )
    # Left join from the column metadata so that an empty table still returns one row per column.
    metadata_df = df.sparkSession.sql(
        f"VALUES {', '.join(metadata_rows)} AS columns (column_no, column_name, is_text)"
    )
    return (
        metadata_df.join(profiles, "column_no", "left")
        .fillna(0, ["n_rows", "n_null", "n_distinct", "n_empty"])
        .selectExpr(
            "column_name",
            "n_rows",
            "n_null",
            "n_distinct",
            "if(is_text, n_empty, NULL) AS n_empty",
            "max_length",
        )
    )
