"""Sketch-based approximate aggregations. Each needs one scan, and shuffle size is independent of rows per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
)

from tideweir.functions.times import seconds_between
from tideweir.operators.normalize import json_to_rows
from tideweir.tracker.tables import InputTables

# 2^14 registers give a standard error of 0.8%. Low-cardinality sketches still take only a few bytes.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2000


def approx_active_users(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Estimate distinct commenters per repository and month, with subtotals for each and a grand total.

    HyperLogLog sketches per repository and month are stored in the ``commenter_sketches`` table. All
    other groupings are computed by merging the sketches, without rescanning the comments.
    """
    tables = InputTables(spark, data_dir)
    monthly_sketches = (
        tables["issue_comments"]
        .dropna(subset=["user__id", "created_at"])
        .groupBy("repo_id", date_format("created_at", "yyyy-MM").alias("month"))
        .agg(
            expr("count(*) AS n_comments"),
            hll_sketch_agg("user__id", _HLL_LG_CONFIG_K).alias("users"),
        )
    )
    return (
        tables.dataset(location)
        .replace("commenter_sketches", monthly_sketches)
        .cube("repo_id", "month")
        .agg(
            F.sum("n_comments").alias("n_comments"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
        .selectExpr(
            "coalesce(string(repo_id), 'all') AS repo_key",
            "coalesce(month, 'all') AS month_key",
            "n_comments",
            "approx_users",
        )
    )


def approx_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of ingestion lag (seconds from update to fetch) per resource and run."""
    records = json_to_rows(
        InputTables(spark, data_dir).all_landed(), "updated_at timestamp_ntz"
    ).dropna(subset="updated_at")
    percentiles = (50, 90, 99)
    return (
        records.withColumn("lag", seconds_between("updated_at", "fetched_at"))
        .groupBy("resource_name", "run_no")
        .agg(
            expr("count(*) AS n_records"),
            F.max("lag").alias("max_seconds"),
            percentile_approx(
                "lag", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
            ).alias("lags"),
        )
        .withColumns(
            {f"p{pct}_seconds": col("lags")[i] for i, pct in enumerate(percentiles)}
        )
        .drop("lags")
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find hot keys that cause data skew: repositories, issues and users with at least ``min_share`` of all comments.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count, regardless of row order.
    It is sized for an error of ``min_share / 10``, so no key below 80% of ``min_share`` is reported.
    """
    tolerance = min_share / 10
    n_candidates = math.ceil(1 / (min_share - 2 * tolerance))
    n_counters = math.ceil(3.5 / tolerance)
    sketches_sql = ", ".join(
        f"'{column}', approx_top_k({column}, {n_candidates}, {n_counters})"
        for column in ("repo_id", "_issues_id", "user__id")
    )
    return (
        InputTables(spark, data_dir)["issue_comments"]
        .selectExpr("count(*) AS n_rows", f"map({sketches_sql}) AS sketches")
        .selectExpr("n_rows", "explode(sketches) AS (key_name, candidates)")
        .selectExpr(
            "n_rows", "key_name", "inline(candidates) AS (key_value, approx_count)"
        )
        .where(
            isnotnull("key_value")
            & (col("approx_count") >= (min_share - tolerance) * col("n_rows"))
        )
        .drop("n_rows")
    )
