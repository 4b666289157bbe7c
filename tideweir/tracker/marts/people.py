"""Data marts for users and their activity."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    lead,
    least,
    months_between,
    row_number,
)

from tideweir.functions.times import period_start, utc_timestamp_literal
from tideweir.operators.joins import lookup_join
from tideweir.tracker.source import STORED_AS_OF
from tideweir.tracker.tables import IS_HUMAN, InputTables

_POST_COUNTS = (
    "count_if(is_issue) AS n_issues",
    "count_if(NOT is_issue) AS n_comments",
)
_POST_TOTALS = ("sum(n_issues) AS n_issues", "sum(n_comments) AS n_comments")


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per user id from issue and comment authors, using the most recently seen login as current."""
    login_activity = (
        InputTables(spark, data_dir)
        .posts()
        .where("user__id IS NOT NULL")
        .groupBy(
            col("user__id").alias("user_id"),
            col("user__login").alias("login"),
            "repo_id",
        )
        .agg(
            *map(expr, _POST_COUNTS),
            expr("bool_or(user__type <=> 'Bot') AS is_bot"),
            F.min("created_at").alias("first_seen_at"),
            F.max("updated_at").alias("last_seen_at"),
        )
    )
    recency_sort_key = (
        "struct(last_seen_at IS NULL, TIMESTAMP_NTZ '1970-01-01' - last_seen_at, login)"
    )
    return login_activity.groupBy("user_id").agg(
        expr(
            f"min_by(login, {recency_sort_key}) FILTER (WHERE login IS NOT NULL) AS current_login"
        ),
        count_distinct("login").alias("n_logins"),
        bool_or("is_bot").alias("is_bot"),
        *map(expr, _POST_TOTALS),
        count_distinct("repo_id").alias("n_repos"),
        F.min("first_seen_at").alias("first_seen_at"),
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly issue, comment and exact distinct user counts by repository, by owner and overall."""
    tables = InputTables(spark, data_dir)
    levels_sql = "stack(3, 'repository', string(repo_id), 'owner', coalesce(owner_login, '(unknown)'), 'all', 'all')"
    return (
        tables.posts()
        .where("created_at IS NOT NULL")
        .groupBy(
            "repo_id",
            period_start("created_at", "month").alias("month_start"),
            "user__id",
        )
        .agg(*map(expr, _POST_COUNTS))
        .join(tables["repositories"], "repo_id", "left")
        .selectExpr("*", f"{levels_sql} AS (rollup_level, group_key)")
        .groupBy("rollup_level", "group_key", "month_start")
        .agg(*map(expr, _POST_TOTALS), count_distinct("user__id").alias("n_users"))
    )


def top_commenters(spark: SparkSession, data_dir: str, *, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most active human commenters per repository, with their share of its human comments.

    Spark applies the per-repository rank limit within each task before shuffling for the window.
    """
    comments = InputTables(spark, data_dir)["issue_comments"].where(IS_HUMAN)
    rank_window = Window.partitionBy("repo_id").orderBy(desc("n_comments"), "user_id")
    return (
        comments.groupBy("repo_id", col("user__id").alias("user_id"))
        .agg(
            expr("count(*) AS n_comments"),
            count_distinct("_issues_id").alias("n_threads"),
        )
        .withColumn("rank_no", row_number().over(rank_window))
        .where(col("rank_no") <= top_n)
        .join(comments.groupBy("repo_id").count(), "repo_id")
        .selectExpr(
            "repo_id",
            "rank_no",
            "user_id",
            "n_comments",
            "n_threads",
            "n_comments / count AS comment_share",
        )
    )


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention, with cohorts defined by the month of a user's first post in a repository."""
    posts = (
        InputTables(spark, data_dir)
        .posts()
        .where(f"{IS_HUMAN} AND created_at IS NOT NULL")
    )
    active_months = posts.select(
        "repo_id", "user__id", period_start("created_at", "month").alias("month")
    ).distinct()
    # Both windows have one row per month per partition. A cohort peaks in its first month, so the max is its size.
    return (
        active_months.withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("repo_id", "user__id")),
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(expr("count(*) AS n_active"))
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_month"))
        )
        .selectExpr("*", "n_active / cohort_size AS retention")
    )


def rolling_active_users(
    spark: SparkSession, data_dir: str, *, periods: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Compute exact distinct active users for each day over trailing windows (1, 7 and 30 days by default).

    Each day a user posts emits a +1 delta, followed by a -1 when that day leaves the window or the
    user is next active, whichever comes first. A running sum of the deltas avoids exploding each user
    into one row per covered day, and both window specs process at most one row per day.
    """
    posts = (
        InputTables(spark, data_dir)
        .posts()
        .selectExpr("user__id", "cast(created_at AS date) AS day")
        .dropna()
    )
    active_days = posts.distinct().withColumn(
        "next_day", lead("day").over(Window.partitionBy("user__id").orderBy("day"))
    )
    expirations_sql = ", ".join(
        f"least(next_day, day + {days}), {days}" for days in periods
    )
    daily_deltas = (
        active_days.selectExpr(
            f"stack({len(periods) + 1}, day, 0, {expirations_sql}) AS (day, leaves)"
        )
        .groupBy("day")
        .agg(
            expr("bool_or(leaves = 0) AS has_posts"),
            *(
                expr(f"count_if(leaves = 0) - count_if(leaves = {days}) AS step_{days}")
                for days in periods
            ),
        )
    )
    day_window = Window.orderBy("day")
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rolling_counts = {
        f"n_users_{days}d": F.sum(f"step_{days}").over(day_window) for days in periods
    }
    valid_until = least(
        lead("day").over(day_window) - 1,
        expr("max(if(has_posts, day, NULL))").over(unbounded_window),
    )
    return (
        daily_deltas.withColumns({**rolling_counts, "holds_until": valid_until})
        .where("day <= holds_until")
        .selectExpr(
            "explode(sequence(day, holds_until)) AS activity_date", *rolling_counts
        )
    )


def assignee_workload(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = STORED_AS_OF,
    idle_days: int = 30,
) -> DataFrame:
    """Return each assignee's open and idle issue counts, and their workload with shared issues split evenly."""
    tables = InputTables(spark, data_dir)
    assignments = (
        tables["issues__assignees"]
        .selectExpr("_parent_id AS id", "id AS user_id")
        .dropna()
        .distinct()
    )
    open_issues = (
        tables["issues"].where("state = 'open'").select("id", "repo_id", "updated_at")
    )
    assigned_issues = open_issues.join(
        assignments.groupBy("id").agg(expr("count(*) AS n_assignees")), "id"
    )
    return (
        lookup_join(assignments, assigned_issues, "id")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS n_open"),
            count_distinct("repo_id").alias("n_repos"),
            count_if(
                col("updated_at")
                < utc_timestamp_literal(as_of - timedelta(days=idle_days))
            ).alias("n_idle"),
            expr("sum(1 / n_assignees) AS shared_load"),
            expr("min(struct(updated_at, id)).id AS idlest_issue_id"),
        )
    )
