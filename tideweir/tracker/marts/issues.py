"""Data marts for issues, milestones and labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    expr,
    isnotnull,
    lead,
    posexplode,
)

from tideweir.functions.text import normalize_ascii_key
from tideweir.functions.times import (
    period_start,
    seconds_between,
    utc_timestamp_literal,
)
from tideweir.operators.joins import lookup_join
from tideweir.operators.merge import get_latest_per_key
from tideweir.operators.quantiles import exact_percentiles
from tideweir.session import materialize
from tideweir.tracker.source import STORED_AS_OF
from tideweir.tracker.tables import IS_HUMAN, InputTables


def issue_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per issue with its repository, labels, assignees and comment statistics.

    Each child table is aggregated to one row per issue first to avoid join fan-out.
    """
    tables = InputTables(spark, data_dir)

    def collect_child_values(table: str, column: str) -> DataFrame:
        ordered_values = expr(
            f"sort_array(collect_list(struct(_pos, {column}))).{column} AS {column}s"
        )
        return (
            tables[table]
            .dropna(subset=column)
            .groupBy(col("_parent_id").alias("id"))
            .agg(ordered_values)
        )

    comment_stats = (
        tables["issue_comments"]
        .groupBy(col("_issues_id").alias("id"))
        .agg(
            expr("count(*) AS n_comments"),
            count_distinct("user__id").alias("n_commenters"),
            F.max("created_at").alias("last_comment_at"),
        )
    )
    return (
        tables["issues"]
        .join(tables["repositories"], "repo_id", "left")
        .join(collect_child_values("issues__labels", "name"), "id", "left")
        .join(collect_child_values("issues__assignees", "login"), "id", "left")
        .join(comment_stats, "id", "left")
        .selectExpr(
            "id",
            "repo_name",
            "number",
            "title",
            "state",
            "pull_request__url IS NOT NULL AS is_pull_request",
            "coalesce(names, array()) AS label_names",
            "coalesce(logins, array()) AS assignee_logins",
            "coalesce(n_comments, 0) AS n_comments",
            "coalesce(n_commenters, 0) AS n_commenters",
            "last_comment_at",
        )
    )


def weekly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, closed and still-open issues per repository and week, including weeks with no activity."""
    issues = InputTables(spark, data_dir)["issues"].where(
        "coalesce(closed_at, created_at) >= created_at"
    )
    event_weeks = array(
        period_start("created_at", "week"), period_start("closed_at", "week")
    )
    weekly_counts = (
        issues.select("repo_id", posexplode(event_weeks).alias("is_closing", "week"))
        .where("week IS NOT NULL")
        .groupBy("repo_id", "week")
        .agg(
            expr("sum(1 - is_closing) AS n_opened"), expr("sum(is_closing) AS n_closed")
        )
    )
    # Window partitions hold only one row per active week. The backlog is then forward-filled into inactive weeks.
    week_window = Window.partitionBy("repo_id").orderBy("week")
    return (
        weekly_counts.withColumn(
            "n_backlog", expr("sum(n_opened - n_closed)").over(week_window)
        )
        .withColumn("last_week", coalesce(lead("week").over(week_window) - 7, "week"))
        .selectExpr(
            "*", "explode(sequence(week, last_week, INTERVAL 7 DAYS)) AS week_start"
        )
        .selectExpr(
            "repo_id",
            "week_start",
            "if(week_start = week, n_opened, 0) AS n_opened",
            "if(week_start = week, n_closed, 0) AS n_closed",
            "n_backlog",
        )
    )


def first_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's time to first reply from a human other than its author, or null if there is none."""
    tables = InputTables(spark, data_dir)
    issues = (
        tables["issues"]
        .where("pull_request__url IS NULL AND created_at IS NOT NULL")
        .selectExpr(
            "id AS issue_id",
            "repo_id",
            "user__id AS author_id",
            "created_at AS opened_at",
        )
    )
    first_replies = (
        tables["issue_comments"]
        .where(IS_HUMAN)
        .selectExpr(
            "_issues_id AS issue_id",
            "created_at",
            "id AS reply_id",
            "user__id AS responder_id",
        )
        .join(issues, "issue_id")
        .where("created_at >= opened_at AND responder_id IS DISTINCT FROM author_id")
        .groupBy("issue_id")
        .agg(expr("min(struct(created_at, reply_id, responder_id)) AS reply"))
    )
    wait_seconds = seconds_between("opened_at", "reply.created_at").alias(
        "wait_seconds"
    )
    return issues.join(first_replies, "issue_id", "left").select(
        "issue_id", "repo_id", "reply.reply_id", "reply.responder_id", wait_seconds
    )


def time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact p50 and p90 time to close per repository, for issues and pull requests separately."""
    closed = InputTables(spark, data_dir)["issues"].where(
        "state = 'closed' AND closed_at >= created_at"
    )
    durations = closed.select(
        "repo_id",
        isnotnull("pull_request__url").alias("is_pull_request"),
        seconds_between("created_at", "closed_at").alias("seconds"),
    )
    summary = exact_percentiles(
        durations,
        ["repo_id", "is_pull_request"],
        "seconds",
        {"p50_seconds": 50, "p90_seconds": 90},
    )
    return summary.withColumnsRenamed({"n_values": "n_closed", "mean": "mean_seconds"})


def milestone_progress(
    spark: SparkSession, data_dir: str, *, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Return each milestone's progress and whether it is overdue at ``as_of``.

    Milestone attributes come from its most recently updated issue.
    """
    issues = InputTables(spark, data_dir)["issues"].where("milestone__id IS NOT NULL")
    issues = issues.withColumnRenamed("milestone__id", "milestone_id")
    milestone_versions = issues.selectExpr(
        "milestone_id",
        "repo_id",
        "milestone__title AS title",
        "milestone__due_on AS due_on",
        "updated_at",
        "id",
    )
    milestones = get_latest_per_key(
        milestone_versions, ["milestone_id"], ["updated_at", "id"]
    ).drop("updated_at", "id")
    is_overdue = (col("due_on") < utc_timestamp_literal(as_of)) & (
        col("n_closed") < col("n_issues")
    )
    return (
        lookup_join(
            issues.select("milestone_id", "state", "closed_at"),
            milestones,
            "milestone_id",
        )
        .groupBy(*milestones.columns)
        .agg(
            expr("count(*) AS n_issues"),
            expr("count_if(state = 'closed') AS n_closed"),
            expr("count_if(state = 'closed' AND closed_at > due_on) AS n_closed_late"),
        )
        .withColumn("is_overdue", is_overdue.eqNullSafe(True))
    )


def label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring label pairs with their ``lift``, the ratio of observed to expected co-occurrence.

    Issues are pre-aggregated by label set, so pairs are generated once per distinct set rather than
    once per issue. Every generated pair appears in the result.
    """
    labels = InputTables(spark, data_dir)["issues__labels"].select(
        "_parent_id", normalize_ascii_key("name").alias("label")
    )
    labels_per_issue = (
        labels.where("label != ''")
        .groupBy("_parent_id")
        .agg(expr("sort_array(collect_set(label)) AS labels"))
    )
    label_sets = materialize(labels_per_issue.groupBy("labels").count())
    label_counts = (
        label_sets.selectExpr("explode(labels) AS label", "count")
        .groupBy("label")
        .agg(F.sum("count"))
    )
    pairs = (
        label_sets.selectExpr("*", "posexplode(labels) AS (pos, label_a)")
        .selectExpr(
            "label_a",
            "explode(slice(labels, pos + 2, size(labels))) AS label_b",
            "count",
        )
        .groupBy("label_a", "label_b")
        .agg(F.sum("count").alias("n_both"))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, label_counts.toDF(f"label_{side}", f"n_{side}"), f"label_{side}"
        )
    n_issues = label_sets.agg(F.sum("count")).scalar()
    lift = expr("double(n_both)") * n_issues / expr("double(n_a) * n_b")
    return pairs.select(
        "label_a", "label_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )
