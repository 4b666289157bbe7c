"""Data quality checks and column profiles for the raw tables, to be run before the models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tideweir.operators.projections import union_with_source
from tideweir.operators.quality import (
    check_reference,
    check_rows,
    check_unique,
    profile_columns,
)
from tideweir.tracker.tables import InputTables


def dataset_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows failing the not-null, accepted-value, timestamp order, uniqueness and foreign key checks."""
    tables = InputTables(spark, data_dir)
    issues_df = tables["issues"]
    comments_df = tables["issue_comments"]
    labels_df = tables["issues__labels"]
    issue_failure_conditions = {
        "issue_created_filled": "created_at IS NULL",
        "issue_state_accepted": "state IS NULL OR state NOT IN ('open', 'closed')",
        "issue_time_order": "closed_at < created_at OR updated_at < created_at",
    }
    checks = [
        check_rows(issues_df, issue_failure_conditions),
        check_reference(
            "issue_has_repository",
            issues_df,
            "repo_id",
            tables["repositories"],
            "repo_id",
        ),
        check_reference(
            "comment_has_issue", comments_df, "_issues_id", issues_df, "id"
        ),
        check_unique(
            "comment_not_double_posted",
            comments_df,
            ["_issues_id", "user__id", "created_at", "body"],
        ),
        check_reference("label_has_issue", labels_df, "_parent_id", issues_df, "id"),
        check_unique("label_once_per_issue", labels_df, ["_parent_id", "id"]),
        check_reference(
            "assignee_has_issue",
            tables["issues__assignees"],
            "_parent_id",
            issues_df,
            "id",
        ),
    ]
    return reduce(DataFrame.union, checks)


def reconcile_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return threads that need refetching because their stored comment count differs from the API's count."""
    tables = InputTables(spark, data_dir)
    reported_counts_df = tables["issues"].selectExpr(
        "id AS issue_id", "comments AS n_reported", "true AS has_parent"
    )
    stored_counts_df = (
        tables["issue_comments"]
        .groupBy("_issues_id")
        .count()
        .toDF("issue_id", "n_stored")
    )
    finding_expr = """CASE WHEN has_parent IS NULL THEN 'no_parent' WHEN n_reported IS NULL THEN 'no_counter'
                      WHEN n_stored < n_reported THEN 'too_few' WHEN n_stored > n_reported THEN 'too_many' END"""
    return (
        reported_counts_df.join(stored_counts_df, "issue_id", "full")
        .fillna(0, "n_stored")
        .select(
            "issue_id", "n_reported", "n_stored", expr(finding_expr).alias("finding")
        )
        .where("finding IS NOT NULL")
    )


def profile_stored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and string lengths for every column of the issue and comment tables."""
    tables = InputTables(spark, data_dir)
    profiles = {
        table: profile_columns(tables.with_all_columns(table))
        for table in ("issues", "issue_comments")
    }
    return union_with_source(profiles, "table_name")
