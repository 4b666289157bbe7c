"""Graph analytics on comments: mentions between issues and replies between users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_extract

from tideweir.operators.graphs import (
    connected_components,
    resolve_chain_roots,
    page_rank,
)
from tideweir.operators.joins import lookup_join
from tideweir.tracker.tables import IS_HUMAN, InputTables

# In Java regexes, \w, \d and case-insensitive matching with (?i) are ASCII-only.
MENTION_PATTERN = r"(?<!\w)#(\d{1,18})(?!\w)"
DUPLICATE_PATTERN = r"\A(?i)duplicate of #(\d{1,18})(?!\w)"


def issue_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links between issues in the same repository from comment mentions such as ``#12``."""
    tables = InputTables(spark, data_dir)
    numbers_sql = f"array_distinct(cast(regexp_extract_all(body, r'{MENTION_PATTERN}') AS array<bigint>))"
    mentions = (
        _filter_mention_candidates(tables)
        .selectExpr(
            "_issues_id AS source_id", "created_at", f"explode({numbers_sql}) AS number"
        )
        .groupBy("source_id", "number")
        .agg(expr("count(*) AS n_comments"), F.min("created_at").alias("first_seen_at"))
    )
    links = _resolve_mention_targets(mentions, tables["issues"]).where(
        "source_id != target_id"
    )
    return links.select("source_id", "target_id", "n_comments", "first_seen_at")


def linked_issue_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each issue to its connected component in the mention graph, identified by the smallest issue id."""
    members = connected_components(
        issue_references(spark, data_dir).selectExpr(
            "source_id AS src", "target_id AS dst"
        )
    )
    group_sizes = members.groupBy(col("component").alias("group_id")).agg(
        expr("count(*) + 1 AS group_size")
    )
    linked_issues = lookup_join(
        members.toDF("id", "group_id"), group_sizes, "group_id"
    ).unionByName(group_sizes.selectExpr("*", "group_id AS id"))
    return (
        InputTables(spark, data_dir)["issues"]
        .join(linked_issues, "id", "left")
        .selectExpr(
            "id",
            "coalesce(group_id, id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def duplicate_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each issue's latest ``Duplicate of #12`` comment to its root issue; ``root_id`` is null on a cycle."""
    tables = InputTables(spark, data_dir)
    duplicate_mentions = (
        _filter_mention_candidates(tables)
        .where(col("body").rlike(DUPLICATE_PATTERN))
        .groupBy(
            col("_issues_id").alias("source_id"),
            regexp_extract("body", DUPLICATE_PATTERN, 1)
            .try_cast("bigint")
            .alias("number"),
        )
        .agg(F.max("id").alias("comment_id"))
    )
    edges = (
        _resolve_mention_targets(duplicate_mentions, tables["issues"])
        # If several issues share the number, use the highest id, even if that is the source issue itself.
        .groupBy("source_id", "comment_id")
        .agg(F.max("target_id").alias("target_id"))
        .where("source_id != target_id")
        .groupBy(col("source_id").alias("src"))
        .agg(expr("max(struct(comment_id, target_id)).target_id AS dst"))
    )
    return resolve_chain_roots(edges).selectExpr(
        "src AS id", "dst AS duplicate_of", "root AS root_id", "int(n_hops) AS n_hops"
    )


def contributor_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Rank contributors with PageRank over edges from issue authors to commenters, weighted by reply count."""
    tables = InputTables(spark, data_dir)
    authors = (
        tables["issues"]
        .where(IS_HUMAN)
        .selectExpr("id AS _issues_id", "user__id AS src")
    )
    replies = (
        tables["issue_comments"]
        .where(IS_HUMAN)
        .selectExpr("_issues_id", "user__id AS dst")
    )
    edges = (
        replies.join(authors, "_issues_id")
        .where("src != dst")
        .groupBy("src", "dst")
        .agg(expr("count(*) AS weight"))
    )
    return page_rank(edges, iterations).toDF("user_id", "n_helped", "score")


def _filter_mention_candidates(tables: InputTables) -> DataFrame:
    """Return comments containing ``#``, as a cheap prefilter before regex matching."""
    return tables["issue_comments"].where(col("body").contains("#"))


def _resolve_mention_targets(mentions: DataFrame, issues: DataFrame) -> DataFrame:
    """Resolve each ``number`` within the source issue's repository, dropping unmatched mentions."""
    return mentions.join(
        issues.selectExpr("id AS source_id", "repo_id"), "source_id"
    ).join(
        issues.selectExpr("id AS target_id", "repo_id", "number"), ["repo_id", "number"]
    )
