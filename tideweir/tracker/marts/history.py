"""Issue change history, reconstructed from landed versions because merges overwrite earlier values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tideweir.operators.history import diff_array_versions, build_validity_periods
from tideweir.operators.merge import get_latest_per_key
from tideweir.operators.normalize import json_to_rows
from tideweir.operators.timelines import Timeline, as_of_join
from tideweir.session import materialize
from tideweir.tracker.tables import InputTables


def issue_history(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each issue's state and title to the ``issue_history`` table."""
    tables = InputTables(spark, data_dir)
    versions = _deduplicate_versions(
        tables.issue_versions("state string, title string"), "state", "title"
    )
    periods = build_validity_periods(
        versions, ["id"], "updated_at", tracked=["state", "title"]
    )
    return tables.dataset(location).replace("issue_history", periods)


def label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamped label additions and removals per issue. Versions with a null label array are ignored."""
    records = InputTables(spark, data_dir).issue_versions(
        "labels array<struct<name: string>>"
    )
    versions = _deduplicate_versions(
        records.withColumn("names", col("labels.name")), "names"
    ).where("names IS NOT NULL")
    return diff_array_versions(versions, ["id"], "updated_at", "names").toDF(
        "id", "changed_at", "label_name", "change_type"
    )


def comment_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fetched comment to its issue's version as of the comment's creation time."""
    tables = InputTables(spark, data_dir)
    deliveries = json_to_rows(
        tables["comment_payloads"], "id bigint, created_at timestamp_ntz"
    )
    deliveries = deliveries.select(
        "id", "repo_id", "issue_number", "created_at", "fetch_seq"
    ).dropna()
    comments = materialize(
        get_latest_per_key(deliveries, ["id"], ["fetch_seq"]).drop("fetch_seq")
    )

    columns = ["repo_id", "number AS issue_number", "id", "state", "updated_at"]
    landed = tables.issue_versions("number bigint, state string").where(
        "number IS NOT NULL"
    )
    # Stored rows have a null fetch_seq, so landed versions take precedence when updated_at is tied.
    versions = landed.selectExpr(*columns, "fetch_seq").union(
        tables["issues"].selectExpr(*columns, "NULL")
    )
    joined = as_of_join(
        comments,
        versions,
        ["repo_id", "issue_number"],
        "created_at",
        ["updated_at", "fetch_seq"],
    )
    return joined.selectExpr(
        *comments.columns,
        "version.id AS issue_id",
        "version.state AS issue_state",
        "version.updated_at AS version_at",
    )


def count_state_changes(versions: DataFrame) -> DataFrame:
    """Return each issue's current state, its version, close and reopen counts, and its last state change time."""
    return (
        Timeline.hourly(["id"], "updated_at")
        .with_previous(_deduplicate_versions(versions, "state"), "state")
        .groupBy("id")
        .agg(
            expr("max_by(state, updated_at) AS current_state"),
            expr("count(*) AS n_versions"),
            expr(
                "count_if(previous.state = 'open' AND state = 'closed') AS n_closings"
            ),
            expr(
                "count_if(previous.state = 'closed' AND state = 'open') AS n_reopenings"
            ),
            expr(
                "max(updated_at) FILTER (WHERE previous.state != state) AS last_change_at"
            ),
        )
    )


def _deduplicate_versions(records: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate issue versions on ``id`` and ``updated_at``, keeping the most recently fetched."""
    projected = records.select("id", "updated_at", "fetch_seq", *columns)
    return get_latest_per_key(projected, ["id", "updated_at"], ["fetch_seq"]).drop(
        "fetch_seq"
    )
