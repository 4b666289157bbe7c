"""The tracker's streaming jobs. Each reads files from a landing directory and incrementally updates a table.

Call ``catch_up()`` on a job for scheduled runs, or ``start(processingTime=...)`` to run it continuously.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tideweir.operators.normalize import json_to_rows
from tideweir.operators.parsing import with_parsed_fields
from tideweir.operators.projections import union_all
from tideweir.operators.summaries import SummarySpec
from tideweir.plans.loader import Loader
from tideweir.storage.dataset import Dataset
from tideweir.streaming.aggregates import history_stream, session_stream, summary_stream
from tideweir.streaming.loads import (
    LANDING_PREFIX,
    dedup_stream,
    join_streams,
    land_stream,
    merge_stream,
)
from tideweir.streaming.runner import StreamJob, read_landing_stream
from tideweir.tracker.marts.history import count_state_changes
from tideweir.tracker.source import ISSUES, RUN_DATE
from tideweir.tracker.tables import SCHEMAS, parse_record_versions

DAILY_COMMENTS = SummarySpec(
    group_by=["repo_id", "activity_date"],
    sums={
        "n_comments": "1",
        "n_bot_comments": "int(user__type = 'Bot')",
        "n_edited": "int(updated_at > created_at)",
        "n_reactions": "reactions__total_count",
    },
)


def merge_issues(dataset: Dataset, issue_payloads: str) -> StreamJob:
    """Merge landed open issues into ``issues`` and its child tables without dropping late-arriving records."""
    return merge_stream(
        Loader(ISSUES, dataset, RUN_DATE),
        "issues",
        _read_stream(dataset, "issue_payloads", issue_payloads),
    )


def read_merged_issues(dataset: Dataset) -> DataFrame:
    """Return the stored issues, each with the ``fetch_seq`` of the record that last updated it, if any."""
    schema = "id bigint, repo_id bigint, number bigint, state string, title string, updated_at timestamp_ntz"
    return dataset.read_as("issues", f"{schema}, _fetch_seq bigint").withColumnRenamed(
        "_fetch_seq", "fetch_seq"
    )


def land_pages(dataset: Dataset, api_pages: str) -> StreamJob:
    """Split API responses into individual records and write them to one landing table per resource."""
    return land_stream(dataset, _read_stream(dataset, "api_pages", api_pages))


def read_landed_records(dataset: Dataset) -> DataFrame:
    """Return the source metadata, ``id`` and ``updated_at`` of each record across all landing tables."""
    schema = """
        response_id bigint, pos int, repo_id bigint, resource_name string, issue_number bigint, page_no int,
        payload string"""
    tables = {
        f"{LANDING_PREFIX}issues",
        *(table for table in dataset.tables if table.startswith(LANDING_PREFIX)),
    }
    landed = union_all(dataset.read_as(table, schema) for table in sorted(tables))
    return with_parsed_fields(landed, "id bigint, updated_at timestamp_ntz").drop(
        "payload", "is_object"
    )


def dedup_comments(dataset: Dataset, comment_payloads: str) -> StreamJob:
    """Append each comment version to ``comment_versions`` once, dropping the duplicates that every run refetches."""
    versions = parse_record_versions(
        _read_stream(dataset, "comment_payloads", comment_payloads), "body string"
    )
    columns = ["id", "updated_at", "repo_id", "issue_number", "body"]
    return dedup_stream(
        dataset, "comment_versions", versions.select(columns), key=["id", "updated_at"]
    )


def attach_parent(
    dataset: Dataset, comment_payloads: str, issue_payloads: str
) -> StreamJob:
    """Join each comment to its issue from the same run and write it with the issue id to ``attached_comments``."""
    join_keys = ["run_no", "repo_id", "issue_number"]
    comments = json_to_rows(
        _read_stream(dataset, "comment_payloads", comment_payloads), "id bigint"
    )
    issues = json_to_rows(
        _read_stream(dataset, "issue_payloads", issue_payloads),
        "id bigint, number bigint",
    )
    parents = issues.selectExpr(
        "run_no", "repo_id", "number AS issue_number", "id AS _issues_id"
    ).dropna()
    return join_streams(
        dataset,
        "attached_comments",
        comments.select(*join_keys, "fetch_seq", "id").dropna(),
        parents,
        join_keys,
    )


def count_daily_comments(dataset: Dataset, issue_comments: str) -> StreamJob:
    """Count comments per repository and day in ``daily_comments``; late comments count toward their creation date."""
    comments = _read_stream(dataset, "issue_comments", issue_comments).where(
        "created_at IS NOT NULL"
    )
    comments_with_date = comments.selectExpr(
        "*", "cast(created_at AS date) AS activity_date"
    )
    return summary_stream(dataset, "daily_comments", comments_with_date, DAILY_COMMENTS)


def track_state_changes(dataset: Dataset, issue_payloads: str) -> StreamJob:
    """Track each issue's close and reopen transitions in ``state_changes``, handling out-of-order versions."""
    versions = parse_record_versions(
        _read_stream(dataset, "issue_payloads", issue_payloads), "state string"
    )
    events = versions.where("state IN ('open', 'closed')").select(
        "id", "updated_at", "fetch_seq", "state"
    )
    return history_stream(dataset, "state_changes", events, ["id"], count_state_changes)


def group_bursts(
    dataset: Dataset, issue_comments: str, quiet: timedelta = timedelta(hours=24)
) -> StreamJob:
    """Sessionize each issue's comments into ``discussion_bursts``; a gap longer than ``quiet`` starts a new session."""
    comments = _read_stream(dataset, "issue_comments", issue_comments).where(
        "created_at IS NOT NULL"
    )
    intervals = comments.selectExpr(
        "_issues_id AS issue_id",
        "created_at AS starts_at",
        "created_at AS ends_at",
        "1L AS n_comments",
        "bigint(author_association <=> 'MEMBER') AS n_member_comments",
    )
    return session_stream(dataset, "discussion_bursts", intervals, ["issue_id"], quiet)


def read_bursts(dataset: Dataset) -> DataFrame:
    """Return the stored comment sessions, each bounded by the timestamps of its first and last comment."""
    return dataset.read("discussion_bursts").withColumnsRenamed(
        {"starts_at": "burst_start", "ends_at": "burst_end"}
    )


def _read_stream(dataset: Dataset, table: str, folder: str) -> DataFrame:
    return read_landing_stream(dataset.spark, folder, SCHEMAS[table])
