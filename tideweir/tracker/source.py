"""Source definitions for the issue tracker API: open issues, their comments, and pull requests."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from tideweir.sources.spec import Cursor, Parent, Resource, Source

# Date of the first run in the landing tables. A repository without a cursor starts 30 days earlier.
RUN_DATE = date(2024, 7, 8)

# Cutoff date of the data already loaded into the stored tables.
STORED_AS_OF = datetime(2024, 7, 1)

# Fields that models rely on are declared so malformed records cannot change their types. All others are inferred.
_AUTHOR_FIELDS = (
    "user struct<id: bigint, login: string, type: string>, author_association string"
)
ISSUE_FIELDS = f"""
    id bigint, number bigint, title string, body string, state string, state_reason string, locked boolean,
    {_AUTHOR_FIELDS}, milestone struct<id: bigint, title: string, due_on: timestamp_ntz>,
    pull_request struct<url: string>, comments bigint, reactions struct<total_count: bigint>,
    created_at timestamp_ntz, updated_at timestamp_ntz, closed_at timestamp_ntz"""
ISSUE_ARRAY_FIELDS = """
    labels array<struct<id: bigint, name: string, color: string>>,
    assignees array<struct<id: bigint, login: string>>"""
COMMENT_FIELDS = f"""
    id bigint, {_AUTHOR_FIELDS}, body string, reactions struct<total_count: bigint>,
    created_at timestamp_ntz, updated_at timestamp_ntz"""

ISSUE_CURSOR = Cursor(field="updated_at", param="since", lookback_days=30)

TRACKER = Source(
    name="tracker",
    scope="repo_id",
    params={"per_page": 100},
    key=("id",),
    write_mode="merge",
    allow_reshaping=True,
    resources=[
        Resource(
            name="issues",
            params={"sort": "updated", "direction": "desc"},
            where={"state": "open"},
            cursor=ISSUE_CURSOR,
            path_fields=("number",),
            columns=f"{ISSUE_FIELDS}, {ISSUE_ARRAY_FIELDS}",
        ),
        Resource(
            name="issue_comments",
            path="issues/{issue_number}/comments",
            parent=Parent("issues", link={"issue_number": "number"}, include=("id",)),
            columns=COMMENT_FIELDS,
        ),
        "pulls",
    ],
)

# Source for the weekly load.
THREADS = TRACKER.only("issues", "issue_comments")

# Source for API loads. The state filter and cursor are applied server-side, so every returned record is loaded.
LISTED_THREADS = THREADS.changed(
    "issues",
    params={**THREADS["issues"].params, **THREADS["issues"].where},
    where={},
    cursor=replace(ISSUE_CURSOR, is_rechecked=False),
)

# Source for datasets without comments. It advances the same cursors as the weekly load.
ISSUES = TRACKER.only("issues")

# Pull requests are loaded on their own schedule, so their runs are tracked separately.
PULLS = replace(TRACKER.only("pulls"), name="tracker_pulls")


def as_snapshot(source: Source) -> Source:
    """Return a source for snapshot loads outside the weekly runs.

    Comments are loaded only for the version of each issue that is retained after deduplication.
    """
    parent = replace(source["issue_comments"].parent, winners_only=True)
    return replace(
        source.changed("issue_comments", parent=parent), name=f"{source.name}_snapshot"
    )
