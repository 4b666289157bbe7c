"""Merges outside the weekly load: upserts in any state, child table replacement, deletes and backfills.

Only the backfill infers a schema. The other merges use the existing schema of the target table.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, StructType

from tideweir.operators import merge
from tideweir.operators.normalize import (
    flatten_structs,
    json_to_rows,
    unflatten_schema,
    unnest_arrays,
)
from tideweir.operators.parsing import with_parsed_fields
from tideweir.operators.projections import with_literals, union_with_source
from tideweir.plans.loader import Loader
from tideweir.session import cached, run_concurrently, materialize
from tideweir.storage.parts import Part
from tideweir.tracker.source import ISSUES, RUN_DATE
from tideweir.tracker.tables import InputTables

_VERSION_ORDER = ["updated_at", "fetch_seq"]
_THREAD_KEY = ["repo_id", "issue_number"]


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landed version of each issue with the issue's delivery count."""
    versions = InputTables(spark, data_dir).issue_versions("state string, title string")
    deliveries = versions.select(
        "id", "fetch_seq", "repo_id", "state", "title", "updated_at"
    ).distinct()
    return merge.get_latest_per_key(
        deliveries, ["id"], _VERSION_ORDER, n_deliveries=expr("count(*)")
    )


def merge_upsert(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Upsert the latest landed version of each issue, open or closed, and return all issues with ``merge_action``."""
    tables = InputTables(spark, data_dir)
    dataset = tables.dataset(location, "issues")
    before = dataset.read("issues")
    landed = tables["issue_payloads"].select("repo_id", "fetch_seq", "payload")
    records = flatten_structs(
        json_to_rows(landed, unflatten_schema(before.schema, landed.columns))
    )
    latest = merge.get_latest_per_key(
        records.dropna(subset=["id", "number", "updated_at"]), ["id"], _VERSION_ORDER
    )
    with dataset.transaction() as transaction:
        merged = transaction.merge("issues", latest.drop("fetch_seq"), ["id"])
    columns = [
        "id",
        "repo_id",
        "number",
        "state",
        "title",
        "milestone__title",
        "updated_at",
        "closed_at",
    ]
    return _with_merge_action(dataset.read("issues").select(columns), before, merged)


def merge_child_tables(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Replace each landed issue's labels and assignees with those of its latest version, and return both tables."""
    tables = InputTables(spark, data_dir)
    name_columns = {"issues__labels": "name", "issues__assignees": "login"}
    dataset = tables.dataset(location, *name_columns)
    payload_schema = StructType()
    for table in name_columns:
        payload_schema.add(
            table.removeprefix("issues__"),
            ArrayType(unflatten_schema(dataset.schema(table))),
        )
    versions = with_parsed_fields(
        tables["issue_payloads"], "id bigint, updated_at timestamp_ntz"
    )
    latest = merge.get_latest_per_key(
        versions.select("id", *_VERSION_ORDER, "payload").dropna(),
        ["id"],
        _VERSION_ORDER,
    )
    with cached(
        json_to_rows(latest, payload_schema)
    ) as batch, dataset.transaction() as transaction:
        parts = transaction.write_all(unnest_arrays(batch, "issues", ["id"]))
        parent_ids = parts["issues"].read(spark).selectExpr("id AS _parent_id")
        run_concurrently(
            spark,
            [partial(transaction.remove, table, parent_ids) for table in name_columns],
        )
        for table in name_columns:
            transaction.add(table, parts[table])
    child_tables = {
        table: dataset.read(table).selectExpr(
            "_parent_id", "_pos", "id", f"{column} AS item_name"
        )
        for table, column in name_columns.items()
    }
    return union_with_source(child_tables, "table_name")


def merge_comments_with_deletes(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Upsert each issue's latest comment snapshot and delete stored comments that are missing from it.

    A snapshot with a malformed record triggers no deletes, since that record could be the missing comment.
    Returns every comment with its ``merge_action``, including deleted comments.
    """
    tables = InputTables(spark, data_dir)
    dataset = tables.dataset(location, "issue_comments")
    before = dataset.read("issue_comments")
    issues = tables["issues"].selectExpr(
        "repo_id", "number AS issue_number", "id AS _issues_id"
    )
    landed = _get_latest_comment_lists(tables["comment_payloads"], issues)
    records = with_parsed_fields(
        landed, unflatten_schema(before.schema, landed.columns)
    ).drop("payload", "is_object")
    snapshot = materialize(flatten_structs(records))

    latest = merge.get_latest_per_key(
        snapshot.where("id IS NOT NULL"), ["id"], ["fetch_seq"]
    )
    valid_threads = (
        snapshot.groupBy(_THREAD_KEY)
        .agg(expr("bool_and(id IS NOT NULL) AS is_sound"))
        .where("is_sound")
    )
    delete_candidates = before.join(
        issues.join(valid_threads, _THREAD_KEY), "_issues_id", "left_semi"
    )
    missing_ids = delete_candidates.select("id").join(
        snapshot.select("id").distinct(), "id", "left_anti"
    )
    with dataset.transaction() as transaction:
        merged = transaction.merge(
            "issue_comments", latest.drop("fetch_seq", "issue_number"), ["id"]
        )
        deleted_keys = transaction.delete("issue_comments", missing_ids)

    columns = ["id", "_issues_id", "body"]
    remaining_rows = _with_merge_action(
        dataset.read("issue_comments").select(columns), before, merged
    )
    deleted_rows = merge.matching(before.select(columns), deleted_keys, ["id"])
    return remaining_rows.union(with_literals(deleted_rows, merge_action="deleted"))


def backfill_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2024, 6, 1),
    end: datetime = datetime(2024, 7, 15),
    location: str | None = None,
) -> DataFrame:
    """Backfill open issues from a past time range that the cursor may have skipped.

    Returns each candidate's ``merge_action`` with its stored values after the backfill.
    """
    tables = InputTables(spark, data_dir)
    dataset = tables.dataset(location, "issues")
    actions = Loader(ISSUES, dataset, RUN_DATE).backfill(
        "issues", tables["issue_payloads"], start, end
    )
    return (
        dataset.read("issues")
        .select("id", "repo_id", "state", "title", "updated_at")
        .join(actions, "id")
    )


def _get_latest_comment_lists(comments: DataFrame, issues: DataFrame) -> DataFrame:
    """Return each issue's landed comments from the latest run that contains any, with the parent issue id."""
    latest_runs = comments.groupBy(_THREAD_KEY).agg(F.max("run_no").alias("run_no"))
    parent_ids = issues.groupBy(_THREAD_KEY).agg(
        F.max("_issues_id").alias("_issues_id")
    )
    issue_runs = materialize(latest_runs.join(parent_ids, _THREAD_KEY))
    return comments.join(issue_runs, [*_THREAD_KEY, "run_no"]).select(
        *_THREAD_KEY, "_issues_id", "fetch_seq", "payload"
    )


def _with_merge_action(after: DataFrame, before: DataFrame, merged: Part) -> DataFrame:
    """Label rows as inserted, replaced or kept. Actions are materialized so a small set can join without a shuffle."""
    actions = materialize(
        merge.plan_merge(before, merged.read(after.sparkSession).select("id"), ["id"])
    )
    return after.join(actions, "id", "left").fillna({"merge_action": "kept"})
