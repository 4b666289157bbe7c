"""DataFrame equivalents of API request options: filtering, parent fields, sorting and pagination."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc_nulls_last

from tideweir.operators import filters, ordering, projections
from tideweir.operators.cursors import get_high_watermarks, with_start_value
from tideweir.operators.joins import join_parents, lookup_join
from tideweir.operators.normalize import json_to_rows
from tideweir.storage.dataset import DEFAULT_DATASET
from tideweir.tracker.source import ISSUE_CURSOR, RUN_DATE, THREADS
from tideweir.tracker.tables import InputTables

_ISSUE_COLUMNS = ["id", "repo_id", "number", "state", "title", "updated_at"]


def select_changed_records(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return landed open issues updated since their repository's cursor, defaulting to a 30-day lookback."""
    tables = InputTables(spark, data_dir)
    open_issues_df = filters.filter_by_params(
        tables.issue_versions("state string"), **THREADS["issues"].where
    )
    with_cursor_df = with_start_value(
        open_issues_df,
        tables["saved_cursors"],
        "repo_id",
        ISSUE_CURSOR.initial(run_date),
    )
    changed_df = filters.filter_since(with_cursor_df, "updated_at", col("start_value"))
    return changed_df.select(
        "fetch_seq", "repo_id", "id", "updated_at", "start_value", "from_lookback"
    ).distinct()


def param_filter(
    spark: SparkSession, data_dir: str, *, state: str = "open"
) -> DataFrame:
    """Return the stored issues that match the ``state`` request parameter."""
    return filters.filter_by_params(
        InputTables(spark, data_dir)["issues"], state=state
    ).select(_ISSUE_COLUMNS)


def since_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed issue records of any state updated at or after their repository's saved cursor.

    Repositories without a saved cursor are excluded.
    """
    tables = InputTables(spark, data_dir)
    cursors_df = get_high_watermarks(tables["saved_cursors"], "repo_id", "cursor_at")
    changed_df = filters.filter_since(
        lookup_join(tables.issue_versions(), cursors_df, "repo_id"),
        "updated_at",
        col("cursor_at"),
    )
    return changed_df.select(
        "fetch_seq", "repo_id", "id", "updated_at", "cursor_at"
    ).distinct()


def lookback_filter(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, days: int = 30
) -> DataFrame:
    """Return the stored issues within the lookback window of an initial load on ``run_date``."""
    return filters.filter_by_lookback(
        InputTables(spark, data_dir)["issues"], "updated_at", run_date, days
    ).select(_ISSUE_COLUMNS)


def include_from_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each landed comment on a stored issue with that issue's ID and state, which the payload lacks."""
    tables = InputTables(spark, data_dir)
    comments_df = json_to_rows(tables["comment_payloads"], "id bigint").where(
        "id IS NOT NULL"
    )
    join_keys = {"repo_id": "repo_id", "issue_number": "number"}
    enriched_df = join_parents(
        comments_df, tables["issues"], "issues", join_keys, include=["id", "state"]
    )
    return enriched_df.select(
        "fetch_seq", "id", "_issues_id", "_issues_state"
    ).distinct()


def literal_select(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return every stored issue's key with the dataset name and snapshot date as literal columns."""
    keys_df = InputTables(spark, data_dir)["issues"].select("id", "repo_id")
    return projections.with_literals(
        keys_df, dataset_name=DEFAULT_DATASET, snapshot_date=run_date
    )


def sort_by_cursor(
    spark: SparkSession, data_dir: str, *, per_page: int = 100
) -> DataFrame:
    """Return each issue's position and page number across all repositories, most recently updated first."""
    issues_df = InputTables(spark, data_dir)["issues"].select("id", "updated_at")
    return ordering.sort_by_cursor(issues_df, "updated_at", "id", per_page=per_page)


def page_slice(
    spark: SparkSession, data_dir: str, *, page: int = 2, per_page: int = 100
) -> DataFrame:
    """Return one page of all comments, most recently updated first."""
    comments_df = InputTables(spark, data_dir)["issue_comments"].select(
        "id", "_issues_id", "body", "updated_at"
    )
    return ordering.get_page(
        comments_df, [desc_nulls_last("updated_at"), asc("id")], page, per_page
    )
