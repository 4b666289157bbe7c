"""Export jobs for the stored tables.

``s3://`` locations are accessed with the job's ``store``, falling back to the standard AWS environment variables.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tideweir.operators.filters import filter_by_params
from tideweir.operators.history import build_change_feed
from tideweir.operators.merge import get_latest_per_key
from tideweir.operators.projections import with_literals
from tideweir.plans.records import list_run_numbers
from tideweir.session import cached, new_scratch_path
from tideweir.storage import catalog, exports
from tideweir.storage.dataset import DEFAULT_DATASET
from tideweir.storage.object_store import ObjectStore
from tideweir.tracker.tables import STORED_TABLES, InputTables


def export_parquet(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "issues",
    location: str | None = None,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Export one table to Parquet and return the rows read back from the export."""
    uri = exports.export_path(
        location or new_scratch_path(spark, "export"), DEFAULT_DATASET, table
    )
    store = store or ObjectStore.from_environment()
    exports.export_parquet(
        InputTables(spark, data_dir).with_all_columns(table), uri, store
    )
    return exports.parquet_glob_scan(spark, uri, store)


def export_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Export all tables, refresh the issues export, and verify that each export exactly matches its source table."""
    stored_tables = InputTables(spark, data_dir).stored(*STORED_TABLES)
    location = location or new_scratch_path(spark, "export")
    store = store or ObjectStore.from_environment()
    initial_report_df = exports.export_tables(
        stored_tables, location, DEFAULT_DATASET, store
    )
    refresh_report_df = exports.export_tables(
        {"issues": stored_tables["issues"]}, location, DEFAULT_DATASET, store
    )
    return initial_report_df.where("table_name != 'issues'").union(refresh_report_df)


def object_store_export(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Export issues and comments to a bucket such as ``s3://exports`` and verify them by reading them back.

    ``location`` defaults to the shared scratch directory, which may be on any file system or object store.
    """
    stored_tables = InputTables(spark, data_dir).stored("issues", "issue_comments")
    location = location or new_scratch_path(spark, "export")
    store = store or ObjectStore.from_environment()
    return exports.export_tables(stored_tables, location, DEFAULT_DATASET, store)


def export_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[int] | None = None,
    location: str | None = None,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Export a change feed of new and updated issues, partitioned by run, so consumers can sync incrementally.

    If ``runs`` is given, only those partitions are overwritten.
    """
    tables = InputTables(spark, data_dir)
    runs = runs or list_run_numbers(tables["issue_payloads"])
    columns = ["repo_id", "state", "title", "updated_at"]
    versions_df = tables.issue_versions("state string, title string").select(
        "run_no", "id", "fetch_seq", *columns
    )
    uri = exports.export_path(
        location or new_scratch_path(spark, "export"), DEFAULT_DATASET, "issue_changes"
    )
    with cached(
        get_latest_per_key(versions_df, ["run_no", "id"], ["updated_at", "fetch_seq"])
    ) as candidates_df:
        changes_df = build_change_feed(
            candidates_df, tables["issues"], ["id"], "updated_at"
        )
        changes_df = changes_df.select("run_no", "id", "change_type", *columns)
        return exports.export_partitions(
            changes_df, uri, "run_no", runs, store or ObjectStore.from_environment()
        )


def replace_table(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Create the catalog table ``work_queue`` from all issues, then overwrite it with the open issues read from it."""
    location = None if namespace else new_scratch_path(spark, "namespace")
    namespace = namespace or f"{DEFAULT_DATASET}_{uuid.uuid4().hex}"
    issues_df = InputTables(spark, data_dir).with_all_columns("issues")
    work_queue_df = catalog.replace_table(issues_df, namespace, "work_queue", location)
    open_issues_df = filter_by_params(work_queue_df, state="open").select(
        "id", "repo_id", "number", "title", "updated_at"
    )
    return catalog.replace_table(
        with_literals(open_issues_df, dataset_name=DEFAULT_DATASET),
        namespace,
        "work_queue",
    )
