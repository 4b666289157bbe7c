"""Load jobs for the tracker source. Each returns rows read back from its stored output."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tideweir.operators.cursors import with_start_value
from tideweir.operators.projections import union_with_source
from tideweir.plans.api_load import load_from_api, load_responses
from tideweir.plans.flow import Flow
from tideweir.plans.loader import Loader, listing_table_name
from tideweir.plans.models import read_models
from tideweir.session import new_scratch_path
from tideweir.sources.http import Client
from tideweir.sources.replay import Recording
from tideweir.sources.spec import Source
from tideweir.storage.dataset import DEFAULT_DATASET, Dataset
from tideweir.storage.object_store import ObjectStore
from tideweir.tracker.source import (
    ISSUES,
    ISSUE_CURSOR,
    LISTED_THREADS,
    PULLS,
    RUN_DATE,
    THREADS,
    as_snapshot,
)
from tideweir.tracker.tables import STORED_TABLES, InputTables


def first_load(
    spark: SparkSession,
    data_dir: str,
    *,
    source: Source = THREADS,
    dataset_name: str = DEFAULT_DATASET,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Load the last 30 days of open issues and their comments for new repositories from recorded responses.

    Records are deduplicated by ID. Returns each stored issue with its counts of labels and listed comments.
    Repositories with any incomplete listing are skipped and recorded in the ``_unloaded`` table.
    See ``Dataset.load_report`` for row counts.
    """
    tables = InputTables(spark, data_dir)
    dataset = tables.dataset(location, name=dataset_name)
    source = source.changed(
        "issue_comments",
        parent=replace(source["issue_comments"].parent, keeps_listings=True),
    )
    loader = Loader(
        replace(as_snapshot(source), ranks_scopes_apart=True), dataset, run_date
    )
    load_responses(loader, loader.next_run_no, tables["api_pages"])
    label_counts_df = dataset.read("issues__labels").groupBy("_parent_id").count()
    comment_counts_df = (
        dataset.read(listing_table_name("issue_comments"))
        .groupBy("repo_id", "issue_number")
        .count()
    )
    return (
        dataset.read("issues")
        .select("repo_id", "id", "number", "title", "updated_at")
        .join(label_counts_df.toDF("id", "n_labels"), "id", "left")
        .join(
            comment_counts_df.toDF("repo_id", "number", "n_comments"),
            ["repo_id", "number"],
            "left",
        )
        .select(
            "repo_id", "id", "number", "title", "updated_at", "n_labels", "n_comments"
        )
        .fillna(0, ["n_labels", "n_comments"])
    )


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Load issues incrementally from the saved cursors, one run at a time, and return the final issues.

    Only open issues are requested and nothing is deleted, so an issue closed later is still stored as open.
    """
    tables = InputTables(spark, data_dir)
    dataset = tables.dataset(location, "issues", "saved_cursors")
    Loader(ISSUES, dataset, run_date).load_runs(tables.landed("issues"))
    schema = "id bigint, repo_id bigint, number bigint, state string, title string, user__login string"
    return _read_with_loaded_run(
        dataset, "issues", f"{schema}, updated_at timestamp_ntz"
    )


def load_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Run the weekly load, upserting each run's changed open issues with their labels, assignees and comments.

    Returns the final comments, each with its parent ID and the run that last wrote it.
    """
    tables = InputTables(spark, data_dir)
    dataset = tables.dataset(location, *STORED_TABLES, "saved_cursors")
    Loader(THREADS, dataset, run_date).load_runs(
        tables.landed("issues", "issue_comments")
    )
    schema = "id bigint, _issues_id bigint, repo_id bigint, user__id bigint, body string, updated_at timestamp_ntz"
    return _read_with_loaded_run(dataset, "issue_comments", schema)


def live_api_load(
    spark: SparkSession,
    data_dir: str,
    *,
    client: Client | None = None,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Fetch every repository's changed open issues and their comments from the API, and load them as one run.

    If ``client`` is omitted, responses are replayed from ``recorded_responses``. Returns each
    repository's cursor and row counts after the load.
    """
    tables = InputTables(spark, data_dir)
    loader = Loader(LISTED_THREADS, tables.dataset(location, "saved_cursors"), run_date)
    load_from_api(
        loader,
        tables["repositories"],
        client or Recording.of(tables["recorded_responses"]),
    )
    return get_repository_totals(loader, tables["repositories"])


def sync_and_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    client: Client | None = None,
    run_date: date = RUN_DATE,
    location: str | None = None,
    export_location: str | None = None,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Fetch changes, merge them into the dataset, build the issue thread model and publish a verified export.

    If ``client`` is omitted, responses are replayed from ``recorded_responses``. Repositories that couldn't be
    fetched are recorded in the ``_unloaded`` table. Returns the published export.
    """
    tables = InputTables(spark, data_dir)
    flow = Flow(
        Loader(
            LISTED_THREADS,
            tables.dataset(location, *STORED_TABLES, "saved_cursors"),
            run_date,
        ),
        read_models(files(__package__) / "thread_models"),
        export_location or new_scratch_path(spark, "export"),
        store or ObjectStore.from_environment(),
    )
    return flow.from_api(
        tables["repositories"], client or Recording.of(tables["recorded_responses"])
    )["issue_threads"]


class SimulatedFailure(Exception):
    """Raised to deliberately abort a load between two writes."""


def simulate_load_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Simulate crash recovery: fail the last run after its issues are written, then restart from stored state only.

    Returns each repository's cursor and row counts, which match those of an uninterrupted load.
    """
    tables = InputTables(spark, data_dir)
    location = location or new_scratch_path(spark, "dataset")
    landed = tables.landed("issues", "issue_comments")
    last_run = landed["issues"].agg(F.max("run_no")).first()[0]

    def inject_failure(run_no: int, resource: str) -> None:
        raise SimulatedFailure(f"run {run_no} stopped after writing {resource}")

    dataset = tables.dataset(location, "issues", "issue_comments", "saved_cursors")
    earlier_runs = {
        name: df.where(col("run_no") < last_run) for name, df in landed.items()
    }
    Loader(THREADS, dataset, run_date).load_runs(earlier_runs)
    with suppress(SimulatedFailure):
        Loader(THREADS, dataset, run_date, on_written=inject_failure).load_runs(landed)

    restarted_loader = Loader(THREADS, Dataset(spark, location), run_date)
    restarted_loader.load_runs(landed)
    return get_repository_totals(restarted_loader, tables["repositories"])


def get_repository_totals(loader: Loader, repositories_df: DataFrame) -> DataFrame:
    """Return each repository's cursor, issue count and comment count from the loader's dataset."""
    initial_cursor = ISSUE_CURSOR.initial(loader.run_date)
    cursors_df = with_start_value(
        repositories_df, loader.saved_cursors("issues"), "repo_id", initial_cursor
    )
    issues_df, comments_df = (
        loader.dataset.read_as(table, "repo_id bigint")
        for table in ("issues", "issue_comments")
    )
    counts_df = _count_rows_by("repo_id", n_issues=issues_df, n_comments=comments_df)
    return (
        cursors_df.selectExpr("repo_id", "start_value AS cursor_at")
        .join(counts_df, "repo_id", "left")
        .fillna(0)
    )


def load_pulls(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Load pull requests, a resource declared with no schema or cursor, merging on the default key."""
    tables = InputTables(spark, data_dir)
    dataset = tables.dataset(location)
    Loader(PULLS, dataset, RUN_DATE).load_runs(tables.landed("pulls"))
    schema = """
        id bigint, repo_id bigint, number bigint, state string, title string, user__login string,
        head__repo__owner__login string, base__ref string, merged_at timestamp_ntz"""
    pulls_df = _read_with_loaded_run(dataset, "pulls", schema)

    def read_child_table(table: str) -> DataFrame:
        return dataset.read_as(table, "_parent_id bigint, _pos_2 int")

    child_tables = {
        "n_labels": read_child_table("pulls__labels"),
        "n_teams": read_child_table("pulls__requested_teams"),
        # Exclude members with a null _pos_2, where requested_teams was an object instead of an array.
        "n_members": read_child_table("pulls__requested_teams__members").where(
            "_pos_2 IS NOT NULL"
        ),
    }
    counts_df = _count_rows_by("_parent_id", **child_tables).withColumnRenamed(
        "_parent_id", "id"
    )
    pulls_with_counts_df = pulls_df.join(counts_df, "id", "left").fillna(
        0, list(child_tables)
    )
    return pulls_with_counts_df.select(
        *pulls_df.drop("loaded_run").columns, *child_tables, "loaded_run"
    )


def load_model_export(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    location: str | None = None,
    export_location: str | None = None,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Load all landed records as one initial run, then build, export and verify the repository activity model."""
    tables = InputTables(spark, data_dir)
    flow = Flow(
        Loader(
            as_snapshot(THREADS), tables.dataset(location, "repositories"), run_date
        ),
        read_models(files(__package__) / "activity_models"),
        export_location or new_scratch_path(spark, "export"),
        store or ObjectStore.from_environment(),
    )
    return flow.from_landed(1, tables.landed("issues", "issue_comments"))[
        "repository_activity"
    ]


def _read_with_loaded_run(dataset: Dataset, table: str, schema: str) -> DataFrame:
    return dataset.read_as(table, f"{schema}, _run_no int").withColumnRenamed(
        "_run_no", "loaded_run"
    )


def _count_rows_by(by: str, **tables: DataFrame) -> DataFrame:
    """Count each table's rows grouped by the ``by`` column, naming each count after its keyword argument."""
    count_exprs = [count_if(col("counter") == name).alias(name) for name in tables]
    return union_with_source(tables, "counter").groupBy(by).agg(*count_exprs)
