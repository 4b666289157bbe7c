"""SQL models over the raw tables, and a summary table that is refreshed incrementally after each load."""

from __future__ import annotations

from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideweir.operators.merge import get_latest_per_key, matching
from tideweir.operators.normalize import flatten_structs
from tideweir.operators.projections import with_literals
from tideweir.operators.summaries import SummarySpec
from tideweir.plans.models import query, read_models, run_models
from tideweir.plans.records import list_run_numbers
from tideweir.tracker.tables import STORED_TABLES, InputTables, parse_record_versions

REPOSITORY_SUMMARY = SummarySpec(
    group_by=["repo_id"],
    sums={
        "n_issues": "1",
        "n_open": "int(state = 'open')",
        "n_reactions": "reactions__total_count",
    },
)


def run_sql_models(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Run the models in ``monthly_models`` and return the final stored table of issues and responses per month."""
    dataset = InputTables(spark, data_dir).dataset(location, "issues", "issue_comments")
    run_models(dataset, read_models(files(__package__) / "monthly_models"))
    return dataset.read("monthly_issues")


def run_user_defined_models(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Run the models in ``models_dir`` against the raw tables and return the final model's output.

    The default, ``triage_models``, counts unassigned and unanswered open issues per label.
    """
    models = read_models(
        Path(models_dir) if models_dir else files(__package__) / "triage_models"
    )
    dataset = InputTables(spark, data_dir).dataset(location, *STORED_TABLES)
    run_models(dataset, models)
    final_model = models[-1].name
    return (
        dataset.read(final_model)
        if final_model in dataset
        else query(dataset, f"SELECT * FROM {final_model}")
    )


def incremental_model_refresh(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Incrementally refresh ``repository_summary`` for the repositories affected by each run.

    A state table tracks each issue's contribution to the summary so that it can be retracted when the
    issue changes. Both tables are updated in one commit. Returns every refreshed row with its run number.
    """
    tables = InputTables(spark, data_dir)
    dataset = tables.dataset(location)
    landed = tables["issue_payloads"]
    model = "repository_summary"
    state_table = "_summarized_issues"
    refresh_log_table = "_summary_refreshes"
    if model not in dataset:
        with dataset.transaction() as transaction:
            transaction.adopt(state_table, tables.path("issues"))
            transaction.replace(
                model, REPOSITORY_SUMMARY.build(transaction.read(state_table))
            )

    for run_no in list_run_numbers(landed):
        if dataset.has_reached(model, run_no):
            continue
        records = landed.where(col("run_no") == run_no).select(
            "repo_id", "fetch_seq", "payload"
        )
        changes = flatten_structs(
            parse_record_versions(
                records, "state string, reactions struct<total_count: bigint>"
            )
        )
        latest = get_latest_per_key(changes, ["id"], ["updated_at", "fetch_seq"]).drop(
            "fetch_seq"
        )
        with dataset.transaction() as transaction:
            added = transaction.merge(state_table, latest, ["id"]).read(spark)
            removed = matching(dataset.read(state_table), added, ["id"])
            refreshed = with_literals(
                REPOSITORY_SUMMARY.refresh(dataset.read(model), removed, added),
                run_no=run_no,
            )
            transaction.add(
                refresh_log_table, transaction.merge(model, refreshed, ["repo_id"])
            )
            transaction.record_progress(model, run_no)
    return dataset.read_as(
        refresh_log_table,
        "run_no int, repo_id bigint, n_issues bigint, n_open bigint, n_reactions bigint",
    )
