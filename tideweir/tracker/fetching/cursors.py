"""Parse and format cursor values, and track high watermarks across runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, explode, lit

from tideweir.operators import cursors
from tideweir.operators.parsing import with_parsed_fields
from tideweir.plans.records import list_run_numbers, get_valid_records
from tideweir.session import materialize
from tideweir.tracker.source import ISSUE_CURSOR, RUN_DATE, THREADS
from tideweir.tracker.tables import InputTables


def iso8601_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed issue's ``updated_at`` as a raw string, a UTC timestamp and a ``since`` parameter value."""
    records_df = with_parsed_fields(
        InputTables(spark, data_dir)["issue_payloads"], "updated_at string"
    )
    return cursors.parse_iso8601_cursor(
        records_df.selectExpr("fetch_seq", "updated_at AS raw_value").distinct(),
        "raw_value",
    )


def cursor_high_water(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the cursor range per repository and run, with the count of issues updated exactly at its start."""
    tables = InputTables(spark, data_dir)
    candidates_df = _get_candidate_issues(tables)
    # Every run covers every repository, including those with no records.
    all_runs = lit(list_run_numbers(tables["issue_payloads"])).cast("array<int>")
    repo_runs_df = tables["repositories"].select(
        "repo_id", explode(all_runs).alias("run_no")
    )
    history_df = _get_cursor_history(
        tables,
        candidates_df.unionByName(repo_runs_df, allowMissingColumns=True),
        run_date,
    )
    boundary_counts_df = (
        candidates_df.withColumnRenamed("updated_at", "start_value")
        .join(history_df, ["repo_id", "run_no", "start_value"])
        .groupBy("repo_id", "run_no")
        .agg(count_distinct("id").alias("n_on_boundary"))
    )
    configured_history_df = history_df.join(
        tables["repositories"], "repo_id", "left_semi"
    )
    return configured_history_df.join(
        boundary_counts_df, ["repo_id", "run_no"], "left"
    ).fillna(0, "n_on_boundary")


def get_candidates_with_cursor(tables: InputTables, run_date: date) -> DataFrame:
    """Return the keys of valid open issues from all runs, each with its run's cursor ``start_value``."""
    candidates_df = _get_candidate_issues(tables)
    return candidates_df.join(
        _get_cursor_history(tables, candidates_df, run_date), ["repo_id", "run_no"]
    ).drop("end_value")


def _get_candidate_issues(tables: InputTables) -> DataFrame:
    valid_df = get_valid_records(THREADS, "issues", tables["issue_payloads"])
    return materialize(
        valid_df.select("fetch_seq", "run_no", "repo_id", "id", "number", "updated_at")
    )


def _get_cursor_history(
    tables: InputTables, records_df: DataFrame, run_date: date
) -> DataFrame:
    initial_cursor = ISSUE_CURSOR.initial(run_date)
    return materialize(
        cursors.get_cursor_ranges_by_run(
            records_df, tables["saved_cursors"], "repo_id", "updated_at", initial_cursor
        )
    )
