"""Audits of the records that the incremental load ingests or misses, computed for all runs at once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, expr, lit

from tideweir.operators.joins import lookup_join
from tideweir.operators.merge import get_latest_per_key
from tideweir.operators.projections import union_with_source
from tideweir.plans.records import get_valid_records
from tideweir.tracker.fetching.cursors import get_candidates_with_cursor
from tideweir.tracker.source import RUN_DATE, THREADS
from tideweir.tracker.tables import InputTables


def load_summary(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count loaded, inserted and replaced rows per run and table, without modifying any table."""
    tables = InputTables(spark, data_dir)
    issues_df = get_candidates_with_cursor(tables, run_date).where(
        "updated_at >= start_value"
    )
    parent_keys_df = issues_df.selectExpr(
        "run_no", "repo_id", "number AS issue_number"
    ).distinct()
    comments_df = get_valid_records(
        THREADS, "issue_comments", tables["comment_payloads"]
    )
    fetched_by_table = {
        "issues": issues_df,
        "issue_comments": lookup_join(
            comments_df, parent_keys_df, parent_keys_df.columns, "left_semi"
        ),
    }
    # Existing rows get a null run_no. The set collected per ID is bounded by the number of runs.
    occurrences_by_table = {
        table: df.select("id", "run_no").union(tables[table].selectExpr("id", "NULL"))
        for table, df in fetched_by_table.items()
    }
    counts_df = (
        union_with_source(occurrences_by_table, "table_name")
        .groupBy("table_name", "id")
        .agg(
            collect_set("run_no").alias("runs"),
            expr("bool_or(run_no IS NULL) AS was_stored"),
        )
        .selectExpr(
            "table_name",
            "if(was_stored, NULL, array_min(runs)) AS inserted_by",
            "explode(runs) AS run_no",
        )
        .groupBy("run_no", "table_name")
        .agg(
            expr("count(*) AS n_loaded"),
            expr("count_if(run_no = inserted_by) AS n_inserted"),
        )
    )
    runs_df = tables["issue_payloads"].select("run_no").distinct()
    return (
        runs_df.select(
            "run_no", explode(lit(list(fetched_by_table))).alias("table_name")
        )
        .join(counts_df, ["run_no", "table_name"], "left")
        .fillna(0)
        .selectExpr("*", "n_loaded - n_inserted AS n_replaced")
    )


def find_missed_late_records(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return late-arriving open-issue records that are older than their run's cursor.

    ``is_lost`` is true if no equally recent or newer version was ever loaded.
    """
    tables = InputTables(spark, data_dir)
    candidates_df = get_candidates_with_cursor(tables, run_date)
    loaded_df = candidates_df.where("updated_at >= start_value").select(
        "id", "updated_at"
    )
    latest_loaded_df = (
        loaded_df.union(tables["issues"].select(loaded_df.columns))
        .groupBy("id")
        .agg(F.max("updated_at").alias("known_until"))
    )
    return lookup_join(
        candidates_df.where("updated_at < start_value").distinct(),
        latest_loaded_df,
        "id",
        "left",
    ).selectExpr(
        "fetch_seq",
        "run_no",
        "repo_id",
        "id",
        "updated_at",
        "start_value AS cursor_at",
        "known_until IS NULL OR known_until < updated_at AS is_lost",
    )


def find_stale_open_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issues stored as open but since closed at the source. Loading only open issues misses these updates."""
    tables = InputTables(spark, data_dir)
    versions_df = tables.issue_versions(
        "state string, closed_at timestamp_ntz, state_reason string"
    )
    latest_df = get_latest_per_key(
        versions_df.drop("run_no", "repo_id", "fetched_at"),
        ["id"],
        ["updated_at", "fetch_seq"],
    )
    closed_df = latest_df.where("state = 'closed'").selectExpr(
        "id", "updated_at AS source_updated_at", "closed_at", "state_reason"
    )
    stored_open_df = (
        tables["issues"]
        .where("state = 'open'")
        .selectExpr("id", "repo_id", "number", "updated_at AS stored_updated_at")
    )
    return stored_open_df.join(closed_df, "id").where(
        "source_updated_at >= stored_updated_at"
    )
