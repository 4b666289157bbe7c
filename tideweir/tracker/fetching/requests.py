"""Plan the next run's requests and summarize past API usage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, shiftright

from tideweir.functions.times import hour_start
from tideweir.functions.urls import extract_url_host
from tideweir.operators.filters import filter_by_params
from tideweir.operators.timelines import Timeline
from tideweir.sources.rest import plan_requests
from tideweir.tracker.source import RUN_DATE, THREADS
from tideweir.tracker.tables import InputTables


def render_requests(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Build request URLs for each repository's issues since its cursor and for each open issue's comments."""
    tables = InputTables(spark, data_dir)
    repositories_df = tables["repositories"]
    open_issues_df = filter_by_params(
        tables["issues"], **THREADS["issues"].where
    ).withColumnRenamed("number", "issue_number")
    issue_requests_df = plan_requests(
        THREADS,
        "issues",
        repositories_df,
        run_date,
        saved_cursors=tables["saved_cursors"],
    )
    return issue_requests_df.union(
        plan_requests(
            THREADS,
            "issue_comments",
            repositories_df,
            run_date,
            called_for=open_issues_df,
        )
    )


def summarize_request_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, throttled and failed requests, retries and early retries per host and hour.

    A retry is any repeated request for the same repository and URL. It is early if it was sent
    before the previous response's ``retry_after`` delay elapsed.
    """
    columns = [
        "response_id",
        "repo_id",
        "url",
        "requested_at",
        "elapsed_ms",
        "http_status",
        "retry_after",
    ]
    allowed_at_expr = "timestampadd(SECOND, retry_after, timestampadd(MILLISECOND, elapsed_ms, requested_at))"
    requests_df = (
        InputTables(spark, data_dir)["api_pages"]
        .select(columns)
        .distinct()
        .withColumn("allowed_at", expr(allowed_at_expr))
    )
    attempt_timeline = Timeline(
        ["repo_id", "url"], ["response_id"], slice_by=shiftright("response_id", 16)
    )
    return (
        attempt_timeline.with_previous(requests_df, "allowed_at")
        .groupBy(
            extract_url_host("url").alias("host"),
            hour_start("requested_at").alias("hour_start"),
        )
        .agg(
            expr("count(*) AS n_requests"),
            expr("count_if(http_status IN (403, 429)) AS n_throttled"),
            expr(
                "count_if(http_status IS NULL OR http_status NOT IN (200, 403, 429)) AS n_failed"
            ),
            expr("count(previous) AS n_retries"),
            expr("count_if(requested_at < previous.allowed_at) AS n_early_retries"),
            expr("sum(elapsed_ms) AS total_elapsed_ms"),
        )
    )
