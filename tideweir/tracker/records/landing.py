"""Validation and compaction of landed records before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tideweir.operators.projections import union_with_source
from tideweir.operators.validation import validate_batches
from tideweir.plans.records import validate_resource_records
from tideweir.session import new_scratch_path
from tideweir.tracker.source import TRACKER
from tideweir.tracker.tables import InputTables


def validate_records(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Validate the distinct landed records and return the quarantined ones with their failure reasons.

    Accepted and quarantined records are written in a single pass to
    ``<location>/verdict=<verdict>/resource_name=<resource>``.
    """
    validated_by_resource = {
        name: validate_resource_records(TRACKER, name, landed.distinct()).select(
            *landed.columns, "reason"
        )
        for name, landed in InputTables(spark, data_dir).landed().items()
    }
    records = union_with_source(validated_by_resource, "resource_name").selectExpr(
        "*", "if(reason IS NULL, 'accepted', 'quarantined') AS verdict"
    )
    location = location or new_scratch_path(spark, "validated")
    records.write.partitionBy("verdict", "resource_name").parquet(location)
    quarantined = (
        spark.read.schema(records.schema)
        .parquet(location)
        .where("verdict = 'quarantined'")
    )
    return quarantined.select(
        "resource_name", "fetch_seq", "run_no", "repo_id", "reason", "payload"
    )


def validate_issue_batches(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Validate each repository's issue batches and return one result per batch.

    A batch passes or fails as a whole, for teams that prefer delaying a load to skipping a record.
    Records from passing batches are written to the ``passed_issue_payloads`` table.
    """
    tables = InputTables(spark, data_dir)
    landed = tables["issue_payloads"]
    dataset = tables.dataset(location)
    with dataset.transaction() as transaction:
        batch_results = transaction.replace(
            "batch_verdicts",
            validate_batches(
                validate_resource_records(TRACKER, "issues", landed), ["repo_id"]
            ),
        )
        passed = batch_results.read(spark).where("verdict = 'passed'")
        transaction.replace(
            "passed_issue_payloads",
            landed.join(passed, ["repo_id", "run_no"], "left_semi").distinct(),
        )
    return dataset.read("batch_verdicts")


def compact_landing(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Deduplicate comment payloads, storing each with its first and last delivery and its delivery count.

    Every run refetches the full comment lists, so most of the landing table consists of duplicates.
    """
    tables = InputTables(spark, data_dir)
    dedup_key = ["repo_id", "issue_number", "payload"]
    compacted = (
        tables["comment_payloads"]
        .groupBy(*dedup_key)
        .agg(
            F.min("fetch_seq").alias("first_seq"),
            F.max("fetch_seq").alias("last_seq"),
            F.min("run_no").alias("first_run"),
            F.max("run_no").alias("last_run"),
            count_distinct("fetch_seq").alias("n_deliveries"),
        )
        .select(
            "first_seq", "last_seq", *dedup_key, "first_run", "last_run", "n_deliveries"
        )
    )
    return tables.dataset(location).replace("compacted_comment_payloads", compacted)
