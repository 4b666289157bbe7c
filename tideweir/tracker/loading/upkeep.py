"""Dataset maintenance: table compaction and cursor recovery."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tideweir.operators.cursors import get_high_watermarks
from tideweir.operators.evolution import select_with_schema
from tideweir.operators.projections import union_with_source
from tideweir.plans.loader import Loader
from tideweir.session import run_concurrently
from tideweir.tracker.source import ISSUES, LISTED_THREADS, RUN_DATE
from tideweir.tracker.tables import InputTables


def compact_dataset(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Merge issues and comments from all runs, then compact each table into a single plain Parquet directory.

    A table switches to the compacted directory only if both contain the same rows, including duplicates.
    Returns the compacted rows.
    """
    tables = InputTables(spark, data_dir)
    table_names = ("issues", "issue_comments")
    dataset = tables.dataset(location, *table_names)
    Loader(LISTED_THREADS, dataset, RUN_DATE).load_runs(tables.landed(*table_names))
    with dataset.transaction() as transaction:
        parts = run_concurrently(
            spark, [partial(transaction.compact, name) for name in table_names]
        )
    schema = "id bigint, repo_id bigint, user__id bigint, body string, updated_at timestamp_ntz, _run_no int"
    compacted = {
        name: select_with_schema(spark.read.parquet(part.path), schema)
        for name, part in zip(table_names, parts)
    }
    return union_with_source(compacted, "table_name").withColumnRenamed(
        "_run_no", "loaded_run"
    )


def recover_cursors(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Rebuild missing issue cursors and rewind any ahead of the stored issues, so the next load skips no records.

    Returns the finding and repair action for each repository, with the ``cursor_at`` the next load will read.
    """
    tables = InputTables(spark, data_dir)
    loader = Loader(
        ISSUES, tables.dataset(location, "issues", "saved_cursors"), run_date
    )
    repair_report = loader.repair_cursors("issues", tables["repositories"])
    watermarks = get_high_watermarks(
        loader.saved_cursors("issues"), "repo_id", "cursor_at"
    )
    return (
        repair_report.drop("cursor_at")
        .join(watermarks, "repo_id")
        .select(repair_report.columns)
    )
