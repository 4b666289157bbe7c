"""Schema inference, drift detection and schema evolution for landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tideweir.functions.json import JsonValue
from tideweir.operators.parsing import with_variant
from tideweir.operators.profiling import profile_fields, detect_schema_drift
from tideweir.plans.loader import Loader
from tideweir.tracker.source import PULLS, RUN_DATE
from tideweir.tracker.tables import InputTables


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value count and the first and last run for each resource, field path and JSON type."""
    landed = (
        InputTables(spark, data_dir)
        .all_landed()
        .select("resource_name", "run_no", "fetch_seq", "payload")
        .distinct()
    )
    return (
        profile_fields(with_variant(landed), by=["resource_name", "run_no"])
        .groupBy("resource_name", "field_path", "json_type")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.min("run_no").alias("first_run"),
            F.max("run_no").alias("last_run"),
        )
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top-level fields that are added, are removed or change type between consecutive runs."""
    records = with_variant(InputTables(spark, data_dir).all_landed())
    records_with_id = records.where(
        f"{JsonValue('record')['id'].read(LongType())} IS NOT NULL"
    )
    return detect_schema_drift(records_with_id, by=["resource_name"])


def evolve_schema(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Append every pull request run to one table and return the drifting columns after schema evolution."""
    tables = InputTables(spark, data_dir)
    dataset = tables.dataset(location)
    append_source = PULLS.changed("pulls", write_mode="append", allow_reshaping=False)
    Loader(append_source, dataset, RUN_DATE).load_runs(tables.landed("pulls"))
    schema = """
        _fetch_seq bigint, _run_no int, id bigint, review_score double, build_ref string, mergeable boolean,
        auto_merge__merge_method string"""
    pulls = dataset.read_as("pulls", schema, as_text=["build_ref"])
    return pulls.withColumnsRenamed({"_fetch_seq": "fetch_seq", "_run_no": "run_no"})
