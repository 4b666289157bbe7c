"""Record-level and batch-level validation of landed records before they are merged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from tideweir.functions.json import is_json_sql
from tideweir.functions.text import quoted, sql_string
from tideweir.operators.parsing import with_parsed_fields


def validate_records(
    landed_df: DataFrame, fields: StructType | str, required: Mapping[str, str]
) -> DataFrame:
    """Add the typed ``fields`` and a rejection ``reason``, which is null for valid records.

    ``required`` maps each required field to the reason reported if it is null or cannot be parsed.
    The first failing check sets the reason; ``not_json`` and ``not_object`` take precedence.
    """
    # Only the few payloads that are not JSON objects are parsed a second time.
    is_json = is_json_sql("payload")
    null_checks = " ".join(
        f"WHEN {quoted(name)} IS NULL THEN {sql_string(reason)}"
        for name, reason in required.items()
    )
    reason = f"CASE WHEN NOT is_object THEN if({is_json}, 'not_object', 'not_json') {null_checks} END"
    return (
        with_parsed_fields(landed_df, fields)
        .withColumn("reason", expr(reason))
        .drop("is_object")
    )


def validate_batches(validated_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Summarize :func:`validate_records` output per batch (the records of one scope and run).

    ``verdict`` is ``refused`` for a scope's first batch with an invalid record, ``held`` for its later
    batches so that load order is preserved, and ``passed`` otherwise.
    """
    batch_stats = (
        validated_df.selectExpr(
            *scope, "run_no", "fetch_seq", "reason IS NOT NULL AS is_bad"
        )
        .distinct()
        .groupBy(*scope, "run_no")
        .agg(
            expr("count(*) AS n_records"),
            expr("count_if(is_bad) AS n_bad"),
            expr("min(fetch_seq) FILTER (WHERE is_bad) AS first_bad_seq"),
        )
    )
    first_bad_run = F.min(expr("CASE WHEN n_bad > 0 THEN run_no END")).over(
        Window.partitionBy(*scope)
    )
    verdict = (
        when(col("run_no") > first_bad_run, "held")
        .when(col("n_bad") > 0, "refused")
        .otherwise("passed")
    )
    return batch_stats.withColumn("verdict", verdict)
