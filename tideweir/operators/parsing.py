"""Parsing of raw JSON payloads with a known schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, VariantType

from tideweir.functions.json import (
    JsonValue,
    TypedValue,
    unwrap_envelope_sql,
    envelope_sql,
    from_json_sql,
    is_json_sql,
    strict_parse_type,
    strict_read_sql,
)
from tideweir.operators.projections import as_schema, with_computed_columns


def with_parsed_fields(raw_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Add ``is_object`` and the typed fields of ``schema`` parsed from ``payload``, tolerating malformed JSON.

    A field that is missing or has a different JSON type becomes null without affecting the other fields.
    Fields outside the schema are validated but never materialized.
    """
    schema = as_schema(schema)
    parse_type = strict_parse_type(schema)
    parsed_df = raw_df.selectExpr(
        "*", f"{envelope_sql('payload', parse_type)} AS _envelope"
    )
    record_sql = unwrap_envelope_sql(
        "_envelope", parse_type, despite_fault=is_json_sql("payload")
    )
    parsed_df = parsed_df.selectExpr("*", f"{record_sql} AS _record")
    typed_record = TypedValue("_record", parse_type)
    variant_record = JsonValue(from_json_sql("payload", VariantType()))
    fields = [
        (
            f.name,
            strict_read_sql(typed_record[f.name], variant_record[f.name], f.dataType),
        )
        for f in schema
    ]
    return with_computed_columns(
        parsed_df, [("is_object", "_record IS NOT NULL"), *fields]
    ).drop("_envelope", "_record")


def filter_json_objects(raw_df: DataFrame) -> DataFrame:
    """Return the rows whose ``payload`` is a JSON object."""
    return with_parsed_fields(raw_df, "").where("is_object").drop("is_object")


def with_variant(raw_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with the VARIANT column ``record``, dropping rows that are not JSON objects."""
    parsed_df = raw_df.selectExpr(
        "*", f"{envelope_sql('payload', VariantType())} AS _envelope"
    )
    record_sql = unwrap_envelope_sql("_envelope", VariantType())
    records = with_computed_columns(parsed_df, [("record", record_sql)]).drop(
        "_envelope", "payload"
    )
    return records.where(f"{JsonValue('record').cast('struct<>')} IS NOT NULL")
