"""Comparison of two tables as multisets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    map_entries,
    octet_length,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tideweir.functions.text import quoted
from tideweir.operators.evolution import SchemaConflict

# Length of a SHA-256 hex digest. Only shorter strings are left unhashed, so they cannot collide with a digest.
_DIGEST_LENGTH = 64


def to_comparison_key(value: Column, data_type: DataType) -> Column:
    """Convert ``value`` to a grouping key that is small enough to shuffle.

    Long strings are replaced by the SHA-256 of their full content, maps by their sorted entries, and
    variants by their JSON.
    """
    match data_type:
        case StringType():
            return when(
                octet_length(value) >= _DIGEST_LENGTH, sha2(value, 256)
            ).otherwise(value)
        case VariantType():
            return to_comparison_key(to_json(value), StringType())
        case MapType():
            values = transform_values(
                value, lambda _, item: to_comparison_key(item, data_type.valueType)
            )
            return sort_array(map_entries(values))
        case ArrayType():
            return transform(
                value, lambda item: to_comparison_key(item, data_type.elementType)
            )
        case StructType():
            field_keys = (
                to_comparison_key(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
            return when(value.isNotNull(), struct(*field_keys))
    return value


def compare_multisets(
    expected_df: DataFrame, actual_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_expected``, ``n_actual``, ``n_missing`` and ``n_extra`` rows for each ``by`` group.

    The comparison is null-safe, ignores row order and counts duplicates; a changed row is both missing
    and extra. Each input is scanned once, and a single shuffle yields the diff in both directions. Columns
    are matched by name, and a mismatch in names or types raises :class:`SchemaConflict`.
    """
    if schema_diff := set(expected_df.dtypes) ^ set(actual_df.dtypes):
        raise SchemaConflict(f"columns differ: {sorted(schema_diff)}")
    comparison_keys = [
        to_comparison_key(col(quoted(field.name)), field.dataType)
        for field in expected_df.schema
    ]
    group_cols = [*by, *(f"_cell_{i}" for i in range(len(comparison_keys)))]

    def tag_source(df: DataFrame, is_expected: bool) -> DataFrame:
        return df.select(*by, *comparison_keys, lit(is_expected)).toDF(
            *group_cols, "_is_expected"
        )

    return (
        tag_source(expected_df, True)
        .union(tag_source(actual_df, False))
        .groupBy(*group_cols)
        .agg(
            expr("count_if(_is_expected) AS _wanted"),
            expr("count_if(NOT _is_expected) AS _found"),
        )
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(_wanted), 0) AS n_expected"),
            expr("coalesce(sum(_found), 0) AS n_actual"),
            expr("coalesce(sum(greatest(_wanted - _found, 0)), 0) AS n_missing"),
            expr("coalesce(sum(greatest(_found - _wanted, 0)), 0) AS n_extra"),
        )
    )
