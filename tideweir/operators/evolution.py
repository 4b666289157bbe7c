"""Lossless schema evolution: columns are added and widened, but never dropped.

When a column's type does not identify the original value, the raw text is kept in ``<name>_as_given``:

* for a double column, the digits of an integer;
* for a string column, a number or boolean that was cast to string;
* for a timestamp column, any representation other than the canonical UTC format.

That column is null for all other values, so the result is the same regardless of when, or in how many steps,
rows are widened.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tideweir.functions.json import JsonValue, from_json_sql
from tideweir.functions.text import caseless, quoted
from tideweir.functions.times import format_timestamp_sql, parse_timestamp_sql
from tideweir.operators.naming import PATH_SEPARATOR, RAW_RECORD_COLUMN
from tideweir.operators.projections import as_schema

RAW_VALUE_SUFFIX = "_as_given"


class SchemaConflict(ValueError):
    """Raised when data cannot be stored under the table's schema without loss or ambiguity."""


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise :class:`SchemaConflict` if any names collide under Spark's case-insensitive column resolution."""
    seen: dict[str, str] = {}
    for name in names:
        if caseless(name) in seen:
            raise SchemaConflict(
                f"two fields would share one column: {seen[caseless(name)]!r} and {name!r}"
            )
        seen[caseless(name)] = name


def merge_schemas(
    existing: StructType,
    incoming: StructType,
    key: Sequence[str] = (),
    *,
    is_nested: bool = False,
) -> StructType:
    """Merge two schemas: existing columns first, widened where needed, followed by new columns.

    Mixed integral and fractional types widen to double, mixed timestamp types to UTC, and any other two
    scalar types to string. Mixing scalar and nested types, or changing a ``key`` column's type, raises
    :class:`SchemaConflict`. Top-level columns get an ``_as_given`` column where needed.
    """
    types = {field.name: field.dataType for field in existing}
    for field in incoming:
        existing_type = types.get(field.name, field.dataType)
        if field.name in key and existing_type != field.dataType:
            raise SchemaConflict(
                f"key {field.name} would change from {existing_type.simpleString()} to {field.dataType.simpleString()}"
            )
        types[field.name] = _merge_types(field.name, existing_type, field.dataType)
        if (
            any(
                _is_ambiguous_after_widening(dtype, types[field.name])
                for dtype in (existing_type, field.dataType)
            )
            and not is_nested
        ):
            types.setdefault(field.name + RAW_VALUE_SUFFIX, StringType())
    require_distinct_names(types)
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _merge_types(name: str, existing: DataType, incoming: DataType) -> DataType:
    match existing, incoming:
        case StructType(), StructType():
            return merge_schemas(existing, incoming, is_nested=True)
        case ArrayType(), ArrayType():
            return ArrayType(
                _merge_types(name, existing.elementType, incoming.elementType)
            )
        case MapType(), MapType() if existing.keyType == incoming.keyType:
            return MapType(
                existing.keyType,
                _merge_types(name, existing.valueType, incoming.valueType),
            )
        case NullType(), _:
            return incoming
        case _ if incoming in (existing, NullType()):
            return existing
        case IntegralType(), IntegralType():
            return LongType()
        case NumericType(), NumericType():
            return DoubleType()
        case TimestampType() | TimestampNTZType(), TimestampType() | TimestampNTZType():
            return TimestampNTZType()
        case AtomicType(), AtomicType():
            return StringType()
    raise SchemaConflict(
        f"column {name} holds {existing.simpleString()} and cannot take {incoming.simpleString()}"
    )


def _is_ambiguous_after_widening(source_type: DataType, target_type: DataType) -> bool:
    """Return whether ``source_type`` values could be mistaken for another type once widened to ``target_type``."""
    return (
        source_type != target_type
        and isinstance(source_type, NumericType | BooleanType)
        and not isinstance(target_type, LongType)
    )


def _raw_text_sql(name: str, types: Mapping[str, DataType]) -> str:
    """Build SQL that returns the original text of each value in a scalar column."""
    is_timestamp = isinstance(types[name], TimestampType | TimestampNTZType)
    text_sql = (
        format_timestamp_sql(quoted(name))
        if is_timestamp
        else f"string({quoted(name)})"
    )
    return (
        f"coalesce({quoted(name + RAW_VALUE_SUFFIX)}, {text_sql})"
        if name + RAW_VALUE_SUFFIX in types
        else text_sql
    )


def widen_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Widen ``df`` to a schema produced by :func:`merge_schemas`."""
    types = {field.name: field.dataType for field in df.schema}
    overrides = {}
    if list(types.items()) == [(field.name, field.dataType) for field in schema]:
        return df
    for field in schema:
        if (source_type := types.get(field.name, field.dataType)) != field.dataType:
            if field.dataType == StringType():
                overrides |= {
                    field.name: _raw_text_sql(field.name, types),
                    field.name + RAW_VALUE_SUFFIX: "string(NULL)",
                }
            if _is_ambiguous_after_widening(source_type, field.dataType):
                overrides[field.name + RAW_VALUE_SUFFIX] = _raw_text_sql(
                    field.name, types
                )
    if overrides:
        columns = {name: quoted(name) for name in types} | overrides
        df = df.selectExpr(*columns.values()).toDF(*columns)
    return df.to(schema)


def select_with_schema(
    df: DataFrame, schema: StructType | str, as_text: Sequence[str] = ()
) -> DataFrame:
    """Project a table with an evolving schema onto a fixed ``schema``.

    Values are read by their original type, regardless of later widening. Type mismatches and columns
    that do not exist yet are null. Only the string columns listed in ``as_text`` also accept numbers
    and booleans. Fields without a column of their own are extracted from the raw record.
    """
    types = {field.name: field.dataType for field in df.schema}
    columns = []
    for field in as_schema(schema):
        if field.name not in types:
            sql = "NULL"
        elif field.name in as_text:
            sql = _raw_text_sql(field.name, types)
        else:
            sql = _strict_cast_sql(field.name, types, field.dataType)
        value = expr(sql).try_cast(field.dataType)
        columns.append(
            coalesce(value, _extract_from_raw_record(field, as_text))
            if RAW_RECORD_COLUMN in types
            else value
        )
    return df.select(*columns).toDF(*as_schema(schema).names)


def _extract_from_raw_record(field: StructField, as_text: Sequence[str]) -> Column:
    value = reduce(
        getitem,
        field.name.split(PATH_SEPARATOR),
        JsonValue(from_json_sql(RAW_RECORD_COLUMN, VariantType())),
    )
    return expr(
        value.cast("string") if field.name in as_text else value.read(field.dataType)
    )


def _strict_cast_sql(
    name: str, types: Mapping[str, DataType], target_type: DataType
) -> str:
    """Build SQL that, when cast to ``target_type``, yields values whose original type matches and null otherwise."""
    value_sql = quoted(name)
    raw_sql = (
        quoted(name + RAW_VALUE_SUFFIX)
        if name + RAW_VALUE_SUFFIX in types
        else "string(NULL)"
    )
    match types[name], target_type:
        case StringType(), StringType():
            return f"if({raw_sql} IS NULL, {value_sql}, NULL)"
        case StringType(), BooleanType():
            return f"if({raw_sql} IN ('true', 'false'), {raw_sql}, NULL)"
        case StringType(), TimestampNTZType():
            return parse_timestamp_sql(value_sql)
        case (StringType(), NumericType()) | (FractionalType(), IntegralType()):
            return raw_sql
        case TimestampType() | TimestampNTZType(), StringType():
            return _raw_text_sql(name, types)
        case (NumericType(), NumericType()) | (BooleanType(), BooleanType()):
            return value_sql
        case (NumericType() | BooleanType(), _) | (_, NumericType() | BooleanType()):
            return "NULL"
    return value_sql


def evolve_schema(
    target_df: DataFrame, batch_df: DataFrame, key: Sequence[str] = ()
) -> DataFrame:
    """Union both DataFrames under their merged schema."""
    schema = merge_schemas(target_df.schema, batch_df.schema, key)
    return widen_to_schema(target_df, schema).union(widen_to_schema(batch_df, schema))
