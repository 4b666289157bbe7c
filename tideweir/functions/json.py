"""Strict JSON parsing.

Spark's built-in parsers are permissive: they ignore text after the first value, read ``7`` as a string,
and cast a variant's ``"7"`` or ``7.9`` to the integer 7. That coercion is unsafe for merge keys and
cursors, so these expressions accept only well-formed JSON and values of the requested type.

``from_json`` is several times faster than the VARIANT functions, so it is used wherever it is strict
enough. The remaining values are parsed as variants and type-checked individually.

The expressions are built as SQL strings because a wide record needs hundreds of them, and a string
can be sent to the JVM in a single call.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from tideweir.functions.text import sql_string
from tideweir.functions.times import parse_timestamp_sql

# Maps the first two letters of each schema_of_variant type name to its JSON type.
# An integer has no fraction or exponent and fits in 64 bits.
_JSON_TYPES = {
    "OB": "object",
    "AR": "array",
    "ST": "string",
    "BO": "boolean",
    "VO": "null",
    "BI": "integer",
    "DE": "decimal",
    "DO": "decimal",
}

# Matches strings that from_json may have coerced from a non-string value.
_NON_STRING_PATTERN = r"(?s)\A(?:true|false|[-+.\deE]+|\[.*\]|\{.*\})\z"

# By default the parser rejects strings longer than 20 million characters.
_UNLIMITED_LENGTH_OPTIONS = {"maxStringLen": str(2**31 - 1)}
_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Field name and end marker of the envelope's array. Randomised so that input data cannot forge either.
_SENTINEL = f"seal_{secrets.token_hex(8)}"


def from_json_sql(text: str, data_type: DataType, **options: str) -> str:
    """Return SQL that parses ``text``, which must be well-formed JSON."""
    # By default a field named _corrupt_record would be treated as the parser's corrupt record column.
    options = {
        **_UNLIMITED_LENGTH_OPTIONS,
        "columnNameOfCorruptRecord": _SENTINEL,
        **options,
    }
    options_sql = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    return f"from_json({text}, {sql_string(data_type.json())}, map({options_sql}))"


def envelope_sql(text: str, data_type: DataType) -> str:
    """Return SQL that parses ``text`` inside an envelope; :func:`unwrap_envelope_sql` extracts the value.

    The envelope holds a two-element array: the text, then a sentinel. Truncated input, trailing text or a
    second value invalidates it. ``data_type`` must be a struct, a string, a variant or an array of strings.
    """
    if isinstance(data_type, StructType):
        data_type = StructType([*data_type, StructField(_SENTINEL, BooleanType())])
        sentinel_json = f'{{"{_SENTINEL}":true}}'
    else:
        sentinel_json = (
            f'["{_SENTINEL}"]' if isinstance(data_type, ArrayType) else f'"{_SENTINEL}"'
        )
    envelope_schema = (
        StructType().add(_SENTINEL, ArrayType(data_type)).add("fault", "string")
    )
    return from_json_sql(
        f"""concat('{{"{_SENTINEL}":[', {text}, ',{sentinel_json}]}}')""",
        envelope_schema,
        **_STRICT_PARSE_OPTIONS,
    )


def _has_sentinel_sql(envelope: str, data_type: DataType) -> str:
    last = f"get({envelope}.{_SENTINEL}, 1)"
    if isinstance(data_type, StructType):
        is_sentinel = f"{last}.{_SENTINEL}"
    else:
        is_sentinel = f"{f'get({last}, 0)' if isinstance(data_type, ArrayType) else f'string({last})'} = '{_SENTINEL}'"
    return f"size({envelope}.{_SENTINEL}) = 2 AND {is_sentinel}"


def unwrap_envelope_sql(
    envelope: str, data_type: DataType, despite_fault: str = "false"
) -> str:
    """Return SQL that extracts the ``data_type`` value from an envelope, or null if the envelope is invalid.

    Spark also marks a record as corrupt when a field has the wrong type, but still parses the other fields.
    ``despite_fault`` is the SQL condition under which that partial result is accepted.
    """
    is_valid = f"{_has_sentinel_sql(envelope, data_type)} AND ({envelope}.fault IS NULL OR {despite_fault})"
    return f"CASE WHEN {is_valid} THEN get({envelope}.{_SENTINEL}, 0) END"


def is_json_sql(text: str) -> str:
    """Return SQL that checks whether ``text`` is exactly one well-formed JSON value."""
    is_valid = f"{_has_sentinel_sql('e', StringType())} AND e.fault IS NULL"
    return (
        f"exists(array({envelope_sql(text, StringType())}), e -> ({is_valid}) IS TRUE)"
    )


def json_type_sql(type_tag: str) -> str:
    """Return SQL that maps a :meth:`JsonValue.type_tag` to its JSON type name."""
    map_entries = ", ".join(f"'{tag}', '{name}'" for tag, name in _JSON_TYPES.items())
    return f"map({map_entries})[{type_tag}]"


def struct_sql(fields: Iterable[tuple[str, str]]) -> str:
    """Return SQL that builds a struct from (name, SQL expression) pairs."""
    return (
        "named_struct("
        + ", ".join(f"{sql_string(name)}, {value}" for name, value in fields)
        + ")"
    )


def strict_parse_type(target_type: DataType) -> DataType:
    """Return the intermediate type for parsing unvalidated JSON so it can be read strictly as ``target_type``."""
    match target_type:
        case StructType():
            return StructType(
                [
                    StructField(field.name, strict_parse_type(field.dataType))
                    for field in target_type
                ]
            )
        case IntegralType() | DoubleType() | BooleanType():
            return target_type
        case StringType() | TimestampNTZType():
            return StringType()
    # In a typed array, a single element of the wrong type would leave the parser at the wrong token.
    return VariantType()


def wrap_parsed_value(
    sql: str, parsed_as: DataType, n_enclosing_arrays: int = 0
) -> TypedValue | JsonValue:
    """Wrap a parsed JSON expression in a :class:`JsonValue` if it is a variant, else a :class:`TypedValue`."""
    if isinstance(parsed_as, VariantType):
        return JsonValue(sql, "$", n_enclosing_arrays)
    return TypedValue(sql, parsed_as, n_enclosing_arrays)


def strict_read_sql(
    value: TypedValue | JsonValue, raw_value: JsonValue, target_type: DataType
) -> str:
    """Return SQL that reads a value parsed with :func:`strict_parse_type` as ``target_type``.

    ``from_json`` coerces any value to a string, so the few strings that could have been a number,
    boolean, array or object are type-checked against ``raw_value``.
    """
    if isinstance(target_type, StructType):
        fields = [
            (f.name, strict_read_sql(value[f.name], raw_value[f.name], f.dataType))
            for f in target_type
        ]
        return f"CASE WHEN {value.sql} IS NOT NULL THEN {struct_sql(fields)} END"
    if isinstance(target_type, StringType):
        is_ambiguous = f"contains('-0123456789[{{tf', substr({value.sql}, 1, 1)) AND {value.sql} RLIKE r'{_NON_STRING_PATTERN}'"
        return f"if({is_ambiguous}, {raw_value.read(target_type)}, {value.sql})"
    return value.read(target_type)


@dataclass(frozen=True)
class TypedValue:
    """A typed value parsed by ``from_json``. Timestamps are still strings, and nested values may be variants."""

    sql: str
    parsed_as: DataType
    n_enclosing_arrays: int = 0

    def __getitem__(self, name: str) -> TypedValue | JsonValue:
        return wrap_parsed_value(
            f"{self.sql}[{sql_string(name)}]",
            self.parsed_as[name].dataType,
            self.n_enclosing_arrays,
        )

    def map_elements(self, convert: Callable[[TypedValue | JsonValue], str]) -> str:
        """Return SQL that applies ``convert`` to each array element."""
        depth = self.n_enclosing_arrays + 1
        element = wrap_parsed_value(
            f"_element_{depth}", self.parsed_as.elementType, depth
        )
        return f"transform({self.sql}, _element_{depth} -> {convert(element)})"

    def read(self, data_type: DataType) -> str:
        """Return SQL that reads a scalar as ``data_type``, which must be its parsed type or, for a string, a timestamp."""
        return (
            parse_timestamp_sql(self.sql)
            if isinstance(data_type, TimestampNTZType)
            else self.sql
        )


@dataclass(frozen=True)
class JsonValue:
    """A JSON path into a VARIANT expression, such as ``JsonValue("record")["user"]["id"]``."""

    variant: str
    path: str = "$"
    n_enclosing_arrays: int = 0

    def __getitem__(self, name: str) -> JsonValue:
        if '"' in name:
            # The path syntax has no escape for a quote.
            field_sql = f"try_element_at({self.cast('map<string, variant>')}, {sql_string(name)})"
            return JsonValue(field_sql, "$", self.n_enclosing_arrays)
        return JsonValue(
            self.variant, f'{self.path}["{name}"]', self.n_enclosing_arrays
        )

    def cast(self, type_name: str) -> str:
        """Return SQL that casts the value using Spark's permissive coercion rules."""
        return f"try_variant_get({self.variant}, {sql_string(self.path)}, {sql_string(type_name)})"

    def type_tag(self) -> str:
        """Return SQL for the two-letter tag of the value's JSON type, or null if the value is missing."""
        return f"substr(schema_of_variant({self.variant if self.path == '$' else self.cast('variant')}), 1, 2)"

    def map_elements(self, convert: Callable[[JsonValue], str]) -> str:
        """Return SQL that applies ``convert`` to each array element. Non-array values become null."""
        depth = self.n_enclosing_arrays + 1
        element = JsonValue(f"_element_{depth}", "$", depth)
        return f"transform({self.cast('array<variant>')}, {element.variant} -> {convert(element)})"

    def read(self, data_type: DataType) -> str:
        """Return SQL that reads the value as ``data_type``. Type mismatches at any level become null."""
        match data_type:
            case StructType():
                struct_expr = struct_sql(
                    (field.name, self[field.name].read(field.dataType))
                    for field in data_type
                )
                return f"CASE WHEN {self.cast('struct<>')} IS NOT NULL THEN {struct_expr} END"
            case ArrayType():
                return self.map_elements(
                    lambda element: element.read(data_type.elementType)
                )
            case TimestampNTZType():
                return parse_timestamp_sql(self.cast("string"))
            case IntegralType():
                allowed_tags = "'BI'"
            case FractionalType():
                allowed_tags = "'BI', 'DE', 'DO'"
            case BooleanType():
                allowed_tags = "'BO'"
            case StringType():
                allowed_tags = "'ST'"
            case _:
                return self.cast(data_type.simpleString())
        return f"CASE WHEN {self.type_tag()} IN ({allowed_tags}) THEN {self.cast(data_type.simpleString())} END"
