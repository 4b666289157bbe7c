"""From JSON text to flat, typed tables: parse, type, flatten objects, unnest arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import concat_ws, count_distinct, posexplode
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tideweir.functions.json import JsonValue, TypedValue, struct_sql, wrap_parsed_value
from tideweir.functions.text import quoted
from tideweir.functions.times import format_timestamp_sql
from tideweir.operators.evolution import (
    RAW_VALUE_SUFFIX,
    SchemaConflict,
    evolve_schema,
    require_distinct_names,
)
from tideweir.operators.inference import (
    CONTAINER_KINDS,
    TEXT_KINDS,
    InferredSchema,
    parse_variants,
    infer_json_schema,
    parse_with_inferred_schema,
)
from tideweir.operators.naming import (
    PATH_SEPARATOR,
    RAW_RECORD_COLUMN,
    FieldNameResolver,
    get_ancestor_names,
)
from tideweir.operators.parsing import filter_json_objects, with_parsed_fields
from tideweir.operators.profiling import count_leaves
from tideweir.operators.projections import as_schema
from tideweir.session import cached

# Values that don't fit a declared column are kept as text under this prefix.
UNREADABLE_PREFIX = "_unreadable_"

# Tells the arrays of a field from its scalars, where some records have the one and some the other.
_ARRAY_SUFFIX = "[]"

NamedExpressions = list[tuple[str, str]]
Value = TypedValue | JsonValue


def json_to_rows(
    landed: DataFrame, schema: StructType | str | None = None
) -> DataFrame:
    """Replace the JSON text in ``payload`` by typed columns, and drop the rows that hold no JSON object.

    With a ``schema`` only its fields are read. Without one, all records are scanned to infer it.
    """
    if schema is not None:
        return (
            with_parsed_fields(landed, schema)
            .where("is_object")
            .drop("is_object", "payload")
        )
    objects = filter_json_objects(landed)
    shape = infer_json_schema(objects, StructType())
    return _apply_inferred_schema(
        objects, shape, FieldNameResolver(will_flatten=False), ""
    )


def _apply_inferred_schema(
    objects: DataFrame, shape: InferredSchema, names: FieldNameResolver, table: str
) -> DataFrame:
    """Replace ``payload`` by typed columns that keep every value seen in ``shape``.

    A field that has only ever been null has no type yet and gets no column. A field named like one
    of the row's own columns becomes ``record__<name>``.
    """
    parsed = parse_with_inferred_schema(objects, shape)
    own = [name for name in parsed.columns if name != "_record"]
    record = wrap_parsed_value("_record", shape.parse_type())
    members = _ColumnBuilder(names, table, {*own, RAW_RECORD_COLUMN}).of_object(
        record, shape, table
    )
    columns = [*((name, quoted(name)) for name in own), *members]
    return parsed.selectExpr(*(sql for _, sql in columns)).toDF(
        *(name for name, _ in columns)
    )


class _ColumnBuilder:
    """Gives the names and the SQL of the columns for a value. A ``place`` is the full name of what holds them."""

    def __init__(self, names: FieldNameResolver, table: str, own: set[str]):
        self._names = names
        self._table = table
        self._own = own

    def of_object(
        self, value: Value, shape: InferredSchema, place: str
    ) -> NamedExpressions:
        if shape.declared:
            return []

        def precedence(field: str) -> tuple[bool, bool]:
            return (
                not any(below.declared for _, below in shape.fields[field].places()),
                field != field.lower(),
            )

        moved = (
            {field: f"record{PATH_SEPARATOR}{field}" for field in self._own}
            if place == self._table
            else {}
        )
        is_beside_own = place.lower() in (
            self._table.lower(),
            f"{self._table}{PATH_SEPARATOR}record".lower(),
        )
        fields = sorted(
            (field for field in shape.fields if field not in moved), key=precedence
        )
        names = moved | self._names.choose(
            place, fields, self._own if is_beside_own else ()
        )
        return [
            member
            for field, below in shape.fields.items()
            for member in self._of_field(names[field], value[field], below, place)
        ]

    def _of_field(
        self, name: str, value: Value, shape: InferredSchema, place: str
    ) -> NamedExpressions:
        """A single column, unless the records disagree about the field's form."""
        members = self._of_scalars_and_arrays(name, value, shape, place)
        nested = self.of_object(value, shape, place + PATH_SEPARATOR + name)
        if nested and not members:
            return [(name, struct_sql(nested))]
        return members + [
            (f"{name}{PATH_SEPARATOR}{inner}", sql) for inner, sql in nested
        ]

    def _of_scalars_and_arrays(
        self, name: str, value: Value, shape: InferredSchema, place: str
    ) -> NamedExpressions:
        members = _build_scalar_columns(name, value, shape) if shape.scalar_type else []
        if "array" in shape.kinds and not shape.declared:
            child = place + PATH_SEPARATOR + name
            element = shape.below(None)
            elements = value.map_elements(
                lambda item: struct_sql(self._of_element(item, element, child))
            )
            members.append((name + _ARRAY_SUFFIX if members else name, elements))
        return members

    def _of_element(
        self, value: Value, shape: InferredSchema, place: str
    ) -> NamedExpressions:
        members = self.of_object(value, shape, place)
        own_name = (
            "value"
            if "value" not in shape.fields and self._names.claim(place, "value")
            else "_value"
        )
        return members + self._of_scalars_and_arrays(own_name, value, shape, place)


def _build_scalar_columns(
    name: str, value: Value, shape: InferredSchema
) -> NamedExpressions:
    """A field's typed column and, if that doesn't tell all about each value, one that does."""
    typed = value.read(shape.scalar_type)
    kinds = shape.kinds - CONTAINER_KINDS
    text = value.cast("string") if isinstance(value, JsonValue) else value.sql
    if shape.declared:
        misfits = (
            []
            if shape.all_fit
            else [
                (UNREADABLE_PREFIX + name, f"CASE WHEN {typed} IS NULL THEN {text} END")
            ]
        )
        return [(name, typed), *misfits]
    match shape.scalar_type:
        case TimestampNTZType() if "respelled time" in kinds:
            given = f"CASE WHEN {format_timestamp_sql(typed)} != {text} THEN {text} END"
        case DoubleType() if "integer" in kinds:
            given = f"string({value.read(LongType())})"
        case StringType() if not kinds <= TEXT_KINDS:
            # A variant writes 5.0 as 5, which would pass for an integer.
            decimal = (
                f"if(try_cast({text} AS bigint) IS NULL, {text}, concat({text}, '.0'))"
            )
            tag = value.type_tag()
            given = f"CASE WHEN {tag} IN ('BI', 'BO') THEN {text} WHEN {tag} IN ('DE', 'DO') THEN {decimal} END"
            typed = f"coalesce({typed}, {given})"
        case _:
            return [(name, typed)]
    return [(name, typed), (name + RAW_VALUE_SUFFIX, given)]


def flatten_structs(rows: DataFrame, sep: str = PATH_SEPARATOR) -> DataFrame:
    """Turn nested fields of any depth into columns named by their path, such as ``user__login``.

    Raises :class:`SchemaConflict` if two paths would give one name. Arrays stay as they are.
    """
    paths = list(_leaf_paths(rows.schema))
    names = [sep.join(path) for path in paths]
    require_distinct_names(names)
    if names == rows.columns:
        return rows
    return rows.select(*(".".join(map(quoted, path)) for path in paths)).toDF(*names)


def unflatten_schema(table: StructType, own_columns: Sequence[str] = ()) -> StructType:
    """The nested fields that flatten to a stored table's columns, for filling that table without inference.

    ``own_columns``, and those that start with ``_`` or end in ``_as_given``, come from no field.
    """
    shape = InferredSchema()
    for column in table:
        if not (
            column.name in own_columns
            or column.name.startswith("_")
            or column.name.endswith(RAW_VALUE_SUFFIX)
        ):
            reduce(
                InferredSchema.below, column.name.split(PATH_SEPARATOR), shape
            ).declared = column.dataType

    def type_of(place: InferredSchema) -> DataType:
        members = [
            StructField(name, type_of(below)) for name, below in place.fields.items()
        ]
        return StructType(members) if members or not place.declared else place.declared

    return type_of(shape)


def require_distinct_paths(landed: DataFrame) -> None:
    """Raise :class:`SchemaConflict` if any two field paths of the payloads would flatten to one column name."""
    # That takes a name that holds the separator or ends in part of it, and few texts could even spell one.
    doubtful = filter_json_objects(
        landed.where(r"""payload RLIKE r'__|_"|\\u005[fF]'""")
    )
    if (
        parse_variants(doubtful)
        .where("schema_of_variant(record) RLIKE '__|_`?:'")
        .isEmpty()
    ):
        return
    leaves = count_leaves(parse_variants(filter_json_objects(landed)))
    # An array is one column, whatever is in it.
    n_steps = "array_position(array_append(transform(path, step -> step IS NULL), true), true) - 1"
    columns = leaves.selectExpr(
        f"slice(path, 1, int({n_steps})) AS steps", "path", "json_type"
    )
    columns = columns.where("steps != path OR json_type NOT IN ('null', 'object')")
    by_name = columns.groupBy(concat_ws(PATH_SEPARATOR, "steps").alias("name"))
    if (
        shared := by_name.agg(count_distinct("steps").alias("n_paths"))
        .where("n_paths > 1")
        .first()
    ):
        raise SchemaConflict(
            f"{shared.n_paths} field paths would share the column {shared.name!r}"
        )


def _leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from ((field.name, *path) for path in _leaf_paths(field.dataType))
        else:
            yield (field.name,)


def parent_column(key_column: str) -> str:
    """The name of a root key column in the child tables."""
    return f"_parent_{key_column}"


def unnest_arrays(
    rows: DataFrame, table: str, key: Sequence[str]
) -> dict[str, DataFrame]:
    """Split nested rows into a flat root table and one child table per array, at any depth.

    A child table is named ``<table>__<path>``. Its rows carry the root key as ``_parent_<column>``
    and one position per level: ``_pos``, ``_pos_2`` and so on. A null element keeps its row, and
    elements that are no objects go in a column ``value``. No row is shuffled.
    """
    found = _split_into_tables(rows, table, key)
    require_distinct_names(name + _ARRAY_SUFFIX * depth for name, depth, _ in found)
    return _index_by_table_name(found)


def _split_into_tables(
    rows: DataFrame, table: str, key: Sequence[str]
) -> list[tuple[str, int, DataFrame]]:
    return list(
        _explode_arrays(
            flatten_structs(rows),
            table,
            {name: parent_column(name) for name in key},
            depth=0,
        )
    )


def _index_by_table_name(
    found: Iterable[tuple[str, int, DataFrame]],
) -> dict[str, DataFrame]:
    # Where "a" is an object in some records and an array in others, a.b[] and a[].b[] share a table.
    # The number of positions tells their rows apart.
    tables: dict[str, DataFrame] = {}
    for name, _, flat in found:
        tables[name] = evolve_schema(tables[name], flat) if name in tables else flat
    return tables


def _explode_arrays(
    flat: DataFrame, table: str, inherited: Mapping[str, str], depth: int
) -> Iterator[tuple[str, int, DataFrame]]:
    arrays = [field for field in flat.schema if isinstance(field.dataType, ArrayType)]
    yield table, depth, flat.drop(*(field.name for field in arrays))
    address = [*inherited.values(), f"_pos_{depth + 1}" if depth else "_pos"]
    for field in arrays:
        elements = flat.select(
            *map(quoted, inherited), posexplode(quoted(field.name))
        ).toDF(*address, "value")
        if isinstance(field.dataType.elementType, StructType):
            elements = elements.select(*map(quoted, address), "value.*")
        child = f"{table}{PATH_SEPARATOR}{field.name.removesuffix(_ARRAY_SUFFIX)}"
        yield from _explode_arrays(
            flatten_structs(elements),
            child,
            {name: name for name in address},
            depth + 1,
        )


@contextmanager
def normalized(
    objects: DataFrame,
    table: str,
    key: Sequence[str],
    declared: StructType | str = "",
    stored: Mapping[str, StructType] | None = None,
    counts: Sequence[Row] | None = None,
) -> Iterator[dict[str, DataFrame]]:
    """Turn the JSON objects in ``payload`` into a typed root table and its child tables.

    The schema is inferred. ``declared`` fixes the type of some fields and makes sure that they exist;
    all other fields are kept as well, under names that agree with the ``stored`` tables. ``objects`` is
    read twice, to infer and to parse, unless its field ``counts`` are given. What several tables share is cached
    until the block ends, so they should be written inside it.
    """
    columns = _column_names(stored or {})
    paths = [name.removeprefix(table + PATH_SEPARATOR) for name in columns]
    paths += [path.removesuffix("__value") for path in paths]
    shape = infer_json_schema(objects, as_schema(declared), paths, counts)
    typed = _apply_inferred_schema(objects, shape, FieldNameResolver(columns), table)
    found = _split_into_tables(typed, table, key)
    with cached(typed) if len(found) > 1 else nullcontext():
        yield _index_by_table_name(found)


def require_scalars_stay_scalar(
    stored: Mapping[str, StructType], batch: Mapping[str, StructType]
) -> None:
    """Refuse a batch that has nested data in a field that is stored only as a scalar column.

    Both sides give the schemas of a root table and of its child tables.
    """
    only_scalar = _column_names(stored) - get_ancestor_names(_column_names(stored))
    if reshaped := only_scalar & get_ancestor_names(_column_names(batch)):
        raise SchemaConflict(
            f"nested data for scalar columns: {', '.join(sorted(reshaped))}"
        )


def _column_names(schemas: Mapping[str, StructType]) -> set[str]:
    """``<table>__<column>`` for every column."""
    return {
        f"{table}{PATH_SEPARATOR}{field.name}"
        for table in schemas
        for field in schemas[table]
    }
