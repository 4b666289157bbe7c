"""Schema inference over every record, with no sampling.

Fields are counted with a Spark aggregation, and only as many as a table can hold are collected. If records have
dynamic keys or unbounded nesting, the most frequent fields become columns, and any record with other fields is
also stored raw. As a result, no record can fail a load and no data is lost.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, concat_ws, count_distinct, desc, expr
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from tideweir.functions.json import JsonValue, from_json_sql, json_type_sql
from tideweir.functions.text import caseless, sql_string
from tideweir.operators.joins import lookup_join
from tideweir.operators.naming import PATH_SEPARATOR, RAW_RECORD_COLUMN
from tideweir.operators.profiling import count_leaves, count_shallow_leaves
from tideweir.operators.projections import with_computed_columns

# Limits on the total columns across a resource's tables, and on the nesting depth of a column's path.
MAX_COLUMNS = 2_000
MAX_DEPTH = 50

CONTAINER_KINDS = {"object", "array"}
TIME_KINDS = {"time", "respelled time"}
TEXT_KINDS = {*TIME_KINDS, "string"}

# The JSON types each column type can hold; the first match is used. A "time" is an RFC 3339 string.
_KINDS_BY_TYPE = {
    LongType(): {"integer"},
    DoubleType(): {"integer", "decimal"},
    BooleanType(): {"boolean"},
    TimestampNTZType(): TIME_KINDS,
    StringType(): TEXT_KINDS,
}

# Path segments are field names, or None for an array element.
Path = tuple[str | None, ...]


@dataclass
class InferredSchema:
    """Schema tree node holding the non-null JSON types observed at one path, and its child schemas.

    ``declared`` is the user-declared scalar type for the path, if any. ``is_partial`` is set on the
    root when some fields have been omitted from the schema.
    """

    kinds: set[str] = field(default_factory=set)
    fields: dict[str, InferredSchema] = field(default_factory=dict)
    element: InferredSchema | None = None
    declared: DataType | None = None
    is_partial: bool = False

    @property
    def scalar_type(self) -> DataType | None:
        """The column type for scalars at this path, if any. Incompatible types fall back to string."""
        kinds = self.kinds - CONTAINER_KINDS
        if self.declared or not kinds:
            return self.declared
        return next(
            (
                data_type
                for data_type, allowed in _KINDS_BY_TYPE.items()
                if kinds <= allowed
            ),
            StringType(),
        )

    @property
    def all_fit(self) -> bool:
        """Whether every value at this path matches the scalar type without coercion."""
        return (
            self.scalar_type in _KINDS_BY_TYPE
            and self.kinds <= _KINDS_BY_TYPE[self.scalar_type]
        )

    def parse_type(self) -> DataType:
        """Return a type that lets ``from_json`` parse every value at this path losslessly, falling back to variant."""
        n_type_categories = len(self.kinds & CONTAINER_KINDS) + bool(self.scalar_type)
        has_case_collision = len(set(map(caseless, self.fields))) < len(self.fields)
        is_text = (
            self.scalar_type in (TimestampNTZType(), StringType())
            and self.kinds <= TEXT_KINDS
        )
        is_mixed = not is_text and (
            not self.all_fit if self.declared else len(self.kinds) > 1
        )
        if n_type_categories > 1 or has_case_collision or is_mixed or self.is_partial:
            return VariantType()
        if "object" in self.kinds:
            return StructType(
                [
                    StructField(name, child.parse_type())
                    for name, child in self.fields.items()
                ]
            )
        if "array" in self.kinds:
            return ArrayType(self.below(None).parse_type())
        return StringType() if is_text or not self.scalar_type else self.scalar_type

    def below(self, segment: str | None) -> InferredSchema:
        """Get or create the child schema for a field, or for array elements if ``segment`` is ``None``."""
        self.kinds.add("array" if segment is None else "object")
        if segment is not None:
            return self.fields.setdefault(segment, InferredSchema())
        self.element = self.element or InferredSchema()
        return self.element

    def places(self, path: Path = ()) -> Iterator[tuple[Path, InferredSchema]]:
        """Yield ``(path, schema)`` pairs in pre-order. Children of a declared scalar are skipped as type mismatches."""
        yield path, self
        children = (
            {}
            if self.declared
            else {**self.fields, **({None: self.element} if self.element else {})}
        )
        for segment, child in children.items():
            yield from child.places((*path, segment))

    def declare(self, data_type: DataType) -> None:
        """Recursively apply a user-declared type."""
        if isinstance(data_type, StructType):
            self.kinds.add("object")
            for struct_field in data_type:
                self.below(struct_field.name).declare(struct_field.dataType)
        elif isinstance(data_type, ArrayType):
            self.below(None).declare(data_type.elementType)
        else:
            self.declared = data_type


def parse_variants(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse the well-formed JSON in ``payload`` into the VARIANT column ``record`` and add its ``rough_size``."""
    record_sql = from_json_sql("payload", VariantType(), mode="FAILFAST")
    return df.selectExpr(
        *passthrough_cols,
        f"{record_sql} AS record",
        "pow(2, int(log2(octet_length(payload)))) AS rough_size",
    )


def count_fields(
    df: DataFrame, by: str, batches: Sequence[int]
) -> dict[int, list[Row] | None]:
    """Run the first scan of :func:`infer_json_schema` once for several ``batches``, identified by column ``by``.

    If there are too many fields for a shared scan, every batch maps to ``None`` and is later scanned separately.
    """
    limit = 4 * MAX_COLUMNS * len(batches)
    counts = (
        count_shallow_leaves(parse_variants(df, by), [by], tells_times=True)
        .limit(limit)
        .collect()
    )
    can_use_counts = len(counts) < limit or len(batches) == 1
    return {
        batch: [row for row in counts if row[by] == batch] if can_use_counts else None
        for batch in batches
    }


def infer_json_schema(
    df: DataFrame,
    declared_schema: StructType,
    existing_paths: Collection[str] = (),
    counts: Sequence[Row] | None = None,
) -> InferredSchema:
    """Infer the schema of the JSON objects in ``payload``, with the fields of ``declared_schema`` first.

    ``existing_paths`` are flattened paths that already have a column; these and the declared paths always keep it.
    One scan usually detects all types and timestamps, and passing ``counts`` from :func:`count_fields` skips it.
    Only deeply nested or highly heterogeneous records need another scan.
    """
    schema = InferredSchema()
    records_df = parse_variants(df)
    schema.declare(declared_schema)
    known_paths = {
        *existing_paths,
        *(_flatten_path(path) for path, _ in schema.places()),
    }
    max_new_paths = max(MAX_COLUMNS - len(known_paths), 0)

    if counts is None:
        counts = (
            count_shallow_leaves(records_df, tells_times=True)
            .limit(4 * MAX_COLUMNS)
            .collect()
        )
    leaves = [(tuple(row.path), [row.json_type]) for row in counts]
    is_complete = len(counts) < 4 * MAX_COLUMNS and not any(
        row.is_cut_off for row in counts
    )
    if (
        not is_complete
        or len({path for path, _ in leaves if _flatten_path(path) not in known_paths})
        > max_new_paths
    ):
        leaves, schema.is_partial = _select_top_leaf_paths(
            records_df, known_paths, max_new_paths
        )
    for path, kinds in sorted(
        leaves, key=lambda leaf: [segment or "" for segment in leaf[0]]
    ):
        reduce(InferredSchema.below, path, schema).kinds.update(set(kinds) - {"null"})
    return schema


def _flatten_path(path: Path) -> str:
    return PATH_SEPARATOR.join(segment for segment in path if segment is not None)


def _select_top_leaf_paths(
    records: DataFrame, known_paths: set[str], max_new_paths: int
) -> tuple[list[tuple[Path, list[str]]], bool]:
    """Return the known paths and up to ``max_new_paths`` others with their JSON types, and whether any were omitted.

    Values are weighted inversely to record size and sibling count, so the keys of a very wide object rank
    below even rare regular fields.
    """
    leaves_df = (
        count_leaves(records, ["rough_size"], tells_times=True, max_depth=MAX_DEPTH)
        .groupBy("path")
        .agg(
            collect_set("json_type").alias("kinds"),
            expr("sum(n_values / rough_size) AS share"),
        )
    )
    segments_df = leaves_df.selectExpr(
        "*", "posexplode(path) AS (level, step)"
    ).withColumn("place", F.slice("path", 1, "level"))
    fanout_df = segments_df.groupBy("place").agg(count_distinct("step").alias("width"))
    is_known = concat_ws(PATH_SEPARATOR, "path").isin(sorted(known_paths))
    ranked = (
        lookup_join(segments_df, fanout_df, "place")
        .groupBy("path", "kinds", "share", is_known.alias("is_known"))
        .agg(expr("share / max(width) AS weight"))
        .orderBy(desc("is_known"), desc("weight"))
        .limit(2 * len(known_paths) + max_new_paths + 1)
        .collect()
    )
    new_leaves = [leaf for leaf in ranked if not leaf.is_known]
    # Paths with tied weights are either all selected or all omitted.
    selected = [
        leaf
        for leaf in ranked
        if leaf.is_known
        or len(new_leaves) <= max_new_paths
        or leaf.weight > new_leaves[max_new_paths].weight
    ]
    is_partial = (
        len(new_leaves) > max_new_paths
        or len(ranked) > 2 * len(known_paths) + max_new_paths
    )
    is_too_deep = any(len(leaf.path) >= MAX_DEPTH for leaf in selected)
    return [
        (tuple(leaf.path), leaf.kinds) for leaf in selected
    ], is_partial or is_too_deep


def parse_with_inferred_schema(df: DataFrame, schema: InferredSchema) -> DataFrame:
    """Replace ``payload`` with ``_record``, parsed as :meth:`InferredSchema.parse_type`.

    A partial schema also adds :data:`RAW_RECORD_COLUMN`.
    """
    parsed_df = with_computed_columns(
        df, [("_record", from_json_sql("payload", schema.parse_type()))]
    )
    if schema.is_partial:
        raw_record_sql = f"CASE WHEN {_exceeds_schema_sql(JsonValue('_record'), schema)} THEN payload END"
        parsed_df = parsed_df.withColumn(RAW_RECORD_COLUMN, expr(raw_record_sql))
    return parsed_df.drop("payload")


def _exceeds_schema_sql(value: JsonValue, schema: InferredSchema) -> str:
    """Build a SQL predicate that checks whether ``value`` has fields or types missing from ``schema``."""
    kinds = {
        "null",
        *("string" if kind in TEXT_KINDS else kind for kind in schema.kinds),
    }
    conditions = [
        f"{json_type_sql(value.type_tag())} NOT IN ({', '.join(map(sql_string, sorted(kinds)))})"
    ]
    if "object" in kinds and not schema.declared:
        names_sql = (
            f"cast(array({', '.join(map(sql_string, schema.fields))}) AS array<string>)"
        )
        conditions.append(
            f"size(array_except(map_keys({value.cast('map<string, variant>')}), {names_sql})) > 0"
        )
        conditions += [
            _exceeds_schema_sql(value[name], child)
            for name, child in schema.fields.items()
        ]
    if "array" in kinds and not schema.declared:
        element_checks_sql = value.map_elements(
            lambda element: _exceeds_schema_sql(element, schema.below(None))
        )
        conditions.append(f"array_contains({element_checks_sql}, true)")
    return f"array_contains(array({', '.join(conditions)}), true)"
