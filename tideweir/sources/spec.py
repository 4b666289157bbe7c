"""Source configuration: the resources to load and how each is requested and stored."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from typing import Any, Literal, get_args

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tideweir.functions.times import days_before
from tideweir.functions.urls import extract_placeholders
from tideweir.operators.naming import PATH_SEPARATOR
from tideweir.operators.projections import as_schema, inherited_column_name

WriteMode = Literal["merge", "append", "replace"]


@dataclass(frozen=True)
class Cursor:
    """Incremental cursor: load only records whose RFC 3339 ``field`` is at or after the maximum already loaded.

    This watermark is sent as the request parameter ``param``. For the first load it is ``initial_value``,
    falling back to midnight UTC ``lookback_days`` before the run date. Not every server honours it, so
    ``is_rechecked`` also applies the filter client-side. Disable that to load every record returned.
    """

    field: str = "updated_at"
    param: str | None = "since"
    lookback_days: int = 30
    initial_value: datetime | None = None
    is_rechecked: bool = True

    def initial(self, run_date: date) -> datetime:
        return self.initial_value or days_before(run_date, self.lookback_days)


@dataclass(frozen=True)
class Parent:
    """Parent dependency: request the child once for each record of ``resource`` fetched in the same run.

    ``link`` maps each placeholder in the child's path to the parent field that supplies its value. The
    ``include`` fields are copied to the child records as ``_<resource>_<field>``. With ``winners_only``,
    children are skipped for parent versions superseded by a later one in the same run.
    A child is stored once, even if several parents list it. With ``keeps_listings``, the table
    ``_listed_<child>`` records which keys appear in each listing.
    """

    resource: str
    link: Mapping[str, str]
    include: Sequence[str] = ("id",)
    winners_only: bool = False
    keeps_listings: bool = False

    @property
    def inherited_columns(self) -> list[str]:
        return [inherited_column_name(self.resource, name) for name in self.include]


@dataclass(frozen=True)
class Resource:
    """An endpoint whose records are stored in the table ``name`` and its child tables.

    Attributes:
        path: Path relative to the base URL. Defaults to ``name``.
        params: Request parameters that extend or override the source's.
        where: Equality filters on string fields. They are sent as request parameters and also
            applied client-side, since not every server honours them.
        key: Primary key columns: top-level fields, the scope or inherited columns.
        write_mode: ``merge`` (upsert by key), ``append`` every fetched record, or ``replace`` the table each run.
        path_fields: Fields that identify a record in URL paths. Records missing one are quarantined.
            Fields that the source's dependent resources link to are included automatically.
        columns: DDL declaring explicit types for some fields. All others are inferred. Key, link and
            included fields are integers unless declared here.
        allow_reshaping: Whether a field stored as a scalar may later contain nested data. If true,
            the nested data is stored in separate columns; otherwise the batch is rejected.
    """

    name: str
    path: str | None = None
    params: Mapping[str, Any] = field(default_factory=dict)
    where: Mapping[str, str] = field(default_factory=dict)
    key: Sequence[str] | None = None
    write_mode: WriteMode | None = None
    cursor: Cursor | None = None
    parent: Parent | None = None
    path_fields: Sequence[str] = ()
    columns: str = ""
    allow_reshaping: bool | None = None


@dataclass(frozen=True)
class Source:
    """A group of resources with shared defaults. A parent must be listed before its children.

    A resource can be specified by name alone. The source is loaded for many scopes at once, such as
    repositories or accounts. Each has its own base URL and cursors, and ``scope`` names its ID column.
    With ``ranks_scopes_apart``, fetch order applies only within a scope: records are deduplicated by
    key in each scope, and ties between scopes are broken by the highest scope value.
    """

    name: str
    resources: Sequence[Resource | str]
    scope: str = "scope_id"
    params: Mapping[str, Any] = field(default_factory=lambda: {"per_page": 100})
    key: Sequence[str] = ("id",)
    write_mode: WriteMode = "merge"
    allow_reshaping: bool = False
    ranks_scopes_apart: bool = False

    def __post_init__(self) -> None:
        resolved: dict[str, Resource] = {}
        for resource in map(self._with_defaults, self.resources):
            _validate_resource(resource, earlier=resolved)
            resolved[resource.name] = resource
        object.__setattr__(self, "resources", tuple(resolved.values()))

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> Source:
        """Build a source from plain dictionaries and lists, as read from TOML or JSON."""

        def parse_resource(entry: Mapping[str, Any] | str) -> Resource | str:
            if isinstance(entry, str):
                return entry
            nested_types = {"cursor": Cursor, "parent": Parent}
            return Resource(
                **{
                    name: nested_types[name](**value) if name in nested_types else value
                    for name, value in entry.items()
                }
            )

        return cls(
            **{
                **config,
                "resources": [parse_resource(entry) for entry in config["resources"]],
            }
        )

    def __getitem__(self, name: str) -> Resource:
        return {resource.name: resource for resource in self.resources}[name]

    def only(self, *names: str) -> Source:
        """Return a copy of this source with only the named resources."""
        return replace(self, resources=[self[name] for name in names])

    def changed(self, name: str, **changes: Any) -> Source:
        """Return a copy of this source with ``changes`` applied to the named resource."""
        return replace(
            self,
            resources=[
                replace(r, **changes) if r.name == name else r for r in self.resources
            ],
        )

    def children(self, name: str) -> list[Resource]:
        return [
            resource
            for resource in self.resources
            if resource.parent and resource.parent.resource == name
        ]

    def listing_columns(self, name: str) -> list[str]:
        """Return the columns that uniquely identify a listing of the resource."""
        parent = self[name].parent
        return [self.scope, *(parent.link if parent else ())]

    @property
    def link_columns(self) -> dict[str, DataType]:
        """The path placeholders of all resources, mapped to their data types."""
        parents = [resource.parent for resource in self.resources if resource.parent]
        return {
            column: self.control_fields(parent.resource)[parent_field].dataType
            for parent in parents
            for column, parent_field in parent.link.items()
        }

    def required_fields(self, name: str) -> dict[str, str]:
        """Return the fields required to load a record, each mapped to its quarantine reason."""
        resource = self[name]
        context_columns = {
            *self.listing_columns(name),
            *(resource.parent.inherited_columns if resource.parent else ()),
        }
        required = {
            column: "bad_key"
            for column in resource.key
            if column not in context_columns
        }
        if resource.cursor:
            required.setdefault(resource.cursor.field, "bad_cursor")
        linked_fields = [
            parent_field
            for child in self.children(name)
            for parent_field in child.parent.link.values()
        ]
        for path_field in (*resource.path_fields, *linked_fields):
            required.setdefault(path_field, "bad_path_field")
        return required

    def control_fields(self, name: str) -> StructType:
        """Return the schema of the top-level fields that control a load. Only these are parsed for every landed record."""
        resource = self[name]
        included_fields = [
            column for child in self.children(name) for column in child.parent.include
        ]
        types: dict[str, DataType] = dict.fromkeys(
            [*self.required_fields(name), *included_fields], LongType()
        )
        types |= dict.fromkeys(resource.where, StringType())
        types |= {
            column.name: column.dataType
            for column in as_schema(resource.columns)
            if column.name in types
        }
        if resource.cursor:
            types[resource.cursor.field] = TimestampNTZType()
        return StructType(
            [StructField(column, data_type) for column, data_type in types.items()]
        )

    def _with_defaults(self, resource: Resource | str) -> Resource:
        resource = Resource(resource) if isinstance(resource, str) else resource
        key = resource.key or self.key
        return replace(
            resource,
            path=resource.path or resource.name,
            params={**self.params, **resource.params},
            key=(key,) if isinstance(key, str) else tuple(key),
            write_mode=resource.write_mode or self.write_mode,
            allow_reshaping=(
                self.allow_reshaping
                if resource.allow_reshaping is None
                else resource.allow_reshaping
            ),
        )


def _validate_resource(resource: Resource, earlier: Mapping[str, Resource]) -> None:
    name, parent = resource.name, resource.parent
    if (
        not name.isidentifier()
        or name.startswith("_")
        or PATH_SEPARATOR in name
        or name in earlier
    ):
        raise ValueError(
            f"a resource needs a name of its own, made of words and single underscores: {name!r}"
        )
    if resource.write_mode not in get_args(WriteMode):
        raise ValueError(f"{name}: write_mode must be one of {get_args(WriteMode)}")
    if parent and parent.resource not in earlier:
        raise ValueError(
            f"{name}: its parent {parent.resource} must be listed before it"
        )
    if resource.write_mode == "replace" and _is_incremental(resource, earlier):
        raise ValueError(
            f"{name}: an incremental load fetches only changes, which cannot replace the table"
        )
    if set(extract_placeholders(resource.path)) != set(parent.link if parent else ()):
        raise ValueError(
            f"{name}: the placeholders of {resource.path!r} must be those of its parent link"
        )


def _is_incremental(
    resource: Resource, resources_by_name: Mapping[str, Resource]
) -> bool:
    parent = resource.parent
    return bool(
        resource.cursor
        or (
            parent
            and _is_incremental(resources_by_name[parent.resource], resources_by_name)
        )
    )
