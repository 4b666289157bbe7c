"""Projection helpers for literals, parent fields, and columns that must be evaluated only once."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cache, partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tideweir.functions.json import struct_sql
from tideweir.functions.text import quoted


@cache
def _parse_ddl(ddl: str) -> StructType:
    return StructType.fromDDL(ddl) if ddl.strip() else StructType()


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, parsing DDL strings such as ``"id bigint, title string"``."""
    return _parse_ddl(schema) if isinstance(schema, str) else schema


def with_computed_columns(
    df: DataFrame, columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Add named SQL expressions that are evaluated once per row, even if downstream filters reference them.

    Catalyst inlines a projected expression into every predicate it pushes down, which would
    parse a payload once per predicate. It cannot push a predicate through the generator that produces
    its input. Filters on other columns are still pushed down to the scan.
    """
    return (
        df.selectExpr("*", f"inline(array({struct_sql(columns)}))") if columns else df
    )


def with_literals(df: DataFrame, **values: Any) -> DataFrame:
    """Add a literal column for each keyword argument."""
    return df.withColumns({name: lit(value) for name, value in values.items()})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Like :func:`union_all`, but prepend a column with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(source_column), "*") for name, df in dfs.items()
    )


def inherited_column_name(parent_name: str, field: str) -> str:
    """Return the column name used for a parent field in child tables."""
    return f"_{parent_name}_{field}"


def include_from_parent(
    parent_df: DataFrame, parent_name: str, fields: Sequence[str]
) -> DataFrame:
    """Copy ``fields`` to columns named ``_<parent>_<field>``, ready to be joined onto child rows."""
    return parent_df.withColumns(
        {
            inherited_column_name(parent_name, field): col(quoted(field))
            for field in fields
        }
    )
