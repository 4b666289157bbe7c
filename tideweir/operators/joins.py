"""Skew-tolerant many-to-one joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tideweir.functions.text import quoted
from tideweir.operators.projections import include_from_parent, inherited_column_name


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that was aggregated by the join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    An aggregate is already partitioned by the key and is not shuffled again, so all rows of a hot key
    would end up in one task. Passing it through a generator hides its partitioning and restores that
    shuffle. Nothing is broadcast unless Spark finds it below the session's broadcast threshold.
    """
    return df.join(lookup_df.selectExpr("inline(array(struct(*)))"), on, how)


def lookup_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`lookup_join`, but compare the join keys with null-safe equality."""
    key_aliases = {name: f"_summary_{name}" for name in on}
    join_condition = expr(
        " AND ".join(
            f"{quoted(name)} <=> {quoted(alias)}" for name, alias in key_aliases.items()
        )
    )
    return lookup_join(
        df, lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def select_parent_fields(
    parent_df: DataFrame,
    parent_name: str,
    join_keys: Mapping[str, str],
    include: Sequence[str],
) -> DataFrame:
    """Select the parent's join keys and ``include`` fields, renamed to their child table column names.

    ``join_keys`` maps each child column to the parent column it references.
    """
    return include_from_parent(parent_df, parent_name, include).select(
        *(
            col(quoted(parent_column)).alias(child_column)
            for child_column, parent_column in join_keys.items()
        ),
        *(quoted(inherited_column_name(parent_name, field)) for field in include),
    )


def join_parents(
    child_df: DataFrame,
    parent_df: DataFrame,
    parent_name: str,
    join_keys: Mapping[str, str],
    include: Sequence[str],
) -> DataFrame:
    """Join each child row to the ``include`` fields of each distinct matching parent. Orphan rows are dropped."""
    return lookup_join(
        child_df,
        select_parent_fields(parent_df, parent_name, join_keys, include).distinct(),
        list(join_keys),
    )
