"""Validate, filter and deduplicate a resource's landed records.

Landed records are rows with the source's scope column, the link columns (for a child resource),
``run_no``, ``fetch_seq`` (the fetch order) and ``payload`` (one record as a JSON string). Only the
control fields that drive the load are parsed here; full parsing is deferred until a record is selected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit

from tideweir.operators.filters import filter_by_params
from tideweir.operators.joins import select_parent_fields
from tideweir.operators.merge import get_latest_per_key, get_latest_per_run
from tideweir.operators.validation import validate_records
from tideweir.session import collect_metrics
from tideweir.sources.spec import Source


def list_run_numbers(*landed_dfs: DataFrame) -> list[int]:
    """Return the distinct run numbers of the landed records in ascending order."""
    runs_df = reduce(DataFrame.union, (df.select("run_no") for df in landed_dfs))
    return sorted(collect_metrics(runs_df, runs=collect_set("run_no"))["runs"])


def validate_resource_records(
    source: Source, name: str, landed_df: DataFrame
) -> DataFrame:
    """Add the resource's control fields and a rejection ``reason``, which is null for valid records."""
    return validate_records(
        landed_df, source.control_fields(name), source.required_fields(name)
    )


def rejected(source: Source, name: str, checked: DataFrame) -> DataFrame:
    """Return the distinct invalid records and their rejection reasons for the quarantine table."""
    columns = [
        "run_no",
        *source.listing_columns(name),
        "fetch_seq",
        "reason",
        "payload",
    ]
    return (
        checked.where("reason IS NOT NULL")
        .select(lit(name).alias("resource_name"), *columns)
        .distinct()
    )


def usable(source: Source, name: str, checked: DataFrame) -> DataFrame:
    """Return the valid records that match the resource's filters, without applying the cursor."""
    return filter_by_params(
        checked.where("reason IS NULL").drop("reason"), **source[name].where
    )


def get_valid_records(source: Source, name: str, landed_df: DataFrame) -> DataFrame:
    """Validate landed records and return the :func:`usable` ones."""
    return usable(source, name, validate_resource_records(source, name, landed_df))


def deduplicate_records(
    source: Source, name: str, df: DataFrame, runs: Sequence[int]
) -> DataFrame:
    """Keep one record per key and run (see :func:`get_latest_per_run`). Append mode only drops exact duplicates."""
    resource = source[name]
    if resource.write_mode == "append":
        return mark_append_only(df.distinct())
    return get_latest_per_run(df, resource.key, _get_dedup_order(source, name), runs)


def mark_append_only(df: DataFrame) -> DataFrame:
    """Add null ``_run_before`` and ``_run_after`` columns, so no record supersedes one from another run."""
    return df.selectExpr("*", "int(NULL) AS _run_before", "int(NULL) AS _run_after")


def plan_child_listings(
    source: Source, name: str, fetched_parents: DataFrame
) -> DataFrame:
    """Return the child listings that the parent records require in each run, with the inherited parent fields.

    A child is stored only once, so if parents share a join key, the one with the greatest inherited values is used.
    """
    parent = source[name].parent
    parent_df = fetched_parents
    if parent.winners_only:
        dedup_key = [
            "run_no",
            *source[parent.resource].key,
            *[source.scope] * source.ranks_scopes_apart,
        ]
        parent_df = get_latest_per_key(
            parent_df,
            list(dict.fromkeys(dedup_key)),
            _get_dedup_order(source, parent.resource),
        )
    join_keys = {"run_no": "run_no", source.scope: source.scope, **parent.link}
    listings = select_parent_fields(
        parent_df, parent.resource, join_keys, parent.include
    )
    return get_latest_per_key(listings, list(join_keys), parent.inherited_columns)


def _get_dedup_order(source: Source, name: str) -> list[str]:
    """Return the columns that rank a key's duplicates within a run: highest cursor value, then latest fetch."""
    resource = source[name]
    return [
        *([resource.cursor.field] if resource.cursor else []),
        *(
            [source.scope, "fetch_seq"]
            if source.ranks_scopes_apart
            else ["fetch_seq", source.scope]
        ),
        *(
            [*resource.parent.inherited_columns, *resource.parent.link]
            if resource.parent
            else []
        ),
    ]
