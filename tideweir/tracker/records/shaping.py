"""Normalization of landed JSON into typed columns and child tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tideweir.operators import normalize
from tideweir.operators.merge import get_latest_per_key
from tideweir.operators.parsing import filter_json_objects
from tideweir.operators.projections import union_with_source
from tideweir.operators.quality import count_non_null
from tideweir.plans.records import get_valid_records
from tideweir.session import run_concurrently, materialize
from tideweir.storage.dataset import Transaction
from tideweir.tracker.source import PULLS
from tideweir.tracker.tables import InputTables


def json_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the top-level fields of each landed issue object into typed columns; unparseable fields become null."""
    schema = """
        id bigint, number bigint, comments bigint, title string, body string, state string, locked boolean,
        created_at timestamp_ntz, updated_at timestamp_ntz, closed_at timestamp_ntz"""
    landed = InputTables(spark, data_dir)["issue_payloads"].select(
        "fetch_seq", "repo_id", "payload"
    )
    return normalize.json_to_rows(landed, schema).distinct()


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested fields of each landed issue into columns named by their path.

    Fails if any two paths in the records map to the same column name, since the column would be ambiguous.
    """
    schema = """
        id bigint, user struct<id: bigint, login: string, site_admin: boolean>,
        milestone struct<title: string, due_on: timestamp_ntz, creator: struct<login: string>>,
        pull_request struct<url: string>, reactions struct<total_count: bigint, `+1`: bigint, `-1`: bigint>,
        sub_issues_summary struct<percent_completed: double>"""
    landed = InputTables(spark, data_dir)["issue_payloads"].select(
        "fetch_seq", "payload"
    )
    normalize.require_distinct_paths(landed)
    flattened = (
        normalize.flatten_structs(normalize.json_to_rows(landed, schema))
        .where("id IS NOT NULL")
        .distinct()
    )
    return flattened.withColumnsRenamed(
        {"reactions__+1": "reactions__plus_1", "reactions__-1": "reactions__minus_1"}
    )


def unnest_arrays(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Unnest the arrays of each pull request's latest version into child tables; return labels, teams and members."""
    tables = InputTables(spark, data_dir)
    dataset = tables.dataset(location)
    schema = """
        id bigint, labels array<struct<id: bigint, name: string>>,
        requested_teams array<struct<id: bigint, slug: string, members: array<struct<id: bigint, login: string>>>>"""
    valid_records = get_valid_records(
        PULLS, "pulls", tables["pull_payloads"].select("fetch_seq", "payload")
    )
    latest = materialize(
        get_latest_per_key(valid_records, ["id"], ["fetch_seq"]).select("payload")
    )
    with normalize.normalized(
        latest, "pulls", ["id"], schema
    ) as normalized_tables, dataset.transaction() as transaction:
        transaction.replace_all(
            {name: df for name, df in normalized_tables.items() if name != "pulls"}
        )
    child_columns = {
        "pulls__labels": ("_pos", "name"),
        "pulls__requested_teams": ("_pos", "slug"),
        "pulls__requested_teams__members": ("_pos || '.' || _pos_2", "login"),
    }
    items_by_table = {
        table: dataset.read(table).selectExpr(
            "_parent_id", f"string({pos}) AS pos_path", "id", f"{name} AS item_name"
        )
        for table, (pos, name) in child_columns.items()
    }
    return union_with_source(items_by_table, "table_name")


def normalize_any_resource(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Normalize every resource's landed objects into typed root and child tables, inferring the schema.

    No natural key is assumed, so each record is keyed by its ``fetch_seq``. Returns a catalog
    of the stored tables, listing each column with its type and non-null count.
    """
    tables = InputTables(spark, data_dir)
    dataset = tables.dataset(location)
    with dataset.transaction() as transaction:
        jobs = [
            partial(_store_deliveries, transaction, name, landed)
            for name, landed in tables.landed().items()
        ]
        table_names = [
            table
            for resource_tables in run_concurrently(spark, jobs)
            for table in resource_tables
        ]
    return union_with_source(
        {table: count_non_null(dataset.read(table)) for table in table_names},
        "table_name",
    )


def _store_deliveries(
    transaction: Transaction, name: str, landed: DataFrame
) -> list[str]:
    records = materialize(filter_json_objects(landed.distinct()))
    with normalize.normalized(records, name, ["fetch_seq"]) as normalized_tables:
        transaction.replace_all(normalized_tables)
    return list(normalized_tables)
