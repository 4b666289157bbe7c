"""Input tables, each a Parquet file or directory named ``<table>.parquet``. Timestamps are in UTC.

* ``repositories`` and ``saved_cursors`` configure the load.
* ``api_pages`` logs HTTP responses by paginated listing; ``recorded_responses`` logs them by URL only. The
  ``*_payloads`` tables hold landed records. They may contain duplicate rows and arbitrarily malformed JSON.
* ``issues``, ``issues__labels``, ``issues__assignees`` and ``issue_comments`` were written by earlier loads.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tideweir.operators.normalize import json_to_rows
from tideweir.operators.projections import union_with_source
from tideweir.plans.loader import cursor_table_name
from tideweir.session import run_concurrently, configure, new_scratch_path
from tideweir.storage.dataset import DEFAULT_DATASET, Dataset

_DELIVERY_COLUMNS = "fetch_seq bigint, run_no int, repo_id bigint"
_AUTHOR_COLUMNS = (
    "user__id bigint, user__login string, user__type string, author_association string"
)

SCHEMAS = {
    "repositories": "repo_id bigint, owner_login string, repo_name string, base_url string",
    "saved_cursors": "save_id bigint, repo_id bigint, cursor_at timestamp_ntz, saved_at timestamp_ntz",
    "api_pages": """
        response_id bigint, repo_id bigint, resource_name string, issue_number bigint, page_no int, url string,
        requested_at timestamp_ntz, elapsed_ms int, http_status int, link_header string, retry_after int,
        body string""",
    "recorded_responses": """
        response_id bigint, url string, http_status int, retry_after int, link_header string, body string""",
    "issue_payloads": f"{_DELIVERY_COLUMNS}, fetched_at timestamp_ntz, payload string",
    "comment_payloads": f"{_DELIVERY_COLUMNS}, issue_number bigint, fetched_at timestamp_ntz, payload string",
    "pull_payloads": f"{_DELIVERY_COLUMNS}, fetched_at timestamp_ntz, payload string",
    "issues": f"""
        id bigint, repo_id bigint, number bigint, title string, body string, state string, state_reason string,
        locked boolean, {_AUTHOR_COLUMNS}, milestone__id bigint, milestone__title string, milestone__due_on timestamp_ntz,
        pull_request__url string, comments bigint, reactions__total_count bigint,
        created_at timestamp_ntz, updated_at timestamp_ntz, closed_at timestamp_ntz""",
    "issues__labels": "_parent_id bigint, _pos int, id bigint, name string, color string",
    "issues__assignees": "_parent_id bigint, _pos int, id bigint, login string",
    "issue_comments": f"""
        id bigint, _issues_id bigint, repo_id bigint, {_AUTHOR_COLUMNS}, body string, reactions__total_count bigint,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
}

LANDING_TABLES = {
    "issues": "issue_payloads",
    "issue_comments": "comment_payloads",
    "pulls": "pull_payloads",
}
STORED_TABLES = ("issues", "issues__labels", "issues__assignees", "issue_comments")

IS_HUMAN = "user__id IS NOT NULL AND user__type IS DISTINCT FROM 'Bot'"


class InputTables:
    """Reader for the input tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table with its declared schema, avoiding a schema inference job."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def with_all_columns(self, table: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for jobs that must pick up new columns."""
        return self.spark.read.parquet(self.path(table))

    def stored(self, *tables: str) -> dict[str, DataFrame]:
        """Read several tables concurrently, each with all of its columns."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark,
                    [partial(self.with_all_columns, table) for table in tables],
                ),
            )
        )

    def landed(self, *resources: str) -> dict[str, DataFrame]:
        """Return the landed records for each given resource, defaulting to all resources."""
        return {
            name: self[LANDING_TABLES[name]] for name in resources or LANDING_TABLES
        }

    def all_landed(self) -> DataFrame:
        """Union the landed records of all resources, adding a ``resource_name`` column."""
        return union_with_source(self.landed(), "resource_name")

    def issue_versions(self, fields: str = "") -> DataFrame:
        """Return landed issue records with a valid ``id`` and ``updated_at``, parsing any additional ``fields``."""
        return parse_record_versions(self["issue_payloads"], fields)

    def posts(self) -> DataFrame:
        """Union issues and comments, returning their repository, author, timestamps and an ``is_issue`` flag."""
        columns = [
            "repo_id",
            "user__id",
            "user__login",
            "user__type",
            "created_at",
            "updated_at",
        ]
        issues = self["issues"]
        comments = self["issue_comments"]
        return issues.selectExpr(*columns, "true AS is_issue").union(
            comments.selectExpr(*columns, "false")
        )

    def dataset(
        self, location: str | None, *seed_tables: str, name: str = DEFAULT_DATASET
    ) -> Dataset:
        """Open the dataset at ``location``, registering any missing ``seed_tables`` without copying their data."""
        dataset = Dataset(
            self.spark, location or new_scratch_path(self.spark, "dataset"), name
        )
        sources = {
            cursor_table_name("issues") if table == "saved_cursors" else table: table
            for table in seed_tables
        }
        if missing := [table for table in sources if table not in dataset]:
            with dataset.transaction() as transaction:
                run_concurrently(
                    self.spark,
                    [
                        partial(transaction.adopt, t, self.path(sources[t]))
                        for t in missing
                    ],
                )
        return dataset


def parse_record_versions(landed: DataFrame, fields: str = "") -> DataFrame:
    """Return records with an integer ``id`` and a valid ``updated_at``, parsing any additional ``fields``."""
    schema = ", ".join(filter(None, ["id bigint, updated_at timestamp_ntz", fields]))
    return json_to_rows(landed, schema).where(
        "id IS NOT NULL AND updated_at IS NOT NULL"
    )
