"""Plan REST requests as a DataFrame and send them from the executors."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tideweir.functions.times import format_timestamp
from tideweir.functions.urls import extract_placeholders, build_request_url
from tideweir.operators.cursors import with_start_value
from tideweir.operators.joins import lookup_join
from tideweir.operators.projections import as_schema
from tideweir.session import (
    configure,
    new_scratch_path,
    materialize_with_metrics,
    write_with_metrics,
)
from tideweir.sources import http
from tideweir.sources.http import Client, fetch_all
from tideweir.sources.pages import land_pages, walk_listings
from tideweir.sources.spec import Source

# Ship the fetch code with each task so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(http)

_ATTEMPT_COLUMNS = """
    page_no int, url string, requested_at timestamp_ntz, elapsed_ms int, http_status int, retry_after int,
    link_header string, body string, last_page int, second_url string"""

_NULL_SEEN_AS_SQL = "string(NULL) AS seen_as"

# A task flushes its buffered responses to the JVM when it reaches either limit.
_BATCH_CHARACTERS = 16 << 20
_BATCH_ROWS = 1000


class IncompleteListing(RuntimeError):
    """Raised when a paginated collection cannot be fetched completely."""


def render_requests(
    df: DataFrame, path_template: str, params: Mapping[str, Any]
) -> DataFrame:
    """Add a ``url`` column built from each row's ``base_url``, the rendered path template and ``params``."""
    return df.withColumn(
        "url", build_request_url(col("base_url"), path_template, params)
    )


def plan_requests(
    source: Source,
    resource_name: str,
    scopes_df: DataFrame,
    run_date: date,
    saved_cursors: DataFrame | None = None,
    called_for: DataFrame | None = None,
) -> DataFrame:
    """Build the first-page request for every listing of a resource.

    ``scopes_df`` contains the scope column and ``base_url``. For a dependent resource, ``called_for`` contains
    the scope and placeholder values of each listing to fetch. Listings with an unknown scope are skipped.
    """
    resource = source[resource_name]
    listings_df = scopes_df.select(source.scope, "base_url")
    params = {**resource.params, **resource.where}
    if resource.cursor and resource.cursor.param:
        listings_df = with_start_value(
            listings_df, saved_cursors, source.scope, resource.cursor.initial(run_date)
        )
        params[resource.cursor.param] = format_timestamp(
            col("start_value"), whole_seconds=True
        )
    parent_link = resource.parent.link if resource.parent else {}
    if parent_link:
        listings_df = lookup_join(
            called_for.select(source.scope, *parent_link).distinct(),
            listings_df,
            source.scope,
        )
    return render_requests(listings_df, resource.path, params).select(
        source.scope,
        lit(resource_name).alias("resource_name"),
        *(
            column if column in parent_link else lit(None).cast(data_type).alias(column)
            for column, data_type in source.link_columns.items()
        ),
        "url",
    )


def fetch_listings(requests_df: DataFrame, client: Client) -> DataFrame:
    """Fetch every page of each ``url`` and return the log of all attempts, preserving the other columns.

    If the first page gives the last page number, the remaining pages are distributed across all
    connections, so one large listing is no slower than many small ones. Otherwise a single task must
    follow the next links, streaming pages as it goes. Responses are written to the shared scratch
    directory as they arrive, so rereading the log does not resend requests.

    Updating a record moves it to the front of its listing and shifts the others down, so fetching pages
    out of order can miss a record that crosses a page boundary. After a parallel fetch, the first page is
    therefore requested again. If it has changed, the whole listing is refetched sequentially.
    """
    listing_columns = [name for name in requests_df.columns if name != "url"]
    first_pages_df = requests_df.selectExpr(
        *listing_columns, "url", "1 AS page_no", "true AS follow", _NULL_SEEN_AS_SQL
    )
    log_df, next_id = _send_in_batches(
        first_pages_df, listing_columns, client, next_id=0
    )

    fan_out_df = log_df.where("last_page IS NOT NULL")
    page_number_pattern = rf"(?<=[?&]{re.escape(client.page_param)}=)2(?=&|$)"
    remaining_pages_df = (
        fan_out_df.selectExpr(
            *listing_columns,
            "second_url",
            "last_page",
            "explode(sequence(2, last_page)) AS page_no",
        ).withColumn(
            "url",
            regexp_replace(
                "second_url", lit(page_number_pattern), col("page_no").cast("string")
            ),
        )
        # Follow the last page's next link in case the listing has grown since the first request.
        .selectExpr(
            *listing_columns,
            "url",
            "page_no",
            "page_no = last_page AS follow",
            _NULL_SEEN_AS_SQL,
        )
    )
    if not remaining_pages_df.isEmpty():
        parallel_log_df, next_id = _send_in_batches(
            remaining_pages_df, listing_columns, client, next_id
        )
        recheck_df = fan_out_df.selectExpr(
            *listing_columns,
            "url",
            "page_no",
            "true AS follow",
            "sha2(body, 256) AS seen_as",
        )
        log_df = log_df.union(parallel_log_df).union(
            _send_in_batches(recheck_df, listing_columns, client, next_id)[0]
        )
    return log_df.drop("last_page", "second_url")


def _send_in_batches(
    requests_df: DataFrame, listing_columns: Sequence[str], client: Client, next_id: int
) -> tuple[DataFrame, int]:
    """Send requests in batches and persist the responses, so a lost executor affects only its share of one batch.

    Returns the response log and the next unused ``response_id``.
    """
    spark = requests_df.sparkSession
    requests_df, request_metrics = materialize_with_metrics(
        requests_df, n_requests=expr("count(*)")
    )
    n_batches = (
        request_metrics["n_requests"]
        // (client.max_connections * client.requests_per_task)
        + 1
    )
    scratch_path = new_scratch_path(spark, "responses")
    for batch_no in range(n_batches):
        attempts_df = _send(
            requests_df.where(pmod(xxhash64("url"), n_batches) == batch_no),
            listing_columns,
            client,
        )
        attempts_df = attempts_df.withColumn(
            "response_id", monotonically_increasing_id() + next_id
        )
        write_metrics = write_with_metrics(
            attempts_df, f"{scratch_path}/{batch_no}", next_id=F.max("response_id") + 1
        )
        next_id = write_metrics["next_id"] or next_id
    return spark.read.schema(attempts_df.schema).parquet(f"{scratch_path}/*"), next_id


def _send(
    requests_df: DataFrame, listing_columns: Sequence[str], client: Client
) -> DataFrame:
    listing_fields = [
        StructField(name, requests_df.schema[name].dataType) for name in listing_columns
    ]
    schema = StructType([*listing_fields, *as_schema(_ATTEMPT_COLUMNS)])
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_characters = [], 0
        for attempt in fetch_all(
            client, (request for batch in batches for request in batch.to_pylist())
        ):
            rows.append(attempt)
            n_characters += len(attempt["body"] or "")
            if n_characters >= _BATCH_CHARACTERS or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, n_characters = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return requests_df.repartition(client.max_connections, "url").mapInArrow(
        fetch_partition, schema
    )


def scan_listings(requests_df: DataFrame, client: Client) -> DataFrame:
    """Fetch all pages of each ``url``, returning one row per record with ``page_no``, ``pos`` and a JSON ``payload``.

    The other columns of ``requests_df`` are preserved and must uniquely identify each request. Raises
    :class:`IncompleteListing` instead of returning partial results.
    """
    listing_columns = [name for name in requests_df.columns if name != "url"]
    elements_df = land_pages(fetch_listings(requests_df, client), listing_columns)
    if (
        incomplete_listing := walk_listings(elements_df, listing_columns)
        .where("outcome != 'complete'")
        .first()
    ):
        raise IncompleteListing(str(incomplete_listing.asDict()))
    return elements_df.where("pos IS NOT NULL").select(
        *listing_columns, "page_no", "pos", "payload"
    )


def rest_scan(
    spark: SparkSession,
    base_url: str,
    path: str,
    params: Mapping[str, Any],
    client: Client,
    per_page: int = 100,
) -> DataFrame:
    """Fetch all records from one endpoint as ``page_no``, ``pos`` and ``payload``."""
    endpoint_df = configure(spark).range(1).select(lit(base_url).alias("base_url"))
    return scan_listings(
        render_requests(endpoint_df, path, {"per_page": per_page, **params}), client
    ).drop("base_url")


def scan_dependent_resource(
    parents_df: DataFrame,
    path_template: str,
    params: Mapping[str, Any],
    client: Client,
    per_page: int = 100,
) -> DataFrame:
    """Fetch each parent's child records and inner join them to ``parents_df``, dropping parents with no children.

    ``parents_df`` contains ``base_url`` and a column for each path placeholder. A collection referenced by
    several parents is fetched only once.
    """
    join_keys = ["base_url", *extract_placeholders(path_template)]
    requests_df = render_requests(
        parents_df.select(*join_keys).distinct(),
        path_template,
        {"per_page": per_page, **params},
    )
    return parents_df.join(scan_listings(requests_df, client), join_keys)
