"""Streaming jobs that land, deduplicate, join and merge records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnotnull, lit, struct

from tideweir.operators.merge import prune_by_key_ranges, filter_new_keys
from tideweir.operators.projections import union_all
from tideweir.plans import records
from tideweir.plans.loader import QUARANTINE_TABLE, Loader
from tideweir.session import cached, run_concurrently, materialize
from tideweir.sources.pages import split_responses
from tideweir.storage.dataset import Dataset, Transaction
from tideweir.streaming.runner import StreamJob

LANDING_PREFIX = "landed_"
BAD_RESPONSES_TABLE = "_bad_responses"


def merge_stream(loader: Loader, name: str, landed_df: DataFrame) -> StreamJob:
    """Upsert a top-level resource's landed records into its tables, using the checkpoint instead of a cursor.

    Keeps the latest record per key, ordered by run number, cursor value and ``fetch_seq``. Each batch is
    compared with the stored rows using the same ordering, so the result is independent of arrival order.
    """
    cursor = loader.source[name].cursor
    version_columns = ["run_no", *([cursor.field] if cursor else []), "fetch_seq"]

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with cached(
            records.validate_resource_records(loader.source, name, batch_df)
        ) as validated_df:
            valid_df, rejected_df = (
                selector(loader.source, name, validated_df)
                for selector in (records.usable, records.rejected)
            )
            upsert = partial(
                loader.store_unless_older, transaction, name, valid_df, version_columns
            )
            run_concurrently(
                loader.dataset.spark,
                [upsert, partial(transaction.append, QUARANTINE_TABLE, rejected_df)],
            )

    return StreamJob(f"merge_{name}", landed_df, loader.dataset, process_batch)


def append_new_keys(
    transaction: Transaction, table: str, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Append and return the rows whose key is not yet in the table. ``df`` must be unique on ``key``."""
    if table in transaction.dataset:
        df = filter_new_keys(materialize(df), transaction.dataset.read(table), key)
    return transaction.append(table, df, key).read(transaction.dataset.spark)


def dedup_stream(
    dataset: Dataset, table: str, stream_df: DataFrame, key: Sequence[str]
) -> StreamJob:
    """Deduplicate a stream into ``table``, keeping the first row per key however late its duplicates arrive."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        append_new_keys(transaction, table, batch_df.dropDuplicates(list(key)), key)

    return StreamJob(table, stream_df, dataset, process_batch)


def land_stream(dataset: Dataset, responses_df: DataFrame) -> StreamJob:
    """Deduplicate responses by ``response_id``, split them into records and append to ``landed_<resource_name>``.

    Invalid responses are written to ``_bad_responses`` with their body.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        new_ids_df = append_new_keys(
            transaction,
            "_seen_responses",
            batch_df.select("response_id").distinct(),
            ["response_id"],
        )
        new_responses_df = batch_df.dropDuplicates(["response_id"]).join(
            new_ids_df, "response_id", "left_semi"
        )
        routed_df = split_responses(new_responses_df).withColumn(
            "_table", concat(lit(LANDING_PREFIX), "resource_name")
        )
        elements_df = materialize(routed_df, partition_by=["_table"])
        landed_df = elements_df.where("pos IS NOT NULL").drop("is_good", "bad_body")
        table_names = [
            name for (name,) in elements_df.select("_table").distinct().collect()
        ]
        tables = {
            name: landed_df.where(col("_table") == name).drop("_table")
            for name in table_names
        }
        bad_responses_df = (
            elements_df.where("NOT is_good")
            .withColumnRenamed("bad_body", "body")
            .select(batch_df.columns)
        )
        transaction.append_all({**tables, BAD_RESPONSES_TABLE: bad_responses_df})

    return StreamJob("land_responses", responses_df, dataset, process_batch)


def join_streams(
    dataset: Dataset, table: str, left: DataFrame, right: DataFrame, on: Sequence[str]
) -> StreamJob:
    """Incrementally maintain ``table`` as the inner join of the distinct rows of two streams.

    Neither stream may contain nulls. Both sides are persisted in state tables, so rows match regardless
    of arrival order. The first join key in ``on`` should be the column that increases over time.
    """
    left_state_table = f"_{table}_left"
    right_state_table = f"_{table}_right"
    combined_df = union_all(
        [
            left.select(struct("*").alias(left_state_table)),
            right.select(struct("*").alias(right_state_table)),
        ]
    )

    def update_state(
        transaction: Transaction, batch_df: DataFrame, state_table: str
    ) -> DataFrame:
        side_df = (
            batch_df.where(isnotnull(state_table)).select(f"{state_table}.*").distinct()
        )
        return append_new_keys(
            transaction,
            state_table,
            side_df,
            list(dict.fromkeys([*on, *side_df.columns])),
        )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        new_left_df, new_right_df = run_concurrently(
            dataset.spark,
            [
                partial(update_state, transaction, batch_df, state_table)
                for state_table in (left_state_table, right_state_table)
            ],
        )
        existing_left_df = prune_by_key_ranges(
            dataset.read_as(left_state_table, new_left_df.schema), new_right_df, on[0]
        )
        all_right_df = prune_by_key_ranges(
            transaction.read(right_state_table), new_left_df, on[0]
        )
        transaction.append(
            table,
            new_left_df.join(all_right_df, list(on)).union(
                existing_left_df.join(new_right_df, list(on))
            ),
        )

    return StreamJob(table, combined_df, dataset, process_batch)
