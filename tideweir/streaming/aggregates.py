"""Streaming jobs that incrementally maintain aggregates, including late-arriving data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tideweir.operators.merge import matching
from tideweir.operators.sessions import merge_sessions
from tideweir.operators.summaries import SummarySpec
from tideweir.storage.dataset import Dataset, Transaction
from tideweir.streaming.runner import StreamJob


def summary_stream(
    dataset: Dataset, table: str, stream_df: DataFrame, spec: SummarySpec
) -> StreamJob:
    """Build a job that maintains per-group sums in ``table``.

    The state is one row per group, so Spark's streaming aggregation holds it and emits the
    groups updated by each micro-batch.
    """

    def process_batch(transaction: Transaction, updates_df: DataFrame) -> None:
        transaction.merge(table, updates_df, spec.group_by)

    return StreamJob(
        table, spec.build(stream_df), dataset, process_batch, output_mode="update"
    )


def history_stream(
    dataset: Dataset,
    table: str,
    stream_df: DataFrame,
    key: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Build a job that maintains one row per key in ``table``, computed from the key's ordered event history.

    A late event can fall between any two others, so all events are retained and ``summarize`` is
    rerun over the full history of the keys in each micro-batch.
    """
    events_table = f"_{table}_events"

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        new_events_df = transaction.append(events_table, batch_df.distinct(), key).read(
            dataset.spark
        )
        transaction.merge(
            table,
            summarize(matching(transaction.read(events_table), new_events_df, key)),
            key,
        )

    return StreamJob(table, stream_df, dataset, process_batch)


def session_stream(
    dataset: Dataset,
    table: str,
    spans_df: DataFrame,
    key: Sequence[str],
    gap: timedelta,
) -> StreamJob:
    """Build a job that maintains each key's sessions in ``table`` (see :func:`merge_sessions`).

    The stored sessions are the only state required: a late event extends a session or merges two.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        if table in dataset:
            affected_keys_df = transaction.delete(table, batch_df.select(*key))
            batch_df = matching(dataset.read(table), affected_keys_df, key).unionByName(
                batch_df
            )
        transaction.append(table, merge_sessions(batch_df, key, gap), key)

    return StreamJob(table, spans_df, dataset, process_batch)
