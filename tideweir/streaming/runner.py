"""Write a stream to a dataset, committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tideweir.session import configure, temporary_steps
from tideweir.storage.dataset import Dataset, Transaction


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files landing in ``path`` as a stream, splitting any backlog by ``max_bytes_per_batch``."""
    options = {"maxBytesPerTrigger": max_bytes_per_batch} if max_bytes_per_batch else {}
    return configure(spark).readStream.schema(schema).options(**options).parquet(path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch to a dataset in a transaction.

    Spark may replay a micro-batch after a failure. The batch ID is committed with the batch's
    changes, so replays are detected and writes are idempotent. The checkpoint is stored inside
    the dataset, under the job name, because the two are only valid together. Intermediate
    results are released at the end of each batch.
    """

    name: str
    stream: DataFrame
    dataset: Dataset
    apply: Callable[[Transaction, DataFrame], object]
    output_mode: str = "append"

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job with a Spark trigger, such as ``processingTime="5 minutes"``."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.store_batch
        )
        writer = writer.option(
            "checkpointLocation", f"{self.dataset.folder}/_checkpoints/{self.name}"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process the files that have landed since the job last ran, then stop."""
        self.start(availableNow=True).awaitTermination()

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.dataset.has_reached(self.name, batch_id + 1):
            raise RuntimeError(
                f"the checkpoint of {self.name} is older than the dataset; new files would be skipped"
            )
        if self.dataset.has_reached(self.name, batch_id):
            # Force evaluation of the replayed batch; otherwise a stateful stream won't commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_steps(
            self.dataset.spark
        ), self.dataset.transaction() as transaction:
            self.apply(transaction, batch_df)
            transaction.record_progress(self.name, batch_id)
