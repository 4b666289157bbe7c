"""Spark session configuration, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tideweir.storage.files import ScratchFolder

T = TypeVar("T")

# Required for correctness: timestamps are in UTC, a type mismatch in one JSON field does not null the
# other fields, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so values set by the user take precedence.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of cached DataFrames, so small loads write fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

MAX_CONCURRENT_JOBS = 8

_checkpoint_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, the launcher's setting is used."""
    builder = SparkSession.builder.appName("tideweir").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Every run of a load compiles the same few hundred classes; the default cache holds only 100.
            "spark.sql.codegen.cache.maxEntries": "4000",
            **(settings or {}),
        }
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-process session may go without the setting. It gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tideweir-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files :func:`materialize` wrote in this block, invalidating DataFrames that read them."""
    scratch = ScratchFolder(spark, get_shared_folder(spark))
    token = _checkpoint_folder.set(scratch.uri)
    try:
        yield
    finally:
        _checkpoint_folder.reset(token)
        scratch.remove()


def _new_checkpoint_path(spark: SparkSession) -> str:
    return f"{_checkpoint_folder.get() or get_shared_folder(spark)}/step-{uuid.uuid4().hex}"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. For a scan, it is based on file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def collect_metrics(rows: DataFrame, **metrics: Column) -> dict[str, Any]:
    """Compute aggregate metrics without a shuffle. Each task reports its own partial result, so they must be small."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(column.alias(name) for name, column in metrics.items())
    )
    observed_df.write.format("noop").mode("append").save()
    return observation.get


def write_with_metrics(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **metrics: Column
) -> dict[str, Any]:
    """Write ``rows`` to a new Parquet directory and return the metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(column.alias(name) for name, column in metrics.items())
    )
    observed_df.write.partitionBy(*partition_by).parquet(path)
    return observation.get


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    The result survives executor loss, truncates the lineage, and gives the optimizer accurate size
    statistics. Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    path = _new_checkpoint_path(rows.sparkSession)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return metrics, so iterative algorithms need only one job per iteration."""
    path = _new_checkpoint_path(rows.sparkSession)
    metric_values = write_with_metrics(rows, path, **metrics)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metric_values


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but use Spark's internal row format, which preserves VARIANT values exactly."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before this returns or raises, so no writes continue in the background.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
