"""Shared DataFrame helpers for corpus operators: Arrow batch UDFs, document keys and checkpointing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from tideweir.functions.text import quoted
from tideweir.session import configure, materialize

# Python worker memory scales with batch size, so limit batches by bytes as well as by row count.
MAX_BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BatchFunction = Callable[..., "pa.Array | list"]


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    return coalesce(column(name).cast("string"), lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``, ignoring case."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def document_key(id_col: str, text_col: str) -> Column:
    """Build a sortable document key that handles duplicate and null ids. Null ids sort last."""
    return struct(
        column(id_col).isNull().alias("has_no_id"),
        column(id_col).alias("id"),
        xxhash64(column(text_col)).alias("text_hash"),
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size limit in bytes, unless the user has already configured one."""
    conf = configure(df.sparkSession).conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, str(MAX_BATCH_BYTES))
    return df


def with_batch_column(
    df: DataFrame,
    name: str,
    data_type: str,
    make_batch_fn: Callable[[], BatchFunction],
    *inputs: Column,
) -> DataFrame:
    """Add a column computed from ``inputs`` by an Arrow UDF; all other columns stay in the JVM.

    ``make_batch_fn`` runs once per task. The function it returns takes one Arrow array per input and
    returns one value per row, as an Arrow array or a list.
    """
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            values = batch_fn(*batch.flatten())
            yield (
                values.cast(arrow_type)
                if isinstance(values, pa.Array)
                else pa.array(values, arrow_type)
            )

    # Marked nondeterministic only to stop the optimizer from inlining the UDF into every filter and field that uses it.
    batch_udf = arrow_udf(compute, spark_type).asNondeterministic()
    input_struct = struct(
        *(value.alias(f"input_{i}") for i, value in enumerate(inputs))
    )
    return limit_arrow_batch_size(df).withColumn(name, batch_udf(input_struct))


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files, which retries no longer need."""
    conf = configure(df.sparkSession).conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` to the configured number of shuffle partitions.

    Use this for small but compute-heavy rows, where size-based partitioning would create too few partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
