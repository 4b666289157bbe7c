"""Write, verify and publish Parquet exports for downstream consumers.

An export is staged and verified before it is published, so a failed write or check leaves the previous version
live. Nothing is deleted. The publishing strategy depends on which operations are cheap and atomic:

* On a file system, the staged directory is renamed to ``<name>.parquet`` and the previous one moves to ``_replaced``.
* On an object store, where a rename is a copy, the files stay in ``<name>.parquet/_versions``. The latest manifest
  in ``<name>.parquet/_published`` lists the active directories, and this module's readers resolve paths through it.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    expr,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    substring_index,
    url_decode,
)

from tideweir.functions.text import quoted
from tideweir.operators.compare import compare_multisets
from tideweir.session import run_concurrently, materialize_with_metrics
from tideweir.storage.files import Folder, Journal
from tideweir.storage.object_store import ObjectStore, resolve_uri

OBJECT_STORE_SCHEMES = ("s3a", "gs", "wasb", "wasbs", "oss", "cos")

_VERSIONS, _PUBLISHED = "_versions", "_published"


class ExportMismatch(RuntimeError):
    """Raised when an export's rows differ from its source table's."""


class StagedExport:
    """An export that is written but not yet published."""

    def __init__(
        self,
        spark: SparkSession,
        writer: DataFrameWriter,
        uri: str,
        store: ObjectStore | None,
    ):
        path, self._options = resolve_uri(uri, store)
        location, self._name = posixpath.split(path.rstrip("/"))
        if not self._name.endswith(".parquet"):
            raise ValueError(f"an export's name must end in .parquet: {uri}")
        self._spark, self._folder = spark, Folder(spark, location or ".", self._options)
        self._version, self._is_on_object_store = uuid.uuid4().hex, _is_on_object_store(
            self._folder.uri
        )
        if self._is_on_object_store:
            self._written = f"{self._name}/{_VERSIONS}/{self._version}"
        else:
            self._written = f"_staged/{self._version}/{self._name}"
        writer.options(**self._options).parquet(f"{self._folder.uri}/{self._written}")

    def read(self) -> DataFrame:
        return self._spark.read.options(**self._options).parquet(
            f"{self._folder.uri}/{self._written}"
        )

    def publish(self, partitions: Sequence[str] = ("",)) -> None:
        """Replace any previous export with the staged one, or only the ``partitions`` given as ``/<subdirectory>``."""
        staged_partitions = [
            partition
            for partition in partitions
            if self._folder.has(self._written + partition)
        ]
        if self._is_on_object_store:
            journal = Journal(self._folder, f"{self._name}/{_PUBLISHED}")
            retained = {
                p: path
                for p, path in json.loads(journal.newest() or "{}").items()
                if p not in partitions
            }
            added = {p: f"{_VERSIONS}/{self._version}{p}" for p in staged_partitions}
            journal.append(json.dumps(added if "" in partitions else retained | added))
            return
        if not self._folder.has(self._name):
            partitions = staged_partitions = [""]
        for partition in partitions:
            if self._folder.has(self._name + partition):
                self._folder.move(
                    self._name + partition,
                    f"_replaced/{self._version}/{self._name}{partition}",
                )
            if partition in staged_partitions:
                self._folder.move(self._written + partition, self._name + partition)


def _is_on_object_store(uri: str) -> bool:
    return urlsplit(uri).scheme in OBJECT_STORE_SCHEMES


def _resolve_published_paths(
    spark: SparkSession, pattern: str, options: Mapping[str, str]
) -> list[str]:
    """Return the paths to read for ``pattern``, resolving object store exports to their published directories."""
    folder = Folder(spark, pattern, options)
    if not (_is_on_object_store(folder.uri) and (matches := folder.matches())):
        return [pattern]
    paths = []
    for match in matches:
        manifest = Journal(Folder(spark, match, options), _PUBLISHED).newest()
        paths += (
            [f"{match}/{path}" for path in json.loads(manifest).values()]
            if manifest
            else [match]
        )
    return paths


def export_path(location: str, dataset: str, table: str) -> str:
    """Return ``<location>/<dataset>/<table>.parquet``, escaping ``table`` since child table names come from data."""
    safe_name = re.sub(r"[^\w+-]", lambda match: f"~{ord(match[0]):x}~", table)
    return f"{location.rstrip('/')}/{dataset}/{safe_name}.parquet"


def export_parquet(df: DataFrame, uri: str, store: ObjectStore | None = None) -> None:
    """Export ``df`` as a directory of Parquet files, one per task, replacing any previous export."""
    StagedExport(df.sparkSession, df.write, uri, store).publish()


def export_partitions(
    df: DataFrame,
    uri: str,
    column: str,
    values: Sequence[int],
    store: ObjectStore | None = None,
) -> DataFrame:
    """Overwrite the partitions for the given ``values`` of an integer column, and read back the full export.

    Other partitions are unchanged. A listed partition with no rows in ``df`` is removed from the export.
    """
    spark, (path, options) = df.sparkSession, resolve_uri(uri, store)
    writer = df.where(col(column).isin(list(values))).write.partitionBy(column)
    StagedExport(spark, writer, uri, store).publish(
        [f"/{column}={value:d}" for value in values]
    )
    # Partitions may span version directories, where Spark's partition discovery would not recognize them.
    reader = spark.read.options(recursiveFileLookup=True, **options).schema(
        df.drop(column).schema
    )
    partition_value = regexp_extract("_metadata.file_path", r"=(-?\d+)/[^/]*$", 1).cast(
        df.schema[column].dataType
    )
    exported_df = reader.parquet(
        *_resolve_published_paths(spark, path, options)
    ).withColumn(column, partition_value)
    return exported_df.select(*map(quoted, df.columns))


def parquet_glob_scan(
    spark: SparkSession,
    pattern: str,
    store: ObjectStore | None = None,
    name_column: str | None = None,
) -> DataFrame:
    """Read all files and directories matching ``pattern`` into one DataFrame, merging schemas by column name.

    If set, ``name_column`` holds the name of each row's source file or directory, such as ``open.parquet``.
    """
    path, options = resolve_uri(pattern, store)
    df = spark.read.options(mergeSchema=True, **options).parquet(
        *_resolve_published_paths(spark, path, options)
    )
    if name_column is None:
        return df
    file_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    source_path = regexp_replace(
        file_path, rf"(/{_VERSIONS}/[^/]*)?/part-\d+-[^/]*$", ""
    )
    return df.withColumn(name_column, substring_index(source_path, "/", -1))


def verify_round_trip(
    expected_df: DataFrame,
    pattern: str,
    store: ObjectStore | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Read an export back and count ``n_expected``, ``n_exported``, ``n_missing`` and ``n_extra`` rows."""
    exported_df = parquet_glob_scan(expected_df.sparkSession, pattern, store)
    return compare_multisets(expected_df, exported_df, group_by).withColumnRenamed(
        "n_actual", "n_exported"
    )


def export_verified(
    df: DataFrame, uri: str, store: ObjectStore | None = None
) -> DataFrame:
    """Export ``df`` and return the published data; raise :class:`ExportMismatch` if the staged rows differ."""
    staged_export = StagedExport(df.sparkSession, df.write, uri, store)
    counts = compare_multisets(df, staged_export.read()).first()
    _publish_if_equal(staged_export, uri, counts.n_missing, counts.n_extra)
    return parquet_glob_scan(df.sparkSession, uri, store)


def export_tables(
    tables: Mapping[str, DataFrame],
    location: str,
    dataset: str,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Export each table to its own directory under ``<location>/<dataset>``, leaving other exports unchanged.

    Each export is verified before publishing, and the results are returned in the :func:`audit_exports` format.
    An export that differs from its table is not published, and :class:`ExportMismatch` is raised.
    """

    def export_table(name: str, df: DataFrame) -> DataFrame:
        uri = export_path(location, dataset, name)
        staged_export = StagedExport(df.sparkSession, df.write, uri, store)
        mismatch_exprs = {metric: F.max(metric) for metric in ("n_missing", "n_extra")}
        audit_df, metrics = materialize_with_metrics(
            _audit_export(name, df, staged_export.read()), **mismatch_exprs
        )
        _publish_if_equal(staged_export, uri, **metrics)
        return audit_df

    return _map_and_union_tables(tables, export_table)


def audit_exports(
    tables: Mapping[str, DataFrame],
    location: str,
    dataset: str,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Return one row per table with the size of its published export and its missing and extra row counts."""

    def audit_table(name: str, df: DataFrame) -> DataFrame:
        return _audit_export(
            name,
            df,
            parquet_glob_scan(
                df.sparkSession, export_path(location, dataset, name), store
            ),
        )

    return _map_and_union_tables(tables, audit_table)


def _map_and_union_tables(
    tables: Mapping[str, DataFrame], func: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(func, name, df) for name, df in tables.items()]
        ),
    )


def _publish_if_equal(
    staged_export: StagedExport, uri: str, n_missing: int, n_extra: int
) -> None:
    if n_missing or n_extra:
        raise ExportMismatch(
            f"{uri} was not published: it lacks {n_missing} rows and has {n_extra} extra rows"
        )
    staged_export.publish()


def _audit_export(name: str, source_df: DataFrame, exported_df: DataFrame) -> DataFrame:
    # Group the comparison by each row's null count to total the null cells without another scan.
    n_nulls = size(
        array_remove(
            array(*(isnull(quoted(column)) for column in source_df.columns)), False
        )
    )
    counts = compare_multisets(
        *(df.withColumn("_n_nulls", n_nulls) for df in (source_df, exported_df)),
        by=["_n_nulls"],
    )
    return counts.agg(
        lit(name).alias("table_name"),
        expr("coalesce(sum(n_actual), 0) AS n_rows"),
        lit(len(exported_df.columns)).alias("n_columns"),
        expr("coalesce(sum(n_actual * _n_nulls), 0) AS n_null_cells"),
        expr("coalesce(sum(n_missing), 0) AS n_missing"),
        expr("coalesce(sum(n_extra), 0) AS n_extra"),
    )
