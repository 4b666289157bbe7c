"""Tables stored as lists of Parquet directories (parts) and read with plain scans."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from tideweir.functions.text import quoted, sql_string
from tideweir.operators.evolution import widen_to_schema

# Temporary column holding each row's source file name. It cannot collide with a flattened field name.
FILE_NAME_COLUMN = "file_name[]"


@dataclass(frozen=True)
class Part:
    """A set of immutable Parquet files. Those listed in ``superseded`` have been rewritten elsewhere.

    ``n_rows`` is the row count at write time, or ``None`` for external files registered in place.
    """

    path: str
    schema: StructType
    n_rows: int | None = None
    superseded: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        return Table(self.schema, (self,)).read(spark)

    def file_names(self, spark: SparkSession) -> set[str]:
        """Return the names of the files that have not been superseded."""
        paths = spark.read.schema(self.schema).parquet(self.path).inputFiles()
        return {path.rpartition("/")[2] for path in paths} - set(self.superseded)


@dataclass(frozen=True)
class Table:
    """A collection of parts, each with its own write-time schema. Rewritten rows are sorted by ``key``."""

    schema: StructType
    parts: tuple[Part, ...] = ()
    key: tuple[str, ...] = ()

    def read(
        self, spark: SparkSession, file_names: Collection[str] | None = None
    ) -> DataFrame:
        """Read the rows with the table's schema, optionally restricted to the files in ``file_names``."""
        scans = [
            (df if file_names is None else df.where(_is_in_files(file_names))).drop(
                FILE_NAME_COLUMN
            )
            for df in self._scans(spark, with_file_name=file_names is not None)
        ]
        if not scans:
            return spark.range(0).select().to(self.schema)
        return reduce(
            DataFrame.union, (widen_to_schema(df, self.schema) for df in scans)
        )

    def read_with_file_name(self, spark: SparkSession) -> DataFrame:
        """Read the table with :data:`FILE_NAME_COLUMN` added. The table must have at least one part."""
        schema = StructType([*self.schema, StructField(FILE_NAME_COLUMN, StringType())])
        return reduce(
            DataFrame.union,
            (
                widen_to_schema(df, schema)
                for df in self._scans(spark, with_file_name=True)
            ),
        )

    def without_files(self, spark: SparkSession, file_names: set[str]) -> Table:
        """Return a copy with the named files marked as superseded, dropping parts with no active files left."""
        parts = [
            replace(
                part, superseded=(*part.superseded, *sorted(active_files & file_names))
            )
            for part in self.parts
            if (active_files := part.file_names(spark)) - file_names
        ]
        return replace(self, parts=tuple(parts))

    def _scans(self, spark: SparkSession, with_file_name: bool) -> Iterator[DataFrame]:
        """Yield one scan per schema. External parts are scanned separately, as their file names may not be unique."""
        scan_groups: dict[tuple, list[Part]] = {}
        for i, part in enumerate(self.parts):
            scan_groups.setdefault(
                (part.schema.json(), i if part.n_rows is None else None), []
            ).append(part)
        for parts in scan_groups.values():
            df = spark.read.schema(parts[0].schema).parquet(
                *(part.path for part in parts)
            )
            superseded = [name for part in parts for name in part.superseded]
            if superseded or with_file_name:
                df = df.withColumn(
                    FILE_NAME_COLUMN, df.metadataColumn("_metadata")["file_name"]
                )
            # Spark pushes this filter down to the file listing, so pruned files are never opened.
            yield df.where(~_is_in_files(superseded)) if superseded else df


def _is_in_files(file_names: Collection[str]) -> Column:
    return expr(
        f"{quoted(FILE_NAME_COLUMN)} IN ({', '.join(map(sql_string, sorted(file_names)))})"
    )
