"""A dataset of Parquet tables with atomic multi-table commits and immutable data files.

Plain Parquet has no ``MERGE``, and overwriting a directory that a job also reads destroys its data. Merges are
therefore copy-on-write: they find the files containing matching keys, write those files' unmatched rows and the
batch to new directories, and leave all other files untouched. A small commit file lists each table's parts, so
reads are plain scans and partial loads are never visible. A dataset supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from tideweir.functions.text import quoted
from tideweir.operators.compare import compare_multisets
from tideweir.operators.evolution import merge_schemas, select_with_schema
from tideweir.operators.merge import prune_by_key_ranges, require_non_null_key
from tideweir.session import (
    run_concurrently,
    configure,
    materialize,
    collect_metrics,
    write_with_metrics,
)
from tideweir.storage.files import Folder, Journal
from tideweir.storage.parts import FILE_NAME_COLUMN, Part, Table

logger = logging.getLogger(__name__)

DEFAULT_DATASET = "rest_api_data"

# Compact a table's small parts once FOLD_AFTER of them have fewer than SMALL_PART_ROWS rows. The data is unchanged.
FOLD_AFTER = 32
SMALL_PART_ROWS = 250_000


class CompactionMismatch(RuntimeError):
    """Raised when a compacted table's rows differ from the original's."""


@dataclass
class CommitState:
    """The dataset metadata stored in a commit.

    ``progress`` maps each writer to its last committed run or micro-batch. ``writer`` and
    ``rows_added`` apply to this commit only.
    """

    tables: dict[str, Table] = field(default_factory=dict)
    models: dict[str, str] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    writer: str | None = None
    rows_added: dict[str, int] = field(default_factory=dict)

    def successor(self) -> CommitState:
        return CommitState(dict(self.tables), dict(self.models), dict(self.progress))

    def to_json(self) -> str:
        return json.dumps(
            self,
            default=lambda obj: (
                obj.jsonValue() if isinstance(obj, DataType) else vars(obj)
            ),
        )

    @classmethod
    def from_json(cls, text: str) -> CommitState:
        def parse_part(
            path: str, schema: dict, n_rows: int | None, superseded: list[str]
        ) -> Part:
            return Part(path, StructType.fromJson(schema), n_rows, tuple(superseded))

        def parse_table(schema: dict, parts: list[dict], key: list[str]) -> Table:
            return Table(
                StructType.fromJson(schema),
                tuple(parse_part(**entry) for entry in parts),
                tuple(key),
            )

        payload = json.loads(text)
        tables = {
            name: parse_table(**entry) for name, entry in payload["tables"].items()
        }
        return cls(tables, payload["models"], payload["progress"])


class Dataset:
    """The tables under ``<location>/<name>``, as of the latest commit when this instance was opened or last wrote."""

    def __init__(self, spark: SparkSession, location: str, name: str = DEFAULT_DATASET):
        self.spark = configure(spark)
        self.name = name
        root_folder = Folder(spark, f"{location}/{name}")
        self.folder = root_folder.uri
        self._commits = Journal(root_folder, "_commits")
        self._state = (
            CommitState.from_json(self._commits.newest())
            if self.version
            else CommitState()
        )

    def __contains__(self, table: str) -> bool:
        return table in self._state.tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._state.tables))

    @property
    def version(self) -> int:
        return self._commits.length

    @property
    def tables(self) -> list[str]:
        """The data table names, excluding internal tables prefixed with ``_``."""
        return [name for name in self if not name.startswith("_")]

    @property
    def views(self) -> dict[str, str]:
        """The SQL of each model defined as a view."""
        return {
            name: sql for name, sql in self._state.models.items() if name not in self
        }

    @property
    def raw_tables(self) -> list[str]:
        """The names of the data tables not built by a model."""
        return [name for name in self.tables if name not in self._state.models]

    @property
    def folders_in_use(self) -> list[str]:
        """The part directories this commit references. Others may be expired once no job reads or writes them."""
        return sorted(
            {part.path for table in self._state.tables.values() for part in table.parts}
        )

    def schema(self, table: str) -> StructType:
        return self._state.tables[table].schema

    def read(self, table: str, session: SparkSession | None = None) -> DataFrame:
        """Read the current snapshot of the table; later commits don't affect the returned DataFrame."""
        if table not in self:
            raise KeyError(f"dataset {self.name} has no table {table}")
        return self._state.tables[table].read(session or self.spark)

    def read_as(
        self, table: str, schema: StructType | str, as_text: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table with a fixed schema (see :func:`select_with_schema`); a missing table reads as empty."""
        return select_with_schema(
            self._state.tables.get(table, Table(StructType())).read(self.spark),
            schema,
            as_text,
        )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace a table in its own commit and return the stored result."""
        with self.transaction() as transaction:
            transaction.replace(table, df)
        return self.read(table)

    def progress(self, writer: str) -> int | None:
        """Return the last position committed by ``writer``."""
        return self._state.progress.get(writer)

    def has_reached(self, writer: str, position: int) -> bool:
        return (
            writer in self._state.progress and position <= self._state.progress[writer]
        )

    def load_report(self) -> DataFrame:
        """Return row counts per committed run and table: ``writer``, ``run_no``, ``table_name``, ``n_rows``."""
        schema = "writer string, progress map<string, bigint>, rows_added map<string, bigint>"
        commits_df = self.spark.read.schema(schema).json(
            [f"{self.folder}/_commits/*.json"] if self.version else []
        )
        return commits_df.where("writer IS NOT NULL").selectExpr(
            "writer",
            "progress[writer] AS run_no",
            "explode(rows_added) AS (table_name, n_rows)",
        )

    @contextmanager
    def transaction(self, folds: bool = True) -> Iterator[Transaction]:
        """Stage changes to any tables and commit them atomically unless the block raises.

        If ``folds`` is false, compaction of small parts is deferred to a later commit.
        """
        transaction = Transaction(self, self._state.successor())
        yield transaction
        for table in list(transaction.state.tables) if folds else ():
            transaction.fold_small_parts(table)
        self._commits.append(transaction.state.to_json())
        self._state = transaction.state
        logger.info(
            "%s: commit %d added the rows %s",
            self.name,
            self.version,
            self._state.rows_added,
        )


class Transaction:
    """Staged changes, invisible to readers until committed. Separate threads may modify separate tables."""

    def __init__(self, dataset: Dataset, state: CommitState):
        self.dataset = dataset
        self.state = state

    def read(self, table: str) -> DataFrame:
        """Read the table, including this transaction's uncommitted changes."""
        return self.state.tables[table].read(self.dataset.spark)

    def new_path(self, table: str) -> str:
        """Return a unique directory path for a new part of ``table``."""
        folder_name = re.sub(r"\W", "_", table, flags=re.ASCII)[:100]
        return f"{self.dataset.folder}/{folder_name}/{self.dataset.version + 1:010d}-{uuid.uuid4().hex[:12]}"

    def write(self, table: str, df: DataFrame, key: Sequence[str] = ()) -> Part:
        """Write ``df`` to a new directory, sorting each file by ``key``, and return the part for :meth:`add`."""
        path = self.new_path(table)
        schema = merge_schemas(df.schema, df.schema)
        df = df.sortWithinPartitions(*map(quoted, key)) if key else df
        return Part(
            path,
            schema,
            write_with_metrics(df, path, n_rows=expr("count(*)"))["n_rows"],
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, Part]:
        """Write multiple tables concurrently."""
        write_tasks = [partial(self.write, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.dataset.spark, write_tasks)))

    def add(self, table: str, part: Part, key: Sequence[str] = ()) -> None:
        """Add a part, creating the table or evolving its schema as needed."""
        current = self.state.tables.get(table, Table(StructType()))
        evolved = Table(
            merge_schemas(current.schema, part.schema, key),
            current.parts,
            tuple(key) or current.key,
        )
        self.state.tables[table] = _with_part(evolved, part)
        self.state.rows_added[table] = self.state.rows_added.get(table, 0) + (
            part.n_rows or 0
        )

    def remove(self, table: str, keys_df: DataFrame) -> None:
        """Delete rows matching ``keys_df`` on all of its columns, rewriting only the affected files.

        ``keys_df`` is read several times and should come from storage, which also gives Spark its size.
        If it is small, neither the file lookup (which reads only key columns) nor the rewrite shuffles the table.
        """
        if affected_files := self.files_with({table: keys_df}).get(table):
            current = self.state.tables[table]
            key = keys_df.columns
            retained_df = current.read(self.dataset.spark, affected_files).join(
                keys_df, key, "left_anti"
            )
            part = self.write(
                table,
                retained_df.select(*map(quoted, current.schema.names)),
                current.key or key,
            )
            self.swap_files(table, affected_files, [part], key)

    def files_with(self, keys_by_table: Mapping[str, DataFrame]) -> dict[str, set[str]]:
        """Find the names of the files containing each table's keys in one query, omitting tables with no match."""
        lookups = {}
        for table, keys_df in keys_by_table.items():
            if (current := self.state.tables.get(table)) and current.parts:
                # Reject mismatched key types before reading any file; the join would cast them implicitly.
                merge_schemas(current.schema, keys_df.schema, keys_df.columns)
                df = prune_by_key_ranges(
                    current.read_with_file_name(self.dataset.spark),
                    keys_df,
                    keys_df.columns[0],
                )
                matched_df = df.join(keys_df, keys_df.columns, "left_semi")
                lookups[table] = matched_df.selectExpr(
                    f"{len(lookups)} AS search", f"{quoted(FILE_NAME_COLUMN)} AS name"
                )
        if not lookups:
            return {}
        agg_exprs = {
            f"in_{i}": expr(f"collect_set(if(search = {i}, name, NULL))")
            for i in range(len(lookups))
        }
        metrics = collect_metrics(
            reduce(DataFrame.union, lookups.values()), **agg_exprs
        )
        return {
            table: set(metrics[name])
            for table, name in zip(lookups, agg_exprs)
            if metrics[name]
        }

    def swap_files(
        self,
        table: str,
        file_names: set[str],
        parts: Sequence[Part],
        key: Sequence[str],
    ) -> None:
        """Replace the named files with ``parts``, which contain their retained rows."""
        untouched = self.state.tables[table].without_files(
            self.dataset.spark, file_names
        )
        self.state.tables[table] = reduce(
            _with_part, parts, replace(untouched, key=untouched.key or tuple(key))
        )

    def withdraw(self, table: str, part: Part) -> None:
        """Remove a part from the table's metadata."""
        current = self.state.tables[table]
        self.state.tables[table] = replace(
            current, parts=tuple(p for p in current.parts if p.path != part.path)
        )

    def adopt(self, table: str, path: str) -> None:
        """Register external Parquet files in place. They are treated as read-only and must not change."""
        self.add(table, Part(path, self.dataset.spark.read.parquet(path).schema))

    def append(self, table: str, df: DataFrame, key: Sequence[str] = ()) -> Part:
        """Append ``df``. Pass the lookup columns as ``key`` to keep the table's files sorted by them."""
        part = self.write(table, df, key)
        self.add(table, part, key)
        return part

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to multiple tables concurrently."""
        for table, part in self.write_all(tables).items():
            self.add(table, part)

    def merge(self, table: str, df: DataFrame, key: Sequence[str]) -> Part:
        """Upsert ``df`` into the table on ``key``. Keys must be unique within ``df``."""
        part = self.write(table, require_non_null_key(df, key), key)
        self.remove(table, part.read(self.dataset.spark).select(*map(quoted, key)))
        self.add(table, part, key)
        return part

    def delete(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Deduplicate and materialize ``keys_df``, :meth:`remove` matching rows, and return the materialized keys."""
        keys_df = materialize(keys_df.distinct())
        self.remove(table, keys_df)
        return keys_df

    def replace(self, table: str, df: DataFrame) -> Part:
        """Create the table or overwrite its data and schema; ``df`` may read from the table itself."""
        part = self.write(table, df)
        self.drop(table)
        self.add(table, part)
        return part

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace multiple tables concurrently."""
        run_concurrently(
            self.dataset.spark,
            [partial(self.replace, table, df) for table, df in tables.items()],
        )

    def compact(self, table: str) -> Part:
        """Compact the table into one plain Parquet directory, switching to it only after verifying the rows match."""
        spark = self.dataset.spark
        current = self.state.tables[table]
        part = self._rewrite(table, current)
        counts = compare_multisets(
            current.read(spark), spark.read.parquet(part.path)
        ).first()
        if counts.n_missing or counts.n_extra:
            raise CompactionMismatch(
                f"{part.path} lacks {counts.n_missing} rows and has {counts.n_extra} extra rows"
            )
        self.state.tables[table] = replace(current, parts=(part,))
        return part

    def fold_small_parts(self, table: str) -> None:
        """Compact the table's small parts once enough accumulate, so frequent appends don't slow down reads."""
        current = self.state.tables[table]
        small_parts = tuple(
            p
            for p in current.parts
            if p.n_rows is not None and p.n_rows < SMALL_PART_ROWS
        )
        if len(small_parts) >= FOLD_AFTER:
            untouched = replace(
                current, parts=tuple(p for p in current.parts if p not in small_parts)
            )
            self.state.tables[table] = _with_part(
                untouched, self._rewrite(table, replace(current, parts=small_parts))
            )

    def _rewrite(self, table: str, source: Table) -> Part:
        """Rewrite ``source`` into evenly sized files, range-partitioned by its key if it has one."""
        df = source.read(self.dataset.spark)
        if not source.key:
            return self.write(table, df.hint("rebalance"))
        # Salt with a hash of the other columns so a skewed key can span multiple range partitions.
        salt_columns = [
            col.name
            for col in source.schema
            if isinstance(col.dataType, NumericType | StringType)
        ]
        salt = xxhash64(*map(quoted, [*source.key, *salt_columns]))
        return self.write(
            table, df.repartitionByRange(*map(quoted, source.key), salt), source.key
        )

    def drop(self, table: str) -> None:
        """Drop a table from the metadata. Its files are retained for readers of earlier commits."""
        self.state.tables.pop(table, None)

    def define_model(self, name: str, sql: str) -> None:
        """Register a model's SQL. A model with no table of the same name is a view."""
        self.state.models[name] = sql

    def record_progress(self, writer: str, position: int) -> None:
        self.state.writer = writer
        self.state.progress[writer] = position


def _with_part(table: Table, part: Part) -> Table:
    return table if part.n_rows == 0 else replace(table, parts=(*table.parts, part))
