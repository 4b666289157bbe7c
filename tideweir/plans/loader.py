"""Incrementally load landed records into a dataset, with one commit per run.

For each resource, parents first, a run selects the records to load (see
:mod:`tideweir.plans.records`), normalizes them and writes their tables. A single commit then saves
the cursors and publishes the tables and the quarantine. A run that is interrupted at any point
can safely be retried.

Pending runs are batched so that their records are read once and each affected file is rewritten once (see
:mod:`tideweir.storage.series`). Each run still gets its own schema and commit, as if it had been loaded separately.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tideweir.functions.text import quoted
from tideweir.functions.times import utc_timestamp_literal
from tideweir.operators.cursors import (
    get_cursor_ranges_by_run,
    repaired_cursors,
    with_start_value,
)
from tideweir.operators.evolution import SchemaConflict, merge_schemas
from tideweir.operators.filters import filter_since
from tideweir.operators.inference import count_fields
from tideweir.operators.merge import get_latest_per_key, plan_merge
from tideweir.operators.naming import PATH_SEPARATOR
from tideweir.operators.normalize import (
    normalized,
    parent_column,
    require_scalars_stay_scalar,
)
from tideweir.operators.projections import as_schema, with_literals, union_all
from tideweir.plans import records
from tideweir.session import (
    cached,
    run_concurrently,
    estimate_size_bytes,
    materialize,
    temporary_steps,
)
from tideweir.sources.spec import Source
from tideweir.storage.dataset import Dataset, Transaction
from tideweir.storage.series import (
    SINCE,
    UNTIL,
    CommitSeries,
    mark_valid_from,
    schema_without_validity,
)

QUARANTINE_TABLE = "_quarantine"

# Every stored record tracks the run and fetch sequence number it came from.
LINEAGE_COLUMNS = {"run_no": "_run_no", "fetch_seq": "_fetch_seq"}

# Spark overestimates the size of keys stored with payloads. Materialized separately, they may fit in a broadcast.
_STORE_KEYS_MIN_BYTES = 1 << 20


def cursor_table_name(resource: str) -> str:
    """Return the name of a resource's cursor table. A scope's current cursor is its maximum ``cursor_at``."""
    return f"_cursors_{resource}"


def listing_table_name(resource: str) -> str:
    """Return the name of the table that tracks a child resource's keys per listing when ``keeps_listings`` is set."""
    return f"_listed_{resource}"


@dataclass(frozen=True)
class Loader:
    """Loads one source into one dataset.

    Attributes:
        run_date: Determines the initial cursor for scopes without a saved cursor.
        on_written: Called with the run number and resource name after that resource's tables are written.
            It may raise to abort the run, so runs and resources are written sequentially when it is set.
        runs_at_once: Maximum number of pending runs per batch. Does not affect the resulting tables or commits.
    """

    source: Source
    dataset: Dataset
    run_date: date
    on_written: Callable[[int, str], None] | None = None
    runs_at_once: int = 6

    @property
    def next_run_no(self) -> int:
        return (self.dataset.progress(self.source.name) or 0) + 1

    def load_runs(self, landed_dfs: Mapping[str, DataFrame]) -> None:
        """Load each ``run_no`` after the last committed one, oldest first. The runs must be fully landed."""
        is_loaded = partial(self.dataset.has_reached, self.source.name)
        pending_runs = [
            run_no
            for run_no in records.list_run_numbers(*landed_dfs.values())
            if not is_loaded(run_no)
        ]
        for runs in batched(
            pending_runs, self.runs_at_once if self._can_share_passes else 1
        ):
            try:
                self._load(
                    runs,
                    {
                        name: df.where(col("run_no").isin(*runs))
                        for name, df in landed_dfs.items()
                    },
                    {},
                )
            except SchemaConflict:
                if len(runs) > 1:
                    # Retry without batching so that the runs before the conflicting one are still committed.
                    return replace(self, runs_at_once=1).load_runs(landed_dfs)
                raise

    def load(
        self,
        run_no: int,
        landed_dfs: Mapping[str, DataFrame],
        logs: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Load the landed records of every resource as one run, unless it or a later run is already committed.

        ``logs`` maps table names to rows that are appended in the same commit.
        """

        def with_run_no(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
            return {
                name: with_literals(df, run_no=run_no) for name, df in tables.items()
            }

        if not self.dataset.has_reached(self.source.name, run_no):
            self._load([run_no], with_run_no(landed_dfs), with_run_no(logs or {}))

    def backfill(
        self, name: str, landed_df: DataFrame, start: datetime, end: datetime
    ) -> DataFrame:
        """Load a top-level resource's records in the range ``[start, end)``, ignoring the saved cursors.

        Newer rows are not overwritten and cursors are not updated. Returns each candidate's key and ``merge_action``.
        """
        field = self.source[name].cursor.field
        filtered_df = filter_since(
            records.get_valid_records(self.source, name, landed_df), field, start
        )
        with self.dataset.transaction() as transaction:
            return self.store_unless_older(
                transaction,
                name,
                filtered_df.where(col(field) < utc_timestamp_literal(end)),
                [field],
            )

    def repair_cursors(self, name: str, scopes: DataFrame) -> DataFrame:
        """Reconcile the cursors of the given scopes with the stored records; see :func:`repaired_cursors`."""
        scope = self.source.scope
        cursor = self.source[name].cursor
        scope_ddl = f"{scope} {scopes.schema[scope].dataType.simpleString()}"
        cursors_df = self.dataset.read_as(
            cursor_table_name(name), f"{scope_ddl}, cursor_at timestamp_ntz"
        )
        stored_df = self.dataset.read_as(
            name, f"{scope_ddl}, {quoted(cursor.field)} timestamp_ntz"
        )
        initial_cursor = cursor.initial(self.run_date)
        repaired_df = materialize(
            repaired_cursors(
                scopes, cursors_df, stored_df, scope, cursor.field, initial_cursor
            )
        )
        # The current cursor is the maximum saved value, so rewinding it requires deleting the scope's history.
        unchanged_df = cursors_df.join(repaired_df, scope, "left_anti")
        self.dataset.replace(
            cursor_table_name(name),
            repaired_df.select(cursors_df.columns).union(unchanged_df),
        )
        return repaired_df

    def saved_cursors(self, name: str) -> DataFrame | None:
        return (
            self.dataset.read(cursor_table_name(name))
            if cursor_table_name(name) in self.dataset
            else None
        )

    def check(self, name: str, landed_df: DataFrame) -> DataFrame:
        """Validate landed records, adding the control fields and a ``reason`` for those that are rejected."""
        raw_df = landed_df.select(
            *self.source.listing_columns(name), "run_no", "fetch_seq", "payload"
        )
        return records.validate_resource_records(self.source, name, raw_df)

    def listings_called_for(
        self, name: str, parent_dfs: Mapping[str, DataFrame]
    ) -> DataFrame | None:
        """Return the child listings required by the records in ``parent_dfs``, or ``None`` for a top-level resource.

        The result is materialized so that Spark knows its size and, if it is small, avoids shuffling the child records.
        """
        parent = self.source[name].parent
        if parent is None:
            return None
        return materialize(
            records.plan_child_listings(
                self.source, name, parent_dfs[parent.resource].drop("payload")
            )
        )

    def select(
        self,
        name: str,
        validated_df: DataFrame,
        listings: DataFrame | None,
        runs: Sequence[int],
    ) -> DataFrame:
        """Return the valid records for ``runs``, filtered by ``listings`` if given and by the cursor if rechecked."""
        valid_df = records.usable(self.source, name, validated_df)
        scope = self.source.scope
        cursor = self.source[name].cursor
        if listings is not None:
            valid_df = valid_df.join(
                listings, ["run_no", *self.source.listing_columns(name)]
            )
        if not (cursor and cursor.is_rechecked):
            return valid_df
        cursors_df = self.saved_cursors(name)
        initial_cursor = cursor.initial(self.run_date)
        if len(runs) == 1:
            bounded_df = with_start_value(valid_df, cursors_df, scope, initial_cursor)
        else:
            cursor_ranges = materialize(
                get_cursor_ranges_by_run(
                    valid_df, cursors_df, scope, cursor.field, initial_cursor
                )
            )
            bounded_df = valid_df.join(cursor_ranges, [scope, "run_no"])
        return filter_since(bounded_df, cursor.field, col("start_value")).select(
            *map(quoted, valid_df.columns)
        )

    def store(self, transaction: Transaction, name: str, deduped_df: DataFrame) -> None:
        """Normalize the records and write them to the resource's table and child tables in a single commit."""
        series = CommitSeries(transaction, [0])
        self._write_resource(
            series, name, records.mark_append_only(deduped_df).withColumn(SINCE, lit(0))
        )
        series.apply(transaction, 0)

    def store_unless_older(
        self,
        transaction: Transaction,
        name: str,
        valid_df: DataFrame,
        version_cols: Sequence[str],
    ) -> DataFrame:
        """Upsert the latest record per key, ordered by ``version_cols``, unless the stored row is newer.

        Returns each key with its ``merge_action``.
        """
        key = self.source[name].key
        latest_df = materialize(
            get_latest_per_key(valid_df, key, [*version_cols, "fetch_seq"])
        )
        versions_df = latest_df.select(*key, *version_cols)
        stored_df = self.dataset.read_as(
            name, versions_df.withColumnsRenamed(LINEAGE_COLUMNS).schema
        ).toDF(*versions_df.columns)
        merge_plan = plan_merge(stored_df, latest_df, key, version_cols)
        self.store(transaction, name, merge_plan.where("merge_action != 'skipped'"))
        return merge_plan.select(*map(quoted, key), "merge_action")

    @property
    def _can_share_passes(self) -> bool:
        """Whether runs can be batched. A row's expiry can only be precomputed if it is superseded by its own key."""
        return self.on_written is None and not any(
            resource.write_mode == "replace"
            or (resource.parent and resource.parent.keeps_listings)
            for resource in self.source.resources
        )

    def _load(
        self,
        runs: Sequence[int],
        landed_dfs: Mapping[str, DataFrame],
        logs: Mapping[str, DataFrame],
    ) -> None:
        """Write the tables for all ``runs``, then commit each run in order."""
        for run_no in runs:
            with self.dataset.transaction(folds=run_no == runs[-1]) as transaction:
                if run_no == runs[0]:
                    series = CommitSeries(transaction, runs)
                    self._write_source(series, landed_dfs, logs)
                series.apply(transaction, run_no)
                transaction.record_progress(self.source.name, run_no)

    def _write_source(
        self,
        series: CommitSeries,
        landed_dfs: Mapping[str, DataFrame],
        logs: Mapping[str, DataFrame],
    ) -> None:
        source = self.source
        names = [resource.name for resource in self.source.resources]
        with temporary_steps(self.dataset.spark), ExitStack() as caches:
            validated_dfs = {
                name: caches.enter_context(cached(self.check(name, landed_dfs[name])))
                for name in names
            }
            roots = [name for name in names if source[name].parent is None]
            steps = [
                partial(self._write_branch, series, validated_dfs, name, {})
                for name in roots
            ]
            rejected_df = union_all(
                records.rejected(source, name, validated_dfs[name]) for name in names
            )
            for table, df in {**logs, QUARANTINE_TABLE: rejected_df}.items():
                steps.append(
                    partial(series.add, table, mark_valid_from(df, col("run_no")))
                )
            self._run(steps)

    def _write_branch(
        self,
        series: CommitSeries,
        validated_dfs: Mapping[str, DataFrame],
        name: str,
        parent_dfs: Mapping[str, DataFrame],
    ) -> None:
        """Write a resource, its updated cursors and, recursively, its child resources."""
        source = self.source
        resource = self.source[name]
        runs = series.positions
        listings = self.listings_called_for(name, parent_dfs)
        selected_df = self.select(name, validated_dfs[name], listings, runs)

        def write_records() -> None:
            deduped_df = records.deduplicate_records(source, name, selected_df, runs)
            self._write_resource(
                series, name, deduped_df.withColumn(SINCE, col("run_no"))
            )
            if self.on_written:
                self.on_written(runs[0], name)

        def save_listing_keys() -> None:
            listing_cols = source.listing_columns(name)
            series.transaction.remove(
                listing_table_name(name), listings.select(listing_cols)
            )
            listing_keys = selected_df.select(
                *dict.fromkeys([*listing_cols, *resource.key])
            ).distinct()
            series.transaction.append(
                listing_table_name(name), listing_keys, listing_cols
            )

        def save_cursors() -> None:
            by_run = selected_df.groupBy(source.scope, "run_no")
            new_cursors = by_run.agg(
                F.max(quoted(resource.cursor.field)).alias("cursor_at")
            )
            series.add(
                cursor_table_name(name),
                mark_valid_from(new_cursors, col("run_no")).drop("run_no"),
            )

        steps = [write_records]
        for child in source.children(name):
            steps.append(
                partial(
                    self._write_branch,
                    series,
                    validated_dfs,
                    child.name,
                    {name: selected_df},
                )
            )
        if resource.parent and resource.parent.keeps_listings:
            steps.append(save_listing_keys)
        if resource.cursor:
            steps.append(save_cursors)
        self._run(steps)

    def _write_resource(
        self, series: CommitSeries, name: str, deduped_df: DataFrame
    ) -> None:
        """Write the deduplicated records and rewrite the affected files without the superseded rows."""
        resource = self.source[name]
        inherited_cols = resource.parent.inherited_columns if resource.parent else []
        link_key_cols = [
            column
            for column in self.source.listing_columns(name)[1:]
            if column in resource.key
        ]
        record_cols = [
            self.source.scope,
            *link_key_cols,
            *inherited_cols,
            *LINEAGE_COLUMNS,
            SINCE,
            "_run_after",
            "payload",
        ]
        projected_df = deduped_df.select(
            *map(quoted, dict.fromkeys([*record_cols, *resource.key, "_run_before"]))
        )
        batch_df = materialize(
            projected_df, partition_by=[SINCE] if len(series.positions) > 1 else []
        )
        records_df = batch_df.select(*map(quoted, record_cols)).withColumnsRenamed(
            {**LINEAGE_COLUMNS, "_run_after": UNTIL}
        )
        steps = [
            partial(self._write_tables, series, name, records_df),
            partial(self._make_way, series, name, batch_df),
        ]
        run_concurrently(self.dataset.spark, steps)

    def _write_tables(
        self, series: CommitSeries, name: str, records_df: DataFrame
    ) -> None:
        """Normalize the runs in order, evolving the schemas. Runs with the same table schema share one write."""
        resource = self.source[name]
        row_key = [
            *resource.key,
            *(LINEAGE_COLUMNS.values() if resource.write_mode == "append" else ()),
            SINCE,
            UNTIL,
        ]
        validity_renames = {parent_column(column): column for column in (SINCE, UNTIL)}
        declared_schema = merge_schemas(
            self.source.control_fields(name), as_schema(resource.columns)
        )
        current_schemas = {
            table: self.dataset.schema(table) for table in self._stored_family(name)
        }
        write_groups: dict[tuple[str, str], dict[int, DataFrame]] = defaultdict(dict)

        def write_table(table: str, dfs_by_run: Mapping[int, DataFrame]) -> None:
            key = (
                resource.key
                if table == name
                else list(map(parent_column, resource.key))
            )
            series.add(
                table,
                reduce(DataFrame.union, dfs_by_run.values()),
                key,
                at=list(dfs_by_run),
            )

        with ExitStack() as caches:
            for run_no, counts in count_fields(
                records_df, SINCE, series.positions
            ).items():
                run_df = records_df.where(f"{SINCE} = {run_no}")
                tables = caches.enter_context(
                    normalized(
                        run_df, name, row_key, declared_schema, current_schemas, counts
                    )
                )
                tables = {
                    table: df.withColumnsRenamed(validity_renames)
                    for table, df in tables.items()
                }
                run_schemas = {
                    table: schema_without_validity(df) for table, df in tables.items()
                }
                if not resource.allow_reshaping:
                    require_scalars_stay_scalar(current_schemas, run_schemas)
                for table, schema in run_schemas.items():
                    write_groups[table, schema.json()][run_no] = tables[table]
                    if run_no != series.positions[-1]:
                        current_schemas[table] = merge_schemas(
                            current_schemas.get(table, schema), schema
                        )
            # Write the root table first to populate the caches, so that child tables don't each reparse the records.
            for is_root in (True, False):
                writes = [
                    (table, runs)
                    for (table, _), runs in write_groups.items()
                    if (table == name) == is_root
                ]
                run_concurrently(
                    self.dataset.spark, [partial(write_table, *args) for args in writes]
                )

    def _run(self, steps: Sequence[Callable[[], object]]) -> None:
        if self.on_written is None:
            run_concurrently(self.dataset.spark, steps)
        else:
            for step in steps:
                step()

    def _stored_family(self, name: str) -> list[str]:
        return [
            table
            for table in self.dataset.tables
            if table == name or table.startswith(name + PATH_SEPARATOR)
        ]

    def _make_way(self, series: CommitSeries, name: str, batch_df: DataFrame) -> None:
        """Delete superseded rows. Child rows are matched by root key, so a now empty or missing array is cleared."""
        resource = self.source[name]
        existing_tables = self._stored_family(name)
        if resource.write_mode == "replace":
            for table in existing_tables:
                series.transaction.drop(table)
        elif resource.write_mode == "merge" and existing_tables:
            keys = batch_df.where("_run_before IS NULL").selectExpr(
                *map(quoted, resource.key), f"{SINCE} AS {UNTIL}"
            )
            keys = (
                materialize(keys)
                if estimate_size_bytes(keys) > _STORE_KEYS_MIN_BYTES
                else keys
            )
            parent_keys = keys.toDF(*map(parent_column, resource.key), UNTIL)
            series.remove(
                {
                    table: keys if table == name else parent_keys
                    for table in existing_tables
                }
            )
