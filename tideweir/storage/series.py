"""Write the changes for several consecutive commits in one pass.

Merging a backlog batch by batch rewrites the same files once per batch. Instead, each row is written once,
partitioned by the range of commits in which it is valid. Each commit then only adds or removes the directories whose
range starts or ends at it, producing the same snapshot as merging the batches up to that point.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tideweir.functions.text import quoted
from tideweir.operators.evolution import merge_schemas
from tideweir.session import run_concurrently, write_with_metrics
from tideweir.storage.dataset import Transaction
from tideweir.storage.parts import Part

# Temporary columns for the positions at which a row is inserted and deleted. A random suffix avoids name collisions.
SINCE, UNTIL = (f"{name}_{uuid.uuid4().hex[:8]}" for name in ("since", "until"))

# A (SINCE, UNTIL) pair. None means unbounded on that side.
ValidityRange = tuple[int | None, int | None]


def mark_valid_from(df: DataFrame, valid_from: Column) -> DataFrame:
    """Add validity columns marking the rows as valid from position ``valid_from`` onward."""
    return df.withColumns({SINCE: valid_from, UNTIL: lit(None).cast("bigint")})


def schema_without_validity(df: DataFrame) -> StructType:
    """Return the storage schema of ``df``, excluding the validity columns."""
    data_schema = StructType(
        [field for field in df.schema if field.name not in (SINCE, UNTIL)]
    )
    return merge_schemas(data_schema, data_schema)


class CommitSeries:
    """Staged changes for one commit at each of the ascending ``positions``, starting with ``transaction``.

    Call :meth:`apply` in each commit. No other change or compaction may run between these commits.
    """

    def __init__(self, transaction: Transaction, positions: Sequence[int]):
        self.transaction = transaction
        self.positions = tuple(positions)
        self._written: list[tuple[str, Sequence[str], ValidityRange, Part]] = []

    def add(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str] = (),
        at: Sequence[int] | None = None,
    ) -> None:
        """Write new rows marked with :data:`SINCE` and :data:`UNTIL`, starting at positions ``at`` (default: any)."""
        ranges = [
            (start, end)
            for start in at or self.positions
            for end in self._ends_after(start)
        ]
        self._write(table, df, key, ranges)

    def remove(self, keys_by_table: Mapping[str, DataFrame]) -> None:
        """Stage the deletion of existing rows at each key's :data:`UNTIL` position. Keys must be unique per table."""
        transaction = self.transaction
        spark = self.transaction.dataset.spark
        delete_keys = {
            table: keys_df.drop(UNTIL) for table, keys_df in keys_by_table.items()
        }

        def rewrite_files(table: str, file_names: set[str]) -> None:
            current = transaction.state.tables[table]
            key = delete_keys[table].columns
            first = self.positions[0]
            joined_df = current.read(spark, file_names).join(
                keys_by_table[table], key, "left"
            )
            retained_df = joined_df.where(f"{UNTIL} IS DISTINCT FROM {first}")
            retained_df = retained_df.selectExpr(
                *map(quoted, current.schema.names), f"NULL AS {SINCE}", UNTIL
            )
            parts = self._write(
                table,
                retained_df,
                current.key or key,
                [(None, end) for end in self._ends_after(first)],
            )
            transaction.swap_files(table, file_names, parts, key)

        run_concurrently(
            spark,
            [
                partial(rewrite_files, *item)
                for item in transaction.files_with(delete_keys).items()
            ],
        )

    def apply(self, transaction: Transaction, position: int) -> None:
        """Apply the changes for one position. This only updates metadata and runs no Spark job."""
        for table, key, (start, end), part in self._written:
            if start == position:
                transaction.add(table, part, key)
            elif end == position:
                transaction.withdraw(table, part)

    def _ends_after(self, position: int) -> list[int | None]:
        return [*(end for end in self.positions if end > position), None]

    def _write(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        ranges: Sequence[ValidityRange],
    ) -> list[Part]:
        if len(ranges) == 1:
            parts = [self.transaction.write(table, df.drop(SINCE, UNTIL), key)]
        else:
            path = self.transaction.new_path(table)
            labels = [f"{start}_to_{end}" for start, end in ranges]
            label = expr(
                f"concat(ifnull(string({SINCE}), 'None'), '_to_', ifnull(string({UNTIL}), 'None'))"
            )
            sorted_df = (
                df.withColumn(SINCE, label)
                .drop(UNTIL)
                .sortWithinPartitions(SINCE, *map(quoted, key))
            )
            count_exprs = {
                label: expr(f"count_if({SINCE} = '{label}')") for label in labels
            }
            counts = write_with_metrics(sorted_df, path, [SINCE], **count_exprs)
            schema = schema_without_validity(df)
            parts = [
                Part(f"{path}/{SINCE}={label}", schema, counts[label])
                for label in labels
            ]
        self._written.extend(
            [
                (table, key, validity_range, part)
                for validity_range, part in zip(ranges, parts)
            ]
        )
        return parts
