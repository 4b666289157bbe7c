"""Summary tables that are updated incrementally after a merge."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or


@dataclass(frozen=True)
class SummarySpec:
    """Defines grouped sums. ``sums`` maps each measure to the SQL expression to sum; use ``"1"`` for a count."""

    group_by: Sequence[str]
    sums: Mapping[str, str]

    def build(self, df: DataFrame) -> DataFrame:
        """Build the full summary of a batch or streaming DataFrame. Null measure values count as 0."""
        return self._shares(df, sign=1).groupBy(*self.group_by).agg(*self._totals())

    def refresh(
        self, summary_df: DataFrame, removed_df: DataFrame, added_df: DataFrame
    ) -> DataFrame:
        """Return updated summary rows for only the groups with removed or added rows.

        Deltas are applied to the stored sums, so a large group's unchanged rows are never read.
        """
        deltas = (
            self._shares(removed_df, sign=-1)
            .union(self._shares(added_df, sign=1))
            .selectExpr("*", "true AS _touched")
        )
        return (
            deltas.union(summary_df.selectExpr(*self.group_by, *self.sums, "false"))
            .groupBy(*self.group_by)
            .agg(*self._totals(), bool_or("_touched").alias("_touched"))
            .where("_touched")
            .drop("_touched")
        )

    def _shares(self, df: DataFrame, sign: int) -> DataFrame:
        signed_measures = (
            f"{sign} * coalesce({measure_sql}, 0) AS {name}"
            for name, measure_sql in self.sums.items()
        )
        return df.selectExpr(*self.group_by, *signed_measures)

    def _totals(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in self.sums]
