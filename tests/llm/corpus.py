"""Helpers for building and checking small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' temporary columns, some differing only in case.
CONFLICTING_COLUMN_NAMES = (
    "Document numbers lines line digest earlier page figures fingerprint Contamination language removed_lines "
    "id draw words block shard vector score input_0 odd.name"
).split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_docs_df(spark, enumerate(texts))


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    distinct_rows = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES))
        .distinct()
        .collect()
    )
    assert [list(row) for row in distinct_rows] == [CONFLICTING_COLUMN_NAMES]


def collect_values_by_id(df: DataFrame, value_col: str, id_col: str = "doc_id") -> list:
    """Collect the values of ``value_col``, ordered by ``id_col``."""
    return [
        row[1]
        for row in sorted(
            df.select(id_col, value_col).collect(), key=lambda row: row[0]
        )
    ]


def read_sample_rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def generate_random_text(
    rng: random.Random, n_words: int, letters: str = "abcdefghij"
) -> str:
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
