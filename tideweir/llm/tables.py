"""Corpus tables and the train/holdout split. Each table is a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tideweir.session import configure

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
}

# Vocabulary file names, relative to TOKENIZER_DIR.
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table``, selecting the columns from ``TABLE_COLUMNS`` that are present."""
    df = configure(spark).read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")
    return df.select(*(name for name in TABLE_COLUMNS[table] if name in df.columns))


def is_held_out() -> Column:
    """Return a predicate for the 20% of ``doc_id`` values excluded from training. Null ids are not held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
