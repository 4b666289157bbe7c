"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables.
All stages except the last preserve the input columns and update ``n_chars`` when the text changes. Extra columns
pass through regardless of name, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from tideweir.llm.decontamination import Benchmark, remove_contamination
from tideweir.llm.frames import unique_column_name
from tideweir.llm.language import fit_language_model, has_letter, identify_language
from tideweir.llm.line_dedup import drop_duplicate_lines
from tideweir.llm.pieces import PieceModel, encode_with_roundtrip_check
from tideweir.llm.simhash import drop_near_duplicates
from tideweir.llm.tables import PIECE_VOCABULARY, is_held_out, read_table
from tideweir.session import new_scratch_path, temporary_steps

# Minimum probability of a document's most likely language. A document split evenly between two languages passes.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or score below ``MIN_LANGUAGE_SCORE``; fill in a null ``lang``.

    If there are no labelled training rows, keep every text containing a letter. Duplicate rows get the same result.
    """
    model = fit_language_model(docs.where(~is_held_out()))
    if not model.languages:
        return docs.where(has_letter("text"))
    lang_col = unique_column_name(docs, "language")
    valid_df = identify_language(docs, model, output_col=lang_col).where(
        col(lang_col)["score"] >= MIN_LANGUAGE_SCORE
    )
    return valid_df.withColumn("lang", coalesce("lang", col(lang_col)["lang"])).drop(
        lang_col
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also occur in a document with a smaller id, and drop documents left blank as a result.

    Null and empty texts are unchanged, null ids sort last, and duplicate rows count as one document.
    """
    removed_col = unique_column_name(docs, "removed_lines")
    deduped_df = drop_duplicate_lines(docs, removed_col=removed_col)
    return _update_char_counts(
        deduped_df.where((size(removed_col) == 0) | col("text").rlike(r"\S")).drop(
            removed_col
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Null and empty texts form a single group. Exact duplicate rows are also reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove overlapping passages from the rest.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    return _update_char_counts(
        remove_contamination(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add sampled ``piece_ids`` to each row and verify that they decode to the original text.

    Null text yields null and empty text an empty array. Duplicate rows get the same ids, even with a null ``doc_id``.
    """
    return encode_with_roundtrip_check(docs, PieceModel.load(PIECE_VOCABULARY))


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to shared storage and read back. Its intermediate data is cleaned up after the write.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with temporary_steps(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
