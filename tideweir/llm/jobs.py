"""Jobs that run each corpus operator on a full table. Every job takes a SparkSession and the data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tideweir.llm.decontamination import Benchmark, find_contamination
from tideweir.llm.html_extraction import extract_main_text
from tideweir.llm.language import fit_language_model, identify_language
from tideweir.llm.line_dedup import drop_duplicate_lines
from tideweir.llm.neighbours import VectorIndex
from tideweir.llm.pieces import PieceModel, encode_with_roundtrip_check
from tideweir.llm.pii import find_pii
from tideweir.llm.simhash import find_near_duplicate_groups
from tideweir.llm.tables import (
    BYTE_VOCABULARY,
    PIECE_VOCABULARY,
    is_held_out,
    read_table,
)
from tideweir.llm.token_counts import count_tokens, compute_length_histogram
from tideweir.llm.toxicity import fit_toxicity_model, score_toxicity

# PII kinds that are reported regardless of the surrounding context.
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII counts, a digest of those spans, and all PII spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def token_lengths(
    spark: SparkSession, data_dir: str, vocabulary: str = BYTE_VOCABULARY
) -> DataFrame:
    """Count documents by token length, with each length's quantile and the tokens retained by truncating to it."""
    return compute_length_histogram(
        count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash over three-word shingles and near-duplicate group (Hamming distance <= 2)."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and return each document's toxicity probability and passage count."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        expr("int(toxicity.score >= 0.5) AS predicted"),
        expr("bigint(size(toxicity.passages)) AS n_passages"),
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, vocabulary: str = PIECE_VOCABULARY
) -> DataFrame:
    """Return the token ids of a sampled segmentation of each document, and whether they decode to the original text."""
    return encode_with_roundtrip_check(
        read_table(spark, data_dir, "documents"), PieceModel.load(vocabulary)
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, min_recall: float = 0.97
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(embeddings)
    queries = embeddings.where("vec_id % 20 = 0")
    return index.search(queries, k, index.pruning_for(queries, k, min_recall))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines within edit distance 2 of an earlier line, and return each document's text and removed lines."""
    return drop_duplicate_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "text", "bigint(size(removed_lines)) AS n_removed", "removed_lines"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matching benchmark items.

    A document is flagged as contaminated if at least 5% of its words are covered.
    """
    benchmark = Benchmark(read_table(spark, data_dir, "benchmark"))
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"), benchmark
    )
    return contamination_df.select("doc_id", "contamination.*").selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and return each document's predicted language and its probability."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_language(
        docs, fit_language_model(docs.where(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text with boilerplate removed."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
