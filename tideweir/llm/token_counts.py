"""Corpus token counts and truncation statistics for arbitrary context limits.

The corpus is tokenized once, and each task emits only a count per distinct length. All statistics are then
computed exactly from suffix sums over that histogram, without rescanning the texts.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Sequence
from decimal import Decimal
from pathlib import Path

import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, explode, expr, lit

from tideweir.llm.frames import (
    column,
    checkpoint_step,
    text_or_empty,
    with_batch_column,
)
from tideweir.llm.vocabularies import read_vocabulary

# Pre-tokenization regex for byte-level BPE vocabularies; rank files don't include it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's pre-tokenizer overflows the stack on a run of about a million characters of the same class.
_MAX_SAFE_TEXT_LENGTH = 200_000

# Suffix sums are computed within blocks of this many lengths, then across blocks.
_BLOCK_SIZE = 1 << 16


def count_tokens(
    docs: DataFrame,
    vocabulary: str | Path,
    text_col: str = "text",
    output_col: str = "n_tokens",
) -> DataFrame:
    """Add a token count column using a ``.tiktoken``, ``.json`` or SentencePiece ``.model`` vocabulary file.

    Null or empty text has 0 tokens. Special tokens are not added, and any in the input are encoded as ordinary text.
    Texts are never truncated, empty input returns no rows, and only ``output_col`` is overwritten.
    """
    counter_factories = {
        ".tiktoken": _make_tiktoken_counter,
        ".json": _make_huggingface_counter,
        ".model": _make_sentencepiece_counter,
    }
    if (make_counter := counter_factories.get(Path(vocabulary).suffix)) is None:
        raise ValueError(
            f"the vocabulary's name must end in one of {', '.join(counter_factories)}"
        )
    content = read_vocabulary(vocabulary)

    def init_task():
        count = make_counter(content)
        return lambda texts: list(map(count, texts.to_pylist()))

    return with_batch_column(
        docs, output_col, "bigint", init_task, text_or_empty(text_col)
    )


def _make_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "splitting", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count(text: str) -> int:
        if len(text) <= _MAX_SAFE_TEXT_LENGTH:
            return len(encoding.encode_ordinary(text))
        merge_only_encoding = tiktoken.Encoding(
            "merging", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
        )
        return sum(
            len(merge_only_encoding.encode_ordinary(match[0]))
            for match in regex.finditer(SPLIT_PATTERN, text)
        )

    return count


def _make_huggingface_counter(content: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _make_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


def compute_length_histogram(
    token_counts: DataFrame, length_col: str = "n_tokens"
) -> DataFrame:
    """Return one row per distinct length. Duplicate input rows are counted, and null lengths are treated as 0.

    * ``n_tokens``, ``n_docs``: the length and the number of documents with that length.
    * ``docs_at_least``, ``tokens_at_least``: document and token counts for documents at least this long.
    * ``total_docs``, ``total_tokens``: corpus totals.
    * ``share_up_to``: the fraction of documents at most this long.
    * ``truncated_tokens``: the tokens remaining if every document is truncated to this length.

    Other columns are ignored, and empty input returns no rows.
    """
    lengths = token_counts.select(
        coalesce(column(length_col).cast("bigint"), lit(0)).alias("n_tokens")
    )
    histogram = checkpoint_step(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    )
    histogram = histogram.selectExpr(
        "*", "n_tokens * n_docs AS tokens", f"n_tokens div {_BLOCK_SIZE} AS block"
    )

    # A string has under 2^31 bytes, so this unpartitioned window processes at most 2^15 rows.
    cross_block_window = Window.orderBy(desc("block"))
    total_window = cross_block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_sums = (
        histogram.groupBy("block")
        .agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("tokens"))
        .select(
            "block",
            (F.sum("docs").over(cross_block_window) - col("docs")).alias("docs_above"),
            (F.sum("tokens").over(cross_block_window) - col("tokens")).alias(
                "tokens_above"
            ),
            F.sum("docs").over(total_window).alias("total_docs"),
            F.sum("tokens").over(total_window).alias("total_tokens"),
        )
    )
    per_block_window = Window.partitionBy("block").orderBy(desc("n_tokens"))
    suffix_sums = histogram.join(block_sums, "block").select(
        "n_tokens",
        "n_docs",
        (col("docs_above") + F.sum("n_docs").over(per_block_window)).alias(
            "docs_at_least"
        ),
        (col("tokens_above") + F.sum("tokens").over(per_block_window)).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )
    return suffix_sums.selectExpr(
        "*",
        "(total_docs - docs_at_least + n_docs) / total_docs AS share_up_to",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the exact nearest-rank quantile of document length (``n_tokens``) for each probability (``share``)."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("shares must lie between 0 and 1")
    # Use decimals to avoid floating-point error: 0.07 of 100 documents must be exactly 7.
    probability_array = array(*(lit(Decimal(str(p))) for p in set(probabilities))).cast(
        "array<decimal(13, 12)>"
    )
    rank_expr = "greatest(ceil(share * total_docs), 1)"
    return (
        histogram.withColumn("share", explode(probability_array))
        .where(f"{rank_expr} - (total_docs - docs_at_least) BETWEEN 1 AND n_docs")
        .select(col("share").cast("double"), "n_tokens")
    )


def compute_truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``n_docs_cut``, ``tokens_kept`` and ``tokens_lost`` for truncation at each ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit can't be negative")
    # Suffix sums decrease with length, so max() selects the value at the first length above the limit.
    over_limit = (
        histogram.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy("context_limit", "total_tokens")
        .agg(
            expr("max(if(n_tokens > context_limit, docs_at_least, 0)) AS n_docs_cut"),
            expr("max(if(n_tokens > context_limit, tokens_at_least, 0)) AS tokens"),
        )
    )
    tokens_lost_expr = "(tokens - context_limit * n_docs_cut)"
    return over_limit.selectExpr(
        "context_limit",
        "n_docs_cut",
        f"total_tokens - {tokens_lost_expr} AS tokens_kept",
        f"{tokens_lost_expr} AS tokens_lost",
    )
