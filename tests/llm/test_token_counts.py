from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_values_by_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tideweir.llm.jobs import token_lengths
from tideweir.llm.tables import BYTE_VOCABULARY, PIECE_VOCABULARY
from tideweir.llm.token_counts import (
    count_tokens,
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_stats,
)
from tideweir.llm.vocabularies import read_vocabulary


@pytest.fixture(scope="module")
def length_of():
    """Return a reference token counter that uses the same vocabulary with Hugging Face Tokenizers."""
    tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_count_tokens_handles_edge_cases(spark, length_of):
    texts = [
        None,
        "",
        "It's 12 o'clock 😀",
        "<|endoftext|>",
        "<|endoftext|>",
        "word, " * 50_000 + " " * 9_000 + "end",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    for vocabulary in (BYTE_VOCABULARY, "byte_bpe_50k.json"):
        assert collect_values_by_id(
            count_tokens(docs_df, vocabulary), "n_tokens"
        ) == list(map(length_of, texts))
    piece_counts_df = count_tokens(docs_df, PIECE_VOCABULARY)
    assert [n > 0 for n in collect_values_by_id(piece_counts_df, "n_tokens")] == list(
        map(bool, texts)
    )
    assert_conflicting_columns_preserved(piece_counts_df)


def test_length_statistics_match_brute_force(spark):
    rng = random.Random(2)
    input_lengths = [
        rng.choice([None, 0, 7, 7, 65_535, 65_536, rng.randrange(300_000)])
        for _ in range(100)
    ]
    lengths = sorted(length or 0 for length in input_lengths)
    histogram_df = compute_length_histogram(
        spark.createDataFrame([(length,) for length in input_lengths], "n_tokens int")
    )

    assert sorted(histogram_df.collect()) == [
        (
            limit,
            n_docs,
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            100,
            sum(lengths),
            sum(length <= limit for length in lengths) / 100,
            sum(min(length, limit) for length in lengths),
        )
        for limit, n_docs in Counter(lengths).items()
    ]
    quantiles = [0, 0.07, 0.5, 0.905, 0.99, 1]
    assert sorted(compute_length_quantiles(histogram_df, quantiles).collect()) == [
        (quantile, lengths[max(math.ceil(Fraction(str(quantile)) * 100), 1) - 1])
        for quantile in quantiles
    ]
    limits = [0, 6, 7, 2048, 65_536, 10**6]
    assert sorted(compute_truncation_stats(histogram_df, limits).collect()) == [
        (
            limit,
            sum(x > limit for x in lengths),
            sum(min(x, limit) for x in lengths),
            sum(max(x - limit, 0) for x in lengths),
        )
        for limit in limits
    ]


def test_empty_table(spark):
    histogram_df = compute_length_histogram(
        count_tokens(documents(spark, []), BYTE_VOCABULARY)
    )
    for result_df in (
        histogram_df,
        compute_length_quantiles(histogram_df, [0.5]),
        compute_truncation_stats(histogram_df, [8]),
    ):
        assert result_df.collect() == []


def test_job_counts_every_document(spark, data_root, length_of):
    expected = Counter(
        length_of(doc["text"])
        for doc in read_sample_rows(data_root / "sf0.01", "documents")
    )
    assert {
        row.n_tokens: row.n_docs
        for row in token_lengths(spark, data_root / "sf0.01").collect()
    } == expected
