"""Passage- and document-level toxicity detection using maximal-scoring segments.

1. Estimate the toxic-versus-clean log-odds of each word and stem from labelled documents, smoothed by a
   Dirichlet prior. Terms without significant evidence get a slightly negative default score.
2. Find all maximal-scoring passages with a linear scan over a document's word scores.
3. Use an extreme value distribution, fitted on clean documents, to estimate how many such passages would occur
   by chance in a text of that length. This corrects for length bias.
4. Sum the passages' negative log E-values and convert the sum to a probability with Platt scaling.

Steps 3 and 4 are fitted on leave-one-out scores, which exclude each document's own counts. Training uses a
bounded sample, which also bounds the model size; scoring is a single pass without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log,
    split,
    when,
    xxhash64,
)

from tideweir.llm.frames import (
    limit_arrow_batch_size,
    column,
    repartition_for_parallelism,
    checkpoint_step,
    text_or_empty,
    with_batch_column,
)
from tideweir.llm.segments import (
    ExtremeValueDistribution,
    Segment,
    find_maximal_segments,
)

# Word prefixes of these lengths are also counted as stems, so that rare inflections share their counts.
STEM_LENGTHS = (8, 7, 6, 5, 4)

# Pseudocount per term, split between the classes in proportion to their sizes.
PRIOR_STRENGTH = 10.0

# A term gets its own score only if it meets both the log-odds and the G-test (p < 0.001) thresholds.
MIN_LOG_ODDS = 1.0
MIN_G_STATISTIC = 10.83

# Default score for all other words. Controls how much non-toxic text a single passage can span.
NEUTRAL_SCORE = -0.03

_WORD_PATTERN = re.compile(r"\w+")
# Sentinel term that matches every word, so its count is the class size.
_WILDCARD_TERM = ""

_RESULT_SCHEMA = """struct<
    score: double, passages: array<struct<start: int, end: int, log_odds: double, p_value: double>>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """The ``log_odds`` of significant terms, the null distribution of passage scores, and Platt scaling parameters."""

    log_odds: Mapping[str, float]
    background: ExtremeValueDistribution
    intercept: float
    slope: float

    def probability(self, passage_scores: list[float], n_words: int) -> float:
        evidence = _compute_evidence(self.background, passage_scores, n_words)
        return 0.5 + 0.5 * math.tanh((self.intercept + self.slope * evidence) / 2)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the full texts of at most ``max_documents`` ids, sampled by hash from those labelled 0 or 1.

    Null ids and labels are ignored, an id with conflicting labels is treated as toxic, and exact and near
    duplicates are counted once. If there are no toxic examples, every document scores 0.
    """
    sample = checkpoint_step(
        _sample_training_data(docs, labels, id_col, text_col, label_col, max_documents)
    )
    term_counts = limit_arrow_batch_size(sample).mapInArrow(
        _count_document_frequencies, "term string, n_toxic bigint, n_clean bigint"
    )
    term_counts = checkpoint_step(
        term_counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in ("n_toxic", "n_clean"))
        )
    )
    log_odds, *leave_one_out_lexicons = _build_lexicons(term_counts)

    def init_task():
        scanners = [
            _make_passage_scanner(lexicon) for lexicon in leave_one_out_lexicons
        ]

        def scan_batch(texts, is_toxic):
            results = (
                scanners[label](text)
                for text, label in zip(texts.to_pylist(), is_toxic.to_pylist())
            )
            return [
                ([segment.score for segment in segments], n_words)
                for segments, n_words in results
            ]

        return scan_batch

    scan_schema = "struct<scores: array<double>, n_words: bigint>"
    scan_results = with_batch_column(
        sample, "scan", scan_schema, init_task, col("text"), col("is_toxic")
    )
    scan_results = sorted(scan_results.select("is_toxic", "scan.*").collect())
    clean_rows = [row for row in scan_results if not row.is_toxic]
    background_scores = [score for row in clean_rows for score in row.scores]
    background = ExtremeValueDistribution.fit(
        background_scores, sum(row.n_words for row in clean_rows), MIN_LOG_ODDS
    )
    evidence = np.array(
        [_compute_evidence(background, row.scores, row.n_words) for row in scan_results]
    )
    return ToxicityModel(
        log_odds,
        background,
        *_fit_platt_scaling(evidence, np.array([row.is_toxic for row in scan_results])),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "toxicity",
    max_p_value: float = 0.05,
) -> DataFrame:
    """Add a struct column with each document's toxicity probability (``score``) and significant ``passages``.

    Each passage has ``start`` and ``end`` offsets in code points, ``log_odds``, and a ``p_value``: the probability
    that a clean text of the same length contains a passage scoring at least as high. Null and empty texts get no
    passages and the lowest score. Identical texts get identical results.
    Texts are never truncated, empty input returns no rows, and only ``output_col`` is overwritten.
    """

    def init_task():
        scan = _make_passage_scanner(model.log_odds)

        def score_text(text: str) -> tuple:
            segments, n_words = scan(text)
            p_values = [
                -math.expm1(-math.exp(-model.background.surprise(s.score, n_words)))
                for s in segments
            ]
            significant = [
                (*segment, p)
                for segment, p in zip(segments, p_values)
                if p <= max_p_value
            ]
            word_spans = (
                [match.span() for match in _WORD_PATTERN.finditer(text)]
                if significant
                else []
            )
            passages = [
                (word_spans[start][0], word_spans[end - 1][1], score, p)
                for start, end, score, p in significant
            ]
            return (
                model.probability([segment.score for segment in segments], n_words),
                passages,
            )

        return lambda texts: list(map(score_text, texts.to_pylist()))

    return with_batch_column(
        docs, output_col, _RESULT_SCHEMA, init_task, text_or_empty(text_col)
    )


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    max_documents: int,
) -> DataFrame:
    sampled_labels = (
        labels.select(
            column(id_col).alias("id"), column(label_col).cast("int").alias("label")
        )
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(expr("max(label) = 1 AS is_toxic"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_documents)
    )
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    labelled_docs = texts.join(broadcast(sampled_labels), "id").withColumn(
        "words", split("text", " ")
    )
    # Deduplicate by MinHash, which near duplicates usually share. Otherwise all their words would look significant.
    min_hash = expr(
        "array_min(transform(words, (word, n) -> xxhash64(slice(words, greatest(n - 3, 1), 5))))"
    )
    deduplicated = labelled_docs.groupBy(min_hash, "is_toxic").agg(
        F.min("text").alias("text")
    )
    return repartition_for_parallelism(deduplicated.select("is_toxic", "text"), "text")


def _extract_terms(word: str) -> list[str]:
    """Return the terms of a lowercased word: the full word, marked by a trailing space, then stems, longest first."""
    return [
        f"{word} ",
        *(word[:length] for length in STEM_LENGTHS if length <= len(word)),
    ]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per class. A word repeated within a document is counted once."""
    for batch in batches:
        clean_counts, toxic_counts = counters = Counter(), Counter()
        extract_terms_cached = lru_cache(maxsize=None)(_extract_terms)
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["is_toxic"].to_pylist()
        ):
            words = set(map(str.lower, _WORD_PATTERN.findall(text)))
            counters[is_toxic].update(set().union(*map(extract_terms_cached, words)))
            counters[is_toxic][_WILDCARD_TERM] += len(words)
        if terms := list(clean_counts.keys() | toxic_counts.keys()):
            counts = {
                "n_toxic": [toxic_counts.get(t, 0) for t in terms],
                "n_clean": [clean_counts.get(t, 0) for t in terms],
            }
            yield pa.record_batch({"term": terms, **counts})


def _build_lexicons(term_counts: DataFrame) -> list[dict[str, float]]:
    """Build three log-odds lexicons of significant terms: full counts, minus one clean document, minus one toxic."""
    class_sizes = term_counts.where(col("term") == _WILDCARD_TERM).first()
    if not (class_sizes and class_sizes.n_toxic and class_sizes.n_clean):
        return [{}, {}, {}]
    toxic_prior = class_sizes.n_toxic / (class_sizes.n_toxic + class_sizes.n_clean)

    def log_odds_if_significant(n_toxic: Column, n_clean: Column) -> Column:
        classes = ((n_toxic, toxic_prior), (greatest(n_clean, lit(0)), 1 - toxic_prior))
        toxic_freq, clean_freq = (
            (n + PRIOR_STRENGTH * prior) / prior for n, prior in classes
        )
        n_total = classes[0][0] + classes[1][0]
        g_statistic = 2 * sum(
            when(n > 0, n * log(n / (n_total * prior))).otherwise(0)
            for n, prior in classes
        )
        log_odds = log(toxic_freq / clean_freq)
        return when(
            (log_odds >= MIN_LOG_ODDS) & (g_statistic >= MIN_G_STATISTIC), log_odds
        )

    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    log_odds_cols = [
        log_odds_if_significant(*counts)
        for counts in (
            (n_toxic, n_clean),
            (n_toxic, n_clean - 1),
            (n_toxic - 1, n_clean),
        )
    ]
    rows = (
        term_counts.where((n_toxic > 0) & coalesce(*log_odds_cols).isNotNull())
        .select("term", *log_odds_cols)
        .collect()
    )
    return [{row.term: row[i] for row in rows if row[i] is not None} for i in (1, 2, 3)]


def _make_passage_scanner(
    log_odds: Mapping[str, float],
) -> Callable[[str], tuple[list[Segment], int]]:
    """Build a function that returns a text's maximal-scoring passages (as word offsets) and its word count."""

    @lru_cache(maxsize=1 << 18)
    def score_word(word: str) -> float:
        return max(
            log_odds.get(term, NEUTRAL_SCORE) for term in _extract_terms(word.lower())
        )

    def scan(text: str) -> tuple[list[Segment], int]:
        words = _WORD_PATTERN.findall(text)
        return find_maximal_segments(
            np.fromiter(map(score_word, words), float, len(words))
        ), len(words)

    return scan


def _compute_evidence(
    background: ExtremeValueDistribution, passage_scores: list[float], n_words: int
) -> float:
    """Return ``log1p`` of the summed negative log E-values of passages with an E-value below 1."""
    return math.log1p(
        sum(max(background.surprise(score, n_words), 0) for score in passage_scores)
    )


def _fit_platt_scaling(
    evidence: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit the logistic intercept and slope. Platt's smoothed targets keep them finite for separable classes."""
    if not (n_toxic := int(is_toxic.sum())):
        return -math.inf, 0.0
    targets = np.where(
        is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (len(is_toxic) - n_toxic + 2)
    )
    design_matrix = np.column_stack([np.ones(len(evidence)), evidence])
    # Use an upper bound on the Hessian so that, unlike Newton steps, updates can't overshoot.
    inv_hessian_bound = np.linalg.pinv(design_matrix.T @ design_matrix / 4)
    coefficients = np.zeros(2)
    for _ in range(1000):
        coefficients += inv_hessian_bound @ (
            design_matrix.T
            @ (targets - 0.5 - 0.5 * np.tanh(design_matrix @ coefficients / 2))
        )
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
