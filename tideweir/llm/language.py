"""Language identification with a byte-level bidirectional GRU.

The model is trained on a bounded sample and is about 100 KB in size. Inference is a single pass with no
shuffle: each text is split into windows, the model predicts language probabilities for every byte, and
these are averaged per document. ASCII letters are lowercased so that all-caps text doesn't skew predictions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    lit,
    when,
    xxhash64,
)

from tideweir.llm.frames import (
    column,
    checkpoint_step,
    text_or_empty,
    with_batch_column,
)
from tideweir.llm.gru import (
    PADDING,
    Weights,
    predict_probabilities,
    init_weights,
    train,
)

UNDETERMINED = "und"

# Window length and windows per batch for inference, sized to fit in the CPU cache.
WINDOW_BYTES = 128
_INFERENCE_BATCH_SIZE = 512

# Window length and windows per batch for training.
_TRAINING_WINDOW_BYTES = 48
_TRAINING_BATCH_SIZE = 64

_RESULT_SCHEMA = (
    "struct<lang: string, score: double, probabilities: map<string, double>>"
)
_SPANS_SCHEMA = "array<struct<lang: string, start: int, end: int>>"


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model. ``languages`` is sorted alphabetically, and is empty without training data."""

    languages: tuple[str, ...] = ()
    weights: Weights | None = None


def has_letter(text_col: str) -> Column:
    return text_or_empty(text_col).rlike(r"\p{L}")


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_documents: int = 8_000,
    excerpt_chars: int = 1024,
    n_units: int = 16,
    n_steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train the model on at most ``max_documents`` labelled rows, sampled evenly across languages.

    Each row contributes up to ``excerpt_chars`` characters from a hash-based offset, so the two parameters bound
    the sample size. Rows with no language label or no letters are ignored, and texts are deduplicated. The model
    is independent of row order and partitioning.
    """
    excerpts: dict[str, list[str]] = {}
    for lang, excerpt in _sample_training_data(
        docs, text_col, lang_col, max_documents, excerpt_chars, seed
    ).collect():
        excerpts.setdefault(lang, []).append(excerpt)
    if not excerpts:
        return LanguageModel()
    languages = tuple(sorted(excerpts))
    streams = [
        np.frombuffer(" ".join([*excerpts[lang], ""]).encode().lower(), np.uint8)
        for lang in languages
    ]
    rng = np.random.default_rng(seed)
    weights = init_weights(n_units, len(languages), rng)
    return LanguageModel(
        languages,
        train(weights, partial(_sample_training_batch, streams, rng), n_steps),
    )


def _sample_training_data(
    docs: DataFrame,
    text_col: str,
    lang_col: str,
    max_documents: int,
    excerpt_chars: int,
    seed: int,
) -> DataFrame:
    labelled_df = docs.where(
        column(lang_col).isNotNull() & has_letter(text_col)
    ).select(
        column(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
        xxhash64(column(text_col), lit(seed)).alias("draw"),
    )
    lang_counts_df = checkpoint_step(
        labelled_df.groupBy("lang").agg(approx_count_distinct("draw").alias("n_texts"))
    )
    if (n_languages := lang_counts_df.count()) > max_documents:
        raise ValueError(
            f"{n_languages} languages can't be learned from {max_documents} documents"
        )
    # Estimate each text's rank in a random ordering of the texts in its language.
    expected_rank = expr(f"shiftrightunsigned(draw, 11) / {2**53} * n_texts")
    start_expr = f"1 + pmod(draw, greatest(length(text) - {excerpt_chars - 1}, 1))"
    return (
        labelled_df.join(broadcast(lang_counts_df), "lang")
        .withColumn("turn", expected_rank)
        .where(col("turn") < max_documents / max(n_languages, 1))
        .selectExpr(
            "turn",
            "lang",
            f"substring(text, int({start_expr}), {excerpt_chars}) AS excerpt",
        )
        .distinct()
        .orderBy("turn", "lang", "excerpt")
        .limit(max_documents)
        .drop("turn")
    )


def _sample_training_batch(
    streams: Sequence[np.ndarray], random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample random windows and their labels.

    About half of the windows switch language partway through, so the model learns per-position labels.
    """
    offsets = np.arange(_TRAINING_WINDOW_BYTES)
    languages = random.integers(len(streams), size=_TRAINING_BATCH_SIZE)
    windows = [
        streams[lang].take(random.integers(len(streams[lang])) + offsets, mode="wrap")
        for lang in languages
    ]
    symbols = np.stack(windows, axis=1).astype(np.int16)
    is_after_switch = offsets[:, None] >= random.integers(
        1, 2 * _TRAINING_WINDOW_BYTES, _TRAINING_BATCH_SIZE
    )
    return (
        np.where(is_after_switch, np.roll(symbols, 1, axis=1), symbols),
        np.where(is_after_switch, np.roll(languages, 1), languages),
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    output_col: str = "language",
) -> DataFrame:
    """Add a struct column with the most likely ``lang``, its probability as ``score``, and all ``probabilities``.

    Ties are broken alphabetically, and identical texts get identical results. The result is ``und`` with
    score 0 if the text is null or has no letters, or if the model has no languages.
    Texts are never truncated, empty input yields empty output, and only ``output_col`` is overwritten.
    """
    texts = _encode_model_input(model, text_col)
    return with_batch_column(
        docs,
        output_col,
        _RESULT_SCHEMA,
        lambda: partial(_predict_languages, model),
        texts,
    )


def language_spans(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    output_col: str = "language_spans",
) -> DataFrame:
    """Add a column that segments mixed-language text into (``lang``, ``start``, ``end``) spans by predicted language.

    Offsets are in code points, and the spans cover the whole text. Texts that :func:`identify_language`
    reports as undetermined have no spans.
    """
    return with_batch_column(
        docs,
        output_col,
        _SPANS_SCHEMA,
        lambda: partial(_predict_language_spans, model),
        _encode_model_input(model, text_col),
    )


def _encode_model_input(model: LanguageModel, text_col: str) -> Column:
    can_classify = has_letter(text_col) & lit(bool(model.languages))
    return when(can_classify, text_or_empty(text_col)).otherwise("").cast("binary")


def _predict_window_batches(
    model: LanguageModel, texts: list[bytes]
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield the row index and probabilities of each window, in order and in batches.

    Probabilities have shape ``[time, language, window]`` and are zero at padded positions.
    """
    window_starts = (
        (row, start)
        for row, text in enumerate(texts)
        for start in range(0, len(text), WINDOW_BYTES)
    )
    for batch in batched(window_starts, _INFERENCE_BATCH_SIZE):
        # Always pad to the full batch size, so floating-point rounding doesn't depend on which texts share a batch.
        symbols = np.full((_INFERENCE_BATCH_SIZE, WINDOW_BYTES), PADDING, np.int16)
        windows = [texts[row][start : start + WINDOW_BYTES] for row, start in batch]
        is_text = (
            np.arange(WINDOW_BYTES)
            < np.array([len(window) for window in windows])[:, None]
        )
        symbols[: len(batch)][is_text] = np.frombuffer(
            b"".join(windows).lower(), np.uint8
        )
        probabilities = predict_probabilities(model.weights, symbols.T)[
            ..., : len(batch)
        ]
        yield [row for row, _ in batch], probabilities * np.ascontiguousarray(
            is_text.T, np.float32
        )[:, None]


def _predict_languages(model: LanguageModel, batch: pa.Array) -> list[tuple]:
    texts = batch.to_pylist()
    sums = np.zeros((len(texts), len(model.languages)))
    for row_indices, probabilities in _predict_window_batches(model, texts):
        np.add.at(sums, row_indices, probabilities.sum(axis=0).T)

    def to_prediction(mean_probs: np.ndarray) -> tuple:
        return (
            model.languages[mean_probs.argmax()],
            mean_probs.max(),
            list(zip(model.languages, mean_probs.tolist())),
        )

    return [
        to_prediction(total / total.sum()) if text else (UNDETERMINED, 0.0, [])
        for text, total in zip(texts, sums)
    ]


def _predict_language_spans(model: LanguageModel, batch: pa.Array) -> list[list[tuple]]:
    texts = batch.to_pylist()
    labels_by_row: list[list[np.ndarray]] = [[] for _ in texts]
    for row_indices, probabilities in _predict_window_batches(model, texts):
        for row, labels in zip(
            row_indices, probabilities.argmax(axis=1).astype(np.int16).T
        ):
            labels_by_row[row].append(labels)

    def to_spans(text: bytes, window_labels: list[np.ndarray]) -> list[tuple]:
        is_char_start = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
        labels = np.concatenate(window_labels)[: len(text)][is_char_start]
        starts = np.flatnonzero(np.diff(labels, prepend=-1)).tolist()
        return [
            (model.languages[labels[start]], start, end)
            for start, end in zip(starts, [*starts[1:], len(labels)])
        ]

    return [
        to_spans(text, window_labels) if text else []
        for text, window_labels in zip(texts, labels_by_row)
    ]
