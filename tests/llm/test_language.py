from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_values_by_id,
    documents,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tideweir.llm.gru import (
    PADDING,
    Weights,
    predict_probabilities,
    compute_loss_and_gradient,
    init_weights,
)
from tideweir.llm.jobs import predicted_languages
from tideweir.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_language,
    language_spans,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def examples(spark):
    """Return training data for three synthetic languages, two of which differ only in character order."""
    rng = random.Random(8)
    rows = [(generate_random_text(rng, 30, "αβγδ"), "greek") for _ in range(20)]
    rows += [
        (word * n, lang)
        for n in range(20, 30)
        for word, lang in (("abc ", "up"), ("cba ", "down"))
    ]
    rows += [(None, "void"), ("123", "digits"), ("x", None)]
    return with_conflicting_columns(spark.createDataFrame(rows, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def model(examples) -> LanguageModel:
    return fit_language_model(examples, n_steps=120)


def create_small_weights() -> Weights:
    rng = np.random.default_rng(9)
    return Weights(
        *(array + rng.normal(0, 0.3, array.shape) for array in init_weights(3, 4, rng))
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(10)
    weights = create_small_weights()
    symbols = rng.integers(5, size=(7, 3))
    labels = rng.integers(4, size=(7, 3))
    symbols[5:, 0] = PADDING
    _, gradients = compute_loss_and_gradient(weights, symbols, labels)
    for name, gradient in gradients._asdict().items():
        direction = rng.normal(size=gradient.shape)
        perturbed_weights = (
            weights._replace(**{name: getattr(weights, name) + step * direction})
            for step in (1e-6, -1e-6)
        )
        loss_plus, loss_minus = (
            compute_loss_and_gradient(perturbed, symbols, labels)[0]
            for perturbed in perturbed_weights
        )
        assert (loss_plus - loss_minus) / 2e-6 == pytest.approx(
            (gradient * direction).sum(), rel=1e-5
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    def predict_middle(*symbols: int) -> np.ndarray:
        return predict_probabilities(
            create_small_weights(), np.array(symbols)[:, None]
        )[1]

    assert np.allclose(
        predict_middle(1, 2, 3), predict_middle(1, 2, 3, PADDING, PADDING)
    )
    assert not np.allclose(predict_middle(1, 2, 3), predict_middle(9, 2, 3))
    assert not np.allclose(predict_middle(1, 2, 3), predict_middle(1, 2, 9))


def test_identify_language_handles_edge_cases(spark, model):
    texts = [
        None,
        "",
        "12 + 3",
        "abc abc abc",
        "abc abc abc",
        "CBA CBA CBA",
        "abc " * 999 + "αβγ δβ " * 100_000,
    ]
    result_df = identify_language(
        with_conflicting_columns(documents(spark, texts)), model, output_col="found"
    )
    predictions = collect_values_by_id(result_df, "found")
    assert model.languages == ("down", "greek", "up")
    assert [row.lang for row in predictions] == [
        "und",
        "und",
        "und",
        "up",
        "up",
        "down",
        "greek",
    ]
    assert (
        predictions[0].score == 0
        and predictions[3] == predictions[4]
        and 0.9 < predictions[6].score <= 1
    )
    assert sum(predictions[5].probabilities.values()) == pytest.approx(1)
    assert_conflicting_columns_preserved(result_df)
    assert identify_language(documents(spark, []), model).count() == 0


def test_language_spans_split_mixed_language_text(spark, model):
    docs_df = documents(spark, ["αβγ " * 50 + "abc " * 50, None])
    [(greek_span, up_span), null_text_spans] = collect_values_by_id(
        language_spans(docs_df, model), "language_spans"
    )
    assert (
        greek_span.lang,
        greek_span.start,
        up_span.lang,
        up_span.end,
        null_text_spans,
    ) == ("greek", 0, "up", 400, [])
    assert greek_span.end == up_span.start == pytest.approx(200, abs=2)


def test_training_is_invariant_to_partitioning_and_duplicates(examples):
    baseline_model, repartitioned_model = (
        fit_language_model(df, n_steps=3)
        for df in (examples, examples.union(examples).repartition(5))
    )
    assert all(map(np.array_equal, baseline_model.weights, repartitioned_model.weights))


def test_empty_training_set_yields_undetermined_language(spark):
    model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert collect_values_by_id(
        identify_language(documents(spark, ["abc"]), model), "language"
    ) == [("und", 0.0, {})]


def test_job_is_accurate_on_held_out_documents(spark, data_root):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_sample_rows(data_root / "sf0.01", "documents")
    }
    rows = predicted_languages(spark, data_root / "sf0.01").collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
