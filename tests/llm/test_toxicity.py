"""Tests for toxicity scoring. The "toxic" words are synthetic nonsense words."""

from __future__ import annotations

import random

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
from tideweir.llm.jobs import toxicity_scores
from tideweir.llm.segments import ExtremeValueDistribution, find_maximal_segments
from tideweir.llm.toxicity import fit_toxicity_model, score_toxicity

TOXIC_PHRASE = "zorkish Quuxo zorkest"
LABELS_SCHEMA = "doc_id bigint, toxic int"


def brute_force_maximal_segments(scores: list[int], low: int, high: int) -> list[tuple]:
    """Find the segment with the highest positive score (shortest on ties), then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(low, high)
        for b in range(a + 1, high + 1)
    ]
    if not spans or max(spans)[0] <= 0:
        return []
    score, _, start, end = max(spans)
    return [
        *brute_force_maximal_segments(scores, low, start),
        (start, end, score),
        *brute_force_maximal_segments(scores, end, high),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    texts = [
        f"{generate_random_text(rng, 40)} {TOXIC_PHRASE * (n % 5 == 0)} {generate_random_text(rng, 40)}"
        for n in range(300)
    ]
    # Duplicates of a toxic document must not cause its benign words to be scored as toxic.
    texts += [f"harmless words {TOXIC_PHRASE}"] * 100 + [None, ""]
    labels = [
        (doc_id, int(TOXIC_PHRASE in (text or ""))) for doc_id, text in enumerate(texts)
    ]
    labels += [(None, 1), (1, None), (0, 0), (999, 1)]
    docs_df = documents(spark, texts)
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    return fit_toxicity_model(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels)
    )


def test_maximal_segments_match_brute_force():
    rng = random.Random(12)
    for _ in range(1500):
        scores = [rng.randint(-4, 3) for _ in range(rng.randint(0, 18))]
        assert find_maximal_segments(
            np.array(scores, float)
        ) == brute_force_maximal_segments(scores, 0, len(scores))


def test_extreme_value_distribution_predicts_false_positive_rate():
    rng = np.random.default_rng(13)
    segment_scores = [
        [segment.score for segment in find_maximal_segments(rng.normal(-0.5, 1, 500))]
        for _ in range(600)
    ]
    distribution = ExtremeValueDistribution.fit(
        [score for scores in segment_scores[:300] for score in scores],
        300 * 500,
        floor=2.0,
    )
    assert distribution.decay == pytest.approx(1, abs=0.1)
    is_significant = [
        distribution.surprise(max(scores), 500) > -np.log(0.1)
        for scores in segment_scores[300:]
    ]
    assert np.mean(is_significant) == pytest.approx(0.1, abs=0.05)


def test_finds_all_toxic_passages_in_edge_case_texts(spark, model):
    filler = generate_random_text(random.Random(14), 100_000)
    long_text = f"😀 {TOXIC_PHRASE} {TOXIC_PHRASE} {TOXIC_PHRASE} {filler} {TOXIC_PHRASE} {TOXIC_PHRASE} {TOXIC_PHRASE}"
    texts = [
        None,
        "",
        "harmless words",
        filler,
        TOXIC_PHRASE,
        TOXIC_PHRASE,
        "so zorky and quuxing",
        long_text,
    ]
    result_df = score_toxicity(with_conflicting_columns(documents(spark, texts)), model)
    predictions = collect_values_by_id(result_df, "toxicity")
    assert [row.score >= 0.5 for row in predictions] == [False] * 4 + [True] * 4
    assert (
        predictions[0] == predictions[1] == (min(row.score for row in predictions), [])
        and predictions[4] == predictions[5]
    )
    assert [
        long_text[passage.start : passage.end] for passage in predictions[-1].passages
    ] == [f"{TOXIC_PHRASE} {TOXIC_PHRASE} {TOXIC_PHRASE}"] * 2
    assert_conflicting_columns_preserved(result_df)
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_score_is_zero_without_positive_labels(spark, labels):
    docs_df = documents(spark, [TOXIC_PHRASE])
    model = fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert collect_values_by_id(score_toxicity(docs_df, model), "toxicity") == [
        (0.0, [])
    ]


def test_job_is_accurate_on_held_out_documents(spark, data_root):
    true_labels = {
        label["doc_id"]: label["toxic"]
        for label in read_sample_rows(data_root / "sf0.1", "labels")
    }
    rows = toxicity_scores(spark, data_root / "sf0.1").collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    positive_rate_by_label = [
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rate_by_label[0] < 0.02 and positive_rate_by_label[1] > 0.85
