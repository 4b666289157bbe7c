from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pytest
import sentencepiece

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_values_by_id,
    documents,
    create_docs_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tideweir.llm import pieces
from tideweir.llm.jobs import sampled_pieces
from tideweir.llm.pieces import PieceModel, decode_pieces, sample_pieces
from tideweir.llm.tables import PIECE_VOCABULARY
from tideweir.llm.vocabularies import read_vocabulary

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "a▁b ▁",
    "tab\tline\r\n\x00",
    "ﬁ Ａ 😀𓀀 日本語",
    "<s> <0x41> <unk>",
    "a" * 3000,
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(PIECE_VOCABULARY)
    )


def enumerate_segmentations(text: str, processor) -> Iterator[tuple[int, ...]]:
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if piece_id := processor.piece_to_id(text[:end]):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(text[end:], processor)
            )


def test_round_trip_preserves_edge_case_texts(spark, model, processor):
    texts = [
        *EDGE_CASE_TEXTS,
        "Wörter und Wörter. " * 80_000,
        " " * 2_000_000,
        "о" * 500_000,
    ]
    encoded_df = sample_pieces(
        with_conflicting_columns(documents(spark, [*texts, None])), model
    )
    *ids, null_text_ids = collect_values_by_id(encoded_df, "piece_ids")
    assert (processor.decode(ids[1:]), ids[0], null_text_ids) == (texts[1:], [], None)
    decoded_df = decode_pieces(encoded_df.drop("text"), model)
    assert collect_values_by_id(decoded_df, "text") == [*texts, None]
    assert_conflicting_columns_preserved(decoded_df)


def test_round_trip_handles_batches_without_text(spark, model):
    for texts in ([], [None], [""]):
        assert (
            collect_values_by_id(
                decode_pieces(sample_pieces(documents(spark, texts), model), model),
                "text",
            )
            == texts
        )


def test_decode_handles_special_and_invalid_ids(spark, model, processor):
    ids = [
        1,
        None,
        -5,
        10**6,
        processor.piece_to_id("▁the"),
        processor.piece_to_id("<0xFF>"),
        2,
    ]
    assert (
        decode_pieces(spark.createDataFrame([(ids,)], "piece_ids array<int>"), model)
        .first()
        .text
        == "the�"
    )


@pytest.mark.parametrize("alpha", [0.0, 0.3, 1000.0])
def test_samples_match_exact_distribution(spark, model, processor, alpha):
    segmentations = enumerate_segmentations("▁at▁once", processor)
    log_weights = {
        ids: alpha * model.log_probabilities[list(ids)].sum() for ids in segmentations
    }
    weights = {
        ids: math.exp(log_weight - max(log_weights.values()))
        for ids, log_weight in log_weights.items()
    }
    encoded_df = sample_pieces(
        documents(spark, ["at once"] * 20_000), model, alpha=alpha
    )
    sample_counts = Counter(map(tuple, collect_values_by_id(encoded_df, "piece_ids")))
    assert set(sample_counts) <= set(weights)
    for ids, weight in weights.items():
        expected = 20_000 * weight / sum(weights.values())
        assert abs(sample_counts[ids] - expected) <= 4.5 * math.sqrt(expected) + 1


def test_samples_depend_only_on_key_text_and_seed(spark, model, monkeypatch):
    text = "reproducible sampled segmentations of international documents " * 20
    rows = [
        (1, text),
        (2, text),
        (None, text),
        (None, text),
        *enumerate(EDGE_CASE_TEXTS, start=3),
    ]

    def collect_samples(docs_df, **options) -> set:
        return {
            (row.doc_id, tuple(row.piece_ids))
            for row in sample_pieces(docs_df, model, **options).collect()
        }

    baseline = collect_samples(create_docs_df(spark, rows).coalesce(1))
    assert len({ids for _, ids in baseline}) == len(rows) - 1
    assert collect_samples(create_docs_df(spark, rows), seed=1) != baseline
    monkeypatch.setattr(pieces, "LATTICE_BYTES", 100)
    assert collect_samples(create_docs_df(spark, rows[::-1]).repartition(4)) == baseline


def test_job_is_lossless(spark, data_root, processor):
    rows = sampled_pieces(spark, data_root / "sf0.01").collect()
    expected = {
        doc["doc_id"]: doc["text"]
        for doc in read_sample_rows(data_root / "sf0.01", "documents")
    }
    assert {row.doc_id: processor.decode(row.piece_ids) for row in rows} == expected
    assert all(row.lossless and row.n_pieces == len(row.piece_ids) for row in rows)
