from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    collect_values_by_id,
    generate_random_text,
    with_conflicting_columns,
)
from tideweir.llm.frames import checkpoint_step
from tideweir.llm.pieces import PieceModel, decode_pieces
from tideweir.llm.tables import PIECE_VOCABULARY

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
RNG = random.Random(19)
QUESTION, FOOTER, FIRST, SECOND, LONG, OTHER = (
    generate_random_text(RNG, n) for n in (14, 8, 50, 50, 20_000, 400)
)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, folder):
    texts = {
        1: f"{FIRST}\n{FOOTER}",
        2: f"{SECOND}\n{FOOTER}!",
        3: None,
        4: "",
        5: "12 34",
        6: FIRST,
        7: LONG,
        8: f"{LONG} more",
        9: f"Answer this: {QUESTION}",
        10: f"{OTHER} {QUESTION}",
    }
    rows = [
        (doc_id, text, "xx" if doc_id != 2 else None, None, None)
        for doc_id, text in texts.items()
    ]
    docs_df = input_df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[0]], DOCUMENTS_SCHEMA)
    )
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_step(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage.append(collect_values_by_id(docs_df, "doc_id"))
    assert doc_ids_by_stage == [
        [1, 1, 2, 6, 7, 8, 9, 10],
        [1, 1, 2, 7, 8, 9, 10],
        [1, 2, 7, 9, 10],
        [1, 2, 7, 10],
    ]

    expected_texts = [texts[1], SECOND, LONG, f"{OTHER} "]
    assert (
        collect_values_by_id(docs_df, "n_chars"),
        collect_values_by_id(docs_df, "lang"),
    ) == (list(map(len, expected_texts)), ["xx"] * 4)
    encoded_df = corpus_pipeline.encode(spark, docs_df, folder)
    assert all(collect_values_by_id(encoded_df, "lossless"))
    assert (
        collect_values_by_id(
            decode_pieces(encoded_df, PieceModel.load(PIECE_VOCABULARY)), "text"
        )
        == expected_texts
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 3, None]),
        ("line_dedup", [1, 2, 3, 3, None, None]),
        ("simhash_near_dedup", [1, 3, None]),
        ("decontamination", [1, 2, 3, 3, None, None]),
        ("sentencepiece", [1, 2, 3, 3, None, None]),
    ],
)
def test_each_stage_handles_nulls_and_duplicates(spark, folder, name, kept):
    rows = [(None, None), (1, None), (2, ""), (3, FIRST), (3, FIRST), (None, LONG)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(
            [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA
        )
    )
    assert collect_sorted_rows(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder), "doc_id"
    ) == list(zip(kept))


def test_language_filter_without_labels_keeps_texts_with_letters(spark, folder):
    docs_df = spark.createDataFrame(
        [(1, "word", None, None, 4), (2, "123", None, None, 3)], DOCUMENTS_SCHEMA
    )
    assert collect_values_by_id(
        corpus_pipeline.keep_known_languages(spark, docs_df, folder), "doc_id"
    ) == [1]


def test_empty_table(spark, folder):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    result_df = corpus_pipeline.run(spark, folder)
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "piece_ids", "n_pieces", "lossless"],
        0,
    )
