from __future__ import annotations

import random
from itertools import chain, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count_distinct,
    expr,
    levenshtein,
    when,
)

from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_values_by_id,
    documents,
    create_docs_df,
    get_physical_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from tideweir.llm import frames, line_dedup, line_masks
from tideweir.llm.edit_distance import banded_edit_distance
from tideweir.llm.jobs import deduplicated_lines
from tideweir.llm.line_dedup import LineMatchConfig, drop_duplicate_lines
from tideweir.session import materialize


def edited(rng: random.Random, text: str, n_edits: int, alphabet: str) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        n_inserted, n_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = text[:pos] + rng.choice(alphabet) * n_inserted + text[pos + n_deleted :]
    return text


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if abs(len(a) - len(b)) > max_edits:
        return False
    mismatch_pos = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
    edit_offsets = ((1, 0), (0, 1), (1, 1))
    return mismatch_pos is None or any(
        is_within_edit_distance(
            a[mismatch_pos + x :], b[mismatch_pos + y :], max_edits - 1
        )
        for x, y in edit_offsets
    )


def brute_force_dedup(
    texts: list[str], matching: LineMatchConfig = LineMatchConfig()
) -> list[str]:
    clusters = {
        line: frozenset([line])
        for text in texts
        for line in text.split("\n")
        if line.strip()
    }
    for a, b in combinations(
        [line for line in clusters if len(line) >= matching.min_length], 2
    ):
        if is_within_edit_distance(a, b, matching.max_edits):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    seen, results = set(), []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if line not in clusters or clusters[line] not in seen:
                retained_lines.append(line)
            seen.add(clusters.get(line))
        results.append("\n".join(retained_lines))
    return results


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_capped_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    words = [
        "".join(rng.choices("ab😀 ", k=rng.choice([0, 1, 3, 9, 90])))
        for _ in range(1500)
    ]
    pairs = [(word, edited(rng, word, rng.randint(0, 7), "abé😀 ")) for word in words]
    pairs_df = spark.createDataFrame(
        [*pairs, (None, "a"), ("a", None)], "a string, b string"
    )
    exact_distance = levenshtein("a", "b")
    expected = when(exact_distance > max_edits, max_edits + 1).otherwise(exact_distance)
    assert (
        pairs_df.where(
            ~banded_edit_distance(col("a"), col("b"), max_edits).eqNullSafe(expected)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("matching", "crowded"),
    [
        (LineMatchConfig(), 999),
        (LineMatchConfig(), 4),
        (LineMatchConfig(3, 8), 6),
        (LineMatchConfig(0, 4), 999),
    ],
)
def test_line_dedup_matches_brute_force(spark, monkeypatch, matching, crowded):
    monkeypatch.setattr(line_dedup, "CROWDED_LINES", crowded)
    monkeypatch.setattr(line_dedup, "TILE_LINES", 3)
    rng = random.Random(5)
    base_lines = ["".join(rng.choices("abcé ", k=length)) for length in range(4, 76)]
    lines = [
        edited(rng, rng.choice(base_lines), rng.randint(1, 4), "abc😀 ")
        for _ in range(600)
    ] + base_lines
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    result_df = drop_duplicate_lines(documents(spark, texts), matching=matching)
    assert collect_values_by_id(result_df, "text") == brute_force_dedup(texts, matching)


@pytest.mark.parametrize(("max_edits", "lines_per_mask"), [(2, 0), (2, 0.1), (1, 0)])
def test_templated_line_dedup_matches_brute_force(
    spark, monkeypatch, max_edits, lines_per_mask
):
    monkeypatch.setattr(line_dedup, "CROWDED_LINES", 1)
    monkeypatch.setattr(line_dedup, "LINES_PER_MASK", lines_per_mask)
    rng = random.Random(7)
    alphabet = "abcdefghijklmnopqrstuvwxyé😀"
    templates = [
        "{} is the code of this item",
        "This page was seen by {} today",
        "The code of this item is {}",
    ]
    placeholder_values = [
        "".join(rng.choices(alphabet, k=rng.randint(3, 6))) for _ in range(150)
    ]
    base_lines = [rng.choice(templates).format(value) for value in placeholder_values]
    variant_lines = [
        template.format(edited(rng, value, 2, alphabet))
        for value in placeholder_values
        for template in templates
    ]
    lines = [
        *base_lines,
        *variant_lines,
        *(edited(rng, line, rng.randint(1, 3), alphabet) for line in base_lines),
    ]
    result_df = drop_duplicate_lines(
        documents(spark, lines), matching=LineMatchConfig(max_edits)
    )
    assert collect_values_by_id(result_df, "text") == brute_force_dedup(
        lines, LineMatchConfig(max_edits)
    )


def test_lines_share_mask_iff_within_edit_distance(spark):
    rng = random.Random(8)
    lines = ["".join(rng.choices("ab😀", k=rng.randint(5, 16))) for _ in range(400)]
    pairs = [(line, edited(rng, line, rng.randint(1, 4), "abé")) for line in lines]
    lines_df = spark.createDataFrame(
        list(enumerate(chain(*pairs))), "line_id int, line string"
    )
    ngrams_df = line_masks._with_ngram_hashes(lines_df)
    paired_ngrams_df = ngrams_df.selectExpr("line_id ^ 1 AS line_id", "grams AS kept")
    masks_df = line_masks._generate_mask_hashes(
        ngrams_df.join(paired_ngrams_df, "line_id").withColumn(
            "lost", array_except("grams", "kept")
        ),
        2,
    )
    shared_masks_df = (
        masks_df.groupBy(expr("src div 2 AS pair"), "mask")
        .agg(count_distinct("src").alias("n"))
        .where("n = 2")
    )
    assert {row.pair for row in shared_masks_df.collect()} == {
        i for i, pair in enumerate(pairs) if is_within_edit_distance(*pair, 2)
    }


def test_line_dedup_handles_edge_cases(spark):
    long_line = "".join(random.Random(6).choices("abcdef ", k=300_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "a\n\n \na\n\nb"),
        (3, "a\n\n \na\n\nb"),
        (None, "b\nc"),
        (4, "b"),
        (5, long_line),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [*rows, (6, f"x{long_line}y\nd"), (7, "e\n" * 50_000)])
    )
    result_df = drop_duplicate_lines(docs_df, removed_col="gone")
    assert collect_sorted_rows(result_df, "doc_id", "text", "gone") == sort_rows(
        [
            (1, None, []),
            (2, "", []),
            *[(3, "a\n\n \n\nb", [3])] * 2,
            (None, "c", [0]),
            (4, "", [0]),
            (5, long_line, []),
            (6, "d", [0]),
            (7, "e\n", list(range(1, 50_000))),
        ]
    )
    assert_conflicting_columns_preserved(result_df)


def test_near_duplicate_cluster_avoids_pair_explosion_and_python_udfs(
    spark, monkeypatch
):
    plans, row_counts = [], []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(frames, "materialize", materialize_spy)
    texts = [
        f"All rights reserved by the company numbered {chr(0x4E00 + n)}."
        for n in range(1000)
    ]
    result_df = drop_duplicate_lines(documents(spark, texts))
    assert collect_values_by_id(result_df, "text") == [texts[0], *[""] * 999]
    assert max(row_counts) <= 10 * len(texts)
    assert not any(
        keyword in plan
        for plan in [*plans, get_physical_plan(result_df)]
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_tile_comparisons_are_bounded_for_short_placeholder_values(spark, monkeypatch):
    comparison_counts = []
    original_tiled_pairs = line_dedup._tiled_pairs

    def tiled_pairs_spy(entries_df, max_edits):
        comparison_counts.append(
            entries_df.where("NOT is_settled").agg(F.sum("n_lines")).first()[0] or 0
        )
        return original_tiled_pairs(entries_df, max_edits)

    monkeypatch.setattr(line_dedup, "CROWDED_LINES", 100)
    monkeypatch.setattr(line_dedup, "_tiled_pairs", tiled_pairs_spy)
    text_expr = "concat('This page was made by the server ', right(conv(xxhash64(id), 10, 36), 6), ' for you.')"
    drop_duplicate_lines(
        spark.range(3000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )
    assert comparison_counts[0] < 50 * 3000


def test_empty_table(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, data_root):
    docs = sorted(
        read_sample_rows(data_root / "sf0.001", "documents"),
        key=lambda doc: doc["doc_id"],
    )
    assert collect_values_by_id(
        deduplicated_lines(spark, data_root / "sf0.001"), "text"
    ) == brute_force_dedup([doc["text"] for doc in docs])
