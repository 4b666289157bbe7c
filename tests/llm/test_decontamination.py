from __future__ import annotations

import hashlib
import random
import re
from importlib.resources import files

import duckdb
import pytest

from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_values_by_id,
    documents,
    get_physical_plan,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tideweir.llm.decontamination import (
    Benchmark,
    find_contamination,
    remove_contamination,
)
from tideweir.llm.jobs import benchmark_overlap
from tideweir.llm.suffix_automaton import SuffixAutomaton
from tideweir.llm.window_filter import NgramBloomFilter


def tokenize_words(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def build_ngram_index(items, ngram_size: int) -> dict[tuple, set]:
    ngram_index = {}
    for item_id, words in items:
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    return ngram_index


def brute_force_overlap(
    words: tuple, ngram_index: dict[tuple, set]
) -> tuple[set[int], set]:
    matched_positions, matched_ids = set(), set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(words[start : start + length]):
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids
    return matched_positions, matched_ids


def create_benchmark(spark, items, **options) -> Benchmark:
    return Benchmark(
        with_conflicting_columns(
            spark.createDataFrame(items, "item_id bigint, text string")
        ),
        **options,
    )


@pytest.mark.parametrize("window", [1, 3, 6])
def test_suffix_automaton_matches_brute_force(window):
    rng = random.Random(window)
    for _ in range(400):
        lengths = rng.choices(range(13), k=rng.randint(0, 5))
        items = [
            (n, tuple(rng.choices("abc", k=length))) for n, length in enumerate(lengths)
        ]
        words = tuple(rng.choices("aabbcd", k=40))
        spans, matched_ids, longest_match = SuffixAutomaton(items, window).overlap(
            words
        )
        assert (
            {n for span in spans for n in range(*span)},
            matched_ids,
        ) == brute_force_overlap(words, build_ngram_index(items, window))
        substrings = (
            "".join(words[start:end]) for start in range(41) for end in range(start, 41)
        )
        assert longest_match == max(
            len(text)
            for text in substrings
            if text in "|".join("".join(w) for _, w in items)
        )


def test_bloom_filter_has_few_false_positives_and_no_false_negatives():
    rng = random.Random(20)
    bloom_filter = NgramBloomFilter(13, 5000)
    items = [
        generate_random_text(rng, n_words, "xyz").encode().split()
        for n_words in [*range(30), *[40] * 150]
    ]
    for words in items:
        bloom_filter.add(words)
    clean_texts = [generate_random_text(rng, 300).encode().split() for _ in items]
    assert sum(map(bloom_filter.may_occur_in, clean_texts)) <= 3
    assert all(
        bloom_filter.may_occur_in([*text[:9], *words[-13:], *text[9:]])
        for text, words in zip(clean_texts, items)
        if words
    )


def test_sharded_result_matches_unsharded(spark):
    rng = random.Random(7)
    items = [(n, generate_random_text(rng, rng.randint(1, 30))) for n in range(12)]
    texts = [
        " and ".join(text[9:] for _, text in rng.sample(items, 4)) for _ in range(20)
    ]
    docs = documents(spark, [*texts, None])
    unsharded_df, sharded_df = (
        find_contamination(docs, create_benchmark(spark, items, shard_bytes=n))
        for n in (1 << 20, 400)
    )
    assert collect_values_by_id(unsharded_df, "contamination") == collect_values_by_id(
        sharded_df, "contamination"
    )
    assert "Exchange" not in get_physical_plan(unsharded_df)


def test_edge_case_rows_and_contamination_threshold(spark):
    passage = " ".join(f"é{n}" for n in range(13))
    items = [
        (10, passage),
        (10, passage),
        (9, passage),
        (2, "Short, ITEM!"),
        (3, None),
        (4, "?!"),
        (None, "nameless"),
    ]
    benchmark = create_benchmark(spark, items)
    texts = [
        None,
        "",
        "short_item",
        "nameless",
        "x " * 247 + passage,
        "😀 " * 248 + passage + ".",
        "y " * 500_000,
    ]
    docs = with_conflicting_columns(documents(spark, [*texts, texts[2]]))
    reports = collect_values_by_id(
        find_contamination(docs, benchmark, output_col="report"), "report"
    )
    assert [(r.n_words, r.n_hit, r["items"], r.contaminated) for r in reports] == [
        (0, 0, [], False),
        (0, 0, [], False),
        (2, 2, ["2"], True),
        (1, 1, [], True),
        (260, 13, ["10", "9"], True),
        (261, 13, ["10", "9"], False),
        (500_000, 0, [], False),
        (2, 2, ["2"], True),
    ]
    assert (reports[5].spans, reports[5].longest_match) == (
        [(496, 496 + len(passage))],
        13,
    )
    decontaminated_df = remove_contamination(docs, benchmark)
    assert collect_values_by_id(decontaminated_df, "text") == [
        None,
        "",
        "😀 " * 248 + ".",
        texts[6],
    ]
    assert decontaminated_df.columns == docs.columns
    assert_conflicting_columns_preserved(decontaminated_df)


def test_empty_tables(spark):
    assert (
        remove_contamination(
            documents(spark, ["a b"]), create_benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        remove_contamination(
            documents(spark, []), create_benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )


def test_job_matches_brute_force_and_reference_sql(spark, data_root):
    data_dir, expected = data_root / "sf0.01", []
    benchmark = [
        (str(item["item_id"]), tokenize_words(item["text"]))
        for item in read_sample_rows(data_dir, "benchmark")
    ]
    ngram_index = build_ngram_index(benchmark, 13)
    for doc in read_sample_rows(data_dir, "documents"):
        positions, item_ids = brute_force_overlap(
            words := tokenize_words(doc["text"]), ngram_index
        )
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                len(words),
                len(positions),
                len(item_ids),
                digest,
                20 * len(positions) >= max(len(words), 1),
            )
        )
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(benchmark_overlap(spark, data_dir)) == sort_rows(
        expected
    )
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        sql_rows = connection.sql(
            (files("tideweir.llm") / "benchmark_overlap.sql").read_text()
        ).fetchall()
    assert sort_rows(sql_rows) == sort_rows(expected)
