from __future__ import annotations

import math

import numpy as np

from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tideweir.llm import neighbours
from tideweir.llm.jobs import nearest_neighbours
from tideweir.llm.neighbours import VectorIndex
from tideweir.llm.vantage_tree import TreeSearch, build_tree


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    )


def brute_force_top_k(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: float(np.cumsum(np.multiply(vectors[query_id], vector))[-1])
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        nearest_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, start=1)
        ]
    return results


def test_pruning_factor_one_is_exact_across_shards_blocks_norms_and_ties(spark):
    rng = np.random.default_rng(15)
    points = rng.normal(size=(600, 4)) * rng.lognormal(size=(600, 1))
    points[::3], points[1::7] = points[0], rng.integers(1, 3, size=(86, 4))
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items())
    index = VectorIndex.build(vectors_df, shard_numbers=700, leaf_size=6)
    assert index.n_shards == 4 and index.trees.count() == 600
    neighbours_df = index.search(
        vectors_df.where("vec_id % 10 = 0"), 5, block_numbers=100
    )
    assert sorted(neighbours_df.collect()) == brute_force_top_k(
        vectors, range(0, 600, 10), 5
    )


def test_search_is_exact_when_query_block_spans_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_AT_ONCE", 7)
    vectors = dict(enumerate(np.random.default_rng(17).normal(size=(30, 4)).tolist()))
    vectors_df = table(spark, vectors.items())
    assert sorted(
        VectorIndex.build(vectors_df, leaf_size=4).search(vectors_df, 3).collect()
    ) == brute_force_top_k(vectors, vectors, 3)


def test_larger_pruning_factors_reduce_comparisons(monkeypatch):
    points = np.random.default_rng(16).normal(size=(4000, 3))
    ids = np.arange(4000)
    comparison_counts = []
    original_compare = TreeSearch._compare

    def compare_spy(search, low, high, queries):
        comparison_counts[-1] += (high - low) * len(queries)
        original_compare(search, low, high, queries)

    monkeypatch.setattr(TreeSearch, "_compare", compare_spy)
    tree = build_tree(ids, points / np.linalg.norm(points, axis=1, keepdims=True), 16)
    for pruning_factor in (0, 1, 4):
        comparison_counts.append(0)
        TreeSearch(tree, 16, ids[:50], points[:50], 5, pruning_factor).run()
    assert (
        comparison_counts[0] == 4000 * 50
        and comparison_counts[0] / 10 > comparison_counts[1] > comparison_counts[2]
    )


def test_search_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [9.0, 9.0]),
        (2, [-3.0]),
        (-3, [1.0, 1.0, 5.0]),
    ]
    vectors_df = table(
        spark, [*enumerate(invalid_vectors, start=10), (None, [1.0, 1.0]), *valid_rows]
    )
    index = VectorIndex.build(vectors_df)
    assert sorted(index.search(vectors_df, 20).collect()) == [
        (-3, 1, 1, 3.0),
        (-3, 2, 2, -3.0),
        (1, 1, -3, 3.0),
        (1, 2, 2, -3.0),
        (2, 1, -3, -3.0),
        (2, 2, 1, -3.0),
    ]
    assert index.search(vectors_df.limit(0), 3).count() == 0


def test_empty_table(spark):
    index = VectorIndex.build(table(spark, []))
    queries_df = table(spark, [(1, [1.0])])
    assert (
        index.search(queries_df, 3, index.pruning_for(queries_df, 3, 0.9)).count() == 0
    )


def test_job_meets_recall_target(spark, data_root):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(data_root / "sf0.1", "embeddings")
    }
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in nearest_neighbours(spark, data_root / "sf0.1").collect()
    }
    assert len(actual) == len(expected)
    assert len(actual.items() & expected.items()) >= 0.95 * len(expected)
