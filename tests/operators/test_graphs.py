from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest

from tests.comparison import sort_rows, collect_sorted_rows
from tideweir.operators.graphs import (
    connected_components,
    resolve_chain_roots,
    page_rank,
)

EDGES_SCHEMA = "src bigint, dst bigint"


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((700, n) for n in range(600, 800)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ] * 2
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, EDGES_SCHEMA))
    ) == sort_rows(expected)


def test_chains_resolve_to_root_unless_they_reach_a_cycle(spark):
    chain_edges = [(n + 1, n) for n in range(70)]
    cycle_edges = [
        (100, 101),
        (101, 100),
        (200, 201),
        (201, 202),
        (202, 200),
        *((n + 1, n) for n in range(202, 240)),
    ]
    expected = [(src, dst, 0, src) for src, dst in chain_edges] + [
        (*edge, None, None) for edge in cycle_edges
    ]
    assert collect_sorted_rows(
        resolve_chain_roots(
            spark.createDataFrame(chain_edges + cycle_edges, EDGES_SCHEMA)
        )
    ) == sort_rows(expected)


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_matches_power_iteration(spark, iterations):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 1, 5), (2, 3, 1), (4, 3, 2)]
    transitions = np.zeros((5, 5))
    for src, dst, weight in edges:
        transitions[src, dst] = weight
    transitions[3] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.full(5, 0.2)
    for _ in range(iterations):
        scores = 0.15 / 5 + 0.85 * scores @ transitions
    rank_rows = collect_sorted_rows(
        page_rank(
            spark.createDataFrame(edges, f"{EDGES_SCHEMA}, weight bigint"), iterations
        )
    )
    assert [row[:2] for row in rank_rows] == [(0, 0), (1, 2), (2, 2), (3, 2), (4, 0)]
    assert [row[2] for row in rank_rows] == pytest.approx(scores, rel=1e-12)
