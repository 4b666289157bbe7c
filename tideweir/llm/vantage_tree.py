"""Vantage-point tree for maximum inner product search over one shard of vectors.

The inner product is not a metric, so vectors are scaled into the unit ball and augmented with one extra
component that places them on the unit sphere. A larger inner product then corresponds to a smaller Euclidean
distance to the normalised query (Bachrach et al., 2014), and the triangle inequality applies.

The tree is stored implicitly in the vector order. Each node covers an index range: the first half lies within
the node's radius of its vantage point, and the second half holds the rest. The vantage point and radius are
stored at the midpoint of the range.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Floating-point tolerances, so that a vector tied with the k-th result is never pruned.
_DISTANCE_TOLERANCE = 1e-6
_COSINE_TOLERANCE = 1e-10

_NO_ID = np.iinfo(np.int64).max


class VantagePointTree(NamedTuple):
    """Parallel arrays with one entry per vector. ``copy_no`` is the number of duplicates with smaller ids."""

    ids: np.ndarray
    vectors: np.ndarray
    copy_no: np.ndarray
    vantage: np.ndarray
    radius: np.ndarray


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_size: int
) -> VantagePointTree:
    """Build a tree from non-zero ``vectors`` with unique ``ids``. The result is independent of input order."""
    id_order = np.argsort(ids)
    ids, vectors = ids[id_order], vectors[id_order]
    points, _ = _lift_to_unit_sphere(vectors)
    order = np.arange(len(ids))
    vantage = np.zeros(len(ids), np.int32)
    radius = np.zeros(len(ids))
    ranges = [(0, len(ids))]
    while ranges:
        low, high = ranges.pop()
        if high - low > leaf_size:
            indices, mid = order[low:high], (low + high) // 2
            node_points = points[indices]
            # An outlying vantage point gives the widest spread of distances.
            vantage[mid] = indices[np.argmin(node_points @ node_points.mean(axis=0))]
            distances = _cosine_to_euclidean(node_points @ points[vantage[mid]])
            distance_order = np.argsort(distances, kind="stable")
            order[low:high], radius[mid] = (
                indices[distance_order],
                distances[distance_order[mid - low]],
            )
            ranges += [(low, mid), (mid, high)]
    position = np.argsort(order).astype(np.int32)
    return VantagePointTree(
        ids[order],
        vectors[order],
        _rank_duplicates(vectors)[order],
        position[vantage],
        radius,
    )


class TreeSearch:
    """Top-``k`` search of a tree for a batch of queries, excluding vectors with the same id as the query.

    A subtree is pruned if its distance lower bound, multiplied by ``pruning``, exceeds the current k-th best
    distance. A factor of 1 is exact, larger factors trade recall for speed, and 0 is a brute-force search.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        leaf_size: int,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        pruning: float,
    ):
        self._tree = tree
        self._leaf_size = leaf_size
        self._k = k
        self._pruning = pruning
        self._query_ids, self._queries = ids, queries
        self._points, max_norm = _lift_to_unit_sphere(tree.vectors)
        norms = _stable_l2_norms(queries)
        self._directions = np.pad(queries / norms[:, None], ((0, 0), (0, 1)))
        self._score_per_cosine = norms * max_norm
        self._best_ids = np.full((len(ids), k), _NO_ID)
        self._best_scores = np.full((len(ids), k), -np.inf)
        self._own_leaf = np.full(len(ids), -1)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query id, vector id and inner product of each result."""
        query_indices = np.arange(len(self._queries))
        self._descend(0, len(self._points), query_indices)
        self._explore(0, len(self._points), query_indices)
        rows, ranks = np.nonzero(self._best_scores > -np.inf)
        return (
            self._query_ids[rows],
            self._best_ids[rows, ranks],
            self._best_scores[rows, ranks],
        )

    def _descend(self, low: int, high: int, query_indices: np.ndarray) -> None:
        """Route each query to its leaf and score that leaf's vectors to get an initial pruning bound."""
        if high - low <= self._leaf_size:
            self._own_leaf[query_indices] = low
            self._compare(low, high, query_indices)
        elif len(query_indices):
            mid = (low + high) // 2
            is_inside = self._beyond_radius(mid, query_indices) <= 0
            self._descend(low, mid, query_indices[is_inside])
            self._descend(mid, high, query_indices[~is_inside])

    def _explore(self, low: int, high: int, query_indices: np.ndarray) -> None:
        if high - low <= self._leaf_size:
            self._compare(
                low, high, query_indices[self._own_leaf[query_indices] != low]
            )
        elif len(query_indices):
            mid = (low + high) // 2
            signed_distance = self._beyond_radius(mid, query_indices)
            for subtree, lower_bound in (
                ((low, mid), signed_distance),
                ((mid, high), -signed_distance),
            ):
                search_radius = _cosine_to_euclidean(self._last_cosine(query_indices))
                self._explore(
                    *subtree,
                    query_indices[
                        self._pruning * (lower_bound - _DISTANCE_TOLERANCE)
                        <= search_radius
                    ],
                )

    def _beyond_radius(self, node: int, query_indices: np.ndarray) -> np.ndarray:
        return (
            _cosine_to_euclidean(
                self._directions[query_indices] @ self._points[self._tree.vantage[node]]
            )
            - self._tree.radius[node]
        )

    def _last_cosine(self, query_indices: np.ndarray) -> np.ndarray:
        return (
            self._best_scores[query_indices, -1] / self._score_per_cosine[query_indices]
        )

    def _compare(self, low: int, high: int, query_indices: np.ndarray) -> None:
        # Ties are broken by smallest id, so only the first k duplicates (plus one for a self-match) can be results.
        candidates = low + np.flatnonzero(self._tree.copy_no[low:high] <= self._k)
        cosines = self._directions[query_indices] @ self._points[candidates].T
        cosines[self._query_ids[query_indices, None] == self._tree.ids[candidates]] = (
            -np.inf
        )
        thresholds = self._last_cosine(query_indices)
        if len(candidates) > self._k and len(
            unfilled := np.flatnonzero(thresholds == -np.inf)
        ):
            thresholds[unfilled] = np.partition(cosines[unfilled], -self._k, axis=1)[
                :, -self._k
            ]
        rows, cols = np.nonzero(cosines > thresholds[:, None] - _COSINE_TOLERANCE)
        if len(rows):
            self._admit(query_indices[rows], candidates[cols])

    def _admit(self, query_indices: np.ndarray, candidates: np.ndarray) -> None:
        """Merge query-candidate pairs into the top k. Summing in component order gives duplicates identical scores."""
        scores = np.zeros(len(query_indices))
        for query_component, vector_component in zip(
            self._queries.T, self._tree.vectors.T
        ):
            scores += query_component[query_indices] * vector_component[candidates]
        affected_queries = np.unique(query_indices)
        pair_queries = np.append(np.repeat(affected_queries, self._k), query_indices)
        ids = np.append(self._best_ids[affected_queries], self._tree.ids[candidates])
        scores = np.append(self._best_scores[affected_queries], scores)
        order = np.lexsort((ids, -scores, pair_queries))
        top_k = order[
            np.searchsorted(pair_queries[order], affected_queries)[:, None]
            + np.arange(self._k)
        ]
        self._best_ids[affected_queries], self._best_scores[affected_queries] = (
            ids[top_k],
            scores[top_k],
        )


def _stable_l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling first to avoid overflow and underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _lift_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Map vectors onto the unit sphere with one extra dimension. Return the points and the norm used for scaling."""
    norms = _stable_l2_norms(vectors)
    return (
        np.column_stack(
            [vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2)]
        ),
        norms.max(),
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _rank_duplicates(vectors: np.ndarray) -> np.ndarray:
    seen: dict[bytes, int] = {}
    ranks = np.empty(len(vectors), np.int32)
    for row, vector in enumerate(map(np.ndarray.tobytes, vectors)):
        ranks[row] = seen[vector] = seen.get(vector, -1) + 1
    return ranks
