"""Sample segmentations from a piece lattice using forward filtering and backward sampling.

A segmentation's probability is proportional to the product of its pieces' weights (Kudo, "Subword
Regularization", 2018). A byte pair that occurs in no piece is always a piece boundary, so a text splits into
independent *chunks*, mostly words. The forward pass runs once per distinct chunk and the backward pass once
per occurrence. Both are vectorized across all chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

NO_PIECE = -1

# Longer chunks, such as a very long word, are sampled with a forced piece boundary at this interval in bytes.
MAX_CHUNK_LENGTH = 4096

_DEAD_END, _TRIE_ROOT = 0, 1
# The lattice node at which every chunk begins.
_START_NODE = 0


class PieceTrie(NamedTuple):
    """A byte-level trie of the pieces, with edges ``parents[n] --labels[n]--> n`` indexed by target node."""

    parents: np.ndarray
    labels: np.ndarray
    piece_at: np.ndarray
    byte_pieces: np.ndarray

    @classmethod
    def of(cls, pieces: Mapping[bytes, int], byte_pieces: Sequence[int]) -> PieceTrie:
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        )
        node_ids = {
            prefix: n for n, prefix in enumerate([b"", *prefixes], start=_TRIE_ROOT)
        }
        edges = [(_DEAD_END, 0, NO_PIECE)] * 2 + [
            (node_ids[p[:-1]], p[-1], pieces.get(p, NO_PIECE)) for p in prefixes
        ]
        return cls(*np.array(edges, np.int32).T.copy(), np.array(byte_pieces, np.int32))


class _Lattice(NamedTuple):
    """Edges sorted by target node. ``share_up_to`` is the cumulative probability over each node's incoming edges."""

    last_node: np.ndarray
    first_edge: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    n_bytes: np.ndarray
    share_up_to: np.ndarray


class LatticeSampler:
    """Samples segmentations of UTF-8 bytes, with byte fallback for characters that have no piece of their own."""

    def __init__(self, trie: PieceTrie, log_weights: np.ndarray):
        self._trie, self._log_weights = trie, log_weights
        nodes = np.arange(_TRIE_ROOT + 1, len(trie.parents))
        # All leaves share the first row of the transition table, which is empty.
        parent_nodes, rows = np.unique(trie.parents, return_inverse=True)
        self._row_of = np.zeros(len(trie.parents), np.int32)
        self._row_of[parent_nodes] = 256 * np.arange(len(parent_nodes))
        self._children = np.zeros(256 * len(parent_nodes), np.int32)
        self._children[256 * rows[nodes] + trie.labels[nodes]] = nodes

        non_initial_nodes = nodes[trie.parents[nodes] != _TRIE_ROOT]
        self._may_part = np.ones((256, 256), bool)
        self._may_part[
            trie.labels[trie.parents[non_initial_nodes]], trie.labels[non_initial_nodes]
        ] = False
        self._may_part[:, 0x80:0xC0] = False

    def stretch_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets that split the concatenated texts into independent chunks, including both ends."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_part.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        for chunk_idx in np.flatnonzero(np.diff(offsets) > MAX_CHUNK_LENGTH):
            split_points = np.arange(
                offsets[chunk_idx], offsets[chunk_idx + 1], MAX_CHUNK_LENGTH
            )
            while (is_continuation_byte := data[split_points] & 0xC0 == 0x80).any():
                split_points -= is_continuation_byte
            is_boundary[split_points] = True
        return np.flatnonzero(is_boundary)

    def sample(
        self, data: np.ndarray, offsets: np.ndarray, counters: np.ndarray
    ) -> np.ndarray:
        """Segment each chunk, and return for each byte the piece that ends there, or ``NO_PIECE``.

        The random draw n bytes before a chunk's end depends only on the chunk's entry in ``counters`` minus n.
        """
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        lattice = self._filter_forward(*get_bytes_and_offsets(chunks.dictionary))

        sampled_ids = np.full(len(data), NO_PIECE, np.int32)
        node = lattice.last_node[chunks.indices.to_numpy()]
        last_byte = offsets[1:] - 1
        rng_base = counters - last_byte
        while len(node):
            draw = _splitmix64_uniform(rng_base + last_byte)
            edge = lattice.first_edge[node]
            pending = np.flatnonzero(draw >= lattice.share_up_to[edge])
            while len(pending):
                edge[pending] += 1
                pending = pending[draw[pending] >= lattice.share_up_to[edge[pending]]]
            sampled_ids[last_byte] = lattice.piece[edge]
            node = lattice.source[edge]
            active = np.flatnonzero(node != _START_NODE)
            node = node[active]
            rng_base = rng_base[active]
            last_byte = last_byte[active] - lattice.n_bytes[edge[active]]
        return sampled_ids

    def _edges(self, data: np.ndarray, bytes_remaining: np.ndarray) -> list[np.ndarray]:
        """Return the start offset, length and id of every piece occurrence within a chunk."""
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        char_idx = np.cumsum(is_char_start, dtype=np.int32)
        is_piece = np.zeros(char_idx[-1] + 1, bool)
        start = np.flatnonzero(is_char_start[:-1]).astype(np.int32)
        node = np.full(len(start), _TRIE_ROOT, np.int32)
        n_bytes = 0
        edges = []
        while len(start):
            node = self._children[self._row_of[node] + data[start + n_bytes]]
            n_bytes += 1
            piece = self._trie.piece_at[node]
            matches = np.flatnonzero(piece != NO_PIECE)
            match_start = start[matches]
            edges.append(
                (match_start, np.full(len(matches), n_bytes, np.int32), piece[matches])
            )
            is_piece[
                char_idx[
                    match_start[
                        char_idx[match_start + n_bytes] == char_idx[match_start] + 1
                    ]
                ]
            ] = True
            active = np.flatnonzero(
                (node != _DEAD_END) & (bytes_remaining[start] > n_bytes)
            )
            start, node = start[active], node[active]
        fallback_idx = np.flatnonzero(~is_piece[char_idx[:-1]]).astype(np.int32)
        edges.append(
            (
                fallback_idx,
                np.ones(len(fallback_idx), np.int32),
                self._trie.byte_pieces[data[fallback_idx]],
            )
        )
        return [np.concatenate(arrays) for arrays in zip(*edges)]

    def _filter_forward(self, data: np.ndarray, offsets: np.ndarray) -> _Lattice:
        """Run the forward pass: sum the path weights into each node to get each incoming edge's probability."""
        sizes = np.diff(offsets)
        depth = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
        start, n_bytes, piece = self._edges(data, np.repeat(sizes, sizes) - depth)

        # Nodes are numbered by their depth within a chunk, so each step of the pass works on one slice.
        last_byte = start + n_bytes - 1
        order = np.argsort(last_byte, kind="stable")
        order = order[
            np.argsort(
                depth.astype(np.min_scalar_type(sizes.max()))[last_byte[order]],
                kind="stable",
            )
        ]
        start = start[order]
        n_bytes = n_bytes[order]
        piece = piece[order]
        last_byte = last_byte[order]
        first_edge = np.flatnonzero(np.diff(last_byte, prepend=-1, append=-1))
        node_bytes = last_byte[first_edge[:-1]]
        node_after = np.zeros(len(data), np.int32)
        node_after[node_bytes] = np.arange(1, len(first_edge))
        source = np.where(depth[start] == 0, _START_NODE, node_after[start - 1])

        log_total = np.zeros(len(first_edge))
        log_path = self._log_weights[piece]
        for low, high in pairwise(
            np.flatnonzero(np.diff(depth[node_bytes], prepend=-1, append=-1)).tolist()
        ):
            edges = slice(first_edge[low], first_edge[high])
            log_path[edges] += log_total[source[edges]]
            log_total[low + 1 : high + 1] = np.logaddexp.reduceat(
                log_path[edges], first_edge[low:high] - edges.start
            )

        cum_probs = np.exp(log_path - np.repeat(log_total[1:], np.diff(first_edge)))
        cum_probs[first_edge[1:] - 1] = np.inf
        edge = first_edge[:-1]
        while len(edge := edge[np.isfinite(cum_probs[edge])] + 1):
            cum_probs[edge] += cum_probs[edge - 1]
        return _Lattice(
            node_after[offsets[1:] - 1],
            np.append(0, first_edge),
            source,
            piece,
            n_bytes,
            cum_probs,
        )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _splitmix64_uniform(counters: np.ndarray) -> np.ndarray:
    """Map each counter to a deterministic uniform value in [0, 1) using SplitMix64."""
    bits = counters.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    return (bits >> np.uint64(11)).view(np.int64) * 2.0**-53
