"""Bloom filter over word n-grams, used to rule out non-matching texts with no false negatives."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

# Maximum filter size. Beyond roughly 16 million n-grams, the only effect is a higher false positive rate.
MAX_BYTES = 64 << 20

_BYTES_PER_NGRAM = 4
_NUM_HASHES = 12
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NgramBloomFilter:
    """Bloom filter of word n-grams. An item with fewer than ``ngram_size`` words is added as one shorter n-gram."""

    def __init__(self, ngram_size: int, expected_ngrams: int):
        self._window, self._lengths = ngram_size, set()
        self._bits = np.zeros(
            min(_BYTES_PER_NGRAM * expected_ngrams + 1, MAX_BYTES), np.uint8
        )

    def add(self, words: Sequence[bytes]) -> None:
        self._lengths.add(length := min(self._window, len(words)))
        for hashes in _hash_ngrams(words, {length}):
            for _ in range(_NUM_HASHES):
                hashes, byte_indices, bit_masks = self._next_probe(hashes)
                np.bitwise_or.at(self._bits, byte_indices, bit_masks)

    def may_occur_in(self, words: Sequence[bytes]) -> bool:
        for hashes in _hash_ngrams(words, self._lengths):
            for _ in range(_NUM_HASHES):
                hashes, byte_indices, bit_masks = self._next_probe(hashes)
                if not len(hashes := hashes[self._bits[byte_indices] & bit_masks != 0]):
                    break
            else:
                return True
        return False

    def _next_probe(
        self, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = (hashes ^ hashes >> np.uint64(31)) * _HASH_MULTIPLIER
        bit_indices = (hashes >> np.uint64(24)).astype(np.int64) % (8 * len(self._bits))
        return hashes, bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)


def _hash_ngrams(words: Sequence[bytes], lengths: set[int]) -> Iterator[np.ndarray]:
    """Yield the hashes of all word n-grams for each n in ``lengths``."""
    word_hashes = hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, words), np.uint64, len(words)
    )
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield hashes
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[length:]
