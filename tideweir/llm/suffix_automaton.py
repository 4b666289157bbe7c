"""A word-level generalised suffix automaton: the minimal automaton matching every substring of a set of items.

Each state represents substrings with the same end positions. Its ``length`` is that of the longest one, and its
suffix ``link`` points to the state of their longest suffix that also ends at other positions (Blumer et al., 1985).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from tideweir.llm.spans import Span

_ROOT = 0


class Overlap(NamedTuple):
    """Word spans of matched n-grams, the ids of the items containing them, and the length of the longest match."""

    spans: list[Span]
    items: set[str | None]
    longest_match: int


class SuffixAutomaton:
    """Matches the items' n-grams of ``window`` words. Items shorter than ``window`` must match in full."""

    def __init__(
        self, items: Iterable[tuple[str | None, Sequence[bytes]]], window: int
    ):
        items = [(item_id, words) for item_id, words in items if words]
        self._window = window
        self._shortest_window = min([window, *(len(words) for _, words in items)])
        self._next: list[dict[bytes, int]] = [{}]
        self._link, self._length = [_ROOT], [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        self._mark_windows(items)

    def overlap(self, words: Iterable[bytes]) -> Overlap:
        """Stream ``words`` through the automaton, tracking the length of the longest match ending at each position."""
        transitions = self._next
        link = self._link
        length = self._length
        min_ngram_size = self._shortest_window
        state = n_matched = longest_match = 0
        spans, matched_ngrams = [], set()
        for end, word in enumerate(words, start=1):
            while state and word not in transitions[state]:
                state = link[state]
                n_matched = length[state]
            if state := transitions[state].get(word, _ROOT):
                n_matched += 1
                if n_matched > longest_match:
                    longest_match = n_matched
                if n_matched >= min_ngram_size:
                    for n_words, ngram_state in self._windows_ending[state]:
                        if n_words <= n_matched:
                            spans.append((end - n_words, end))
                            matched_ngrams.add((n_words, ngram_state))
        return Overlap(
            spans,
            set().union(*(self._items[ngram] for ngram in matched_ngrams)),
            longest_match,
        )

    def _new_state(self, length: int, link: int, transitions: dict[bytes, int]) -> int:
        self._next.append(transitions)
        self._link.append(link)
        self._length.append(length)
        return len(self._next) - 1

    def _extend(self, last_state: int, word: bytes) -> int:
        """Append ``word`` to the item prefix represented by ``last_state`` and return the resulting state."""
        if word in self._next[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._new_state(self._length[last_state] + 1, _ROOT, {})
        state = last_state
        while word not in self._next[state]:
            self._next[state][word] = new_state
            state = self._link[state]
        if self._next[state][word] != new_state:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self._next[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._new_state(
            self._length[state] + 1, self._link[target], dict(self._next[target])
        )
        self._link[target] = clone
        while self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _mark_windows(
        self, items: Sequence[tuple[str | None, Sequence[bytes]]]
    ) -> None:
        """Map each n-gram, keyed by (length, state), to its item ids, and each state to the n-grams ending there."""
        self._items: dict[tuple[int, int], set[str | None]] = {}
        for item_id, words in items:
            state = _ROOT
            n_words = min(self._window, len(words))
            for end, word in enumerate(words, start=1):
                state = self._next[state][word]
                while self._length[self._link[state]] >= n_words:
                    state = self._link[state]
                if end >= n_words:
                    self._items.setdefault((n_words, state), set()).add(item_id)
        self._windows_ending: list[tuple[tuple[int, int], ...]] = [()] * len(self._next)
        for ngram in self._items:
            self._windows_ending[ngram[1]] += (ngram,)
        for state in sorted(range(1, len(self._next)), key=self._length.__getitem__):
            self._windows_ending[state] += self._windows_ending[self._link[state]]
