"""Find all maximal-scoring segments in a score sequence and estimate their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the prefix sums at its start (``low``) and end (``high``).

    ``lower`` is the index of the nearest preceding candidate with a smaller ``low``.
    """

    start: int
    end: int
    low: float
    high: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the highest-scoring segment and, recursively, those to its left and right, ordered by position.

    Implements Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences", 1999.
    No segment has a zero-sum prefix or suffix, so segments stay separate if merging them would only tie the score.
    """
    prefix_sums = np.append(0.0, np.cumsum(scores))
    candidates: list[_Candidate] = []
    for pos in np.flatnonzero(scores > 0).tolist():
        start = pos
        low = float(prefix_sums[pos])
        high = float(prefix_sums[pos + 1])
        prev_idx = len(candidates) - 1
        while True:
            while prev_idx >= 0 and candidates[prev_idx].low >= low:
                prev_idx = candidates[prev_idx].lower
            if prev_idx < 0 or candidates[prev_idx].high >= high:
                break
            previous = candidates[prev_idx]
            del candidates[prev_idx:]
            start = previous.start
            low = previous.low
            prev_idx = previous.lower
        candidates.append(_Candidate(start, pos + 1, low, high, prev_idx))
    return [
        Segment(candidate.start, candidate.end, candidate.high - candidate.low)
        for candidate in candidates
    ]


class ExtremeValueDistribution(NamedTuple):
    """Null distribution of segment scores.

    In n background tokens, the expected number of segments scoring at least x is
    ``n * rate * exp(-decay * (x - floor))``. The count is Poisson distributed, so the maximum score follows a
    Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float
    decay: float
    floor: float

    @classmethod
    def fit(
        cls, scores: Sequence[float], n_tokens: int, floor: float
    ) -> ExtremeValueDistribution:
        """Fit the distribution to segment scores from background text.

        A pseudocount of one shrinks ``decay`` towards 1, its exact value for true log-odds of independent tokens.
        """
        excesses = [score - floor for score in scores if score >= floor]
        return cls(
            (len(excesses) + 1) / (n_tokens + 1),
            (len(excesses) + 1) / (math.fsum(excesses) + 1),
            floor,
        )

    def surprise(self, score: float, n_tokens: int) -> float:
        """Return the negative log E-value of ``score`` in a text of ``n_tokens`` tokens.

        The E-value is the number of segments expected to score at least this high by chance.
        """
        return self.decay * (score - self.floor) - math.log(self.rate * n_tokens)
