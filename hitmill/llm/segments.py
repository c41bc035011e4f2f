"""Maximal-scoring segments of a sequence, and the null distribution of their scores."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """The elements from `first` to `last` inclusive, and the sum of their scores."""

    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower `total_before`, or -1 if there is none.
    lower: int


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, float]], default_score: float
) -> list[Segment]:
    """Find all maximal-scoring segments, in order, in linear time (Ruzzo and Tompa, 1999).

    `positive_scores` holds (position, score) for the positive elements, by ascending position.
    Every other element scores `default_score`, which is negative.
    """
    candidates: list[_Candidate] = []
    total, previous_position = 0.0, -1
    for position, score in positive_scores:
        first = position
        total_before = total + default_score * (position - previous_position - 1)
        total = total_before + score
        previous_position = position
        lower_index = len(candidates) - 1
        while lower_index >= 0:
            candidate = candidates[lower_index]
            if candidate.total_before < total_before:
                if candidate.total_after >= total:
                    break
                first = candidate.first
                total_before = candidate.total_before
                del candidates[lower_index:]
            lower_index = candidate.lower
        candidates.append(_Candidate(first, position, total_before, total, lower_index))
    return [
        Segment(c.first, c.last, c.total_after - c.total_before) for c in candidates
    ]


@dataclass(frozen=True)
class ChanceLaw:
    """Null model: expect `rate` * n * exp(-`decay` * s) segments scoring >= s in n random elements.

    The top score then follows an extreme-value (Gumbel) distribution (Karlin and Altschul, 1990).
    """

    rate: float = 1.0
    decay: float = 1.0

    @classmethod
    def fit(cls, scores: np.ndarray, num_elements: int) -> "ChanceLaw":
        """Fit to the above-median segment scores observed in `num_elements` random elements.

        A pseudocount of one segment keeps the fit well defined. It shrinks the decay towards 1,
        which is the value for scores that are true log-odds.
        """
        threshold = float(np.median(scores)) if len(scores) else 0.0
        excess = scores[scores > threshold] - threshold
        decay = min((len(excess) + 1) / (float(excess.sum()) + 1), 1.0)
        return cls(
            (len(excess) + 1) / (num_elements + 1) * math.exp(decay * threshold), decay
        )

    def surprise(self, score: float, num_elements: int) -> float:
        """Return the negative log of the E-value, the expected number of segments >= `score`."""
        return self.decay * score - math.log(self.rate * max(num_elements, 1))
