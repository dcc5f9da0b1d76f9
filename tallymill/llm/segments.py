"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    start: int
    end: int
    # Prefix sums before and after the segment, and the index of the nearest earlier candidate with a smaller `low`.
    low: float
    high: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, end, score) for every maximal segment with a positive score.

    These are the highest-scoring segment and, recursively, those to its left and right. No segment has a zero-sum
    prefix or suffix, so ties go to the shorter segment.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    stack: list[_Candidate] = []
    for position, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        start, prev_index = position, len(stack) - 1
        while prev_index >= 0:
            prev = stack[prev_index]
            if prev.low < low:
                if prev.high >= high:
                    break
                start, low = prev.start, prev.low
                del stack[prev_index:]
            prev_index = prev.lower
        stack.append(_Candidate(start, position + 1, low, high, prev_index))
    return [
        (segment.start, segment.end, segment.high - segment.low) for segment in stack
    ]
