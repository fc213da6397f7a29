"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class _CandidateSegment(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower total_before; lets searches skip those in between.
    lower: int


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], background: float
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and score of each maximal segment, from left to right.

    The maximal segments are the highest-scoring segment and, recursively, those on either side of it. ``hits``
    holds (position, score) pairs with positive scores, in ascending position order. Every other position scores
    ``background``, which must be negative.
    """
    candidates: list[_CandidateSegment] = []
    total, prev_position = 0.0, -1
    for position, score in hits:
        total_before = total + background * (position - prev_position - 1)
        first = position
        total = total_before + score
        prev_position = position
        lower_index = len(candidates) - 1
        while True:
            while (
                lower_index >= 0
                and candidates[lower_index].total_before >= total_before
            ):
                lower_index = candidates[lower_index].lower
            if lower_index < 0 or candidates[lower_index].total_after >= total:
                break
            to_merge = candidates[lower_index]
            del candidates[lower_index:]
            first = to_merge.first
            total_before = to_merge.total_before
            lower_index = to_merge.lower
        candidates.append(
            _CandidateSegment(first, position, total_before, total, lower_index)
        )
    return [
        (segment.first, segment.last, segment.total_after - segment.total_before)
        for segment in candidates
    ]
