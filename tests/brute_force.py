"""Brute-force reference implementations of the string similarity metrics."""

from functools import cache


@cache
def trigram_set(text: str) -> frozenset[str]:
    """Return the set of character trigrams in ``text``."""
    return frozenset(text[start : start + 3] for start in range(len(text) - 2))


def jaccard(a: str, b: str) -> float:
    """Return the Jaccard similarity of two strings' trigram sets."""
    return len(trigram_set(a) & trigram_set(b)) / len(trigram_set(a) | trigram_set(b))


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]
