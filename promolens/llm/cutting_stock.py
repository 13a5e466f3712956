"""Cutting-stock by column generation: how to fill bins completely with items of given sizes.

A pattern says how many items of each size one bin takes. The linear program finds how
often to use each pattern so that all items are placed in the fewest bins. It starts
from patterns of a single size. The dual values of its solution are what an item of each
size is worth; dynamic programming over the bin's capacity finds the pattern worth most
at these prices. If that is worth more than a bin, it enters the program, else no pattern
can improve the solution.
"""

from __future__ import annotations

import numpy as np

# A pattern enters if it is worth so much more than a bin; the solution is that close to the best one.
GAIN = 1e-3


def dearest_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The items of most worth that fit a bin, as a number for each of ``sizes`` (rising), and their worth."""
    worth = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        worth[room] = worth[room - 1]
        if fitting[room]:
            options = worth[room - sizes[: fitting[room]]] + prices[: fitting[room]]
            best = int(options.argmax())
            if options[best] > worth[room]:
                worth[room], taken[room] = options[best], best
    pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return pattern, float(worth[capacity])


def fractional_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns; items of each of ``sizes``) and how often each is used, not in whole numbers.

    ``sizes`` are different, rising and at most ``capacity``; ``demand`` counts their items.
    """
    patterns = np.diag(capacity // sizes)
    inverse = np.diag(1 / np.diag(patterns))
    uses = inverse @ demand
    while True:
        pattern, worth = dearest_pattern(sizes, inverse.sum(axis=0), capacity)
        if worth <= 1 + GAIN:
            return patterns, uses
        # The new pattern replaces the one that runs out first.
        change = inverse @ pattern
        steps = np.where(change > 1e-9, np.maximum(uses, 0) / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(steps.argmin())
        patterns[:, leaves] = pattern
        uses = uses - steps[leaves] * change
        uses[leaves] = steps[leaves]
        pivot = inverse[leaves] / change[leaves]
        inverse = inverse - np.outer(change, pivot)
        inverse[leaves] = pivot


def whole_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often to use each, in whole numbers that ``demand`` can serve.

    Uses are rounded down. Then patterns are used once more, those that lost most first,
    while enough items are left. The items left at the end belong to no pattern.
    """
    patterns, exact = fractional_patterns(sizes, demand, capacity)
    uses = np.floor(exact + 1e-6).astype(np.int64)
    left = demand - patterns @ uses
    for i in np.argsort(uses - exact, kind="stable"):
        if (patterns[:, i] <= left).all():
            uses[i] += 1
            left = left - patterns[:, i]
    return patterns, uses
