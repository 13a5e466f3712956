"""Nearest entries of a small codebook by Orchard's search.

Every entry has a list of the others by distance. The search walks the list of the
best entry so far and jumps to another's list when that one is nearer. An entry more
than twice as far from the best as the vector is cannot win, nor can any behind it in
the list, so the search ends there. No entry is measured twice for a vector.
"""

from __future__ import annotations

import numpy as np


class Codebook:
    """Entries are whole vectors, given as rows of a matrix of longs."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.near = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.near, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry for each row, and the squared distance; ties go to the lower number.

        All rows search side by side, each at its own place in its own list.
        """
        best = np.zeros(len(vectors), dtype=np.int64)
        least = ((vectors - self.entries[0]) ** 2).sum(axis=1)
        seen = np.zeros((len(vectors), len(self.entries)), dtype=bool)
        seen[:, 0] = True
        place = np.zeros(len(vectors), dtype=np.int64)
        active = np.arange(len(vectors))
        while len(active):
            # Squared distances: twice as far is four times as much.
            open_ = self.apart[best[active], place[active]] <= 4 * least[active]
            active = active[open_]
            entry = self.near[best[active], place[active]]
            place[active] += 1
            new = ~seen[active, entry]
            row, entry = active[new], entry[new]
            seen[row, entry] = True
            distance = ((vectors[row] - self.entries[entry]) ** 2).sum(axis=1)
            nearer = (distance < least[row]) | ((distance == least[row]) & (entry < best[row]))
            row, entry = row[nearer], entry[nearer]
            best[row], least[row], place[row] = entry, distance[nearer], 0
            active = active[place[active] < len(self.entries)]
        return best, least
