"""Probabilistic automata inferred from example strings.

The examples make a prefix tree with counts. States are then merged, shallow ones
first, whenever their frequencies of ending and of going on with each symbol, and
those of all states behind them, agree within a Hoeffding bound. What remains is a
small automaton that gives every string a likelihood, seen before or not.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable


def symbols(text: str) -> str:
    """Characters reduced to classes: digits, a-f, g-z, A-F, G-Z; others stand for themselves."""
    return text.translate(CLASSES)


CLASSES = str.maketrans(
    {
        **dict.fromkeys("0123456789", "0"),
        **dict.fromkeys("abcdef", "a"),
        **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"),
        **dict.fromkeys("ABCDEF", "A"),
        **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "G"),
    }
)


class Automaton:
    """``alpha`` is the error rate of the merge test: the smaller, the more is merged."""

    def __init__(self, examples: Iterable[str], alpha: float = 0.01) -> None:
        self.seen: list[int] = [0]
        self.ends: list[int] = [0]
        self.next: list[dict[str, int]] = [{}]
        self.uses: list[dict[str, int]] = [{}]
        for text in examples:
            self._add(symbols(text))
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _add(self, text: str) -> None:
        state = 0
        for symbol in text:
            self.seen[state] += 1
            self.uses[state][symbol] = self.uses[state].get(symbol, 0) + 1
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.seen)
                self.seen.append(0)
                self.ends.append(0)
                self.next.append({})
                self.uses.append({})
            state = self.next[state][symbol]
        self.seen[state] += 1
        self.ends[state] += 1

    def _merge_states(self) -> None:
        settled = [0]
        open_ = deque((0, symbol) for symbol in sorted(self.next[0]))
        while open_:
            above, symbol = open_.popleft()
            state = self.next[above][symbol]
            if state in settled:
                continue
            for other in settled:
                if self._agree(other, state):
                    self.next[above][symbol] = other
                    self._fold(other, state)
                    open_.extend((s, x) for s in settled for x in sorted(self.next[s]) if self.next[s][x] not in settled)
                    break
            else:
                settled.append(state)
                open_.extend((state, x) for x in sorted(self.next[state]))

    def _agree(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            limit = self.bound * (self.seen[a] ** -0.5 + self.seen[b] ** -0.5)
            if limit >= 1:
                continue
            if abs(self.ends[a] / self.seen[a] - self.ends[b] / self.seen[b]) > limit:
                return False
            for symbol in self.uses[a].keys() | self.uses[b].keys():
                share = self.uses[a].get(symbol, 0) / self.seen[a] - self.uses[b].get(symbol, 0) / self.seen[b]
                if abs(share) > limit:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to the states from ``a`` on."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a] += self.seen[b]
            self.ends[a] += self.ends[b]
            for symbol, n in self.uses[b].items():
                self.uses[a][symbol] = self.uses[a].get(symbol, 0) + n
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def log_likelihood(self, text: str) -> float:
        """Mean over the symbols and the end of ``text``.

        Unseen steps are unlikely, not impossible. Steps seen once count as unseen, so
        that a single odd example does not vouch for itself.
        """
        state, total = 0, 0.0
        reduced = symbols(text)
        for symbol in reduced:
            total += math.log((max(0, self.uses[state].get(symbol, 0) - 1) + 0.01) / (self.seen[state] + 1))
            state = self.next[state].get(symbol, 0)
        total += math.log((max(0, self.ends[state] - 1) + 0.01) / (self.seen[state] + 1))
        return total / (len(reduced) + 1)
