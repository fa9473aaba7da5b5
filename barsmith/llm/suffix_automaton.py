"""A generalised suffix automaton, which recognises every substring of several sequences."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Suffix automaton with at most two states per input symbol; state 0 is the empty string.

    Each state represents the substrings with the same set of end positions. They are all suffixes
    of the longest one, whose length is ``length[state]``. The suffix link ``link[state]`` points
    to the state of the next shorter suffix.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.edges: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def walk(
        self, symbols: Iterable[int], limit: float = math.inf
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol.

        Matches are truncated to their last ``limit`` symbols.
        """
        edges = self.edges
        link = self.link
        length = self.length
        state = match_length = 0
        for symbol in symbols:
            while state and symbol not in edges[state]:
                state = link[state]
                match_length = length[state]
            state = edges[state].get(symbol, 0)
            match_length = min(match_length + 1, limit) if state else 0
            while state and length[link[state]] >= match_length:
                state = link[state]
            yield state, match_length

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.edges[state]:
            return self._exact_successor(state, symbol)
        new_state = self._add_state({}, 0, self.length[state] + 1)
        while state >= 0 and symbol not in self.edges[state]:
            self.edges[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the successor that is exactly one symbol longer, cloning the target if needed."""
        target = self.edges[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            dict(self.edges[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.edges[state].get(symbol) == target:
            self.edges[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add_state(self, edges: dict[int, int], link: int, length: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.edges) - 1
