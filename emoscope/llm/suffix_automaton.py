"""A suffix automaton of one or more sequences.

The automaton is the smallest machine that recognises every substring of its
sequences. Reading a text through it gives matching statistics: at each
position, the longest match that ends there.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable

ROOT = 0


class SuffixAutomaton:
    """States are list indices; ``next[s]`` maps a symbol to a state, ``link[s]`` is the suffix link.

    ``ends[s]`` holds (sequence, position) of one occurrence's last symbol for
    states made when a symbol was read, and None for clones.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]]):
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for number, sequence in enumerate(sequences):
            last = ROOT
            for position, symbol in enumerate(sequence):
                last = self._read(last, symbol)
                self.ends[last].append((number, position))

    def _state(self, length: int, transitions: dict) -> int:
        self.next.append(transitions)
        self.link.append(ROOT)
        self.length.append(length)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, source: int, symbol: Hashable) -> int:
        """The state for the longest string of ``source`` and ``symbol``, cut off its state if need be."""
        target = self.next[source][symbol]
        if self.length[target] == self.length[source] + 1:
            return target
        clone = self._state(self.length[source] + 1, dict(self.next[target]))
        self.link[clone], self.link[target] = self.link[target], clone
        while source >= 0 and self.next[source].get(symbol) == target:
            self.next[source][symbol] = clone
            source = self.link[source]
        return clone

    def _read(self, last: int, symbol: Hashable) -> int:
        if symbol in self.next[last]:  # an earlier sequence had this string
            return self._split(last, symbol)
        new = self._state(self.length[last] + 1, {})
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, symbol)
        return new

    def step(self, state: int, length: int, symbol: Hashable) -> tuple[int, int]:
        """The state and length of the longest match after one more symbol."""
        while state >= 0 and symbol not in self.next[state]:
            state = self.link[state]
            length = self.length[state] if state >= 0 else 0
        if state < 0:
            return ROOT, 0
        return self.next[state][symbol], length + 1

    def all_ends(self) -> list[list[tuple[int, int]]]:
        """For every state, the last positions of all its occurrences."""
        ends = [list(e) for e in self.ends]
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            ends[self.link[s]] += ends[s]
        return ends
