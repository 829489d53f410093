"""A generalised suffix automaton over the words of benchmark items (Blumer et al. 1987)."""

import math
from collections.abc import Hashable, Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Accepts every word n-gram that occurs in any item, using at most two states per word.

    A *window* is an n-gram of an item that is long enough to count as contamination. Its size is the smaller of
    ``min_words`` and the ``min_coverage`` fraction of the item's length.
    """

    def __init__(
        self,
        items: Iterable[tuple[str, Sequence[Hashable]]],
        min_words: int,
        min_coverage: float,
    ):
        self._edges: list[dict] = [{}]
        self._link, self._length = [-1], [0]
        items = [
            (name, words, min(min_words, math.ceil(min_coverage * len(words))))
            for name, words in items
            if words
        ]
        for _, words, _ in items:
            state = ROOT
            for word in words:
                state = self._extend(state, word)
        self.shortest_window = min((size for *_, size in items), default=min_words)

        # Index the windows that each state represents: state -> window size -> item names.
        self._windows: dict[int, dict[int, set[str]]] = {}
        for name, words, size in items:
            for state, length in self.matches(words, size):
                if length == size:
                    self._windows.setdefault(state, {}).setdefault(size, set()).add(
                        name
                    )
        # For each state, the nearest suffix-link ancestor that has windows.
        self._shorter = [ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            link = self._link[state]
            self._shorter[state] = (
                link if link in self._windows else self._shorter[link]
            )

    def matches(
        self, words: Iterable[Hashable], max_length: float = math.inf
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word, capped at ``max_length``."""
        edges = self._edges
        link = self._link
        state_lengths = self._length
        state = length = 0
        for word in words:
            while state != ROOT and word not in edges[state]:
                state = link[state]
                length = state_lengths[state]
            state = edges[state].get(word, ROOT)
            length += state != ROOT
            if length > max_length:
                length = max_length
                state = (
                    link[state] if state_lengths[link[state]] == max_length else state
                )
            yield state, length

    def windows(self, state: int, length: int) -> Iterator[tuple[int, set[str]]]:
        """Yield the size and item names of each window that is a suffix of the given match."""
        while state != ROOT:
            yield from (
                window
                for window in self._windows.get(state, {}).items()
                if window[0] <= length
            )
            state = self._shorter[state]

    def _extend(self, last: int, word: Hashable) -> int:
        """Append ``word`` to the item prefix ending in state ``last`` and return the resulting state."""
        if word in self._edges[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state(self._length[last] + 1, ROOT, {})
        while last >= 0 and word not in self._edges[last]:
            self._edges[last][word] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the state whose longest string is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._edges[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            self._length[state] + 1, self._link[target], dict(self._edges[target])
        )
        self._link[target] = clone
        while state >= 0 and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, length: int, link: int, edges: dict) -> int:
        self._length.append(length)
        self._link.append(link)
        self._edges.append(edges)
        return len(self._link) - 1
