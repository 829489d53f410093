"""Compute a bin-packing plan from a histogram of piece lengths.

Sequences with the same pattern are processed together, so time and memory depend on the capacity, not the counts.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The exact-fit search fills a gap with at most this many pieces.
MAX_EXACT_FIT_PIECES = 3


class Pattern(NamedTuple):
    """A layout shared by ``n_sequences`` sequences. ``pieces`` maps each length to its count per sequence."""

    pieces: Counter
    n_sequences: int


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that cover the length histogram ``counts`` exactly: exact fits first, then best fit for the rest."""
    inventory = _PieceInventory(counts, capacity)
    leftovers = Counter()
    exact_fits = list(_find_exact_fits(inventory, capacity, leftovers))
    return exact_fits + best_fit(leftovers, capacity)


def best_fit(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack by best-fit decreasing: assign each piece, longest first, to the fullest sequence it fits, or a new one."""
    bins: list[tuple[int, Pattern]] = []

    def get_free_space(entry: tuple[int, Pattern]) -> int:
        return entry[0]

    for length, count in sorted(counts.items(), reverse=True):
        while count:
            index = bisect_left(bins, length, key=get_free_space)
            free_space, (pieces, n_open) = (
                bins.pop(index)
                if index < len(bins)
                else (capacity, Pattern(Counter(), count))
            )
            per_sequence = min(free_space // length, count)
            n_filled = min(n_open, count // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    Pattern(pieces + Counter({length: per_sequence}), n_filled),
                ),
                key=get_free_space,
            )
            if pieces and n_filled < n_open:
                insort(
                    bins,
                    (free_space, Pattern(pieces, n_open - n_filled)),
                    key=get_free_space,
                )
            count -= per_sequence * n_filled
    return [pattern for _, pattern in bins]


class _PieceInventory:
    """Counts of the pieces still to be packed, with a subset-sum index over combinations of up to three lengths.

    ``ways[k, total]`` is the number of combinations of k available lengths, with repetition, that sum to ``total``.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((MAX_EXACT_FIT_PIECES + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in counts.items():
            self.counts[length] = count
            for k in range(1, MAX_EXACT_FIT_PIECES + 1) if count else ():
                self.ways[k, length:] += self.ways[k - 1, :-length]

    def take(self, pieces: Counter, n_sequences: int) -> None:
        for length, per_sequence in pieces.items():
            self.counts[length] -= per_sequence * n_sequences
            for k in (
                range(MAX_EXACT_FIT_PIECES, 0, -1) if not self.counts[length] else ()
            ):
                self.ways[k, length:] -= self.ways[k - 1, :-length]

    def longest(self, max_length: int, reserved: Counter) -> int:
        """Return the longest available length up to ``max_length``, excluding ``reserved`` pieces, or 0 if none."""
        lengths = np.flatnonzero(self.counts[: max_length + 1])[::-1]
        return next(
            (
                int(length)
                for length in lengths
                if self.counts[length] > reserved[length]
            ),
            0,
        )

    def complete(self, pieces: Counter, gap: int, n_to_add: int) -> Counter | None:
        """Return ``pieces`` plus ``n_to_add`` available pieces that fill ``gap`` exactly, or ``None`` if impossible.

        The most even split is tried first, which saves short pieces for gaps that only they can fill.
        """
        if not n_to_add or not self.ways[n_to_add, gap]:
            return None if n_to_add else pieces
        lengths = np.arange(-(-gap // n_to_add), gap + 1)
        for length in lengths[
            (self.counts[lengths] > 0) & (self.ways[n_to_add - 1, gap - lengths] > 0)
        ].tolist():
            if self.counts[length] > pieces[length]:
                if exact_fit := self.complete(
                    pieces + Counter([length]), gap - length, n_to_add - 1
                ):
                    return exact_fit
        return None


def _find_exact_fits(
    inventory: _PieceInventory, capacity: int, leftovers: Counter
) -> Iterator[Pattern]:
    """Consume ``inventory`` longest first, yielding exact-fit patterns and adding unmatched pieces to ``leftovers``."""
    while longest := inventory.longest(capacity, Counter()):
        if pieces := _fill(inventory, Counter([longest]), capacity - longest):
            n_sequences = min(
                int(inventory.counts[length]) // per_sequence
                for length, per_sequence in pieces.items()
            )
            yield Pattern(pieces, n_sequences)
        else:
            pieces, n_sequences = Counter([longest]), int(inventory.counts[longest])
            leftovers[longest] = n_sequences
        inventory.take(pieces, n_sequences)


def _fill(inventory: _PieceInventory, pieces: Counter, gap: int) -> Counter | None:
    """Extend ``pieces`` to fill ``gap`` with the fewest pieces. If up to three cannot fill it, add one and retry."""
    while gap:
        for n_to_add in range(1, MAX_EXACT_FIT_PIECES + 1):
            if exact_fit := inventory.complete(pieces, gap, n_to_add):
                return exact_fit
        if not (
            filler_length := inventory.longest(gap // MAX_EXACT_FIT_PIECES, pieces)
        ):
            return None
        pieces = pieces + Counter([filler_length])
        gap = gap - filler_length
    return pieces
