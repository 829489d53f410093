"""Find the cut points that split a token stream into windows, using dynamic programming with a monotonic queue."""

from collections import deque
from dataclasses import dataclass

import numpy as np

from haulmap.llm.words import concat_ranges


@dataclass(frozen=True)
class CutRules:
    """Window limits and cut penalties. Penalties are in padding tokens; cuts between documents have no penalty.

    Attributes:
        capacity: maximum number of tokens per window.
        sentence_penalty: penalty for splitting a document at a sentence boundary.
        break_penalty: penalty for splitting a segment with no sentence boundary, such as a list or a table.
        longest_sentence: a segment may be split only if it has more tokens than this or than ``capacity``.
        breaks_per_window: number of evenly spaced candidate cut points per window length in such a segment.

    Raises:
        ValueError: if a penalty is negative, or if ``capacity`` or ``breaks_per_window`` is below 1.
    """

    capacity: int
    sentence_penalty: int = 16
    break_penalty: int = 64
    longest_sentence: int = 256
    breaks_per_window: int = 128

    def __post_init__(self):
        if (
            min(self.capacity, self.breaks_per_window) < 1
            or min(self.sentence_penalty, self.break_penalty) < 0
        ):
            raise ValueError(f"no windows can be cut by {self}")

    def boundaries(
        self, document_ends: np.ndarray, is_sentence_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate cut points as token offsets, along with their penalties."""
        is_end = is_sentence_end.copy()
        is_end[document_ends - 1] = True
        offsets = np.flatnonzero(is_end) + 1
        penalties = np.full(len(offsets), self.sentence_penalty)
        penalties[np.searchsorted(offsets, document_ends)] = 0

        lengths = np.diff(offsets, prepend=0)
        step = max(1, self.capacity // self.breaks_per_window)
        oversized = np.flatnonzero(lengths > min(self.longest_sentence, self.capacity))
        n_breaks = (lengths[oversized] - 1) // step
        sentence = np.repeat(oversized, n_breaks)
        breaks = (
            offsets[sentence]
            - lengths[sentence]
            + step * concat_ranges(np.ones_like(n_breaks), n_breaks)
        )
        return np.insert(offsets, sentence, breaks), np.insert(
            penalties, sentence, self.break_penalty
        )


def find_optimal_cuts(
    offsets: np.ndarray, penalties: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the subset of ``offsets``, always including the last, that minimises total padding plus ``penalties``.

    Offsets must ascend in steps of at most ``capacity``. Every window is padded to capacity, so the cost at an
    offset is the minimum cost within the preceding ``capacity`` tokens, plus one window and its own penalty. The
    monotonic queue holds the reachable offsets not dominated by a later one, in increasing order of cost. Each is
    pushed and popped at most once, so the running time is linear. Ties go to the later cut.
    """
    queue, backpointers = deque([(0, 0, -1)]), []
    for index, (offset, cut_cost) in enumerate(
        zip(offsets.tolist(), (penalties + capacity).tolist())
    ):
        while queue[0][1] < offset - capacity:
            queue.popleft()
        cost, _, best_index = queue[0]
        cost += cut_cost
        backpointers.append(best_index)
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, offset, index))
    cut_indices = [len(offsets) - 1]
    while cut_indices[-1] >= 0:
        cut_indices.append(backpointers[cut_indices[-1]])
    return offsets[cut_indices[-2::-1]]
