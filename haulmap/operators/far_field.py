"""Executor-side step of unbounded inverse distance weighting: apply one partition of samples to all cells.

Direct evaluation costs O(samples * cells). Beyond its neighbouring boxes, however, the samples in a
square box can be approximated by a fixed number of proxy sources on a Chebyshev grid within it
(Fong and Darve, 2009). Each cell therefore evaluates near-field samples directly, and all others through
the proxy sources of boxes that double in size with distance. Each additional grid point per axis divides
the error by about six: 6 points keep it under 0.1 percent, and 16 leave only rounding error.
"""

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from haulmap.operators.grid import Extent
from haulmap.runtime.columns import runs

# A sample whose smoothed squared distance is below this is treated as coincident with the cell centre.
COINCIDENT_TOLERANCE = 1e-13
# Number of cell-sample pairs per array operation, small enough to fit in the CPU cache.
_PAIR_BATCH_SIZE = 60_000


class _Sources(NamedTuple):
    x: np.ndarray
    y: np.ndarray
    # Two columns: the number of samples that a source represents, and the sum of their values.
    load: np.ndarray


class BoxLayout:
    """A hierarchy of square boxes covering ``extents``, about ``side`` wide at level 0 and doubling at each level."""

    def __init__(self, side: float, *extents: Extent):
        self.x0 = min(extent.xmin for extent in extents)
        self.y0 = min(extent.ymin for extent in extents)
        self.side = max(side, 2 * math.sqrt(COINCIDENT_TOLERANCE))
        span = max(
            max(extent.xmax - self.x0, extent.ymax - self.y0) for extent in extents
        )
        self.n_levels = int(span / self.side).bit_length()


class WeightSums:
    """Accumulator of sample weights and weighted values for the grid of cells centred on ``xs`` by ``ys``."""

    def __init__(
        self,
        xs: np.ndarray,
        ys: np.ndarray,
        boxes: BoxLayout,
        order: int,
        power: float,
        smoothing: float,
    ):
        self.boxes = boxes
        self.power = power
        self.smoothing = smoothing
        self.xs, self.ys = xs, ys
        self.weighted, self.coincident = np.zeros((2, len(ys), len(xs), 2))
        self.knots = np.cos(np.pi * (np.arange(order) + 0.5) / order)
        self.to_knots = np.linalg.inv(
            np.polynomial.chebyshev.chebvander(self.knots, order - 1)
        )
        self.sources: dict[tuple[int, int], list[_Sources]] = defaultdict(list)

    def add(self, x: np.ndarray, y: np.ndarray, value: np.ndarray) -> None:
        """Accumulate a sample batch's near-field contributions and store its proxy sources for the far field."""
        column = (x - self.boxes.x0) // self.boxes.side
        row = (y - self.boxes.y0) // self.boxes.side
        order = np.lexsort([row, column])
        for run in runs(column[order], row[order]):
            sample_idx = order[run]
            box = int(column[sample_idx[0]]), int(row[sample_idx[0]])
            samples = _Sources(
                x[sample_idx],
                y[sample_idx],
                np.column_stack([np.ones(len(sample_idx)), value[sample_idx]]),
            )
            self._weigh(samples, *self._around(box, 0), may_coincide=True)
            self.sources[box] = [self._condense([*self.sources[box], samples], box, 0)]

    def finish(self) -> None:
        """Add each box's far-field contribution to the cells in its parent's neighbourhood but outside its own."""
        for level in range(self.boxes.n_levels):
            parents = defaultdict(list)
            for box, parts in self.sources.items():
                parent = (box[0] // 2, box[1] // 2)
                sources = self._condense(parts, box, level)
                parents[parent].append(sources)
                (near_i, near_j), (parent_i, parent_j) = self._around(
                    box, level
                ), self._around(parent, level + 1)
                self._weigh(sources, parent_i, slice(parent_j.start, near_j.start))
                self._weigh(sources, parent_i, slice(near_j.stop, parent_j.stop))
                self._weigh(sources, slice(parent_i.start, near_i.start), near_j)
                self._weigh(sources, slice(near_i.stop, parent_i.stop), near_j)
            self.sources = parents

    def _around(self, box: tuple[int, int], level: int) -> list[slice]:
        """Return the column and row slices of the cells in a box and its eight neighbours."""
        side = self.boxes.side * 2**level
        axes = zip((self.xs, self.ys), (self.boxes.x0, self.boxes.y0), box)
        return [
            slice(*axis.searchsorted([start + (n - 1) * side, start + (n + 2) * side]))
            for axis, start, n in axes
        ]

    def _condense(
        self, parts: list[_Sources], box: tuple[int, int], level: int
    ) -> _Sources:
        """Concatenate a box's sources, replacing them with proxy sources if that reduces their number."""
        sources = _Sources(*map(np.concatenate, zip(*parts)))
        order = len(self.knots)
        if len(sources.x) <= order * order:
            return sources
        half_side = self.boxes.side * 2**level / 2
        mid_x = self.boxes.x0 + (2 * box[0] + 1) * half_side
        mid_y = self.boxes.y0 + (2 * box[1] + 1) * half_side
        basis_x, basis_y = (
            np.polynomial.chebyshev.chebvander(offset / half_side, order - 1)
            @ self.to_knots
            for offset in (sources.x - mid_x, sources.y - mid_y)
        )
        load = np.column_stack(
            [((basis_x.T * column) @ basis_y).ravel() for column in sources.load.T]
        )
        return _Sources(
            np.repeat(mid_x + half_side * self.knots, order),
            np.tile(mid_y + half_side * self.knots, order),
            load,
        )

    def _weigh(
        self, sources: _Sources, columns: slice, rows: slice, may_coincide: bool = False
    ) -> None:
        dx2 = (self.xs[columns, None] - sources.x) ** 2 + self.smoothing**2
        if not dx2.size:
            return
        may_coincide = may_coincide and dx2.min() < COINCIDENT_TOLERANCE
        rows_per_batch = max(1, _PAIR_BATCH_SIZE // dx2.size)
        for start in range(rows.start, rows.stop, rows_per_batch):
            batch_rows = slice(start, min(start + rows_per_batch, rows.stop))
            distance2 = dx2 + (self.ys[batch_rows, None, None] - sources.y) ** 2
            if may_coincide:
                is_coincident = distance2 < COINCIDENT_TOLERANCE
                self.coincident[batch_rows, columns] += is_coincident @ sources.load
                distance2[is_coincident] = np.inf
            weight = (
                np.reciprocal(distance2, out=distance2)
                if self.power == 2
                else distance2 ** (-self.power / 2)
            )
            self.weighted[batch_rows, columns] += weight @ sources.load
