"""Partition the plane into rectangles with roughly equal row counts, regardless of spatial skew."""

from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from haulmap.functions.values import array_literal
from haulmap.runtime.columns import to_numpy_arrays

# Number of tree levels built from one sample, which caps the sample size at about 260,000 points.
LEVELS_AT_ONCE = 12
# Trees up to this depth are inlined in the query plan. Deeper trees are serialized to the tasks as arrays.
INLINE_DEPTH = 10
SAMPLE_PER_BLOCK = 64
MIN_SAMPLE = 2_000

_CUTS_SCHEMA = "cell bigint, axis bigint, cut double"


@dataclass(frozen=True)
class SpatialBlocks:
    """A complete k-d tree. Cell 1 covers the whole plane, and cell ``c`` splits into ``2c`` and ``2c + 1``.

    The leaves, cells ``n_blocks`` to ``2 * n_blocks - 1``, are the blocks, numbered from 0.
    """

    depth: int
    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame, n_points: int, n_blocks: int) -> "SpatialBlocks":
        """Build a tree with at least ``n_blocks`` leaves by splitting at sampled medians of ``x`` and ``y``.

        The top levels are built on the driver. Each leaf is then split further in a task, as often as needed.
        """
        depth = ceil(log2(n_blocks))
        axis = np.zeros(2**depth, dtype=int)
        cut = np.zeros(2**depth)
        for level in range(0, depth, LEVELS_AT_ONCE):
            n_levels = min(LEVELS_AT_ONCE, depth - level)
            fraction = min(
                1.0,
                max(MIN_SAMPLE, SAMPLE_PER_BLOCK << level + n_levels)
                / max(n_points, 1),
            )
            sample = points.select("x", "y").sample(fraction, seed=1)
            if level:
                leaf = cls(level, axis[: 2**level], cut[: 2**level]).block() + 2**level
                by_leaf = sample.withColumn("cell", leaf).groupBy("cell")
                splits = by_leaf.applyInArrow(
                    lambda group: _median_cuts(n_levels, group), _CUTS_SCHEMA
                ).toArrow()
            else:
                splits = _median_cuts(
                    n_levels, sample.withColumn("cell", lit(1)).toArrow()
                )
            cells, split_axes, split_values = to_numpy_arrays(
                splits, "cell", "axis", "cut"
            )
            axis[cells], cut[cells] = split_axes, split_values
        return cls(depth, axis, cut)

    @property
    def n_blocks(self) -> int:
        """The number of leaves."""
        return 2**self.depth

    def block(self, x: str = "x", y: str = "y") -> Column:
        """Return the ID of the block containing the point in columns ``x`` and ``y``."""
        if self.depth > INLINE_DEPTH:
            return arrow_udf(lambda x, y: self._descend(x, y), "int")(x, y)
        axis = array_literal(self.axis.tolist(), "int")
        cut = array_literal(self.cut.tolist(), "double")
        child_expr = f"2 * cell + int(if({axis}[cell] = 0, {x}, {y}) >= {cut}[cell])"
        leaf_expr = f"aggregate(array_repeat(0, {self.depth}), 1, (cell, level) -> {child_expr})"
        return expr(f"{leaf_expr} - {self.n_blocks}")

    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper corners of each cell's bounding box. Outer cells extend to infinity."""
        low = np.full((2 * self.n_blocks, 2), -np.inf)
        high = -low
        for level in range(self.depth):
            cells = np.arange(2**level, 2 ** (level + 1))
            for children in (2 * cells, 2 * cells + 1):
                low[children], high[children] = low[cells], high[cells]
            high[2 * cells, self.axis[cells]] = self.cut[cells]
            low[2 * cells + 1, self.axis[cells]] = self.cut[cells]
        return low, high

    def _descend(self, x: pa.Array, y: pa.Array) -> pa.Array:
        x, y, cell = (
            x.to_numpy(zero_copy_only=False),
            y.to_numpy(zero_copy_only=False),
            np.ones(len(x), np.int32),
        )
        for _ in range(self.depth):
            cell = 2 * cell + (np.where(self.axis[cell], y, x) >= self.cut[cell])
        return pa.array(cell - self.n_blocks)


def _median_cuts(n_levels: int, sample: pa.Table) -> pa.Table:
    """Return ``cell, axis, cut`` for ``n_levels`` starting at the sample's single ``cell``, skipping empty cells."""
    cells, x, y = to_numpy_arrays(sample, "cell", "x", "y")
    points_by_cell = {cell: np.column_stack([x, y]) for cell in cells[:1].tolist()}
    splits = []
    for _ in range(n_levels):
        parents, points_by_cell = points_by_cell, {}
        for cell, points in parents.items():
            p10, median, p90 = np.quantile(
                points, [0.1, 0.5, 0.9], axis=0, method="higher"
            )
            axis = np.argmax(p90 - p10)
            splits.append({"cell": cell, "axis": axis, "cut": median[axis]})
            is_upper = points[:, axis] >= median[axis]
            points_by_cell |= {
                2 * cell + side: points[is_upper == side]
                for side in (0, 1)
                if (is_upper == side).any()
            }
    return pa.Table.from_pylist(
        splits, pa.schema({"cell": pa.int64(), "axis": pa.int64(), "cut": pa.float64()})
    )
