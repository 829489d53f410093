"""Dual-tree variogram for dense samples, aggregating point pairs by bounding box (Gray and Moore, 2000).

The plane is partitioned into blocks with equal point counts. Each task traverses the k-d trees of one block, or of
the adjacent margins of two. When all pairs between two boxes fall into one lag bin, their count, squared distances and
squared differences are derived from the boxes' means and variances. Only boxes that straddle a bin boundary are split
further, so every pair is counted, but the cost grows with density to the power 1.5 instead of 2.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, rint

from haulmap.operators.point_tree import PointTree
from haulmap.operators.spatial_blocks import SpatialBlocks
from haulmap.runtime.columns import Columns, to_numpy_arrays, runs
from haulmap.runtime.scratch import materialize_and_count
from haulmap.runtime.tasks import map_whole_groups, task_count

LEAF_SIZE = 8
# Large enough to amortize the overhead of each array operation, and small enough to fit in the CPU cache.
BOX_PAIR_BATCH_SIZE = 2_048

_SUM_COLUMNS = ("n_pairs", "distance2", "difference2")


def dense_variogram(spots: DataFrame, lag: float, n_lags: int) -> DataFrame:
    """Compute ``lag_bin, n_pairs, rms_distance_m, semivariance`` over all pairs closer than ``lag * n_lags``.

    ``spots`` must have finite ``x, y, value`` at distinct positions. Empty lag bins are omitted. The distance is a
    root mean square, which unlike the arithmetic mean can be computed exactly without enumerating the pairs.
    """
    spots, n_samples = materialize_and_count(spots.select("x", "y", "value"))
    n_tasks = task_count(spots.sparkSession, 2 * n_samples)
    block_samples = spots.withColumn(
        "block", SpatialBlocks.fit(spots, n_samples, n_tasks).block()
    )
    schema = ", ".join(["lag_bin int", *(f"{name} double" for name in _SUM_COLUMNS)])
    task_fn = partial(_sum_block_pairs, lag=lag, n_lags=n_lags)
    sums = map_whole_groups(
        _replicate_to_block_pairs(block_samples, lag * n_lags),
        ["low", "high"],
        task_fn,
        schema,
        n_tasks=n_tasks,
    )
    return (
        sums.where("n_pairs > 0")
        .groupBy("lag_bin")
        .agg(
            expr("sum(bigint(n_pairs)) AS n_pairs"),
            expr("sqrt(sum(distance2) / sum(n_pairs)) AS rms_distance_m"),
            expr("sum(difference2) / sum(n_pairs) / 2 AS semivariance"),
        )
    )


def _replicate_to_block_pairs(block_samples: DataFrame, reach: float) -> DataFrame:
    """Emit each sample once for its own block and once per nearby block, keyed by the block pair ``low, high``."""
    # Cells are slightly wider than ``reach``, so that rounding never puts an in-range pair two cells apart.
    cell_samples = block_samples.withColumns(
        {"i": rint(col("x") / (1.01 * reach)), "j": rint(col("y") / (1.01 * reach))}
    )
    occupied_cells = cell_samples.select("block", "i", "j").distinct()
    neighbour_exprs = (
        f"explode(array({index} - 1, {index}, {index} + 1)) AS near_{index}"
        for index in "ij"
    )
    neighbour_cells = (
        occupied_cells.selectExpr("block", *neighbour_exprs)
        .toDF("other", "i", "j")
        .distinct()
    )
    replicated = cell_samples.join(
        occupied_cells.join(neighbour_cells, ["i", "j"]), ["block", "i", "j"]
    )
    return replicated.selectExpr(
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        *block_samples.columns,
    )


def _sum_block_pairs(spots: pa.Table, lag: float, n_lags: int) -> Columns:
    low, high, block = to_numpy_arrays(spots, "low", "high", "block")
    samples = np.array(to_numpy_arrays(spots, "x", "y", "value"))
    sums = np.zeros((len(_SUM_COLUMNS), n_lags))
    for pair_rows in runs(low, high):
        trees = [
            MomentTree(*samples[:, pair_rows][:, block[pair_rows] == block_id])
            for block_id in np.unique(block[pair_rows])
        ]
        sums += lag_sums(trees[0], trees[-1], lag, n_lags)
    return {"lag_bin": np.arange(n_lags)} | dict(zip(_SUM_COLUMNS, sums))


class _TreeLevel(NamedTuple):
    """Bounding boxes, sample counts, and means and variances of ``x, y, value`` for the nodes of one tree level."""

    boxes: np.ndarray
    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray


class MomentTree:
    """A complete k-d tree over one or more samples. Padding entries in the leaves have a weight of 0."""

    def __init__(self, x: np.ndarray, y: np.ndarray, value: np.ndarray):
        tree = PointTree(x, y, LEAF_SIZE)
        self.depth = tree.depth
        self.weights = (tree.leaves < len(x)).astype(float)
        self.samples = np.array([tree.leaf_x, tree.leaf_y, value[tree.leaves % len(x)]])
        self._levels = []
        for n_nodes in 2 ** np.arange(tree.depth + 1):
            weights = self.weights.reshape(n_nodes, -1)
            samples = self.samples.reshape(3, n_nodes, -1)
            normalized_weights = weights / np.maximum(weights.sum(1, keepdims=True), 1)
            means = (normalized_weights * samples).sum(2)
            variances = (normalized_weights * (samples - means[..., None]) ** 2).sum(2)
            self._levels.append(
                _TreeLevel(
                    tree.boxes[:, n_nodes : 2 * n_nodes],
                    weights.sum(1),
                    means,
                    variances,
                )
            )

    def level(self, step: int) -> _TreeLevel:
        """Return the level at depth ``step``, or the leaf level if the tree is shallower."""
        return self._levels[min(step, self.depth)]

    def below(self, step: int, nodes: np.ndarray) -> np.ndarray:
        """Return one row per node with its two children, or with the node itself if it is a leaf."""
        return 2 * nodes[:, None] + (0, 1) if step < self.depth else nodes[:, None]


def lag_sums(
    tree: MomentTree, other: MomentTree, lag: float, n_lags: int
) -> np.ndarray:
    """Sum pair counts, squared distances and squared differences per lag bin, between two trees or within one."""
    sums = np.zeros((len(_SUM_COLUMNS), n_lags + 1))
    root = np.zeros(1, dtype=int)

    def to_lag_bin(distance2: np.ndarray) -> np.ndarray:
        return np.minimum(np.sqrt(distance2) / lag, n_lags).astype(int)

    stack = [(0, root, root)]
    while stack:
        step, a, b = stack.pop()
        level_a = tree.level(step)
        level_b = other.level(step)
        min_bin, max_bin = map(
            to_lag_bin,
            _squared_distance_bounds(level_a.boxes[:, a], level_b.boxes[:, b]),
        )
        # Pairing a node with itself counts each of its point pairs twice.
        pair_weight = np.where((a == b) & (tree is other), 0.5, 1.0)

        in_one_bin = (min_bin == max_bin) & (min_bin < n_lags)
        p, q = a[in_one_bin], b[in_one_bin]
        dx2, dy2, dv2 = (
            (level_a.means[:, p] - level_b.means[:, q]) ** 2
            + level_a.variances[:, p]
            + level_b.variances[:, q]
        )
        _add(
            sums,
            min_bin[in_one_bin],
            pair_weight[in_one_bin] * level_a.counts[p] * level_b.counts[q],
            dx2 + dy2,
            dv2,
        )

        a, b, pair_weight = (array[min_bin != max_bin] for array in (a, b, pair_weight))
        if step >= max(tree.depth, other.depth):
            dx2, dy2, dv2 = (
                tree.samples[:, a, :, None] - other.samples[:, b, None, :]
            ) ** 2
            weights = (pair_weight[:, None] * tree.weights[a])[
                :, :, None
            ] * other.weights[b, None, :]
            _add(sums, to_lag_bin(distance2 := dx2 + dy2), weights, distance2, dv2)
            continue
        child_pairs = np.reshape(
            np.broadcast_arrays(
                tree.below(step, a)[:, :, None], other.below(step, b)[:, None]
            ),
            (2, -1),
        )
        if tree is other:
            child_pairs = child_pairs[:, child_pairs[0] <= child_pairs[1]]
        starts = range(0, child_pairs.shape[1], BOX_PAIR_BATCH_SIZE)
        stack += [
            (step + 1, *child_pairs[:, start : start + BOX_PAIR_BATCH_SIZE])
            for start in starts
        ]
    if tree is other:
        # Remove self-pairs, each of which was counted as half a pair.
        sums[0, 0] -= tree.weights.sum() / 2
    return sums[:, :n_lags]


def _squared_distance_bounds(
    boxes: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max squared distances between boxes. These bound every point pair even after rounding."""
    gap_after = other[:2] - boxes[2:]
    gap_before = boxes[:2] - other[2:]
    return (np.maximum(np.maximum(gap_after, gap_before), 0) ** 2).sum(0), (
        np.minimum(gap_after, gap_before) ** 2
    ).sum(0)


def _add(
    sums: np.ndarray, lags: np.ndarray, n_pairs: np.ndarray, *mean_squares: np.ndarray
) -> None:
    for row, terms in zip(
        sums, (n_pairs, *(n_pairs * mean_square for mean_square in mean_squares))
    ):
        row += np.bincount(lags.ravel(), terms.ravel(), len(row))
