"""Delaunay triangulation of many small groups within one task, or of very large groups across tasks.

Ties between cocircular points are broken by sort order, so the triangulation is unique and partial
results are consistent across tasks.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulmap.operators.predicates import in_circle, orientation
from haulmap.operators.spatial_blocks import SpatialBlocks
from haulmap.runtime.columns import (
    Columns,
    to_numpy_arrays,
    factorize_keys,
    to_complex_keys,
    mark_run_starts,
)
from haulmap.runtime.scratch import materialize
from haulmap.runtime.tasks import map_whole_groups

VERTEX_COLUMNS = ("x1", "y1", "x2", "y2", "x3", "y3")
# Each merge combines the 16 cells that lie this many levels below their common ancestor.
LEVELS_PER_MERGE = 4


def merge_schedule(layout: SpatialBlocks) -> list[int]:
    """Return the depths at which cells are processed, from the leaves up to the whole plane at depth 0."""
    return [*range(layout.depth, 0, -LEVELS_PER_MERGE), 0]


def merge_task_count(layout: SpatialBlocks, depth: int, n_groups: int) -> int:
    """Return a task count high enough that the cells of all groups at ``depth`` rarely share a hash partition."""
    return min(4 * n_groups << depth, max(layout.n_blocks, 4 * n_groups))


def triangulate_in_blocks(
    points: DataFrame, layout: SpatialBlocks, n_groups: int
) -> DataFrame:
    """Triangulate each group of distinct ``group, x, y`` block by block (Funke and Sanders, 2017).

    A triangle whose circumcircle lies inside its cell is final. Only the remaining triangles and the
    cell's hull points are retriangulated at the next level with those of the neighbouring cells.

    Returns ``group``, a unique ``triangle`` ID, the counter-clockwise ``VERTEX_COLUMNS``, the squared
    circumradius ``radius2`` and the ``cell`` in which the triangle became final.
    """
    columns = ", ".join(f"{name} double" for name in (*VERTEX_COLUMNS, "radius2"))
    schema = f"group bigint, cell int, final boolean, {columns}"
    # Encode a single point as a degenerate triangle with three identical vertices.
    vertex_exprs = [col(name[0]).alias(name) for name in VERTEX_COLUMNS]
    pending = points.select(
        "group", (layout.block() + layout.n_blocks).alias("cell"), *vertex_exprs
    )
    final_dfs, child_depth = [], layout.depth
    for depth in merge_schedule(layout):
        rows = pending.selectExpr(
            "group",
            "cell AS child",
            f"shiftright(cell, {child_depth - depth}) AS cell",
            *VERTEX_COLUMNS,
        )
        task_fn = partial(
            _triangulate_cells, bounds=layout.bounds(), merging=depth < layout.depth
        )
        triangles = map_whole_groups(
            rows,
            ["group", "cell"],
            task_fn,
            schema,
            n_tasks=merge_task_count(layout, depth, n_groups),
        )
        triangles = materialize(
            triangles.selectExpr(
                "*", f"monotonically_increasing_id() * 32 + {depth} AS triangle"
            )
        )
        final_dfs.append(triangles.where("final").drop("final"))
        pending = triangles.where("NOT final")
        child_depth = depth
    return reduce(DataFrame.union, final_dfs)


def _triangulate_cells(
    rows: pa.Table, bounds: tuple[np.ndarray, np.ndarray], merging: bool
) -> Columns:
    group, cell, child = (
        np.tile(column, 3) for column in to_numpy_arrays(rows, "group", "cell", "child")
    )
    x = np.concatenate(to_numpy_arrays(rows, *VERTEX_COLUMNS[::2]))
    y = np.concatenate(to_numpy_arrays(rows, *VERTEX_COLUMNS[1::2]))
    input_vertex_ids, first_idx = factorize_keys(group, cell, x, y)
    points, group, cell, child = (
        to_complex_keys(x[first_idx], y[first_idx]),
        group[first_idx],
        cell[first_idx],
        child[first_idx],
    )
    triangles, hull_idx = triangulate(points, np.cumsum(mark_run_starts(group, cell)))
    if merging:
        # A triangle within one child cell is valid only if that child emitted it as pending; any other
        # just spans the region already covered by the child's final triangles.
        triangle_ids, _ = factorize_keys(
            *np.sort(np.hstack([triangles.T, input_vertex_ids.reshape(3, -1)]), axis=0)
        )
        in_input = np.isin(
            triangle_ids[: len(triangles)], triangle_ids[len(triangles) :]
        )
        triangles = triangles[in_input | (np.ptp(child[triangles], axis=1) > 0)]
    centre, radius2 = circumcircles(points[triangles])
    centre = np.column_stack([centre.real, centre.imag])
    padded_radius = np.sqrt(radius2)[:, None] * (1 + 1e-6)
    low, high = (bound[cell[triangles[:, 0]]] for bound in bounds)
    with np.errstate(invalid="ignore"):
        is_final = (
            (centre - padded_radius > low) & (centre + padded_radius < high)
        ).all(axis=1) | (cell[triangles[:, 0]] == 1)
    pending_hull_idx = hull_idx[cell[hull_idx] > 1]
    triangles = np.vstack([triangles, np.column_stack([pending_hull_idx] * 3)])
    return {
        "group": group[triangles[:, 0]],
        "cell": cell[triangles[:, 0]],
        "final": np.pad(is_final, (0, len(pending_hull_idx))),
        "radius2": np.pad(radius2, (0, len(pending_hull_idx))),
        **dict(zip(VERTEX_COLUMNS, points[triangles].view(float).T)),
    }


def circumcircles(vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each triangle's circumcentre and squared circumradius, computed from its best-conditioned vertex."""
    origin_idx = np.abs(
        np.roll(vertices, 1, axis=1) - np.roll(vertices, -1, axis=1)
    ).argmax(axis=1)
    origin, a, b = np.take_along_axis(
        vertices, (origin_idx[:, None] + np.arange(3)) % 3, axis=1
    ).T
    a, b = a - origin, b - origin
    with np.errstate(all="ignore"):
        a2, b2, c2 = (
            edge.real * edge.real + edge.imag * edge.imag for edge in (a, b, a - b)
        )
        cross = a.real * b.imag - a.imag * b.real
        return origin + 1j * (a * b2 - b * a2) / (2 * cross), a2 * b2 * c2 / (
            4 * cross * cross
        )


def triangulate(points: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the counter-clockwise triangles and hull indices of distinct points sorted by group, x, y.

    Each group's points form a monotone chain. Filling its concavities on both sides gives an initial
    triangulation, which edge flips then turn into the Delaunay triangulation (Lawson, 1977).
    """
    triangles = [np.zeros((0, 3), dtype=np.int64)]
    hull = []
    for turn in (1, -1):
        chain = np.arange(len(points))
        unchecked = chain
        while True:
            inner = unchecked[(unchecked > 0) & (unchecked < len(chain) - 1)]
            inner = inner[group[chain[inner - 1]] == group[chain[inner + 1]]]
            concave_idx = inner[
                orientation(*(points[chain[inner + offset]] for offset in (-1, 0, 1)))
                == turn
            ]
            if not len(concave_idx):
                break
            # In a run of consecutive concave vertices, only every other one can be removed in the same pass.
            run_start = np.maximum.accumulate(
                np.where(np.diff(concave_idx, prepend=-1) > 1, concave_idx, 0)
            )
            concave_idx = concave_idx[(concave_idx - run_start) % 2 == 0]
            triangles.append(chain[concave_idx[:, None] + [-turn, 0, turn]])
            chain, next_idx = np.delete(chain, concave_idx), concave_idx - np.arange(
                len(concave_idx)
            )
            unchecked = np.union1d(next_idx - 1, next_idx)
        hull.append(chain)
    return _flip_edges(points, np.vstack(triangles).ravel()).reshape(-1, 3), np.union1d(
        *hull
    )


def find_twin_edges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return the index of each half-edge's reverse edge, or -1 if it has none. Endpoints are vertex indices."""
    key = np.minimum(start, end) * (
        start.max(initial=0) + end.max(initial=0) + 1
    ) + np.maximum(start, end)
    order = np.argsort(key)
    second = np.flatnonzero(~mark_run_starts(key[order]))
    twin = np.full(len(start), -1)
    twin[order[second]], twin[order[second - 1]] = order[second - 1], order[second]
    return twin


def _flip_edges(points: np.ndarray, vertices: np.ndarray) -> np.ndarray:
    """Flip edges until all are Delaunay. Half-edge ``e`` starts at ``vertices[e]`` in triangle ``e // 3``."""
    edges = np.arange(len(vertices))
    next_edge = edges - edges % 3 + (edges + 1) % 3
    prev_edge = edges - edges % 3 + (edges + 2) % 3
    # A trailing sentinel absorbs reads and writes for edges with no twin (index -1).
    twin = np.append(find_twin_edges(vertices, vertices[next_edge]), -1)
    edge_remap = np.append(edges, -1)
    owner = np.empty(len(vertices), dtype=np.int64)
    rng = np.random.default_rng(0)
    unchecked = edges
    while len(unchecked):
        candidates = np.minimum(unchecked, twin[unchecked])
        candidates = candidates[candidates >= 0]
        owner[candidates] = np.arange(len(candidates))
        candidates = candidates[owner[candidates] == np.arange(len(candidates))]
        p = vertices[candidates]
        q = vertices[twin[candidates]]
        r = vertices[prev_edge[candidates]]
        s = vertices[prev_edge[twin[candidates]]]
        inside = in_circle(points[s], points[p], points[q], points[r])
        illegal_edges = rng.permutation(
            candidates[
                (inside > 0) | ((inside == 0) & (np.maximum(p, q) > np.maximum(r, s)))
            ]
        )
        # A triangle can take part in only one flip per pass; conflicts are resolved by last write wins.
        edge_pairs = np.column_stack([illegal_edges, twin[illegal_edges]])
        owner[edge_pairs.ravel() // 3] = np.repeat(illegal_edges, 2)
        can_flip = (owner[edge_pairs // 3] == illegal_edges[:, None]).all(axis=1)
        flipped = edge_pairs[can_flip].ravel()
        flipped_twins = edge_pairs[can_flip, ::-1].ravel()
        new_diagonals = prev_edge[flipped_twins]
        vertices[flipped], edge_remap[new_diagonals] = vertices[new_diagonals], flipped
        outer_twins = edge_remap[twin[new_diagonals]]
        twin[flipped], twin[outer_twins], twin[new_diagonals] = (
            outer_twins,
            flipped,
            prev_edge[flipped],
        )
        unchecked = np.concatenate(
            [edge_remap[illegal_edges[~can_flip]], flipped, next_edge[flipped]]
        )
        edge_remap[new_diagonals] = new_diagonals
    return vertices
