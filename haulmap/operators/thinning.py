"""Simplify multipolygon rings within a distance tolerance (Imai and Iri, 1988)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from haulmap.functions.geometry import MULTIPOLYGON
from haulmap.runtime.columns import build_list_array, to_complex_keys

MIN_VERTICES = 3


def simplify_geometry(geom: Column | str, tolerance: float) -> Column:
    """Simplify ``geom`` to as few vertices as possible while preserving the first vertex of each ring.

    Each ring keeps at least three vertices in their original order, and each dropped vertex lies within
    ``tolerance`` of the segment that replaces it. Simplified rings may touch or cross.
    """

    def simplify_batch(geometries: pa.Array) -> pa.Array:
        polygons = geometries.flatten()
        rings = polygons.flatten()
        vertices = rings.flatten()
        lengths = rings.value_lengths().to_numpy()
        points = to_complex_keys(
            vertices.field("x").to_numpy(), vertices.field("y").to_numpy()
        )
        ring_ids = np.repeat(np.arange(len(rings)), lengths)
        keep_mask = _min_vertex_mask(
            *_find_shortcuts(points, ring_ids, tolerance), lengths
        )
        rings = build_list_array(
            np.bincount(ring_ids[keep_mask], minlength=len(rings)),
            vertices.filter(keep_mask),
        )
        return build_list_array(
            geometries.value_lengths().to_numpy(),
            build_list_array(polygons.value_lengths().to_numpy(), rings),
        )

    return arrow_udf(simplify_batch, MULTIPOLYGON)(geom)


def _find_shortcuts(
    points: np.ndarray, ring_ids: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of every vertex chain that can be replaced by a single segment.

    A vertex is within tolerance of a segment if and only if it is within tolerance of both rays along it
    (Chan and Chin, 1996).
    """
    last = len(points) - 1
    start, end = _ray_shortcuts(points, ring_ids, tolerance)
    rev_start, rev_end = _ray_shortcuts(points[::-1], ring_ids[::-1], tolerance)
    shortcut_keys = np.intersect1d(
        start * len(points) + end, (last - rev_end) * len(points) + last - rev_start
    )
    return np.divmod(shortcut_keys, max(1, len(points)))


def _ray_shortcuts(
    points: np.ndarray, ring_ids: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the vertex index pairs whose ray passes within ``tolerance`` of all skipped vertices.

    Narrows the wedge of feasible directions step by step, vectorized over all start vertices.
    """
    ring_ids = np.append(ring_ids, -1)
    start = np.arange(len(points))
    shortcuts = [np.zeros((2, 0), dtype=np.int64)]
    axis = np.zeros(len(points), dtype=complex)
    low = np.full(len(points), -np.inf)
    high = np.full(len(points), np.inf)
    step = 1
    while len(start := start[ring_ids[start + step] == ring_ids[start]]):
        offset = points[start + step] - points[start]
        exceeds_tolerance = np.abs(offset) > tolerance
        # Angles are measured relative to the first vertex that is far enough away to constrain the wedge.
        axis[start] = np.where(
            exceeds_tolerance & (axis[start] == 0), offset, axis[start]
        )
        angle = np.angle(offset * axis[start].conj())
        is_valid = (
            (low[start] <= angle)
            & (angle <= high[start])
            & ((offset != 0) | (axis[start] == 0))
        )
        shortcuts.append([start[is_valid], start[is_valid] + step])
        half_angle = np.full(len(start), np.inf)
        half_angle[exceeds_tolerance] = np.arcsin(
            tolerance / np.abs(offset[exceeds_tolerance])
        ) * (1 - 1e-9)
        low[start], high[start] = np.maximum(
            low[start], angle - half_angle
        ), np.minimum(high[start], angle + half_angle)
        start = start[low[start] <= high[start]]
        step = step + 1
    return np.hstack(shortcuts)


def _min_vertex_mask(
    start: np.ndarray, end: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a mask of the vertices on each ring's shortest path, using breadth-first search on all rings at once."""
    ring_ends = np.cumsum(lengths) - 1
    offsets = np.searchsorted(start, np.arange(lengths.sum() + 1))
    depths = np.zeros(lengths.sum(), dtype=np.int64)
    frontier, layers = ring_ends - lengths + 1, []
    while len(frontier):
        out_degree = offsets[frontier + 1] - offsets[frontier]
        edge_idx = np.arange(out_degree.sum()) + np.repeat(
            offsets[frontier + 1] - np.cumsum(out_degree), out_degree
        )
        edge_idx = edge_idx[depths[end[edge_idx]] == 0]
        frontier, first_idx = np.unique(end[edge_idx], return_index=True)
        layers.append((frontier, start[edge_idx[first_idx]]))
        if len(layers) >= MIN_VERTICES:
            depths[frontier] = len(layers)
    keep_mask = np.zeros(len(depths), dtype=bool)
    current = ring_ends[:0]
    for depth, (vertices, predecessors) in reversed(list(enumerate(layers, 1))):
        current = np.append(current, ring_ends[depths[ring_ends] == depth])
        keep_mask[current] = True
        current = predecessors[np.searchsorted(vertices, current)]
    keep_mask[current] = True
    return keep_mask
