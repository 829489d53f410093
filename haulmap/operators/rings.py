"""Assemble a region's directed boundary edges into a valid multipolygon."""

import cmath
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from haulmap.functions.geometry import MULTIPOLYGON
from haulmap.runtime.columns import (
    Columns,
    to_numpy_arrays,
    build_list_array,
    to_complex_keys,
    runs,
)
from haulmap.runtime.tasks import map_whole_groups

EDGE_COLUMNS = ("x1", "y1", "x2", "y2")


def polygonize(
    edges: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    """Build one multipolygon per region, returning ``*keys, geom``.

    ``edges`` must have integer ``keys`` and ``EDGE_COLUMNS``, with the region on the left of each edge.
    For each region, a task holds only the boundary that goes into its single output row.
    """

    def polygonize_regions(rows: pa.Table) -> Columns:
        regions = runs(*to_numpy_arrays(rows, *keys))
        start = to_complex_keys(*to_numpy_arrays(rows, *EDGE_COLUMNS[:2]))
        end = to_complex_keys(*to_numpy_arrays(rows, *EDGE_COLUMNS[2:]))
        first_rows = rows.take([region.start for region in regions])
        return {key: first_rows[key] for key in keys} | {
            "geom": build_multipolygons(start, end, regions)
        }

    schema = ", ".join([*(f"{key} bigint" for key in keys), f"geom {MULTIPOLYGON}"])
    return map_whole_groups(
        edges.select(*keys, *EDGE_COLUMNS),
        keys,
        polygonize_regions,
        schema,
        n_tasks=n_tasks,
    )


def build_multipolygons(
    start: np.ndarray, end: np.ndarray, regions: Sequence[slice]
) -> pa.Array:
    """Build one multipolygon per slice of edges, with counter-clockwise shells and clockwise holes."""
    multipolygons = [
        _assign_holes(list(_trace_rings(start[region], end[region])))
        for region in regions
    ]
    polygons = [polygon for multipolygon in multipolygons for polygon in multipolygon]
    rings = [ring for polygon in polygons for ring in polygon]
    vertices = np.concatenate([np.zeros(0, dtype=complex), *rings])
    column = {"x": vertices.real.copy(), "y": vertices.imag.copy()}
    for level in (rings, polygons, multipolygons):
        column = build_list_array([len(item) for item in level], column)
    return column


def _trace_rings(start: np.ndarray, end: np.ndarray) -> Iterator[np.ndarray]:
    """Yield simple closed rings, each starting at its lexicographically smallest vertex."""
    order = np.lexsort([end, start])
    starts = start[order].tolist()
    ends = end[order].tolist()
    outgoing_edges = defaultdict(list)
    for edge, vertex in enumerate(starts):
        outgoing_edges[vertex].append(edge)

    def find_next_edge(edge: int) -> int:
        # Where polygons share a vertex, the sharpest left turn stays on the same polygon. A vertex with no
        # outgoing edge can only result from rounding error, so fall back to the edge with the nearest start.
        vertex = ends[edge]
        direction = ends[edge] - starts[edge]
        candidates = outgoing_edges.get(vertex) or [
            int(np.abs(start[order] - vertex).argmin())
        ]
        if len(candidates) == 1:
            return candidates[0]
        return max(
            candidates,
            key=lambda candidate: cmath.phase((ends[candidate] - vertex) / direction),
        )

    visited = [False] * len(starts)
    for edge in range(len(starts)):
        walk = []
        while not visited[edge]:
            visited[edge] = True
            walk.append(starts[edge])
            edge = find_next_edge(edge)
        # Split the walk at repeated vertices, which occur where a hole touches the shell or another hole.
        path = {}
        for vertex in walk + walk[:1]:
            if vertex in path:
                ring = np.array(
                    [path.popitem()[0] for _ in range(len(path) - path[vertex])][::-1]
                )
                if len(ring) > 2:
                    yield np.concatenate(
                        [ring[ring.argmin() :], ring[: ring.argmin() + 1]]
                    )
            path[vertex] = len(path)


def _assign_holes(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Assign each hole to its smallest enclosing shell."""
    rings = sorted(
        rings, key=lambda ring: (ring[0].real, ring[0].imag, ring[1].real, ring[1].imag)
    )
    areas = [
        ((ring[:-1] - ring[0]).conj() * (ring[1:] - ring[0])).imag.sum()
        for ring in rings
    ]
    polygons = [
        [rings[index]]
        for index in np.argsort(areas, kind="stable")
        if areas[index] >= 0
    ]
    holes = [ring for ring, area in zip(rings, areas) if area < 0]
    if holes and polygons:
        boxes = np.array(
            [
                (s.real.min(), s.imag.min(), -s.real.max(), -s.imag.max())
                for (s,) in polygons
            ]
        )
        for hole in holes:
            point = (hole[0] + hole[1]) / 2
            candidates = np.flatnonzero(
                (boxes <= (point.real, point.imag, -point.real, -point.imag)).all(
                    axis=1
                )
            )
            shell_idx = next(
                (
                    index
                    for index in candidates
                    if _encloses_origin(polygons[index][0] - point)
                ),
                -1,
            )
            polygons[shell_idx].append(hole)
    return polygons[::-1]


def _encloses_origin(ring: np.ndarray) -> bool:
    """Return whether the ring has a nonzero winding number around the origin."""
    return abs(np.angle(ring[1:] * ring[:-1].conj()).sum()) > np.pi
