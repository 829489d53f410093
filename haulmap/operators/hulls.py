"""Convex hulls of groups of points. Partial hulls merge into the exact hull, so groups can be any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from haulmap.functions.geometry import POINTS
from haulmap.operators.predicates import orientation
from haulmap.runtime.columns import (
    Columns,
    to_numpy_arrays,
    build_list_array,
    to_complex_keys,
    mark_run_starts,
)
from haulmap.runtime.tasks import map_whole_groups


def convex_hulls(points: DataFrame) -> DataFrame:
    """Compute ``group, n_points, hull`` from ``group, x, y``, ignoring duplicate points.

    ``hull`` is a closed counter-clockwise ring. It has fewer than four entries if and only if the
    group's points are collinear.
    """
    distinct = (
        points.select("group", "x", "y").distinct().selectExpr("*", "1L AS n_points")
    )
    vertices = distinct.sortWithinPartitions("group").mapInArrow(
        _partial_hulls, distinct.schema
    )
    return map_whole_groups(
        vertices,
        ["group"],
        _build_hull_rings,
        f"group bigint, n_points bigint, hull {POINTS}",
    )


def _partial_hulls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each group to its hull vertices, carrying a batch's last group over into the next batch."""
    carryover = []
    for batch in batches:
        rows, lower, upper, n_points = _monotone_chains(
            pa.Table.from_batches([*carryover, batch])
        )
        vertices = rows.take(np.union1d(lower, upper))
        group_starts = np.flatnonzero(
            mark_run_starts(*to_numpy_arrays(vertices, "group"))
        )
        counts = np.zeros(len(vertices), dtype=np.int64)
        counts[group_starts] = n_points
        vertices = vertices.set_column(3, vertices.field(3), pa.array(counts))
        yield from vertices.slice(0, group_starts[-1]).to_batches()
        carryover = vertices.slice(group_starts[-1]).to_batches()
    yield from carryover


def _build_hull_rings(corners: pa.Table) -> Columns:
    rows, lower, upper, n_points = _monotone_chains(corners)
    group, x, y = to_numpy_arrays(rows, "group", "x", "y")
    upper_reversed = upper[::-1][~mark_run_starts(group[upper[::-1]])]
    ring = np.concatenate([lower, upper_reversed])
    ring = ring[np.argsort(group[ring], kind="stable")]
    groups, lengths = np.unique(group[ring], return_counts=True)
    return {
        "group": groups,
        "n_points": n_points,
        "hull": build_list_array(lengths, {"x": x[ring], "y": y[ring]}),
    }


def _monotone_chains(
    rows: pa.Table,
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted rows, the indices of each group's lower and upper hull, and each group's point count."""
    rows = rows.take(np.lexsort(to_numpy_arrays(rows, "y", "x", "group")))
    group, x, y, n_points = to_numpy_arrays(rows, "group", "x", "y", "n_points")
    points, chains = to_complex_keys(x, y), []
    for turn in (1, -1):
        chain = np.arange(len(points))
        while True:
            inner = 1 + np.flatnonzero(group[chain[:-2]] == group[chain[2:]])
            non_convex_idx = inner[
                orientation(*(points[chain[inner + offset]] for offset in (-1, 0, 1)))
                != turn
            ]
            if not len(non_convex_idx):
                break
            chain = np.delete(chain, non_convex_idx)
        chains.append(chain)
    return (
        rows,
        *chains,
        np.add.reduceat(n_points, np.flatnonzero(mark_run_starts(group))),
    )
