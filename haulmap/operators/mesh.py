"""Executor-side alpha shape computation: select alpha for each triangle mesh and trace the resulting boundary."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from haulmap.operators.components import label_components
from haulmap.operators.delaunay import find_twin_edges
from haulmap.operators.rings import build_multipolygons
from haulmap.runtime.columns import to_complex_keys

# Tolerance factor for an auto-selected alpha, so triangles with equal circumradii are kept or dropped together.
ALPHA_SLACK = 1 + 1e-9


class Mesh:
    """A half-edge mesh of patches, where each patch is one triangle or several merged triangles.

    ``point`` and the sorted ``group`` are indexed by point; ``start``, ``end`` and ``patch`` by half-edge;
    ``radius2`` by patch.
    """

    def __init__(self, point, group, start, end, patch, radius2):
        self.point = point
        self.group = group
        self.n_groups = group[-1] + 1
        self.start = start
        self.end = end
        self.patch = patch
        self.radius2 = radius2
        self.opposite = find_twin_edges(start, end)
        self.patch_group = np.empty(len(radius2), dtype=np.int64)
        self.patch_group[patch] = group[start]

    def outline(self, alpha: float | None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each group's alpha, a mask of the patches in the alpha shape, and each group's multipolygon."""
        alphas = (
            self._smallest_alphas()
            if alpha is None
            else np.full(self.n_groups, float(alpha))
        )
        in_shape = (
            self.radius2
            <= (alphas * ALPHA_SLACK if alpha is None else alphas)[self.patch_group]
        )
        boundary = in_shape[self.patch] & (
            (self.opposite < 0) | ~in_shape[self.patch[self.opposite]]
        )
        boundary = np.flatnonzero(boundary)[np.argsort(self.start[boundary])]
        start = self.start[boundary]
        end = self.end[boundary]
        offsets = np.searchsorted(self.group[start], np.arange(self.n_groups + 1))
        group_slices = [slice(first, last) for first, last in pairwise(offsets)]
        return (
            alphas,
            in_shape,
            build_multipolygons(self.point[start], self.point[end], group_slices),
        )

    def _smallest_alphas(self) -> np.ndarray:
        """Return the smallest alpha per group that gives a connected shape covering all mesh vertices.

        Radii are scanned in ascending order because a connected shape can become disconnected as alpha grows.
        """
        min_radius2 = np.full(len(self.point), np.inf)
        lower_bound = np.zeros(self.n_groups)
        np.minimum.at(min_radius2, self.start, self.radius2[self.patch])
        np.maximum.at(lower_bound, self.group[self.start], min_radius2[self.start])
        added_at = to_complex_keys(
            self.patch_group, np.maximum(self.radius2, lower_bound[self.patch_group])
        )

        shared_edges = np.flatnonzero(self.opposite > np.arange(len(self.opposite)))
        a = self.patch[shared_edges]
        b = self.patch[self.opposite[shared_edges]]
        joined_at = np.maximum(added_at[a], added_at[b])
        at_lower_bound = joined_at.imag == lower_bound[self.patch_group[a]]
        root = label_components(len(added_at), a[at_lower_bound], b[at_lower_bound])
        added_at = np.sort(added_at[root == np.arange(len(root))])
        remaining = np.flatnonzero(~at_lower_bound)[
            np.argsort(joined_at[~at_lower_bound])
        ]
        merged_at = joined_at[
            remaining[_spanning_link_mask(root[a[remaining]], root[b[remaining]])]
        ]

        def count_events(events: np.ndarray) -> np.ndarray:
            stop = np.searchsorted(
                events,
                to_complex_keys(added_at.real, added_at.imag * ALPHA_SLACK),
                "right",
            )
            return stop - np.searchsorted(events.real, added_at.real)

        connected_at = added_at[count_events(added_at) - count_events(merged_at) == 1]
        alphas = np.full(self.n_groups, np.inf)
        np.minimum.at(alphas, connected_at.real.astype(np.int64), connected_at.imag)
        return alphas


def _spanning_link_mask(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find over the edges in order and return a mask of those that merge two components."""
    parent = {}

    def find(node: int) -> int:
        while node in parent:
            parent[node] = node = parent.get(parent[node], parent[node])
        return node

    is_spanning = np.zeros(len(a), dtype=bool)
    for edge, (root_a, root_b) in enumerate(
        zip(map(find, a.tolist()), map(find, b.tolist()))
    ):
        if root_a != root_b:
            parent[root_a], is_spanning[edge] = root_b, True
    return is_spanning
