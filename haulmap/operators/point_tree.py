"""The executor-side step of the nearest-neighbour join: a k-d tree with vectorized batch queries."""

import math
from dataclasses import dataclass

import numpy as np

from haulmap.runtime.columns import to_complex_keys

# Large enough to amortize the overhead of each array operation, and small enough to fit in the CPU cache.
_QUERY_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Ellipse:
    """A search area, boundary included. ``angle`` rotates the first axis counter-clockwise, in degrees."""

    radius1: float
    radius2: float
    angle: float = 0.0

    def __post_init__(self):
        if not (self.radius1 > 0 and self.radius2 > 0):
            raise ValueError("both radii of a search area must be positive")

    @classmethod
    def circle(cls, radius: float) -> "Ellipse":
        """Create a circular search area with the given ``radius``."""
        return cls(radius, radius)

    @property
    def reach(self) -> float:
        """The length of the semi-major axis."""
        return max(self.radius1, self.radius2)

    def contains(self, dx, dy):
        """Return whether the point at offset ``dx, dy`` lies in the area. Accepts NumPy arrays or Spark columns."""
        return self._within(*self._turned(dx, dy))

    def may_touch(
        self,
        dx: np.ndarray,
        dy: np.ndarray,
        half_width: np.ndarray,
        half_height: np.ndarray,
    ) -> np.ndarray:
        """Return whether the box centred at offset ``dx, dy`` may intersect the area, with no false negatives."""
        half_extents = np.abs(self._turned(half_width, 0)) + np.abs(
            self._turned(0, half_height)
        )
        return self._within(
            *np.maximum(
                np.abs(self._turned(dx, dy)) - half_extents - 1e-6 * self.reach, 0
            )
        )

    def _turned(self, dx, dy):
        cos = math.cos(math.radians(self.angle))
        sin = math.sin(math.radians(self.angle))
        return dx * cos + dy * sin, dy * cos - dx * sin

    def _within(self, u, v):
        u, v = u * self.radius2, v * self.radius1
        return u * u + v * v <= (self.radius1 * self.radius2) ** 2


UNBOUNDED_AREA = Ellipse.circle(math.inf)


def squared_box_distance(x: np.ndarray, y: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Return squared distances from points to boxes, given as rows ``xmin, ymin, xmax, ymax``."""
    dx = np.maximum(np.maximum(boxes[0] - x, x - boxes[2]), 0)
    dy = np.maximum(np.maximum(boxes[1] - y, y - boxes[3]), 0)
    return dx * dx + dy * dy


class PointTree:
    """A complete k-d tree over one or more points. Distance ties are broken by input index."""

    def __init__(
        self,
        x: np.ndarray,
        y: np.ndarray,
        leaf_size: int,
        owner: np.ndarray | None = None,
    ):
        self.x, self.y, self.owner = x, y, owner
        self.depth = max(0, math.ceil(math.log2(len(x) / leaf_size)))
        # Pad the leaves to equal size with duplicates of the first points; padding is never returned.
        indices = np.arange(math.ceil(len(x) / 2**self.depth) << self.depth)
        boxes, min_indices = [np.zeros((4, 1))], [[0]]
        for level in range(self.depth + 1):
            indices = indices.reshape(2**level, -1)
            xs, ys = x[indices % len(x)], y[indices % len(x)]
            box = np.array([xs.min(1), ys.min(1), xs.max(1), ys.max(1)])
            boxes.append(box)
            min_indices.append(indices.min(1))
            if level < self.depth:
                split_coords = np.where(
                    (box[2] - box[0] >= box[3] - box[1])[:, None], xs, ys
                )
                indices = np.take_along_axis(
                    indices, split_coords.argpartition(split_coords.shape[1] // 2, 1), 1
                )
        self.boxes = np.concatenate(boxes, axis=1)
        self.first = np.concatenate(min_indices)
        self.leaves = indices
        self.leaf_x = xs
        self.leaf_y = ys

    def nearest(
        self,
        x: np.ndarray,
        y: np.ndarray,
        k: int,
        area: Ellipse,
        owner: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find up to ``k`` nearest neighbours in ``area`` for each query, excluding points with the same ``owner``.

        Returns the neighbour count per query, then the neighbours' indices and squared distances, nearest first.
        """
        top_k = np.empty((len(x), k), dtype=complex)
        for start in range(0, len(x), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            top_k[batch] = self._walk(
                x[batch], y[batch], k, area, None if owner is None else owner[batch]
            )
        found = top_k.imag < len(self.x)
        return found.sum(1), top_k.imag[found].astype(np.int64), top_k.real[found]

    def _walk(
        self,
        x: np.ndarray,
        y: np.ndarray,
        k: int,
        area: Ellipse,
        owner: np.ndarray | None,
    ) -> np.ndarray:
        """Return the ``k`` smallest sort keys per query, using a lockstep depth-first search with a stack per query."""
        top_k = np.full((len(x), k), complex(area.reach**2, len(self.x)))
        stack_size = self.depth + 2
        stack = np.ones(len(x) * stack_size, dtype=np.int64)
        bounds = np.zeros(len(x) * stack_size, dtype=complex)
        active = np.arange(len(x))
        stack_top = active * stack_size
        while len(active):
            popped = stack_top[active]
            stack_top[active] = popped - 1
            can_improve = bounds[popped] < top_k[active, -1]
            query, node = active[can_improve], stack[popped[can_improve]]
            is_leaf = node >= len(self.leaves)
            if is_leaf.any():
                leaf_query = query[is_leaf]
                owners = None if owner is None else owner[leaf_query]
                candidates = self._scan(
                    node[is_leaf] - len(self.leaves),
                    x[leaf_query],
                    y[leaf_query],
                    area,
                    owners,
                )
                top_k[leaf_query] = np.sort(
                    np.hstack([top_k[leaf_query], candidates]), axis=1
                )[:, :k]
            query, left = query[~is_leaf], 2 * node[~is_leaf]
            left_bound, right_bound = (
                self._promise(child, x[query], y[query], area)
                for child in (left, left + 1)
            )
            left_first = left_bound <= right_bound
            new_top = stack_top[query] + 2
            stack[new_top - 1], stack[new_top] = left + left_first, left + ~left_first
            bounds[new_top - 1] = np.where(left_first, right_bound, left_bound)
            bounds[new_top] = np.where(left_first, left_bound, right_bound)
            stack_top[query] = new_top
            active = active[stack_top[active] >= active * stack_size]
        return top_k

    def _promise(
        self, node: np.ndarray, x: np.ndarray, y: np.ndarray, area: Ellipse
    ) -> np.ndarray:
        """Return a lower bound on the sort key of any point in the subtree rooted at ``node``."""
        box = [coords[node] for coords in self.boxes]
        squared_distance = squared_box_distance(x, y, box)
        if area.radius1 != area.radius2:
            half_width = (box[2] - box[0]) / 2
            half_height = (box[3] - box[1]) / 2
            dx = box[0] + half_width - x
            dy = box[1] + half_height - y
            squared_distance[~area.may_touch(dx, dy, half_width, half_height)] = np.inf
        return to_complex_keys(squared_distance, self.first[node])

    def _scan(
        self, leaf: np.ndarray, x: np.ndarray, y: np.ndarray, area: Ellipse, owner
    ) -> np.ndarray:
        """Return the (squared distance, index) sort keys for each query's leaf. Excluded points sort last."""
        indices = self.leaves[leaf]
        dx = self.leaf_x[leaf] - x[:, None]
        dy = self.leaf_y[leaf] - y[:, None]
        excluded = indices >= len(self.x)
        if area.radius1 != area.radius2:
            excluded |= ~area.contains(dx, dy)
        if owner is not None:
            excluded |= self.owner[indices % len(self.x)] == owner[:, None]
        sort_keys = to_complex_keys(dx * dx + dy * dy, indices)
        sort_keys[excluded] = complex(np.inf, np.inf)
        return sort_keys
