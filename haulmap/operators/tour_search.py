"""Executor-side local search that optimises the stop order within one bounded tour segment."""

from collections import deque

import numpy as np

# Number of nearest neighbours per stop to consider as candidates for a new edge.
N_CANDIDATES = 8
# Number of alternative exchanges to explore at each depth. The tuple's length is the maximum search depth.
SEARCH_BREADTH = (5, 3, 2, 1, 1, 1, 1, 1, 1, 1)
# Gains below this fraction of the maximum edge cost are treated as rounding error.
ROUNDING_TOLERANCE = 1e-12
# Number of cost matrix rows to process at a time, chosen to fit in the CPU cache.
ROW_BATCH_SIZE = 64

Hops = frozenset[tuple[int, int]]


def build_cost_matrix(
    order: np.ndarray, a: np.ndarray, b: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return all-pairs shortest-path costs between entries of ``order`` over the undirected edges ``a, b, cost``."""
    nodes = np.unique(order)
    matrix = np.full((len(nodes), len(nodes)), np.inf)
    np.minimum.at(matrix, (nodes.searchsorted(a), nodes.searchsorted(b)), cost)
    matrix = np.minimum(matrix, matrix.T)
    np.fill_diagonal(matrix, 0)
    for via in range(len(nodes)):
        reachable = np.flatnonzero(matrix[via] < np.inf)
        for rows in np.array_split(reachable, len(reachable) // ROW_BATCH_SIZE + 1):
            matrix[rows] = np.minimum(
                matrix[rows], matrix[via, rows, None] + matrix[via]
            )
    indices = nodes.searchsorted(order)
    return matrix[np.ix_(indices, indices)]


def optimise_order(cost: np.ndarray) -> np.ndarray:
    """Return a low-cost permutation of the rows of the finite matrix ``cost``, with the first and last fixed.

    The result costs no more than the input order or a preorder traversal of a minimum spanning tree.
    """
    candidates = np.arange(len(cost)), np.append(
        _mst_preorder(cost[:-1, :-1]), len(cost) - 1
    )
    initial_order = min(candidates, key=lambda order: cost[order[:-1], order[1:]].sum())
    return np.array(_LinKernighanSearch(cost).improve(initial_order.tolist()))


def _mst_preorder(cost: np.ndarray) -> np.ndarray:
    """Run Prim's algorithm from row 0, inserting each node right after its parent to get a depth-first order."""
    order = [0][: len(cost)]
    parent = np.zeros(len(cost), dtype=int)
    unvisited = np.arange(1, len(cost))
    while len(unvisited):
        node = unvisited[cost[parent[unvisited], unvisited].argmin()]
        order.insert(order.index(parent[node]) + 1, int(node))
        unvisited = unvisited[unvisited != node]
        parent[
            unvisited[cost[node, unvisited] < cost[parent[unvisited], unvisited]]
        ] = node
    return np.array(order, dtype=int)


class _LinKernighanSearch:
    """Edge-exchange local search (Lin and Kernighan, 1973) on a cycle whose last-to-first edge is fixed."""

    def __init__(self, cost: np.ndarray):
        nearest = np.argsort(cost, kind="stable")[:, : N_CANDIDATES + 1].tolist()
        self.near = [
            [node for node in neighbours if node != stop]
            for stop, neighbours in enumerate(nearest)
        ]
        self.cost = cost.tolist()
        self.least_gain = ROUNDING_TOLERANCE * float(cost.max())

    def improve(self, cycle: list[int]) -> list[int]:
        """Apply edge exchanges until none improves the tour. A stop is requeued only when one of its edges changes."""
        first, last = cycle[0], cycle[-1]
        fixed = frozenset({(first, last), (last, first)})
        queue = deque(cycle)
        queued = set(cycle)
        while queue:
            queued.remove(stop := queue.popleft())
            for path in _paths_from(cycle, stop):
                if (stop, path[-1]) not in fixed and (
                    result := self._chain(path, self.cost[stop][path[-1]], fixed, 0)
                ):
                    cycle, new_fixed = result
                    affected_stops = sorted(
                        {cycle[0], cycle[-1], *(end for end, _ in new_fixed)} - queued
                    )
                    queue.extend(affected_stops)
                    queued.update(affected_stops)
                    break
        return next(path for path in _paths_from(cycle, first) if path[-1] == last)

    def _chain(
        self, path: list[int], gain: float, fixed: Hops, depth: int
    ) -> tuple[list[int], Hops] | None:
        """Recursively search for a sequence of exchanges that lowers the cost of the closed tour.

        Each exchange connects the end of ``path`` to a neighbour, whose successor becomes the new endpoint.
        """
        cost, endpoint, moves = self.cost, path[-1], []
        for neighbour in self.near[endpoint]:
            if (partial_gain := gain - cost[endpoint][neighbour]) <= self.least_gain:
                break
            idx = path.index(neighbour)
            if (successor := path[idx + 1]) != endpoint and (
                neighbour,
                successor,
            ) not in fixed:
                moves.append(
                    (partial_gain + cost[neighbour][successor], idx, neighbour)
                )
        for gain, idx, neighbour in sorted(moves, reverse=True)[
            : SEARCH_BREADTH[depth]
        ]:
            new_path = path[: idx + 1] + path[:idx:-1]
            new_fixed = fixed | {(endpoint, neighbour), (neighbour, endpoint)}
            if gain - cost[new_path[-1]][new_path[0]] > self.least_gain:
                return new_path, new_fixed
            if depth + 1 < len(SEARCH_BREADTH) and (
                result := self._chain(new_path, gain, new_fixed, depth + 1)
            ):
                return result
        return None


def _paths_from(cycle: list[int], stop: int) -> tuple[list[int], list[int]]:
    """Return the forward and reverse traversals of ``cycle`` starting at ``stop``."""
    idx = cycle.index(stop)
    forward = cycle[idx:] + cycle[:idx]
    return forward, [stop] + forward[:0:-1]
