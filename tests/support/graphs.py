"""Reference graph algorithms for validating the distributed implementations."""

import heapq
import math
from collections import defaultdict

import numpy as np


def filter_usable_edges(edges: list) -> list:
    """Return the ``(edge_id, a, b, cost)`` tuples with no nulls and a finite, non-negative cost."""
    return [
        edge[:4] for edge in edges if None not in edge[:4] and 0 <= edge[3] < math.inf
    ]


def neighbours(edges: list) -> dict:
    """Build an undirected adjacency map of ``node -> neighbour -> minimum edge cost``."""
    graph = defaultdict(dict)
    for _, a, b, cost in filter_usable_edges(edges):
        if a != b:
            graph[a][b] = graph[b][a] = min(cost, graph[a].get(b, math.inf))
    return dict(graph)


def find_best_paths(graph: dict, source: int) -> dict:
    """Return ``node -> (cost, path)`` using Dijkstra's algorithm, breaking ties by hop count, then node IDs."""
    best, queue = {}, [(0.0, 1, (source,))]
    while queue:
        cost, length, path = heapq.heappop(queue)
        if path[-1] not in best:
            best[path[-1]] = cost, path
            for node, edge_cost in graph.get(path[-1], {}).items():
                heapq.heappush(queue, (cost + edge_cost, length + 1, (*path, node)))
    return best


def shortest_path_costs(graph: dict, source: int) -> dict:
    """Return the shortest-path cost from ``source`` to each reachable node."""
    return {node: cost for node, (cost, _) in find_best_paths(graph, source).items()}


def min_transport_cost(cost: np.ndarray, supply: np.ndarray, capacity: int) -> float:
    """Return the minimum cost of sending each row's ``supply`` to columns of equal ``capacity``, one unit at a time."""
    n_depots = cost.shape[1]
    flow = np.zeros(cost.shape, dtype=int)
    for row in np.repeat(np.arange(len(supply)), supply):
        reassign_cost = np.where(
            flow.T[:, :, None] > 0, cost[None] - cost.T[:, :, None], np.inf
        )
        dist = cost[row].copy()
        predecessor = np.full(n_depots, -1)
        while (
            (new_dist := dist[:, None] + reassign_cost.min(axis=1)).min(axis=0) < dist
        ).any():
            improved = new_dist.min(axis=0) < dist
            dist[improved], predecessor[improved] = (
                new_dist.min(axis=0)[improved],
                new_dist.argmin(axis=0)[improved],
            )
        depot = np.where(flow.sum(axis=0) < capacity, dist, np.inf).argmin()
        while predecessor[depot] >= 0:
            reassigned_row = reassign_cost[predecessor[depot], :, depot].argmin()
            flow[reassigned_row, depot] += 1
            depot = predecessor[depot]
            flow[reassigned_row, depot] -= 1
        flow[row, depot] += 1
    return float((flow * cost).sum())
