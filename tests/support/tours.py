"""Reference algorithms for validating and scoring tours."""

from itertools import groupby

import numpy as np

from tests.support.graphs import shortest_path_costs


def build_cost_matrix(graph: dict, nodes: list) -> np.ndarray:
    """Return the matrix of pairwise shortest-path costs between ``nodes``."""
    return np.array(
        [
            [costs[dst] for dst in nodes]
            for costs in (shortest_path_costs(graph, src) for src in nodes)
        ]
    )


def spanning_tree(cost: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total cost and node degrees of a minimum spanning tree, using Prim's algorithm."""
    total, degree = 0.0, np.zeros(len(cost))
    min_cost = cost[0].copy()
    parent = np.zeros(len(cost), dtype=int)
    unvisited = np.arange(len(cost)) > 0
    while unvisited.any():
        node = np.where(unvisited, min_cost, np.inf).argmin()
        total, unvisited[node] = total + min_cost[node], False
        degree[[node, parent[node]]] += 1
        parent[cost[node] < min_cost] = node
        min_cost = np.minimum(min_cost, cost[node])
    return total, degree


def tour_cost_lower_bound(cost: np.ndarray) -> float:
    """Return the optimal tour cost for up to 11 nodes, or the Held-Karp lower bound for larger inputs."""
    n_nodes = len(cost)
    if n_nodes <= 11:
        best = np.full((1 << n_nodes, n_nodes), np.inf)
        nodes = np.arange(n_nodes)
        best[1, 0] = 0
        for visited_mask in range(1, 1 << n_nodes, 2):
            unvisited = nodes[(visited_mask >> nodes) & 1 == 0]
            best[visited_mask | 1 << unvisited, unvisited] = (
                best[visited_mask][:, None] + cost[:, unvisited]
            ).min(axis=0)
        return (best[-1] + cost[0]).min()
    penalty = np.zeros(n_nodes)
    bound = 0.0
    step_size = spanning_tree(cost)[0] / n_nodes / 2
    for _ in range(150):
        penalised_cost = cost + penalty + penalty[:, None]
        tree_cost, degree = spanning_tree(penalised_cost[1:, 1:])
        nearest = np.argsort(penalised_cost[0, 1:])[:2]
        degree[nearest] += 1
        bound = max(
            bound, tree_cost + penalised_cost[0, 1:][nearest].sum() - 2 * penalty.sum()
        )
        penalty[1:] += step_size * (degree - 2)
        step_size *= 0.97
    return bound


def validate_and_score_tours(
    graph: dict, hops: list[tuple], stops: dict[int, set]
) -> float:
    """Validate sorted ``(depot, step, from_node, to_node, cost)`` rows and return total cost divided by its lower bound."""
    tours = {
        depot: list(depot_hops)
        for depot, depot_hops in groupby(hops, key=lambda hop: hop[0])
    }
    assert tours.keys() == stops.keys()
    total_cost = total_lower_bound = 0.0
    for depot, depot_hops in tours.items():
        _, steps, from_nodes, to_nodes, costs = map(list, zip(*depot_hops))
        assert steps == list(range(1, len(stops[depot]) + 2))
        assert (
            from_nodes == [depot, *to_nodes[:-1]]
            and to_nodes[-1] == depot
            and set(to_nodes[:-1]) == stops[depot]
        )
        cost_matrix = build_cost_matrix(graph, from_nodes)
        np.testing.assert_allclose(
            costs, np.roll(cost_matrix, -1, axis=1).diagonal(), rtol=1e-12, atol=1e-12
        )
        lower_bound = tour_cost_lower_bound(cost_matrix)
        assert sum(costs) <= 2 * lower_bound + 1e-9
        total_cost = total_cost + sum(costs)
        total_lower_bound = total_lower_bound + lower_bound
    return total_cost / total_lower_bound if total_lower_bound else 1.0
