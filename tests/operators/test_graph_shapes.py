import math
import random
from itertools import pairwise

import numpy as np
import pytest

from haulmap.operators.components import connected_components, mst_merge_weights
from haulmap.operators.network import Network, cheapest_links, open_roads
from haulmap.operators.pruning import contract_network
from haulmap.operators.shortest_paths import cheapest_sources
from haulmap.operators.transport import allocate_supply
from haulmap.operators.trees import subtree_totals, walk_to_roots
from tests.support import graphs
from tests.support.compare import rows
from tests.support.inputs import create_df, make_lattice


@pytest.mark.parametrize("n_rows", [None, 150])
def test_connected_components_of_long_path_star_and_random_edges(
    spark, task_rows, n_rows
):
    task_rows(n_rows)
    rng = random.Random(2)
    links = [
        *pairwise(rng.sample(range(300), 300)),
        *((700, leaf) for leaf in range(400, 600)),
        (900, 900),
    ]
    links += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(100)
    ]
    graph = graphs.neighbours([(0, a, b, 0.0) for a, b in links])
    expected = sorted(
        {
            (node, min(graphs.shortest_path_costs(graph, node)))
            for link in links
            for node in link
        }
    )
    actual = connected_components(
        create_df(spark, [(a, b, 0) for a, b in links], "a bigint, b bigint, area int")
    )
    assert rows(actual) == expected


def test_mst_merge_weights_match_kruskal(spark, task_rows):
    task_rows(60)
    edges = sorted(
        graphs.filter_usable_edges(make_lattice(12, seed=6, costs=range(50))[1]),
        key=lambda edge: edge[3],
    )
    components = {node: {node} for edge in edges for node in edge[1:3]}
    expected = []
    for _, a, b, weight in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
            expected.append((7, weight))
    links = create_df(
        spark,
        [(*edge, 7) for edge in edges],
        "area bigint, a bigint, b bigint, weight double, group bigint",
    )
    assert rows(mst_merge_weights(links)) == expected


def test_root_paths_and_subtree_totals_in_deep_forest(spark):
    rng = random.Random(3)
    parent = {
        node: rng.randrange(max(0, node - 3), node)
        for node in range(1, 60)
        if node != 45
    }

    def get_path_to_root(node):
        return [node, *get_path_to_root(parent[node])] if node in parent else [node]

    pointers = create_df(
        spark,
        [(1, *pointer) for pointer in parent.items()],
        "tree int, node bigint, parent bigint",
    )
    starts = create_df(
        spark,
        [(1, node, node) for node in (0, 7, 44, 59)],
        "tree int, node bigint, start bigint",
    )
    expected = [
        (start, step, node)
        for start in (0, 7, 44, 59)
        for step, node in enumerate(get_path_to_root(start))
    ]
    assert (
        rows(walk_to_roots(pointers, starts, ["tree"]), "start", "step", "node")
        == expected
    )

    nodes = create_df(
        spark,
        [(node, parent.get(node), node) for node in range(60)],
        "node bigint, parent bigint, n bigint",
    )
    expected = [
        (root, sum(node for node in range(60) if root in get_path_to_root(node)))
        for root in range(60)
    ]
    assert rows(subtree_totals(nodes, n="sum")) == expected


def contract_graph(graph: dict, protected: set) -> list:
    graph = {node: dict(neighbours) for node, neighbours in graph.items()}
    while dead_end := next(
        (node for node in graph if node not in protected and len(graph[node]) < 2), None
    ):
        for neighbour in graph.pop(dead_end):
            del graph[neighbour][dead_end]
    endpoints = {node for node in graph if node in protected or len(graph[node]) != 2}
    links = {}
    for start in endpoints:
        for node, cost in graph[start].items():
            previous = start
            while node not in endpoints:
                [(next_node, edge_cost)] = [
                    item for item in graph[node].items() if item[0] != previous
                ]
                previous, node, cost = node, next_node, cost + edge_cost
            if start < node:
                links[start, node] = min(cost, links.get((start, node), math.inf))
    return sorted((*pair, cost) for pair, cost in links.items())


def test_contraction_removes_dead_ends_loops_and_rings(spark, task_rows):
    task_rows(40)
    vertices, edges = make_lattice(14, seed=4, density=0.58)
    protected = {vertex[0] for vertex in vertices[::17]}
    ring = [1, 2, 3, 1]
    loop = [vertices[0][0], 4, 5, vertices[0][0]]
    edges += [
        (900 + n, a, b, 1.0)
        for n, (a, b) in enumerate([*pairwise(ring), *pairwise(loop)])
    ]
    contracted = contract_network(
        cheapest_links(open_roads(create_df(spark, edges, "road_edges"))),
        create_df(spark, [(node,) for node in (*protected, None)], "node bigint"),
        create_df(spark, vertices, "road_vertices"),
    )
    assert rows(contracted, "a", "b", "cost") == contract_graph(
        graphs.neighbours(edges), protected
    )


@pytest.mark.parametrize("n_rows", [None, 60, 15])
def test_allocation_respects_capacities_and_is_near_optimal(spark, task_rows, n_rows):
    task_rows(n_rows)
    vertices, edges = make_lattice(10, seed=5, costs=(2, 3, 4, 6), density=1)
    nodes = [vertex[0] for vertex in vertices]
    supply = dict.fromkeys(nodes[:45], 3) | {nodes[12]: 70}
    depots = nodes[3::7]
    capacity = 20
    plan = allocate_supply(
        Network.build(
            open_roads(create_df(spark, edges, "road_edges")),
            positions=create_df(spark, vertices, "road_vertices"),
        ),
        create_df(spark, supply.items(), "node bigint, units bigint"),
        create_df(
            spark,
            [(depot, capacity) for depot in depots],
            "node bigint, capacity bigint",
        ),
        tolerance=0.1,
    ).toPandas()

    path_costs = {
        depot: graphs.shortest_path_costs(graphs.neighbours(edges), depot)
        for depot in depots
    }
    assert plan.groupby("node").units.sum().to_dict() == supply
    assert plan.groupby("depot").units.sum().max() <= capacity
    assert plan.cost.tolist() == [
        path_costs[depot][node] for node, depot in zip(plan.node, plan.depot)
    ]
    cost_matrix = np.array(
        [[path_costs[depot][node] for depot in depots] for node in supply]
    )
    assert plan.units @ plan.cost <= 1.1 * graphs.min_transport_cost(
        cost_matrix, np.array([*supply.values()]), capacity
    )


def test_allocation_batches_searches_to_limit_label_count(spark, monkeypatch):
    searches = []

    def spy_cheapest_sources(network, sources, keep, wanted, n_batches=None):
        searches.append((keep, n_batches or 1))
        return cheapest_sources(network, sources, keep, wanted, n_batches=n_batches)

    monkeypatch.setattr(
        "haulmap.operators.transport.cheapest_sources", spy_cheapest_sources
    )
    plan = allocate_supply(
        Network.build(
            open_roads(
                create_df(spark, [(n, n, n + 1, 1.0) for n in range(50)], "road_edges")
            )
        ),
        create_df(
            spark, [(node, 1) for node in range(30)], "node bigint, units bigint"
        ),
        create_df(
            spark, [(node, 2) for node in range(30, 50)], "node bigint, capacity bigint"
        ),
        tolerance=1.0,
        max_width=4,
    ).toPandas()
    assert sorted(plan.node) == list(range(30))
    assert plan.groupby("depot").units.sum().max() == 2
    assert (plan.cost == plan.depot - plan.node).all()
    max_labels, max_batches = np.max(searches, axis=0)
    assert max_labels == 4 and max_batches > 1


def test_allocation_reassigns_nearer_supply_to_minimise_total_cost(spark):
    edges = [(1, 1, 10, 1.0), (2, 1, 20, 2.0), (3, 2, 10, 1.5)]
    plan = allocate_supply(
        Network.build(open_roads(create_df(spark, edges, "road_edges"))),
        create_df(spark, [(1, 5), (2, 5)], "node bigint, units bigint"),
        create_df(spark, [(10, 5), (20, 5)], "node bigint, capacity bigint"),
        tolerance=0.01,
    )
    assert rows(plan) == [(1, 20, 5, 2.0), (2, 10, 5, 1.5)]


def test_allocation_raises_when_optimality_gap_exceeds_tolerance(spark):
    with pytest.raises(RuntimeError, match="only a lower bound"):
        allocate_supply(
            Network.build(
                open_roads(
                    create_df(spark, [(1, 1, 10, 1.0), (2, 1, 20, 2.0)], "road_edges")
                )
            ),
            create_df(spark, [(1, 7)], "node bigint, units bigint"),
            create_df(spark, [(10, 5), (20, 5)], "node bigint, capacity bigint"),
            tolerance=-0.01,
        )
