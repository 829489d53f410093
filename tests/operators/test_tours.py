import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from haulmap.jobs.hubs import hub_collection_tours
from haulmap.operators.components import label_components, spanning_forest
from haulmap.operators.network import Network, open_roads
from haulmap.operators.shortest_paths import pair_costs
from haulmap.operators.tour_search import optimise_order
from haulmap.operators.tours import neighbouring_stops, plan_tours
from haulmap.operators.tree_walks import preorder_traversal
from haulmap.plans.chain import SupplyChain
from haulmap.plans.collection import search_limits
from tests.support.compare import rows
from tests.support.graphs import shortest_path_costs, neighbours
from tests.support.inputs import (
    create_df,
    make_lattice,
    make_random_sites,
    write_inputs,
)
from tests.support.tours import (
    build_cost_matrix,
    validate_and_score_tours,
    tour_cost_lower_bound,
    spanning_tree,
)

STOP_SCHEMA = "depot bigint, node bigint"


def build_network(spark, edges, vertices=None) -> Network:
    positions = vertices and create_df(spark, vertices, "road_vertices")
    return Network.build(
        open_roads(create_df(spark, edges, "road_edges")), positions=positions
    )


def group_stops_by_depot(stops) -> dict[int, set]:
    grouped = defaultdict(set)
    for depot, node in stops:
        grouped[depot].add(node)
    return grouped


@pytest.mark.parametrize(
    "n_nodes, allowed", [(1, 1), (2, 1), (3, 1), (10, 1.01), (150, 1.06)]
)
def test_optimise_order_preserves_endpoints_and_is_near_optimal(n_nodes, allowed):
    total_cost = lower_bound = 0
    for seed in range(3):
        points = np.random.default_rng(seed).random((n_nodes, 2)) @ [1, 1j]
        points = np.append(points, points[0])
        cost = np.abs(points - points[:, None])
        order = optimise_order(cost)
        assert (order[0], order[-1], sorted(order)) == (
            0,
            n_nodes,
            list(range(n_nodes + 1)),
        )
        total_cost = total_cost + cost[order[:-1], order[1:]].sum()
        lower_bound = lower_bound + tour_cost_lower_bound(cost[:-1, :-1])
    assert total_cost <= allowed * lower_bound + 1e-9


def test_spanning_forest_connects_all_nodes_with_tied_weights_across_tasks(
    spark, task_rows
):
    task_rows(60)
    rng = random.Random(3)
    endpoints = sorted(
        {(n, n + 1) for n in range(49)}
        | {tuple(sorted(rng.sample(range(50), 2))) for _ in range(150)}
    )
    edges = [
        (a, b, float(rng.choice([1, 1, 2])), rng.randrange(9), a, b)
        for a, b in endpoints
    ]
    forest = rows(
        spanning_forest(
            create_df(
                spark,
                edges,
                "a int, b int, weight double, area int, one int, other int",
            )
        )
    )
    weights, src, dst = map(np.array, zip(*forest))
    cost = np.full((50, 50), np.inf)
    for a, b, weight, *_ in edges:
        cost[a, b] = cost[b, a] = weight
    assert (len(forest), weights.sum()) == (49, spanning_tree(cost)[0])
    assert not label_components(50, src, dst).any()


def test_preorder_traversal_follows_tree_paths_and_uses_each_edge_twice(
    spark, task_rows
):
    task_rows(150)
    rng = random.Random(5)
    parent_fns = {7: lambda node: node - 1, 8: lambda node: 0, 9: rng.randrange}
    edges = [
        (root, parent_fn(n), n, float(rng.randrange(4)), n)
        for root, parent_fn in parent_fns.items()
        for n in range(1, 60)
    ]
    traversals = rows(
        preorder_traversal(
            create_df(
                spark,
                edges,
                "root bigint, a bigint, b bigint, cost double, area bigint",
            )
        )
    )
    for root in parent_fns:
        tree = [edge for edge in edges if edge[0] == root]
        _, steps, nodes, costs = zip(*(step for step in traversals if step[0] == root))
        assert (steps, sorted(nodes), nodes[-1]) == (
            tuple(range(1, 61)),
            list(range(60)),
            root,
        )
        assert list(costs) == [
            shortest_path_costs(neighbours(tree), a)[b]
            for a, b in zip((root, *nodes), nodes)
        ]
        assert sum(costs) == 2 * sum(edge[3] for edge in tree)


def test_pair_costs_returns_exact_costs_only_for_pairs_within_bound(spark):
    network = build_network(
        spark,
        [
            (1, 1, 2, 0.0),
            (2, 2, 3, 0.1),
            (3, 3, 4, 0.2),
            (4, 1, 4, 9.0),
            (5, 8, 9, 1.0),
        ],
    )
    pairs = [
        (1, 2, 0.0),
        (1, 4, 0.3),
        (4, 1, 9.0),
        (2, 4, 0.29),
        (1, 9, 99.0),
        (1, 77, 99.0),
        (None, 1, 1.0),
    ]
    costs_df = pair_costs(
        network,
        create_df(spark, pairs, "origin bigint, destination bigint, bound double"),
    )
    expected_cost = pytest.approx(0.3, rel=1e-12)
    assert rows(costs_df, "origin", "destination", "cost") == [
        (1, 2, 0),
        (1, 4, expected_cost),
        (4, 1, expected_cost),
    ]


def test_long_tour_is_planned_in_segments_alongside_short_tours(spark):
    vertices, edges = make_lattice(18, seed=2, costs=(0, 2, 3, 4, 5, 7))
    graph, rng = neighbours(edges), random.Random(2)
    nodes = sorted(shortest_path_costs(graph, vertices[170][0]))
    stop_counts = {nodes[50]: 200, nodes[51]: 9, nodes[52]: 1}
    stops = [
        (depot, node)
        for depot, n in stop_counts.items()
        for node in rng.sample(nodes, n)
        if node != depot
    ]
    stops.append((nodes[50], nodes[51]))
    ignored = [stops[0], (nodes[50], nodes[50]), (None, nodes[0]), (nodes[53], None)]
    hops = plan_tours(
        build_network(spark, edges, vertices),
        create_df(spark, stops + ignored, STOP_SCHEMA),
        stretch=100,
    )
    assert (
        validate_and_score_tours(graph, rows(hops), group_stops_by_depot(stops)) <= 1.1
    )


def test_tour_visits_all_stops_on_zero_cost_edges(spark):
    edges = [(node, node, node + 1, 0.0) for node in range(1, 9)] + [(9, 9, 10, 2.5)]
    stops = [(10, node) for node in range(1, 10)]
    hops = rows(
        plan_tours(build_network(spark, edges), create_df(spark, stops, STOP_SCHEMA))
    )
    assert (
        validate_and_score_tours(neighbours(edges), hops, group_stops_by_depot(stops))
        == 1
    )


def test_rejects_unreachable_stop(spark):
    network = build_network(spark, [(1, 1, 2, 1.0), (2, 8, 9, 1.0)])
    with pytest.raises(ValueError, match="cannot be reached"):
        plan_tours(network, create_df(spark, [(1, 2), (1, 8), (1, 9)], STOP_SCHEMA))


def test_hub_tours_visit_all_assigned_farms_across_blocks(spark, task_rows, tmp_path):
    task_rows(150)
    vertices, edges = make_lattice(13, seed=4, costs=(0, 0.1, 0.7, 1, 2, 3.3))
    farms, facilities = make_random_sites(vertices, seed=4)
    farms.append((900, facilities[0][2]))
    data_dir = write_inputs(
        tmp_path,
        road_vertices=vertices,
        road_edges=edges,
        farms=farms,
        facilities=facilities,
    )
    graph = neighbours(edges)
    chain = SupplyChain.read(spark, data_dir)
    stops = group_stops_by_depot(rows(chain.routes, "hub_node", "farm_node"))
    assert len(stops) > 4

    stops_df = create_df(
        spark,
        [(hub, node) for hub, hub_stops in stops.items() for node in (hub, *hub_stops)],
        STOP_SCHEMA,
    )
    candidate_hops = rows(
        neighbouring_stops(chain.network, stops_df, search_limits(chain))
    )
    for hub, hub_stops in stops.items():
        stop_graph = neighbours([hop for hop in candidate_hops if hop[0] == hub])
        sparse_cost, full_cost = (
            spanning_tree(build_cost_matrix(g, [hub, *hub_stops]))[0]
            for g in (stop_graph, graph)
        )
        assert sparse_cost == pytest.approx(full_cost)

    tours_df = hub_collection_tours(spark, data_dir)
    n_farms = Counter(farm[1] for farm in farms)
    assert (
        validate_and_score_tours(
            graph,
            rows(tours_df, "hub_node", "step", "from_node", "to_node", "cost"),
            stops,
        )
        <= 1.05
    )
    for hub, node, n in rows(tours_df, "hub_node", "to_node", "n_farms"):
        assert n == (0 if node == hub else n_farms[node])


def test_hub_with_incomplete_supply_chain_has_no_tour(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        road_edges=[(1, 1, 2, 1.0)],
        farms=[(1, 1)],
        facilities=[(1, "hub", 2)],
    )
    assert hub_collection_tours(spark, data_dir).count() == 0
