"""Tests for routing rules on a small, manually verifiable network and on irregular lattices."""

from itertools import pairwise

import pytest
from pyspark.sql.functions import col
from haulmap.jobs import network, routes
from haulmap.plans.chain import SupplyChain
from haulmap.plans.routing import STAGES
from tests.support import graphs
from tests.support.compare import assert_same_table, rows, run_reference_sql
from tests.support.inputs import (
    create_df,
    make_lattice,
    make_random_sites,
    write_inputs,
)

# Edge 2 is parallel to edge 1 at a higher cost, 5 has zero cost, 9 is closed, 10 is disconnected and 11 is a self-loop.
EDGES = [
    (1, 1, 2, 2),
    (2, 2, 1, 9),
    (3, 3, 2, 3),
    (4, 3, 4, 3),
    (5, 1, 5, 0),
    (6, 4, 8, 1),
    (7, 8, 7, 4),
    (8, 7, 6, 5),
    (9, 2, 6, -1),
    (10, 10, 11, 1),
    (11, 6, 6, 1),
    (12, 9, 2, 4),
    (13, 9, 4, 5),
]
FARMS = [
    (101, 1),
    (102, 1),
    (103, 3),
    (104, 2),
    (105, 5),
    (106, 10),
    (107, 12),
    (108, 9),
    (109, None),
]
FACILITIES = [
    (201, "hub", 2),
    (202, "hub", 4),
    (203, "hub", 4),
    (204, "hub", 11),
    (301, "mill", 8),
    (401, "roaster", 7),
    (501, "exporter", 6),
]


@pytest.fixture
def by_hand(tmp_path):
    return write_inputs(tmp_path, road_edges=EDGES, farms=FARMS, facilities=FACILITIES)


def write_irregular_inputs(
    input_dir, seed: int, **options
) -> tuple[str, list, list, list]:
    vertices, edges = make_lattice(12, seed, **options)
    farms, facilities = make_random_sites(vertices, seed)
    submissions = [(n, "hub", None, x, y) for n, (_, x, y) in enumerate(vertices[::9])]
    tables = {
        "road_vertices": vertices,
        "road_edges": edges,
        "farms": farms,
        "facilities": facilities,
    }
    return (
        write_inputs(input_dir, site_submissions=submissions, **tables),
        edges,
        farms,
        facilities,
    )


def test_greedy_routing_excludes_same_node_legs_and_breaks_ties_by_lowest_id(
    spark, by_hand
):
    routed_df = SupplyChain.read(spark, by_hand).routed_farms()
    assert rows(routed_df, "farm_id", "hub_node", "cost_farm_hub", "total_cost") == [
        (101, 2, 2, 18),
        (102, 2, 2, 18),
        (103, 2, 3, 19),
        (104, 4, 6, 16),
        (105, 2, 2, 18),
        (108, 2, 4, 20),
    ]


def test_unrouted_farms_report_failing_stage_and_node(spark, by_hand):
    expected = [
        (106, 10, "no_mill", 11),
        (107, 12, "no_hub", 12),
        (109, None, "no_node", None),
    ]
    assert rows(routes.unrouted_farms(spark, by_hand)) == expected


def test_same_node_legs_allow_single_node_chain_without_edges(spark, tmp_path):
    facilities = [
        (n, stage, 1) for n, stage in enumerate(["hub", "mill", "roaster", "exporter"])
    ]
    input_dir = write_inputs(tmp_path, farms=[(1, 1)], facilities=facilities)
    assert rows(routes.routes_with_same_node_legs(spark, input_dir)) == [
        (1,) * 5 + (0,) * 5
    ]


@pytest.mark.parametrize(
    ("rules", "message"),
    [
        ({"cost": "toll"}, "cannot be computed"),
        ({"cost": "haul_cost +"}, "cannot be computed"),
        ({"cost": "sum(haul_cost)"}, "cannot be computed"),
        ({"cost": "road_class"}, "one number per edge"),
        ({"cost": "haul_cost > 1"}, "one number per edge"),
        ({"stages": ["farm", "port"]}, "unknown stages"),
        ({"stages": ["farm"]}, "two or more"),
        ({"stages": ["farm", "hub", "farm"]}, "each once"),
    ],
)
def test_invalid_rules_fail_fast(spark, by_hand, rules, message):
    with pytest.raises(ValueError, match=message):
        SupplyChain.read(spark, by_hand, **rules)


def test_upcasts_int_ids_and_accepts_cost_expression(spark):
    edges_df = create_df(
        spark, EDGES, "edge_id int, source_node int, target_node int, km int"
    )
    site_dfs = create_df(spark, FARMS, "farms"), create_df(
        spark, FACILITIES, "facilities"
    )
    chain = SupplyChain(
        edges_df, *site_dfs, cost=col("km") * 2, stages=["mill", "exporter"]
    )
    assert rows(chain.routes) == [(8, 6, 18, 18)]


def test_paths_stay_contiguous_when_rounding_reorders_equal_costs(spark, tmp_path):
    input_dir, edges, *_ = write_irregular_inputs(
        tmp_path, 16, costs=(0.1, 0.2, 0.3, 0.7)
    )
    graph = graphs.neighbours(edges)
    paths = routes.leg_paths(spark, input_dir).toPandas().sort_values("step")
    legs = {
        (leg, origin): (destination, cost)
        for leg, origin, destination, cost in routes.nearest_facility(
            spark, input_dir
        ).collect()
    }
    assert set(zip(paths.leg, paths.origin)) == legs.keys()
    for key, path in paths.groupby(["leg", "origin"]):
        nodes = [key[1], *path.to_node]
        assert nodes[:-1] == path.from_node.tolist()
        assert (nodes[-1], path.running_cost.iloc[-1]) == legs[key]
        assert sum(graph[a][b] for a, b in pairwise(nodes)) == pytest.approx(
            legs[key][1]
        )


def test_critical_roads_are_edges_whose_removal_disconnects_farms(
    spark, task_rows, tmp_path
):
    task_rows(100)
    input_dir, edges, farms, facilities = write_irregular_inputs(
        tmp_path, 17, density=0.62
    )

    def find_reachable_nodes(roads) -> set:
        graph = graphs.neighbours(roads)
        return {
            node
            for _, stage, source in facilities
            if stage == "exporter"
            for node in graphs.shortest_path_costs(graph, source)
        }

    expected = []
    for edge in edges:
        disconnected = find_reachable_nodes(edges) - find_reachable_nodes(
            [other for other in edges if other is not edge]
        )
        if harvests := [
            max(harvest or 0, 0)
            for _, node, _, harvest in farms
            if node in disconnected
        ]:
            expected.append((edge[0], len(harvests), sum(harvests)))
    assert len(expected) > 5
    assert rows(network.critical_roads(spark, input_dir)) == expected


def test_simplified_network_preserves_costs_between_sites(spark, tmp_path):
    input_dir, edges, farms, facilities = write_irregular_inputs(
        tmp_path / "in", 18, density=0.65
    )
    network.simplify_network(spark, input_dir, tmp_path / "out")
    simplified = rows(spark.read.parquet(str(tmp_path / "out" / "simplified_edges")))
    assert (
        len({edge[0] for edge in simplified})
        == len(simplified)
        < len(graphs.filter_usable_edges(edges))
    )
    sites = {farm[1] for farm in farms} | {facility[2] for facility in facilities}
    for site in sites - {None}:
        before, after = (
            graphs.shortest_path_costs(graphs.neighbours(table), site)
            for table in (edges, simplified)
        )
        assert [before.get(other) for other in sites] == [
            after.get(other) for other in sites
        ]


def test_road_upgrade_savings_match_brute_force_rerouting(spark, tmp_path, task_rows):
    task_rows(150)
    input_dir, edges, farms, facilities = write_irregular_inputs(tmp_path, seed=31)
    stage_nodes = [
        {node for _, site_stage, node in facilities if site_stage == stage and node}
        for stage in STAGES[1:]
    ]

    def compute_farm_costs(edges: list) -> dict:
        graph = graphs.neighbours(edges)
        route_ends = {farm: (0, node) for farm, node, *_ in farms}
        for nodes in stage_nodes:
            path_costs = {
                node: graphs.shortest_path_costs(graph, node) for node in nodes
            }
            for farm, (total, current) in list(route_ends.items()):
                legs = [
                    (costs[current], node)
                    for node, costs in path_costs.items()
                    if node != current and current in costs
                ]
                route_ends[farm] = (
                    (total + min(legs)[0], min(legs)[1]) if legs else (0, None)
                )
        return {farm: total for farm, (total, current) in route_ends.items() if current}

    before, expected = compute_farm_costs(edges), []
    for edge_id, a, b, cost in graphs.filter_usable_edges(edges):
        after = compute_farm_costs([*edges, (edge_id, a, b, cost / 2)])
        savings = [before[farm] - after[farm] for farm in before.keys() & after.keys()]
        expected.append(
            (
                edge_id,
                sum(gain > 0 for gain in savings),
                sum(gain < 0 for gain in savings),
                sum(savings),
            )
        )
    assert any(n_cost_increases for _, _, n_cost_increases, _ in expected)
    assert rows(network.road_upgrade_savings(spark, input_dir)) == expected


def test_road_loads_across_blocks_reconcile_with_farm_totals(
    spark, tmp_path, task_rows
):
    task_rows(60)
    input_dir, *_ = write_irregular_inputs(tmp_path, seed=32)
    loads = routes.road_loads(spark, input_dir).toArrow()
    farms = run_reference_sql("routed_farms", input_dir).to_pandas()
    assert_same_table(loads, run_reference_sql("road_loads", input_dir))
    tonnes = farms.harvest_kg.fillna(0).clip(lower=0) / 1000
    assert sum(loads["spend"].to_pylist()) == pytest.approx(tonnes @ farms.total_cost)
