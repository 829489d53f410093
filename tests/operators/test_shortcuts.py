"""Tests comparing the shortcut overlay with Dijkstra's algorithm."""

import random
from unittest.mock import Mock

import numpy as np
import pytest

from haulmap.operators import shortcuts, shortest_paths
from haulmap.operators.contraction import Arcs, contract_graph
from haulmap.operators.network import Network, open_roads
from haulmap.operators.shortcuts import Overlay
from haulmap.plans.chain import SupplyChain
from haulmap.runtime.tasks import apply_per_block
from tests.support.compare import rows
from tests.support.graphs import shortest_path_costs, neighbours
from tests.support.inputs import create_df, make_lattice, write_inputs


def nodes(spark, ids):
    return create_df(spark, [(node,) for node in ids], "node bigint")


def reference_cost_matrix(edges, origins, destinations) -> list[tuple]:
    graph = neighbours(edges)
    reachable = (
        (node, dst, cost)
        for dst in set(destinations)
        for node, cost in shortest_path_costs(graph, dst).items()
    )
    return sorted(row for row in reachable if row[0] in origins and row[0] != row[1])


@pytest.mark.parametrize("seed", range(12))
def test_contraction_preserves_all_pairs_shortest_path_costs(seed):
    rng, n_nodes = random.Random(seed), 150
    endpoints = [
        (n, n + step)
        for n in range(n_nodes - 12)
        for step in (1, 12)
        if rng.random() < 0.55 + seed / 30
    ]
    endpoints += [(7, rng.randrange(n_nodes)) for _ in range(40 * (seed % 2))] + [
        (3, 3),
        *endpoints[:9],
    ]
    edges = [(0, a, b, float(rng.choice([0, 1, 1, 2, 5, 9]))) for a, b in endpoints]
    is_boundary = np.array([rng.random() < 0.04 * (seed % 4) for _ in range(n_nodes)])
    core_arcs, hierarchy = contract_graph(
        Arcs(*map(np.array, list(zip(*edges))[1:])), is_boundary
    )
    assert (
        len(core_arcs.tail) < len(edges) / 2
        and not is_boundary[hierarchy.arcs.tail].any()
    )

    costs = np.where(np.eye(n_nodes), 0, np.inf)
    arcs = core_arcs.both_ways()
    hierarchy.climb(costs)
    for _ in range(n_nodes):
        np.minimum.at(costs, arcs.head, costs[arcs.tail] + arcs.cost[:, None])
    hierarchy.descend(costs)
    actual = sorted(
        (a, b, costs[a, b])
        for a, b in np.argwhere(np.isfinite(costs)).tolist()
        if a != b
    )
    assert actual == reference_cost_matrix(edges, range(n_nodes), range(n_nodes))


@pytest.mark.parametrize(("cell_links", "core_is_whole"), [(100, True), (55, False)])
def test_cost_matrix_matches_dijkstra_across_destination_batches(
    spark, task_rows, cell_links, core_is_whole
):
    task_rows(60)
    vertices, edges = make_lattice(22, seed=8)
    roads = open_roads(create_df(spark, edges, "road_edges"))
    network = Network.build(
        roads, positions=create_df(spark, vertices, "road_vertices")
    )
    overlay = Overlay.build(network, cell_links)
    assert (overlay.levels[0].n_blocks, overlay.core.n_blocks == 1) == (
        16,
        core_is_whole,
    )
    ids = [node for node, _, _ in vertices]
    origins = [*ids[::2], -8, 42, None]
    destinations = [*ids[::25], ids[0], 42, None]
    actual = overlay.cost_matrix(nodes(spark, origins), nodes(spark, destinations))
    assert rows(actual) == reference_cost_matrix(edges, origins, destinations)


def test_pass_count_does_not_grow_with_blocks_crossed(spark, monkeypatch):
    edges = [(n, n, n + step, float(1 + n % 3)) for n in range(640) for step in (1, 2)]
    links = open_roads(create_df(spark, edges, "road_edges")).selectExpr(
        "*", "int(a div 20) AS block"
    )
    overlay = Overlay.build(Network.from_blocks(links, 32), cell_links=50)
    apply_spy = Mock(wraps=apply_per_block)
    for module in (shortcuts, shortest_paths):
        monkeypatch.setattr(module, "apply_per_block", apply_spy)
    actual = overlay.cost_matrix(nodes(spark, range(642)), nodes(spark, [0]))
    assert rows(actual) == reference_cost_matrix(edges, range(642), [0])
    assert ([level.n_blocks for level in overlay.levels], apply_spy.call_count) == (
        [32, 4],
        5,
    )


def test_stored_overlay_is_reused_until_roads_or_cost_change(
    spark, tmp_path, monkeypatch
):
    def compute_cost_matrix(**options) -> list[tuple]:
        overlay = SupplyChain.read(spark, data_dir, **options).overlay(
            str(tmp_path / "store")
        )
        return rows(overlay.cost_matrix(nodes(spark, [1]), nodes(spark, [3])))

    data_dir = write_inputs(tmp_path, road_edges=[(1, 1, 2, 1.0), (2, 2, 3, 2.0)])
    assert compute_cost_matrix() == [(1, 3, 3)]
    with monkeypatch.context() as patch:
        patch.delattr(Network, "build")
        assert compute_cost_matrix() == [(1, 3, 3)]
    assert compute_cost_matrix(cost="2 * haul_cost") == [(1, 3, 6)]
    write_inputs(tmp_path)
    assert compute_cost_matrix() == []
