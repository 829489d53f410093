"""Tests for running many searches in one block, using a synthetic path graph with unit-cost edges."""

import numpy as np
import pyarrow as pa

from haulmap.operators import relaxation, tours
from haulmap.operators.network import Network, open_roads
from haulmap.operators.relaxation import BlockSearch, Labels
from haulmap.operators.shortest_paths import pair_costs
from tests.support.compare import rows
from tests.support.inputs import create_df


def run_and_check_sweeps(n_nodes: int, radii: list[int], keep: int = 1) -> int:
    """Verify labels and return the sweep count. Search ``n`` covers ``radii[n]`` hops from nodes ``n`` and ``n + 1``."""
    nodes = np.arange(n_nodes)
    packed_block = pa.table(
        {
            "nodes": [nodes],
            "a": [nodes[:-1]],
            "b": [nodes[1:]],
            "cost": [np.ones(n_nodes - 1)],
        }
    )
    search_ids = np.tile(np.arange(len(radii)), 2)
    source_nodes = search_ids + np.repeat([0, 1], len(radii))
    initial_labels = Labels(
        search_ids, source_nodes, [-np.array(radii, float)[search_ids], source_nodes]
    )
    sweeps = list(BlockSearch(packed_block, keep, 0, None).spread(initial_labels, {}))
    actual = Labels.concat(sweeps)
    assert list(zip(actual.search, actual.node, *actual.rank)) == [
        (n, node, cost, source)
        for n, radius in enumerate(radii)
        for node in range(max(0, n - radius), min(n_nodes, n + radius + 2))
        for cost, source in sorted(
            (abs(node - src) - radius, src) for src in (n, n + 1)
        )[:keep]
        if cost <= 0
    ]
    return len(sweeps)


def test_short_range_searches_share_sweeps_in_large_block():
    assert run_and_check_sweeps(100_000, [3] * 5000) < 10


def test_mixed_long_and_short_range_searches_return_all_labels(monkeypatch):
    monkeypatch.setattr(relaxation, "TABLE_ENTRIES", 8000)
    assert (
        run_and_check_sweeps(
            1000, [-1] * 20 + [1] * 300 + [1000] * 30 + [2] * 300, keep=2
        )
        < 60
    )


def test_remote_stop_is_search_origin_for_both_adjacent_hops(spark, monkeypatch):
    queried_origins = []

    def pair_costs_spy(network, pairs):
        queried_origins.extend(rows(pairs.where("bound > 100"), "origin"))
        return pair_costs(network, pairs)

    monkeypatch.setattr(tours, "pair_costs", pair_costs_spy)
    edges = [(n, n, n + 1, 1.0) for n in range(9)] + [(9, 4, 50, 500.0)]
    network = Network.build(open_roads(create_df(spark, edges, "road_edges")))
    hops = tours.plan_tours(
        network,
        create_df(spark, [(0, 2), (0, 50), (0, 7)], "depot bigint, node bigint"),
    )
    assert sum(hop.cost for hop in hops.collect()) == 1014
    assert queried_origins == [(50,), (50,)]
