"""Tests for allocating a single node's supply across many depots."""

import numpy as np

from haulmap.operators import transport
from haulmap.operators.market import TransportProblem
from haulmap.operators.network import Network, open_roads
from tests.support.inputs import create_df


def test_large_remote_supply_among_small_supplies_is_allocated_in_one_pass(
    spark, monkeypatch
):
    calls, original_improve = [], transport._improve
    monkeypatch.setattr(
        transport, "_improve", lambda *args: calls.append(1) or original_improve(*args)
    )
    edges = [(n, n, n + 1, 1.0) for n in range(99)] + [(99, 0, 500, 1000.0)]
    supply = dict.fromkeys(range(5, 100, 10), 11) | {500: 700}
    allocation = transport.allocate_supply(
        Network.build(open_roads(create_df(spark, edges, "road_edges"))),
        create_df(spark, supply.items(), "node bigint, units bigint"),
        create_df(
            spark, [(node, 10) for node in range(100)], "node bigint, capacity bigint"
        ),
        tolerance=0.01,
    ).toPandas()
    assert allocation.groupby("node").units.sum().to_dict() == supply
    assert allocation.groupby("depot").units.sum().max() == 10
    assert (
        allocation.cost
        == np.where(
            allocation.node == 500,
            1000 + allocation.depot,
            abs(allocation.node - allocation.depot),
        )
    ).all()
    assert len(calls) == 1


def test_node_with_many_candidates_fills_multiple_depots_per_search(monkeypatch):
    calls = []
    original_place = TransportProblem._place_waiting
    monkeypatch.setattr(
        TransportProblem,
        "_place_waiting",
        lambda *args: calls.append(1) or original_place(*args),
    )
    problem = TransportProblem(
        np.zeros(1000, int),
        np.arange(1000),
        np.arange(1000.0),
        np.array([800.0]),
        np.ones(1000),
    )
    assert (
        problem.settle(np.zeros(1000), np.zeros(1000)).tolist() == [1] * 800 + [0] * 200
    )
    assert len(calls) < 20
