"""Tests that local searches around different facilities share network blocks instead of replicating them."""

import pytest

from haulmap.operators import shortest_paths
from haulmap.plans import new_hubs, upgrades
from haulmap.plans.chain import SupplyChain
from tests.support.compare import rows
from tests.support.inputs import create_df


@pytest.fixture
def chain(spark, task_rows):
    """Build a supply chain on a unit-cost path graph, with a hub every ten nodes and a farm three nodes past each."""
    task_rows(400)
    return SupplyChain(
        create_df(spark, [(n, n, n + 1, 1.0) for n in range(600)], "road_edges"),
        create_df(spark, [(n, n + 3) for n in range(0, 600, 10)], "farms"),
        create_df(spark, [(n, "hub", n) for n in range(0, 600, 10)], "facilities"),
        create_df(spark, [(n, float(n), 0.0) for n in range(601)], "road_vertices"),
        stages=("farm", "hub"),
    )


@pytest.fixture
def batch_counts(monkeypatch):
    counts, original_cls = [], shortest_paths._Copies
    monkeypatch.setattr(
        shortest_paths,
        "_Copies",
        lambda *args: counts.append(args[-1]) or original_cls(*args),
    )
    return counts


def test_upgrade_savings_use_one_replica_per_block(chain, batch_counts):
    expected = [(n, 1, 0, 0.5) if n % 10 < 3 else (n, 0, 0, 0.0) for n in range(600)]
    assert rows(upgrades.compute_upgrade_savings(chain, 0.5)) == expected
    assert set(batch_counts) == {1}


def test_candidate_gains_use_one_replica_per_block(spark, chain, batch_counts):
    gains_df = new_hubs.candidate_gains(
        chain, create_df(spark, [(n + 4,) for n in range(0, 600, 10)], "node bigint")
    )
    assert rows(gains_df) == [(n + 4, n + 3, 1, 2.0) for n in range(0, 600, 10)]
    assert set(batch_counts) == {1}


def test_dense_area_is_still_split_into_batches(spark, chain, batch_counts):
    destinations_df = create_df(
        spark, [(n, n // 50) for n in range(70)], "node bigint, area bigint"
    )
    costs_df = shortest_paths.cost_matrix(
        chain.network, create_df(spark, [(400,)], "node bigint"), destinations_df
    )
    assert rows(costs_df) == [(400, n, 400.0 - n) for n in range(70)]
    assert batch_counts == [3]
