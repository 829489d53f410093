"""Tests that a rerun executes concurrently with the first run but keeps its outputs separate."""

from threading import Barrier

from haulmap.jobs import analysis
from haulmap.plans.chain import SupplyChain
from haulmap.sources.bucketed_table import BucketedTable
from tests.support.compare import rows
from tests.support.inputs import write_inputs
from tests.test_analysis import LARGE_ID, EDGES, FACILITIES, FARMS


def test_both_cost_metrics_are_routed_concurrently_from_one_bucketed_farms_table(
    spark, tmp_path, monkeypatch
):
    input_dir = write_inputs(
        tmp_path,
        road_edges=[(*edge, 3.0) for edge in EDGES[:5]],
        farms=FARMS,
        facilities=FACILITIES,
    )
    barrier = Barrier(2, timeout=60)
    find_routes = SupplyChain.find_routes
    calls = []
    open_table = BucketedTable.of

    def find_routes_after_barrier(chain):
        barrier.wait()
        return find_routes(chain)

    monkeypatch.setattr(SupplyChain, "find_routes", find_routes_after_barrier)
    monkeypatch.setattr(
        BucketedTable,
        "of",
        lambda *args, **kwargs: calls.append(args) or open_table(*args, **kwargs),
    )
    assert rows(analysis.analysis_rerun_by_time(spark, input_dir)) == [
        (LARGE_ID + 2, 5, 3.0 * (2 * 5 + 3 * 4), 2)
    ]
    assert len(calls) == 1
