from datetime import UTC, date, datetime, time

from pyspark.sql.functions import col

from haulmap.plans.chain import SupplyChain
from haulmap.plans.edge_costs import apply_edge_updates
from haulmap.plans.scenarios import routes_as_of
from tests.support.compare import rows
from tests.support.inputs import NAN, create_df


def test_network_snapshots_share_one_materialized_join(spark, monkeypatch):
    days = [date(2024, month, 1) for month in (2, 3, 4)]
    snapshots = []
    cutoffs = [datetime.combine(day, time(), UTC) for day in days]
    changes = [
        (1, 1, 5.0, cutoffs[0]),
        (2, 1, 6.0, cutoffs[0]),
        (3, 1, None, cutoffs[1]),
        (4, 2, 7.0, cutoffs[1]),
    ]
    changes += [
        (5, None, 1.0, cutoffs[0]),
        (6, 3, 1.0, None),
        (7, 9, 1.0, cutoffs[0]),
        changes[0],
    ]
    updates_df = create_df(
        spark,
        changes,
        "update_id bigint, edge_id bigint, haul_cost double, changed_at timestamp",
    )
    edges_df = create_df(
        spark, [(1, 1, 2, 2.0), (2, 2, 3, NAN), (3, 3, 4, 4.0)], "road_edges"
    )

    def capture_snapshots(_, *dfs):
        snapshots.extend(dfs)
        return create_df(spark, [], "scenario int")

    monkeypatch.setattr(SupplyChain, "routes_by_scenario", capture_snapshots)
    routes_as_of(
        SupplyChain(
            edges_df, create_df(spark, [], "farms"), create_df(spark, [], "facilities")
        ),
        updates_df,
        days,
    )
    for snapshot_df, cutoff in zip(snapshots, cutoffs, strict=True):
        assert rows(snapshot_df) == rows(
            apply_edge_updates(edges_df, updates_df.where(col("changed_at") < cutoff))
        )
        assert (
            sorted(snapshot_df.inputFiles()) == sorted(snapshots[0].inputFiles()) != []
        )
