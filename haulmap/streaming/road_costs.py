"""Batch handlers for road cost updates. Late, duplicate and out-of-order updates converge to the same state."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from haulmap.plans.chain import SupplyChain
from haulmap.plans.edge_costs import (
    latest_updates,
    merge_updates,
    rejected_updates,
    init_update_columns,
)
from haulmap.plans.live_routes import LiveRoutes, chain_fingerprint
from haulmap.runtime.scratch import spill
from haulmap.runtime.threads import run_concurrently
from haulmap.sources.keyed_table import KeyedTable
from haulmap.sources.schemas import get_schema_ddl
from haulmap.sources.tables import Outputs, empty_table
from haulmap.streaming.feeds import BatchLog

FARM_COST_SCHEMA = "farm_id bigint, farm_node bigint, hub_node bigint, exporter_node bigint, total_cost double"
ROUTE_COLUMNS = ("farm_node", "hub_node", "exporter_node", "total_cost")


class CurrentEdges:
    """Merges each batch of updates into a stored edge table initialized from ``edges``."""

    def __init__(self, outputs: Outputs, edges: DataFrame):
        self.table = KeyedTable(
            outputs, "current_edges", ["edge_id"], init_update_columns(edges)
        )
        self.rejected = BatchLog(
            outputs,
            "rejected_updates",
            f"{get_schema_ddl('edge_cost_updates')}, reason string",
        )
        self._edge_ids = edges.select("edge_id")

    def __call__(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Apply the batch and return the current state of the edges it references."""

        def quarantine_rejected_updates() -> None:
            rejected_df = rejected_updates(updates, self._edge_ids)
            self.rejected.append(
                self.rejected.unseen(rejected_df, "update_id", batch_id), batch_id
            )

        merge = partial(self.table.merge, latest_updates(updates), merge_updates)
        return run_concurrently(
            self._edge_ids.sparkSession, merge, quarantine_rejected_updates
        )[0]


class CurrentFarmCosts:
    """Keeps ``farm_id, farm_node, hub_node, exporter_node, total_cost`` in sync with current road costs.

    The shortest-path trees of all legs are stored alongside the table. Each batch updates them incrementally from
    the edges whose cost changed and writes only the affected blocks. Only farms on nodes whose route changed are
    upserted or deleted. The trees are committed last, so a retried batch detects the same changes.
    """

    def __init__(self, outputs: Outputs, chain: SupplyChain):
        self._spark = outputs.spark
        self._chain = chain
        self._trees_path = outputs.path("route_trees")
        self.edges, self.table, self._made_from = run_concurrently(
            self._spark,
            lambda: CurrentEdges(outputs, chain.edges),
            lambda: KeyedTable(
                outputs,
                "current_farm_costs",
                ["farm_id"],
                empty_table(self._spark, FARM_COST_SCHEMA),
            ),
            lambda: chain_fingerprint(chain),
        )

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        updated_edges = self.edges(updates, batch_id)
        load_args = (self._chain, self._trees_path, self._made_from)
        if not (live_routes := LiveRoutes.load(*load_args)):
            live_routes = LiveRoutes.grow(
                self._chain.with_edges(self.edges.table.read())
            )
            refresh_steps = [partial(self._refresh_all_farms, live_routes)]
        elif live_routes.change_roads(updated_edges):
            # Updated blocks are copy-on-write, so the saved blocks still hold the previous routes.
            refresh_steps = [
                partial(
                    self._refresh_changed_nodes,
                    LiveRoutes.load(*load_args),
                    live_routes,
                )
            ]
        else:
            refresh_steps = []
        live_routes.trees.save(self._trees_path, self._made_from, *refresh_steps)

    def _refresh_all_farms(self, live_routes: LiveRoutes) -> None:
        """Run a full refresh, needed for the first batch and after a restart with different sites."""
        routes = spill(
            live_routes.find_routes().select(
                col("farm_node").alias("node"), *ROUTE_COLUMNS
            )
        )
        self._store(
            _find_changed_routes(
                self.table.read(), self._chain.join_farms(routes), "farm_id"
            )
        )

    def _refresh_changed_nodes(self, before: LiveRoutes, after: LiveRoutes) -> None:
        changes = _find_changed_routes(
            *run_concurrently(self._spark, before.find_routes, after.find_routes),
            "farm_node",
        )
        self._store(
            self._chain.join_farms(changes.withColumnRenamed("farm_node", "node"))
        )

    def _store(self, farms: DataFrame) -> None:
        self.table.upsert(farms.select("farm_id", "new.*"), deleted=isnull("farm_node"))


def _find_changed_routes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return ``key`` and the ``new`` route struct for each changed route. ``new`` is null for removed routes."""
    old_df, new_df = (
        routes.select(key, struct(*ROUTE_COLUMNS)) for routes in (before, after)
    )
    return (
        old_df.toDF(key, "old")
        .join(new_df.toDF(key, "new"), key, "full")
        .where("NOT new <=> old")
        .drop("old")
    )
