"""Assign farms to hubs without exceeding any hub's capacity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from haulmap.operators.components import connected_components
from haulmap.operators.lookup import salted_lookup
from haulmap.operators.ordered import OrderedGroups
from haulmap.operators.transport import LAST_WIDTH, allocate_supply
from haulmap.plans.chain import SupplyChain
from haulmap.plans.routing import FIRST_LEG
from haulmap.runtime.scratch import spill


def balance_hubs(
    chain: SupplyChain,
    headroom: int = 2,
    tolerance: float = 0.1,
    max_width: int = LAST_WIDTH,
) -> DataFrame:
    """Return ``farm_id, hub_limit, hub_node, cost`` with no hub over its limit, within ``tolerance`` of the optimum.

    In each connected component of the network, the limit is ``headroom`` times the farms per hub node,
    rounded up. A farm may use a hub at its own node, and farms at the same node may be split across hubs.
    """
    if headroom < 1:
        raise ValueError(f"a headroom of {headroom} leaves some farms without a hub")
    sites = _sites_with_limits(chain, headroom)
    farm_nodes = sites.where("stage = 'farm'")
    hub_nodes = sites.where("stage = 'hub'")
    on_road = allocate_supply(
        chain.network,
        farm_nodes.where("on_road").selectExpr("node", "n_sites AS units"),
        hub_nodes.where("on_road").selectExpr("node", "hub_limit AS capacity"),
        tolerance,
        max_width,
    )
    off_road = farm_nodes.where("NOT on_road").selectExpr(
        "node", "node AS depot", "n_sites AS units", "0D AS cost"
    )
    allocations = spill(
        on_road.unionByName(off_road).join(
            farm_nodes.select("node", "n_sites", "hub_limit"), "node"
        )
    )

    columns = ["farm_id", "hub_limit", "depot AS hub_node", "cost"]
    single_hub = chain.join_farms(allocations.where("units = n_sites"))
    multi_hub = _assign_farms(chain, allocations.where("units < n_sites"))
    return single_hub.selectExpr(*columns).union(multi_hub.selectExpr(*columns))


def _sites_with_limits(chain: SupplyChain, headroom: int) -> DataFrame:
    """Return ``stage, node, n_sites, on_road, hub_limit`` for farms and hubs in connected components that have both."""
    components = connected_components(
        chain.network.links.withColumnRenamed("block", "area")
    )
    sites = spill(
        chain.terminals.where(col("stage").isin(*FIRST_LEG))
        .join(components, "node", "left")
        .selectExpr(
            "stage",
            "node",
            "n_sites",
            "component IS NOT NULL AS on_road",
            "nvl(component, node) AS piece",
        )
    )
    limits = (
        sites.groupBy("piece")
        .agg(
            expr("sum(if(stage = 'farm', n_sites, 0)) AS farms"),
            expr("count_if(stage = 'hub') AS hubs"),
        )
        .where("farms > 0 AND hubs > 0")
        .selectExpr("piece", f"({headroom} * farms + hubs - 1) DIV hubs AS hub_limit")
    )
    return spill(salted_lookup(sites, limits, "piece", spread_by="node").drop("piece"))


def _assign_farms(chain: SupplyChain, allocations: DataFrame) -> DataFrame:
    """Assign the farms of nodes split across hubs by joining farms to allocated units on a per-node row number."""
    farms = chain.join_farms(allocations.select("node").distinct())
    numbered_farms = (
        OrderedGroups.of(farms, ["node"], ["farm_id"]).with_totals(farms=lit(1)).rows
    )
    running_totals = (
        OrderedGroups.of(allocations, ["node"], ["cost", "depot"])
        .with_totals(units=col("units"))
        .rows
    )
    numbered_units = running_totals.selectExpr(
        "*", "explode(sequence(running_units - units + 1, running_units)) AS seat"
    )
    return numbered_farms.withColumnRenamed("running_farms", "seat").join(
        numbered_units, ["node", "seat"]
    )
