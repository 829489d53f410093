"""Analyses of existing hubs: service areas, reachable mills and closure impact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from haulmap.operators.lookup import Salting
from haulmap.operators.network import Network
from haulmap.operators.shortest_paths import cheapest_sources, cost_matrix
from haulmap.plans.chain import SupplyChain
from haulmap.plans.routing import FIRST_LEG, chain_legs, first_choices, leg_choices
from haulmap.runtime.scratch import spill


def service_areas(network: Network, facilities: DataFrame) -> DataFrame:
    """Return ``node, hub_node, cost`` for every node that is a hub or can reach one. A hub may serve itself."""
    hubs = _nodes_of(facilities, "hub")
    labels = cheapest_sources(network, hubs).selectExpr("node", "inline(labels)")
    reachable = labels.selectExpr("node", "source AS hub_node", "cost")
    isolated_hubs = hubs.join(network.nodes, "node", "left_anti").selectExpr(
        "node", "node AS hub_node", "0D AS cost"
    )
    return reachable.unionByName(isolated_hubs)


def hub_choices(chain: SupplyChain, n_choices: int) -> DataFrame:
    """Return ``farm_node, place, hub_node, cost, extra_cost`` for each farm node's ``n_choices`` cheapest hubs."""
    return (
        leg_choices(chain.network, chain.terminals, FIRST_LEG, n_choices)
        .selectExpr(
            "origin",
            "choices[0].cost AS lowest",
            "posexplode(choices) AS (rank, choice)",
        )
        .selectExpr(
            "origin AS farm_node",
            "rank + 1 AS place",
            "choice.source AS hub_node",
            "choice.cost",
            "choice.cost - lowest AS extra_cost",
        )
    )


def mills_in_budget(
    network: Network, facilities: DataFrame, budget: float
) -> DataFrame:
    """Return ``hub_node, mill_node, cost, n_mills`` for every pair whose cheapest path costs at most ``budget``."""
    return (
        cost_matrix(
            network, _nodes_of(facilities, "hub"), _nodes_of(facilities, "mill"), budget
        )
        .selectExpr("origin AS hub_node", "destination AS mill_node", "cost")
        .withColumn("n_mills", count("*").over(Window.partitionBy("hub_node")))
    )


def hub_options(chain: SupplyChain, n_choices: int) -> tuple[DataFrame, DataFrame]:
    """Compute each farm node's end-to-end route cost via each of its ``n_choices`` cheapest hubs.

    Returns:
        A tuple of the options and the downstream legs, which are independent of the hub choice. The options are
        ``farm_node, n_farms, place, hub_node, total_cost``, where ``place`` is a one-based rank and the total is
        null if the hub's downstream route is incomplete.
    """
    choices = spill(
        leg_choices(chain.network, chain.terminals, chain.stages, n_choices)
    )
    downstream_legs = first_choices(choices.where("leg > 1"))
    return spill(options_from(chain, choices, downstream_legs)), downstream_legs


def options_from(
    chain: SupplyChain, choices: DataFrame, downstream_legs: DataFrame
) -> DataFrame:
    """Build the options DataFrame of ``hub_options`` from precomputed ``leg_choices``."""
    hub_costs = chain_legs(downstream_legs, chain.stages[1:], first_leg=2).selectExpr(
        "hub_node", "total_cost AS tail"
    )
    first_legs = choices.where("leg = 1")
    options = (
        first_legs.join(chain.nodes_of("farm"), expr("origin = node"))
        .selectExpr("node", "n_sites", "posexplode(choices) AS (rank, choice)")
        .withColumn("hub_node", col("choice.source"))
    )
    salting = Salting.of(
        first_legs.selectExpr("explode(choices.source) AS hub_node"), "hub_node"
    )
    return salting.join(options, hub_costs, "node", "left").selectExpr(
        "node AS farm_node",
        "n_sites AS n_farms",
        "rank + 1 AS place",
        "hub_node",
        "choice.cost + tail AS total_cost",
    )


def closure_impact(chain: SupplyChain) -> DataFrame:
    """Return ``hub_node, n_farms, n_stranded, n_receiving_hubs, cost_change`` for closing each hub in isolation.

    Farms fall back to their second-choice hub, so a single search covers all closures.
    """
    complete = hub_options(chain, 2)[0].where("total_cost IS NOT NULL")
    fallbacks = complete.where("place = 2").selectExpr(
        "farm_node", "hub_node AS new_hub", "total_cost AS new_total"
    )
    return (
        complete.where("place = 1")
        .join(fallbacks, "farm_node", "left")
        .groupBy("hub_node")
        .agg(
            F.sum("n_farms").alias("n_farms"),
            expr("sum(if(new_hub IS NULL, n_farms, 0)) AS n_stranded"),
            count_distinct("new_hub").alias("n_receiving_hubs"),
            expr("coalesce(sum(n_farms * (new_total - total_cost)), 0) AS cost_change"),
        )
    )


def _nodes_of(facilities: DataFrame, stage: str) -> DataFrame:
    return facilities.where(col("stage") == stage).select("node").dropna().distinct()
