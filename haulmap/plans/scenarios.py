"""What-if routing of the same sites on alternative networks. All scenarios in a comparison share one search."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, isnull, lit, when

from haulmap.operators.network import cost_column
from haulmap.plans.chain import SupplyChain
from haulmap.plans.edge_costs import edges_as_of
from haulmap.plans.tracks import TrackTopology
from haulmap.runtime.scratch import spill


def wet_season_edges(edges: DataFrame, dirt_factor: float = 2.0) -> DataFrame:
    """Multiply dirt road costs by ``dirt_factor`` and drop ferry edges."""
    factor = when(col("road_class") == "dirt", dirt_factor).otherwise(1.0)
    return edges.where("NOT road_class <=> 'ferry'").withColumn(
        "haul_cost", col("haul_cost") * factor
    )


def compare_routes(chain: SupplyChain, new_edges: DataFrame) -> DataFrame:
    """Return each ``farm_node`` with its ``old`` and ``new`` route structs (null if unrouted) and the ``outcome``."""
    route_pairs = (
        chain.routes_by_scenario(chain.edges, new_edges)
        .selectExpr(
            "scenario", "farm_node", "struct(* EXCEPT (scenario, farm_node)) AS route"
        )
        .groupBy("farm_node")
        .agg(
            expr("max(if(scenario = 0, route, NULL)) AS old"),
            expr("max(if(scenario = 1, route, NULL)) AS new"),
        )
    )
    is_same_chain = expr(
        " AND ".join(
            f"old.{stage}_node = new.{stage}_node" for stage in chain.stages[1:]
        )
    )
    outcome = (
        when(isnull("new"), "lost")
        .when(isnull("old"), "gained")
        .when(is_same_chain, "same_chain")
    )
    return route_pairs.withColumn("outcome", outcome.otherwise("rerouted"))


def track_savings(chain: SupplyChain, topology: TrackTopology) -> DataFrame:
    """Return ``farm_node, old_total, new_total, new_hub_node, saving`` after adding the tracks to the network."""
    positions = topology.new_vertices
    if chain.positions is not None:
        positions = positions.union(chain.positions.select(positions.columns))
    extended_edges = chain.edges.unionByName(topology.edges, allowMissingColumns=True)
    return compare_routes(
        replace(chain, positions=positions), extended_edges
    ).selectExpr(
        "farm_node",
        "old.total_cost AS old_total",
        "new.total_cost AS new_total",
        "new.hub_node AS new_hub_node",
        "old.total_cost - new.total_cost AS saving",
    )


def routes_as_of(
    chain: SupplyChain, updates: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return routes on the network snapshot at the start of each UTC day, with the date in ``as_of``."""
    snapshots = edges_as_of(
        chain.edges, updates, [datetime.combine(day, time(), UTC) for day in days]
    )
    as_of = get(lit(list(days)), "scenario")
    return (
        chain.routes_by_scenario(*snapshots).withColumn("as_of", as_of).drop("scenario")
    )


def farm_costs_by_measure(
    chain: SupplyChain, cost_measures: Sequence[str]
) -> DataFrame:
    """Route farms by each cost measure and return ``measure, farm_id, hub_node, exporter_node, total_cost``."""
    scenario_edges = [
        chain.edges.withColumn("_cost", cost_column(chain.edges, cost))
        for cost in cost_measures
    ]
    routes = replace(chain, edges=scenario_edges[0], cost="_cost").routes_by_scenario(
        *scenario_edges
    )
    measure = get(lit(list(cost_measures)), "scenario").alias("measure")
    node_costs = spill(
        routes.select(
            col("farm_node").alias("node"),
            measure,
            "hub_node",
            "exporter_node",
            "total_cost",
        )
    )
    return chain.join_farms(node_costs).select(
        "measure", "farm_id", "hub_node", "exporter_node", "total_cost"
    )
