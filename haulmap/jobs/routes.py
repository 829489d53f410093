"""Jobs that route the supply chain under different rules and compute crop flows along the routes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from haulmap.plans import flows
from haulmap.plans.chain import SupplyChain
from haulmap.plans.routing import explode_route_legs
from haulmap.runtime.scratch import materialize
from haulmap.sources.tables import Inputs, Outputs


def nearest_facility(
    spark: SparkSession, data_dir: str, cost: str = "haul_cost"
) -> DataFrame:
    """Find each site node's cheapest next-stage node other than itself, for all four legs."""
    return SupplyChain.read(spark, data_dir, cost=cost).legs.drop("scenario")


def supply_chain_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every farm node to an exporter and sum its leg costs, without writing any output."""
    return SupplyChain.read(spark, data_dir).find_routes()


def cost_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overlay_dir: str | None = None,
) -> DataFrame:
    """Write the shortest-path cost from every site node to every exporter, ordered by origin and cost.

    If ``overlay_dir`` is set, the network's shortcut edges are cached there for later runs on the same roads.
    """
    matrix = materialize(
        flows.exporter_costs(SupplyChain.read(spark, data_dir), overlay_dir)
    )
    return Outputs(spark, out_dir).replace(
        "cost_matrix", matrix.orderBy("origin", "cost", "destination")
    )


def vertex_export_options(
    spark: SparkSession, data_dir: str, overlay_dir: str | None = None
) -> DataFrame:
    """Find each vertex's two cheapest exporters, to identify areas that depend on a single port."""
    nodes = Inputs(spark, data_dir)["road_vertices"].selectExpr("vertex_id AS node")
    return flows.export_options(SupplyChain.read(spark, data_dir), nodes, overlay_dir)


def routes_by_cost_expression(
    spark: SparkSession, data_dir: str, cost: str = "haul_cost + 4 * travel_min"
) -> DataFrame:
    """Route the chain using a SQL cost expression over edge columns; defaults to haul cost plus weighted time."""
    return SupplyChain.read(spark, data_dir, cost=cost).find_routes()


def routes_with_same_node_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the chain, allowing zero-cost legs to a next-stage facility on the same node."""
    return SupplyChain.read(spark, data_dir, same_node_legs=True).find_routes()


def routes_for_custom_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[str] = ("farm", "mill", "exporter"),
) -> DataFrame:
    """Route a chain through the given stages, and return one row per leg of each complete route."""
    legs = explode_route_legs(
        SupplyChain.read(spark, data_dir, stages=stages).find_routes(), stages
    )
    return legs.select(
        f"{stages[0]}_node",
        "leg",
        "to_stage",
        "origin",
        "destination",
        "cost",
        "running_cost",
    )


def unrouted_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the farms excluded from the analysis, with the leg at which routing fails."""
    return flows.unrouted_farms(SupplyChain.read(spark, data_dir))


def greedy_chain_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each farm node's optimal end-to-end route and the extra cost of greedy leg-by-leg routing."""
    return flows.greedy_gap(SupplyChain.read(spark, data_dir))


def facility_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate farm count, harvest and spend per facility node, including unused facilities."""
    return flows.facility_throughput(SupplyChain.read(spark, data_dir))


def leg_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each leg's shortest path, edge by edge."""
    return flows.leg_paths(SupplyChain.read(spark, data_dir))


def road_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the farm count, harvest and spend routed over each road."""
    return flows.road_loads(SupplyChain.read(spark, data_dir))


def detour_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare road and straight-line distance to the nearest hub, to find poorly served farms."""
    chain = SupplyChain.read(spark, data_dir, cost="length_m", stages=("farm", "hub"))
    return flows.detour_ratios(chain.legs, Inputs(spark, data_dir)["road_vertices"])
