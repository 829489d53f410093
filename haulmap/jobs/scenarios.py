"""Jobs that route the same sites on what-if and historical versions of the network."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulmap.plans import scenarios
from haulmap.plans.chain import SupplyChain
from haulmap.plans.live_routes import closure_detours
from haulmap.runtime.scratch import new_scratch_path
from haulmap.sources.tables import Inputs


def wet_season_impact(
    spark: SparkSession, data_dir: str, dirt_factor: float = 2.0
) -> DataFrame:
    """Compare each farm node's baseline route with its route when dirt roads cost more and ferries are closed."""
    chain = SupplyChain.read(spark, data_dir)
    return scenarios.compare_routes(
        chain, scenarios.wet_season_edges(chain.edges, dirt_factor)
    ).selectExpr(
        "farm_node",
        "old.hub_node AS base_hub_node",
        "new.hub_node AS wet_hub_node",
        "old.total_cost AS base_total",
        "new.total_cost AS wet_total",
        "outcome",
    )


def quarterly_farm_costs(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Route the chain on the network as of the end of each quarter of ``year``."""
    as_of_dates = [
        date(year, 4, 1),
        date(year, 7, 1),
        date(year, 10, 1),
        date(year + 1, 1, 1),
    ]
    updates = Inputs(spark, data_dir).feed("edge_cost_updates")
    routes = scenarios.routes_as_of(
        SupplyChain.read(spark, data_dir), updates, as_of_dates
    )
    return routes.select(
        "as_of", "farm_node", "hub_node", "exporter_node", "total_cost"
    )


def road_class_outages(
    spark: SparkSession, data_dir: str, classes: Sequence[str] = ("ferry", "rail")
) -> DataFrame:
    """List the farm nodes that cost more, change hub or become unroutable when a road class is closed."""
    chain = SupplyChain.read(spark, data_dir)
    closures = {name: chain.edges.where(col("road_class") == name) for name in classes}
    return closure_detours(chain, closures).withColumnRenamed("closure", "road_class")


def farm_costs_by_measure(
    spark: SparkSession,
    data_dir: str,
    costs: Sequence[str] = ("haul_cost", "travel_min", "length_m"),
    farm_store: str | None = None,
) -> DataFrame:
    """Return each farm's hub and total cost under several cost measures, without reshuffling the farms.

    The farms are bucketed once in ``farm_store``, where later runs and other jobs can reuse them.
    """
    chain = SupplyChain.read(
        spark, data_dir, farm_store=farm_store or new_scratch_path(spark, "farms")
    )
    return scenarios.farm_costs_by_measure(chain, costs)
