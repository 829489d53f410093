"""Jobs that summarise, rank and model farm costs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from haulmap.plans import models, reports
from haulmap.plans.chain import SupplyChain
from haulmap.sources.tables import Inputs, Outputs


def busiest_hub_farms(
    spark: SparkSession, data_dir: str, hub_node: int | None = None
) -> DataFrame:
    """Return the farms assigned to ``hub_node``, which defaults to the hub with the most farms."""
    return reports.farms_of_hub(SupplyChain.read(spark, data_dir), hub_node)


def district_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise coverage and shipping cost per district, grouping district names case-insensitively."""
    return reports.district_summary(
        SupplyChain.read(spark, data_dir).farms_with_totals("district", "harvest_kg")
    )


def costliest_farms_per_hub(
    spark: SparkSession, data_dir: str, n_farms: int = 5
) -> DataFrame:
    """List each hub's farms with the highest total costs, as candidates for transport support."""
    return reports.costliest_farms(SupplyChain.read(spark, data_dir), n_farms)


def supply_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all farms by cost and compute the cumulative harvest that reaches an exporter at or below each cost."""
    return reports.supply_curve(SupplyChain.read(spark, data_dir).farm_costs)


def cost_quantiles_approx(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate farm cost percentiles per exporter, for dashboards and map legends."""
    return reports.exporter_percentiles(
        SupplyChain.read(spark, data_dir).routed_farms(), percentiles
    )


def edge_cost_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the edges with missing costs imputed and flagged; return predictions for test and imputed edges."""
    edges = models.impute_edge_costs(Inputs(spark, data_dir)["road_edges"])
    Outputs(spark, out_dir).replace("imputed_edges", models.fill_missing_costs(edges))
    return edges.where("role IN ('test', 'missing')").selectExpr(
        "edge_id",
        "role",
        "if(role = 'test', haul_cost, NULL) AS actual_cost",
        "predicted_cost",
    )


def farm_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the total cost of unrouted farms from their location, and evaluate the model on held-out farms."""
    return models.estimate_farm_costs(
        SupplyChain.read(spark, data_dir).farms_with_totals("geom")
    )


def farm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the farms into 25 compact regions whose centroids are candidate sites for regional facilities."""
    return models.cluster_farms(Inputs(spark, data_dir)["farms"])
