"""Summaries and rankings of the farms' total costs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    nullif,
    percentile_approx,
    row_number,
)

from haulmap.functions.geometry import with_position
from haulmap.functions.values import normalize_text, harvest_or_zero
from haulmap.operators.ordered import OrderedGroups
from haulmap.plans.chain import SupplyChain

NO_DISTRICT = "(none)"
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def farms_of_hub(chain: SupplyChain, hub_node: int | None = None) -> DataFrame:
    """Return ``farm_id, farm_node, hub_node, x, y, cost_farm_hub`` for the farms routed to a hub.

    Defaults to the hub with the most farms.
    """
    if hub_node is None:
        farm_counts = chain.counted_routes.groupBy("hub_node").agg(
            F.sum("n_farms").alias("n_farms")
        )
        hub_node = farm_counts.selectExpr(
            "min_by(hub_node, (-n_farms, hub_node))"
        ).first()[0]
    farms = with_position(
        chain.routed_farms("geom").where(col("hub_node") == lit(hub_node))
    )
    return farms.select("farm_id", "farm_node", "hub_node", "x", "y", "cost_farm_hub")


def district_summary(farms: DataFrame) -> DataFrame:
    """Aggregate farms into ``district, n_farms, n_routed, mean_cost, median_cost, weighted_cost``.

    ``farms`` must contain ``district``, ``harvest_kg`` and ``total_cost`` (null if unrouted). The
    median is exact. It is computed from cumulative counts of the distinct costs, so no single task
    has to hold all of a district's farms.
    """
    district = coalesce(
        nullif(normalize_text("district"), lit("")), lit(NO_DISTRICT)
    ).alias("district")
    histogram = farms.groupBy(district, col("total_cost").alias("cost"))
    histogram = histogram.agg(
        count("*").alias("n"),
        count("total_cost").alias("routed"),
        F.sum(harvest_or_zero()).alias("kg"),
    )
    histogram = (
        OrderedGroups.of(histogram, ["district"], ["cost"])
        .with_totals(routed=col("routed"))
        .rows
    )
    median_low, median_high = (
        f"min(cost) FILTER (WHERE 2 * running_routed {op} total_routed)"
        for op in (">=", ">")
    )
    return histogram.groupBy("district").agg(
        F.sum("n").alias("n_farms"),
        F.sum("routed").alias("n_routed"),
        expr("try_divide(sum(cost * routed), sum(routed)) AS mean_cost"),
        expr(f"({median_low} + {median_high}) / 2 AS median_cost"),
        expr(
            "try_divide(sum(cost * kg), sum(kg) FILTER (WHERE routed > 0)) AS weighted_cost"
        ),
    )


def costliest_farms(chain: SupplyChain, top_n: int) -> DataFrame:
    """Return ``hub_node, place, farm_id, total_cost, hub_mean_cost`` for each hub's ``top_n`` highest-cost farms."""
    rank = row_number().over(
        Window.partitionBy("hub_node").orderBy(desc("total_cost"), "farm_id")
    )
    ranked = chain.routed_farms().select(
        "hub_node", rank.alias("place"), "farm_id", "total_cost"
    )
    mean_cost = expr("sum(total_cost * n_farms) / sum(n_farms) AS hub_mean_cost")
    hub_means = chain.counted_routes.groupBy("hub_node").agg(mean_cost)
    return ranked.where(col("place") <= top_n).join(hub_means, "hub_node")


def supply_curve(farm_costs: DataFrame) -> DataFrame:
    """Return ``farm_id, total_cost, place, running_kg, running_share``, ranking farms by ascending cost."""
    farms = farm_costs.select("farm_id", "total_cost", harvest_or_zero().alias("kg"))
    curve = OrderedGroups.of(farms, [], ["total_cost", "farm_id"]).with_totals(
        farms=lit(1), kg=col("kg")
    )
    return curve.rows.selectExpr(
        "farm_id",
        "total_cost",
        "running_farms AS place",
        "running_kg",
        "try_divide(running_kg, total_kg) AS running_share",
    )


def exporter_percentiles(
    routed_farms: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate total cost percentiles as ``exporter_node, pct, n_farms, cost``, using mergeable sketches."""
    costs = percentile_approx(
        "total_cost", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    exporter_stats = routed_farms.groupBy("exporter_node").agg(
        count("*").alias("n_farms"), costs.alias("cost")
    )
    percentile_rows = exporter_stats.withColumn("pct", lit(list(percentiles)))
    percentile_rows = percentile_rows.select(
        "exporter_node", "n_farms", inline(arrays_zip("pct", "cost"))
    )
    return percentile_rows.select("exporter_node", "pct", "n_farms", "cost")
