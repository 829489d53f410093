"""Flow volumes and costs along the routes, and diagnostics for incomplete or suboptimal routes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, row_number

from haulmap.functions.geometry import distance, has_finite_coordinates
from haulmap.functions.values import first_failed_check, harvest_or_zero, snap_to_limits
from haulmap.operators.lookup import Salting, salted_lookup
from haulmap.operators.network import both_ways, cheapest_links
from haulmap.operators.shortest_paths import OTHER_LABELS_EXPR, cheapest_sources
from haulmap.operators.trees import accumulate_flow, walk_to_roots
from haulmap.plans.chain import SupplyChain
from haulmap.plans.routing import chain_legs, explode_route_legs, trace_legs
from haulmap.runtime.scratch import measured, spill

KG_PER_TONNE = 1000
# Paths with the same leg and destination form a shortest-path tree.
TREE_KEY = ("leg", "destination")


def exporter_costs(chain: SupplyChain, overlay_dir: str | None = None) -> DataFrame:
    """Return ``origin, destination, cost, place`` from every site node to every reachable exporter node."""
    origins = (
        chain.farms.select("node").union(chain.facilities.select("node")).distinct()
    )
    matrix = chain.overlay(overlay_dir).cost_matrix(origins, chain.nodes_of("exporter"))
    return matrix.withColumn(
        "place",
        row_number().over(Window.partitionBy("origin").orderBy("cost", "destination")),
    )


def export_options(
    chain: SupplyChain, nodes: DataFrame, overlay_dir: str | None = None
) -> DataFrame:
    """Return the two cheapest exporters and their costs for each ``node`` that can reach one on another node."""
    matrix = chain.overlay(overlay_dir).cost_matrix(nodes, chain.nodes_of("exporter"))
    rank = row_number().over(
        Window.partitionBy("origin").orderBy("cost", "destination")
    )
    top_two = (
        matrix.withColumn("place", rank)
        .where("place <= 2")
        .groupBy(col("origin").alias("node"))
    )
    return top_two.agg(
        expr("max(if(place = 1, destination, NULL)) AS exporter_node"),
        expr("max(if(place = 1, cost, NULL)) AS cost"),
        expr("max(if(place = 2, destination, NULL)) AS second_node"),
        expr("max(if(place = 2, cost, NULL)) AS second_cost"),
    )


def unrouted_farms(chain: SupplyChain) -> DataFrame:
    """Return ``farm_id, node, reason, last_node``: each unrouted farm's first missing stage and last node reached."""
    routes = chain_legs(chain.legs, chain.stages, keep_broken=True).withColumnRenamed(
        "farm_node", "node"
    )
    farms = chain.join_farms(routes, how="left").where("total_cost IS NULL")
    node_columns = {"node": "node"} | {
        stage: f"{stage}_node" for stage in chain.stages[1:]
    }
    reason = first_failed_check(
        **{f"no_{name}": isnull(column) for name, column in node_columns.items()}
    )
    last_node = coalesce(*reversed(node_columns.values()))
    return farms.select(
        "farm_id", "node", reason.alias("reason"), last_node.alias("last_node")
    )


def greedy_gap(chain: SupplyChain) -> DataFrame:
    """Return the optimality gap of greedy routing as ``farm_node, best_hub_node, best_total, greedy_total, gap``.

    Optimal routes are computed backward from the last stage. Each search seeds its facilities with their
    downstream cost, so one search per leg is equivalent to comparing all combinations of facilities.
    """
    optimal = chain.nodes_of(chain.stages[-1]).selectExpr("node", "0D AS cost")
    for stage in reversed(chain.stages[:-1]):
        sources = optimal.select("node", "cost")
        labels = cheapest_sources(
            chain.network, sources, keep=2, at=chain.nodes_of(stage).select("node")
        )
        optimal = labels.selectExpr("node", f"inline(slice({OTHER_LABELS_EXPR}, 1, 1))")
    greedy = chain.routes.selectExpr("farm_node AS node", "total_cost AS greedy_total")
    comparison = optimal.join(greedy, "node", "left").withColumn(
        "best_total", snap_to_limits("cost", "greedy_total")
    )
    return comparison.selectExpr(
        "node AS farm_node",
        "source AS best_hub_node",
        "best_total",
        "greedy_total",
        "greedy_total - best_total AS gap",
    )


def facility_throughput(chain: SupplyChain) -> DataFrame:
    """Return ``stage, node, n_farms, harvest_kg, n_suppliers, inbound_spend`` for every facility node."""
    inbound = _leg_loads(chain, chain.routes).withColumnsRenamed(
        {"to_stage": "stage", "destination": "node"}
    )
    throughput = inbound.groupBy("stage", "node").agg(
        F.sum("n_farms").alias("n_farms"),
        F.sum("harvest_kg").alias("harvest_kg"),
        count("*").alias("n_suppliers"),
        F.sum(col("harvest_kg") / KG_PER_TONNE * col("cost")).alias("inbound_spend"),
    )
    facilities = chain.terminals.where("stage != 'farm'").select("stage", "node")
    return facilities.join(throughput, ["stage", "node"], "left").fillna(0)


def leg_paths(chain: SupplyChain) -> DataFrame:
    """Return ``leg, origin, step, from_node, to_node, edge_id, running_cost`` for each step of every cheapest leg."""
    legs, pointers = _used_pointers(
        chain, lambda df: df.selectExpr(*TREE_KEY, "origin", "cost", "1L AS n_paths")
    )
    steps = walk_to_roots(
        pointers,
        legs.selectExpr(*TREE_KEY, "origin", "cost", "origin AS node"),
        TREE_KEY,
    )
    return salted_lookup(
        steps, _with_edges(pointers, chain), *TREE_KEY, "node", spread_by="origin"
    ).selectExpr(
        "leg",
        "origin",
        "step + 1 AS step",
        "node AS from_node",
        "parent AS to_node",
        "edge_id",
        "if(parent = destination, cost, cost - remaining + edge_cost) AS running_cost",
    )


def road_loads(chain: SupplyChain) -> DataFrame:
    """Return ``edge_id, n_passes, harvest_kg, spend`` for every road on a routed farm's path."""

    def compute_loads(legs: DataFrame) -> DataFrame:
        return _leg_loads(chain, chain_legs(legs, chain.stages)).drop("to_stage")

    by_edge = _with_edges(_used_pointers(chain, compute_loads)[1], chain).groupBy(
        "edge_id"
    )
    return by_edge.agg(
        F.sum("n_farms").alias("n_passes"),
        F.sum("harvest_kg").alias("harvest_kg"),
        (F.sum("harvest_kg") / KG_PER_TONNE * F.min("edge_cost")).alias("spend"),
    )


def detour_ratios(first_legs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return ``farm_node, hub_node, road_m, straight_m, detour``. Leg costs must be road distances."""
    points = vertices.where(has_finite_coordinates()).selectExpr(
        "vertex_id", "(x, y) AS point"
    )
    joined = first_legs.join(points.toDF("origin", "start"), "origin", "left")
    joined = Salting.of(first_legs, "destination").join(
        joined, points.toDF("destination", "end"), "origin", "left"
    )
    return joined.withColumn(
        "straight_m", distance(col("start"), col("end"))
    ).selectExpr(
        "origin AS farm_node",
        "destination AS hub_node",
        "cost AS road_m",
        "straight_m",
        "try_divide(cost, straight_m) AS detour",
    )


def harvest_by_node(farms: DataFrame) -> DataFrame:
    """Aggregate farms by node into ``node, n_farms, harvest_kg``."""
    return farms.groupBy("node").agg(
        count("*").alias("n_farms"), F.sum(harvest_or_zero()).alias("harvest_kg")
    )


def _leg_loads(chain: SupplyChain, routes: DataFrame) -> DataFrame:
    """Return ``leg, to_stage, origin, destination, cost, n_farms, harvest_kg`` for each leg in use."""
    route_loads = routes.join(
        harvest_by_node(chain.farms).withColumnRenamed("node", "farm_node"), "farm_node"
    )
    legs = explode_route_legs(route_loads, chain.stages).groupBy(
        "leg", "to_stage", "origin", "destination", "cost"
    )
    return legs.agg(
        F.sum("n_farms").alias("n_farms"), F.sum("harvest_kg").alias("harvest_kg")
    )


def _used_pointers(
    chain: SupplyChain, compute_loads: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the legs from ``compute_loads`` and the parent pointers along their paths, with accumulated loads.

    ``compute_loads`` takes all legs and returns those to trace, as ``leg, origin, destination, cost`` plus load
    columns. The first load column must be positive.
    """
    n_labels, join_keys = 2, [*TREE_KEY, "node"]
    while True:
        legs, pointers = trace_legs(
            chain.network, chain.terminals, chain.stages, n_labels
        )
        legs = compute_loads(legs)
        load_cols = legs.drop(*TREE_KEY, "origin", "cost").columns
        legs, sent = measured(legs, spill, load=f"sum({load_cols[0]})")
        max_costs = legs.groupBy(*TREE_KEY).agg(F.max("cost").alias("longest"))
        pruned = (
            salted_lookup(pointers, max_costs, *TREE_KEY, spread_by="node")
            .where("remaining <= longest")
            .drop("longest")
        )
        pruned = spill(
            pruned.join(
                legs.selectExpr(*TREE_KEY, "origin AS node", *load_cols),
                join_keys,
                "left",
            ).fillna(0, load_cols)
        )
        flows = accumulate_flow(pruned.drop("remaining"), TREE_KEY, load_cols).where(
            col(load_cols[0]) > 0
        )
        used = pruned.select(*join_keys, "remaining").join(flows, join_keys)
        used, received = measured(
            used, spill, load=f"sum(if(parent = destination, {load_cols[0]}, NULL))"
        )
        if received == sent:
            return legs, used
        # Rounding reordered near-ties along a path, so a node dropped the destination's label. Retry with more labels.
        n_labels *= 2


def _with_edges(pointers: DataFrame, chain: SupplyChain) -> DataFrame:
    """Add the ``edge_id`` and ``edge_cost`` of the cheapest road from each ``node`` to its ``parent``."""
    arcs = both_ways(cheapest_links(chain.roads))
    arcs = arcs.selectExpr(
        "from_node AS node", "to_node AS parent", "edge_id", "cost AS edge_cost"
    )
    return pointers.join(arcs, ["node", "parent"])
