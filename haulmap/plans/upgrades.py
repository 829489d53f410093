"""Road upgrade analysis: the effect of reducing a single road's cost on the total costs of all farms."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from haulmap.functions.values import ROUNDING_TOLERANCE
from haulmap.operators.lookup import Salting, salted_lookup
from haulmap.operators.network import both_ways
from haulmap.operators.shortest_paths import cheapest_sources
from haulmap.plans.chain import SupplyChain
from haulmap.runtime.scratch import spill
from haulmap.runtime.tasks import get_max_task_rows
from haulmap.runtime.threads import run_concurrently
from haulmap.sources.tables import empty_table

# Estimated nodes visited per origin search. Determines how many searches toward one facility share a task.
CORRIDOR_NODES = 50
# Floating-point tolerance for a leg's ``cost``. It is a power of two, so it adds no rounding error itself.
COST_TOLERANCE_SQL = f"nvl(pow(2, ceil(log2({ROUNDING_TOLERANCE}D * cost))), 0)"


def compute_upgrade_savings(chain: SupplyChain, factor: float) -> DataFrame:
    """Return ``edge_id, n_cheaper, n_dearer, saving`` for each usable road if only its cost were scaled by ``factor``.

    Rather than rerouting once per road, each leg is searched once for all roads that would change it. Farms are
    then propagated through the legs in groups with identical outcomes. Legs are optimized independently, so a
    farm's total cost can increase. Farms whose chain is incomplete before or after the upgrade are excluded.
    """
    if not 0 <= factor <= 1:
        raise ValueError(f"an upgrade multiplies a cost by 0 to 1, not by {factor}")
    spark = chain.edges.sparkSession
    roads = chain.roads
    routes = spill(chain.counted_routes)
    legs = chain.legs
    arcs = both_ways(roads.where("a != b AND cost > 0")).withColumn(
        "cost", col("cost") * factor
    )
    legs_by_stage = [
        legs.where(col("leg") == leg).drop("scenario", "leg")
        for leg in range(1, len(chain.stages))
    ]
    changes = run_concurrently(
        spark,
        *(
            partial(_find_changed_legs, chain, arcs, *leg)
            for leg in zip(legs_by_stage, chain.stages[1:])
        ),
    )

    groups = empty_table(
        spark,
        "edge_id bigint, old bigint, new bigint, n bigint, saved double, paid double",
    )
    for stage, baseline_legs, changed_legs in zip(chain.stages, legs_by_stage, changes):
        farm_counts = routes.groupBy(col(f"{stage}_node").alias("origin")).agg(
            F.sum("n_farms").alias("n")
        )
        groups = _advance_farm_groups(groups, farm_counts, baseline_legs, changed_legs)
    savings = (
        groups.where("new IS NOT NULL")
        .groupBy("edge_id")
        .agg(
            expr(f"sum(if(saved > {ROUNDING_TOLERANCE}D * paid, n, 0)) AS n_cheaper"),
            expr(f"sum(if(saved < -{ROUNDING_TOLERANCE}D * paid, n, 0)) AS n_dearer"),
            expr("sum(n * saved) AS saving"),
        )
    )
    return roads.select("edge_id").join(savings, "edge_id", "left").fillna(0)


def _find_changed_legs(
    chain: SupplyChain, arcs: DataFrame, legs: DataFrame, to_stage: str
) -> DataFrame:
    """Return ``edge_id, origin, change`` with the new ``cost, destination`` of each leg an upgraded arc would alter.

    A first search finds each node's shortest path to a facility with any single arc upgraded. The search from each
    origin is then pruned where that path can no longer match its baseline leg cost, leaving a narrow corridor.
    """
    network = chain.network
    nearest_facilities = cheapest_sources(
        network, chain.nodes_of(to_stage), keep=2
    ).selectExpr("node AS to_node", "labels")
    labelled_arcs = salted_lookup(
        arcs, nearest_facilities, "to_node", spread_by="edge_id"
    )
    labelled_arcs = spill(
        labelled_arcs.selectExpr(
            "from_node AS node", "edge_id", "cost AS upgraded", "labels"
        )
    )
    seeds = labelled_arcs.groupBy("node").agg(
        expr("min(upgraded + labels[0].cost) AS cost")
    )
    # Start each origin at its negated baseline cost, so one upper bound per node applies to all origins.
    ceilings = cheapest_sources(network, seeds).selectExpr(
        "node", "-labels[0].cost AS ceiling"
    )
    # Corridors only overlap heavily when they lead to the same facility.
    origins = legs.selectExpr(
        "origin AS search",
        "origin AS node",
        f"-cost - {COST_TOLERANCE_SQL} AS cost",
        "destination AS area",
    )
    batch_size = max(
        CORRIDOR_NODES, get_max_task_rows(legs.sparkSession) // CORRIDOR_NODES
    )
    corridors = cheapest_sources(
        network, origins, ceilings=ceilings, batch_size=batch_size
    )
    corridors = spill(
        corridors.selectExpr(
            "search AS origin", "node", "labels[0].cost AS spent"
        ).join(legs, "origin")
    )

    candidates = salted_lookup(corridors, labelled_arcs, "node", spread_by="origin")
    candidates = candidates.withColumn(
        "rest", expr("get(filter(labels, label -> label.source != origin), 0)")
    )
    candidates = candidates.selectExpr(
        "*", f"spent + {COST_TOLERANCE_SQL} + upgraded + rest.cost AS difference"
    )
    is_better = f"difference < -{COST_TOLERANCE_SQL} OR difference <= {COST_TOLERANCE_SQL} AND rest.source < destination"
    change_expr = "(cost + difference AS cost, rest.source AS destination) AS change"
    return spill(
        candidates.where(is_better).selectExpr("edge_id", "origin", change_expr)
    )


def _advance_farm_groups(
    groups: DataFrame, farm_counts: DataFrame, legs: DataFrame, changed_legs: DataFrame
) -> DataFrame:
    """Advance groups of ``n`` farms one leg from their ``old`` (baseline) and ``new`` (``edge_id`` upgraded) nodes.

    Previously unaffected farms form a new group at each origin whose leg the upgrade changes. Its size is the
    origin's total in ``farm_counts`` minus the farms already grouped. ``new`` is null once the new chain has no route.
    """
    affected_origins = salted_lookup(
        changed_legs.select("edge_id", "origin"),
        farm_counts,
        "origin",
        spread_by="edge_id",
    )
    grouped_counts = groups.groupBy("edge_id", col("old").alias("origin")).agg(
        F.sum("n").alias("grouped")
    )
    new_groups = affected_origins.join(
        grouped_counts, ["edge_id", "origin"], "left"
    ).selectExpr(
        "edge_id",
        "origin AS old",
        "origin AS new",
        "n - nvl(grouped, 0) AS n",
        "0D AS saved",
        "0D AS paid",
    )
    all_groups = spill(groups.unionByName(new_groups.where("n > 0")))
    baseline_legs = legs.selectExpr("origin", "(cost, destination) AS leg")
    groups_with_legs = all_groups.join(
        changed_legs.withColumnRenamed("origin", "new"), ["edge_id", "new"], "left"
    )
    for node_col in ("old", "new"):
        groups_with_legs = Salting.of(all_groups, node_col).join(
            groups_with_legs,
            baseline_legs.toDF(node_col, f"{node_col}_leg"),
            "edge_id",
            "left",
        )
    groups_with_legs = groups_with_legs.withColumn(
        "new_leg", coalesce("change", "new_leg")
    )
    group_keys = (
        "old_leg.destination AS old",
        "new_leg.destination AS new",
        "saved + (old_leg.cost - new_leg.cost) AS saved",
    )
    baseline_cost = expr("max(paid + old_leg.cost) AS paid")
    return spill(
        groups_with_legs.groupBy("edge_id", *map(expr, group_keys)).agg(
            F.sum("n").alias("n"), baseline_cost
        )
    )
