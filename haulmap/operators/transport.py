"""Allocate units from nodes to capacity-constrained depots over a network, at near-minimum cost.

Solves the transportation problem without materializing the cross join of nodes and depots. Each iteration
has two steps. First, a shortest-path search, seeded with each depot's current price, finds a few candidate
depots (options) per node; by duality, its labels also give a lower bound on the optimal cost. Then each
region of the network reallocates the units sent to it among its own depots, which updates the prices.
Iteration stops once the cost is within tolerance of the bound. Whenever the optimality gap stops
shrinking, the number of options per node and of blocks per region is increased.

A node whose supply spans many depots saturates entire regions, making their local prices uninformative. Prices that
decrease with distance from such nodes give a second bound, which does not require all those depots to be in one region.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, row_number

from haulmap.operators.lookup import salted_lookup
from haulmap.operators.market import TransportProblem
from haulmap.operators.network import Network
from haulmap.operators.ordered import OrderedGroups
from haulmap.operators.shortest_paths import cheapest_sources
from haulmap.runtime.columns import (
    Columns,
    to_numpy_arrays,
    table_to_columns,
    concat_columns,
)
from haulmap.runtime.scratch import measured, release, spill
from haulmap.runtime.tasks import apply_per_block

log = logging.getLogger(__name__)

# Initial and default maximum width: the number of options per node in each iteration, and of blocks per region.
FIRST_WIDTH, LAST_WIDTH = 4, 64
# The width doubles when PATIENCE consecutive feasible plans together close less than MIN_PROGRESS of the gap.
PATIENCE, MIN_PROGRESS = 2, 0.1
# Waiting nodes are bucketed by unit count in powers of this ratio, and compete for a depot's queue only within a bucket.
SIZE_RATIO = 8


@dataclass(frozen=True)
class _Plan:
    """Assignments (``node, depot, units, cost``), unassigned supply (``node, units``) and prices (``depot, price``)."""

    placed: DataFrame
    waiting: DataFrame
    prices: DataFrame
    # Infinite while any unit is unassigned or any depot is over capacity.
    cost: float = math.inf
    n_waiting: float = math.inf


def allocate_supply(
    network: Network,
    supply: DataFrame,
    depots: DataFrame,
    tolerance: float,
    max_width: int = LAST_WIDTH,
) -> DataFrame:
    """Assign each node's units to depots and return ``node, depot, units, cost``, with the path cost per unit.

    ``supply`` contains ``node, units`` and ``depots`` contains ``node, capacity``. All their nodes must be on
    the network, and each connected component must have enough capacity for its supply. The total cost is at most
    ``1 + tolerance`` times the optimum. ``max_width`` limits the blocks per region and the labels that a
    search keeps per node, which bounds task memory.

    Raises:
        RuntimeError: if the tolerance cannot be proven at the maximum width. The message reports the cost and bound.
    """
    depot_blocks = (
        network.locate(depots)
        .groupBy(col("node").alias("depot"), "capacity")
        .agg(F.min("block").alias("block"))
    )
    depots, depot_stats = measured(
        depot_blocks, spill, capacity="avg(capacity)", n_depots="count(*)"
    )
    large_nodes = supply.where(col("units") > lit(depot_stats["capacity"]))
    zero_prices = depots.selectExpr("depot", "0D AS price")
    width = queue = FIRST_WIDTH
    find_options = partial(_find_options, network, supply, max_labels=max_width)
    oversized_nodes = large_nodes.where(
        col("units") > width * lit(depot_stats["capacity"])
    )
    options, best_options, bound = find_options(
        depots.join(zero_prices, "depot"), oversized_nodes, width, queue
    )
    plan = _Plan(
        best_options.join(large_nodes, "node", "left_anti").drop("charge"),
        large_nodes,
        zero_prices,
    )
    gaps = []
    regions, stale_dfs = depots, []
    while True:
        options = spill(
            options.groupBy("node", "depot").agg(F.min("cost").alias("cost"))
        )
        release(*stale_dfs)
        prev_n_waiting = plan.n_waiting
        plan = _improve(plan, options, regions, network.n_blocks)
        stale_dfs = [options]
        priced_depots = depots.join(plan.prices, "depot")
        if 0 < plan.n_waiting <= prev_n_waiting / 2:
            log.info("%s units still wait", plan.n_waiting)
            new_options = _best_depots(network, plan.waiting, priced_depots, width)
            options = options.union(new_options.select("node", "depot", "cost"))
            continue
        if (
            not gaps
            and (1 + tolerance) * bound < plan.cost < math.inf
            and not oversized_nodes.isEmpty()
        ):
            oversized_options = options.join(oversized_nodes, "node", "semi")
            bound = max(
                bound,
                _lower_bound_by_reach(network, supply, depots, plan, oversized_options),
            )
        if plan.cost > (1 + tolerance) * bound:
            queue = 2 * queue if plan.cost == math.inf else width
            new_options, best_options, new_bound = find_options(
                priced_depots, plan.waiting, width, queue
            )
            options = options.union(new_options)
            bound = max(bound, new_bound)
        log.info(
            "the plan costs %s, and the lowest possible cost is at least %s",
            plan.cost,
            bound,
        )
        if plan.cost <= (1 + tolerance) * bound:
            return plan.placed
        if plan.cost < math.inf:
            gaps.append(plan.cost - (1 + tolerance) * bound)
        if len(gaps) > PATIENCE and gaps[-1] > (1 - MIN_PROGRESS) * gaps[-1 - PATIENCE]:
            if width >= min(max_width, max(network.n_blocks, depot_stats["n_depots"])):
                raise RuntimeError(
                    f"the best plan costs {plan.cost}, but only a lower bound of {bound} is proven"
                )
            width, gaps = 2 * width, gaps[-1:]
        regions = _merge_blocks(plan, best_options, depots, network.n_blocks, width)


def _find_options(
    network: Network,
    supply: DataFrame,
    depots: DataFrame,
    waiting: DataFrame,
    width: int,
    queue: int,
    max_labels: int,
) -> tuple[DataFrame, DataFrame, float]:
    """Return the options (``node, depot, cost``), each node's best with ``units`` and ``charge``, and the lower bound.

    The options are each node's top ``width`` depots at current prices, plus each depot's ``queue`` nearest
    waiting nodes. The latter give a high-supply node all the options it could need in one search, and are the only
    ones that grow while units are unassigned. If ``queue`` exceeds ``max_labels``, the waiting nodes are hashed into
    batches that run as separate tasks, and each depot gets the nearest from each batch. Until the queue grows, there
    is one search per size bucket, so that small nearby nodes cannot displace a large, distant one.
    """
    priced_depots = depots.selectExpr("0 AS search", "depot AS node", "price AS cost")
    supply_targets = supply.selectExpr("0 AS search", "node")
    depot_targets = depots.selectExpr("1 AS search", "depot AS node")
    if width == queue:
        waiting_sources = waiting.selectExpr(
            f"1 + floor(log({SIZE_RATIO}, units)) AS search", "node", "0D AS cost"
        )
        depot_targets = broadcast(
            waiting_sources.select("search").distinct()
        ).crossJoin(depot_targets.drop("search"))
        labels = spill(
            cheapest_sources(
                network,
                priced_depots.union(waiting_sources),
                width,
                supply_targets.union(depot_targets),
            )
        )
    else:
        n_batches = math.ceil(queue / max_labels)
        waiting_sources = waiting.selectExpr(
            "node", f"pmod(xxhash64(node), {n_batches}) AS batch", "batch + 1 AS search"
        )
        depot_labels = cheapest_sources(
            network,
            waiting_sources,
            min(queue, max_labels),
            depot_targets.drop("search"),
            n_batches=n_batches,
        )
        labels = spill(
            cheapest_sources(network, priced_depots, width, supply_targets).union(
                depot_labels
            )
        )
    priced_options = _priced_options(labels.where("search = 0"), depots)
    best_options = priced_options.where("rank = 0").drop("rank").join(supply, "node")
    nearest_waiting = (
        labels.where("search > 0")
        .selectExpr("node", "inline(labels)")
        .select("source", "node", "cost")
    )
    return (
        priced_options.select("node", "depot", "cost").union(nearest_waiting),
        best_options,
        _lower_bound(best_options, depots),
    )


def _best_depots(
    network: Network, nodes: DataFrame, depots: DataFrame, width: int
) -> DataFrame:
    """Return the top ``width`` depots for each of ``nodes``, in the format of ``_priced_options``."""
    sources = depots.selectExpr("depot AS node", "price AS cost")
    return _priced_options(
        spill(cheapest_sources(network, sources, width, nodes.select("node"))), depots
    )


def _priced_options(found: DataFrame, depots: DataFrame) -> DataFrame:
    """Explode the labels of a search seeded with depot prices into ``node, depot, cost, charge, rank``."""
    options = found.selectExpr("node", "posexplode(labels) AS (rank, label)")
    options = options.join(depots, expr("label.source = depot"))
    return options.selectExpr(
        "node", "depot", "label.cost - price AS cost", "label.cost AS charge", "rank"
    )


def _lower_bound(best_options: DataFrame, depots: DataFrame) -> float:
    """Return the dual bound ``sum(units * charge) - sum(price * capacity)``, valid for any non-negative prices."""
    dual_terms = best_options.selectExpr("units * charge AS amount").union(
        depots.selectExpr("-price * capacity")
    )
    return dual_terms.agg(F.sum("amount")).first()[0] or 0.0


def _lower_bound_by_reach(
    network: Network,
    supply: DataFrame,
    depots: DataFrame,
    plan: _Plan,
    options: DataFrame,
) -> float:
    """Return the lower bound at prices that make each option as expensive as its node's furthest assigned depot."""
    max_costs = (
        plan.placed.join(options, "node", "semi")
        .groupBy("node")
        .agg(F.max("cost").alias("reach"))
    )
    margins = salted_lookup(options, spill(max_costs), "node", spread_by="depot")
    margins = margins.groupBy("depot").agg(expr("max(reach - cost) AS margin"))
    priced_depots = spill(
        depots.join(margins, "depot", "left").withColumn(
            "price", expr("greatest(margin, 0D)")
        )
    )
    return _lower_bound(
        _best_depots(network, supply, priced_depots, 1).join(supply, "node"),
        priced_depots,
    )


def _merge_blocks(
    plan: _Plan, best_options: DataFrame, depots: DataFrame, n_blocks: int, width: int
) -> DataFrame:
    """Return ``depots`` with blocks merged into regions of up to ``width``, highest cross-block regret first."""
    assigned = plan.placed.join(plan.prices, "depot").join(depots, "depot")
    preferred = best_options.join(depots, "depot").selectExpr(
        "node", "charge", "block AS other"
    )
    block_pairs = (
        assigned.join(preferred, "node")
        .where("block != other")
        .groupBy("block", "other")
    )
    block_pairs = block_pairs.agg(
        expr("sum(units * (cost + price - charge)) AS regret")
    )
    rank = row_number().over(
        Window.partitionBy("block").orderBy(desc("regret"), "other")
    )
    top_pairs = block_pairs.withColumn("rank", rank).where(col("rank") <= width)
    regions = [{block} for block in range(n_blocks)]
    for block, other in (
        top_pairs.orderBy(desc("regret"), "block", "other")
        .select("block", "other")
        .collect()
    ):
        if len(merged := regions[block] | regions[other]) <= width:
            for member in merged:
                regions[member] = merged
    region_lookup = pa.table(
        {
            "block": np.arange(n_blocks, dtype=np.int32),
            "region": np.int32([*map(min, regions)]),
        }
    )
    depot_regions = depots.join(
        broadcast(depots.sparkSession.createDataFrame(region_lookup)), "block"
    )
    return depot_regions.selectExpr("depot", "capacity", "region AS block")


def _improve(
    plan: _Plan, options: DataFrame, depots: DataFrame, n_blocks: int
) -> _Plan:
    depot_blocks = depots.drop("capacity")
    loads = plan.placed.select("node", "depot", "units").union(
        _propose_assignments(plan, options, depots)
    )
    loads = loads.join(depot_blocks, "depot")
    # A region only needs the options of nodes that send it units, regardless of queue size.
    options = options.join(depot_blocks, "depot").join(loads, ["block", "node"], "semi")
    tables = {
        "depots": depots.join(plan.prices, "depot"),
        "options": options,
        "loads": loads,
    }
    # Rows with a null node hold depot prices; rows with a null depot hold unassigned units.
    schema = "node bigint, depot bigint, units bigint, cost double, price double"
    allocate = partial(
        _allocate_region, only_if_overbooked=0 < plan.n_waiting < math.inf
    )
    metric_exprs = {
        "cost": "coalesce(sum(units * cost), 0)",
        "waiting": "coalesce(sum(if(depot IS NULL, units, 0)), 0)",
    }
    result, totals = measured(
        apply_per_block(allocate, schema, n_blocks, **tables), spill, **metric_exprs
    )
    return _Plan(
        result.where("cost IS NOT NULL").drop("price"),
        result.where("depot IS NULL")
        .groupBy("node")
        .agg(F.sum("units").alias("units")),
        result.where("node IS NULL").select("depot", "price"),
        math.inf if totals["waiting"] else totals["cost"],
        totals["waiting"],
    )


def _propose_assignments(
    plan: _Plan, options: DataFrame, depots: DataFrame
) -> DataFrame:
    """Propose ``node, depot, units`` for unassigned units: nearest spare capacity first, overflow to the last option."""
    used_capacity = plan.placed.groupBy("depot").agg(F.sum("units").alias("taken"))
    spare_capacity = depots.join(used_capacity, "depot", "left").selectExpr(
        "depot", "greatest(capacity - nvl(taken, 0), 0) AS room"
    )
    ordered_options = OrderedGroups.of(
        options.join(plan.waiting, "node").join(spare_capacity, "depot"),
        ["node"],
        ["cost", "depot"],
    )
    remaining_expr = "units - (running_room - room)"
    proposals = ordered_options.with_totals(
        room=col("room"), options=lit(1)
    ).rows.selectExpr(
        "node",
        "depot",
        f"if(running_options = total_options, {remaining_expr}, least(room, {remaining_expr})) AS units",
    )
    return proposals.where("units > 0")


def _allocate_region(
    _: int,
    depots: pa.Table,
    options: pa.Table,
    loads: pa.Table,
    only_if_overbooked: bool,
) -> Columns:
    """Reallocate a region's units, keeping the current allocation if it is better so that no iteration regresses."""
    depot_ids, capacity, prices = to_numpy_arrays(
        depots.sort_by("depot"), "depot", "capacity", "price"
    )
    load_node, load_depot, load_units = to_numpy_arrays(loads, "node", "depot", "units")
    node_ids, load_node = np.unique(load_node, return_inverse=True)
    options = options.sort_by([("node", "ascending"), ("depot", "ascending")])
    node, depot, cost = to_numpy_arrays(options, "node", "depot", "cost")
    node = node_ids.searchsorted(node)
    depot = depot_ids.searchsorted(depot)
    problem = TransportProblem(
        node, depot, cost, np.bincount(load_node, load_units), capacity
    )

    option_idx = np.searchsorted(
        node * len(depots) + depot,
        load_node * len(depots) + depot_ids.searchsorted(load_depot),
    )
    units = np.bincount(option_idx, load_units, len(cost))
    if not (only_if_overbooked and problem.fits(units)):
        prices, demand = problem.clear()
        units = min(
            filter(problem.fits, (units, problem.settle(demand, prices))),
            key=lambda plan: plan @ cost,
        )
    waiting = problem.waiting(units)
    return concat_columns(
        table_to_columns(options.filter(units > 0)) | {"units": units[units > 0]},
        {"node": node_ids[waiting > 0], "units": waiting[waiting > 0]},
        {"depot": depot_ids, "price": prices},
    )
