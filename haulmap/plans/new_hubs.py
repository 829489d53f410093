"""Hub site selection based on each candidate location's first-leg cost savings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from haulmap.operators.shortest_paths import (
    OTHER_LABELS_EXPR,
    cheapest_sources,
    cost_matrix,
)
from haulmap.plans.chain import SupplyChain
from haulmap.runtime.scratch import spill


def candidate_gains(chain: SupplyChain, candidates: DataFrame) -> DataFrame:
    """Return ``candidate_node, farm_node, n_farms, gain`` where a candidate ``node`` lowers a first-leg cost.

    A path from a candidate is pruned at any node that is closer to two existing hubs, since at most one
    of them can be the farm's own node, or closer to the only hub in its connected component. Each
    candidate's search therefore stays local regardless of network size. Candidates in components
    without a hub are skipped.
    """
    farm_nodes = chain.nodes_of("farm")
    nearest_hubs = spill(cheapest_sources(chain.network, chain.nodes_of("hub"), keep=2))
    upper_bounds = nearest_hubs.selectExpr(
        "node", "element_at(labels, -1).cost AS ceiling"
    )
    # Group by nearest existing hub, since searches overlap heavily only around the same hub.
    candidates = candidates.join(nearest_hubs, "node").selectExpr(
        "node", "labels[0].source AS area"
    )
    return (
        cost_matrix(chain.network, farm_nodes, candidates, ceilings=upper_bounds)
        .join(nearest_hubs.join(farm_nodes, "node"), expr("origin = node"))
        .selectExpr(
            "destination AS candidate_node",
            "origin AS farm_node",
            "n_sites AS n_farms",
            f"get({OTHER_LABELS_EXPR}, 0).cost - cost AS gain",
        )
        .where("gain > 0")
    )


def candidate_savings(gains: DataFrame) -> DataFrame:
    """Aggregate the output of ``candidate_gains`` into ``candidate_node, n_farms, saving``."""
    by_candidate = gains.groupBy("candidate_node")
    return by_candidate.agg(
        F.sum("n_farms").alias("n_farms"), expr("sum(n_farms * gain) AS saving")
    )


def pick_new_hubs(gains: DataFrame, max_hubs: int) -> DataFrame:
    """Select hubs greedily and return ``pick, candidate_node, n_farms, saving, running_saving``.

    Opening a hub can only lower costs, so the initial gains cover every later iteration and
    no further shortest-path search is needed.
    """
    gains = spill(gains)
    result_rows = []
    selected_nodes = []
    running_saving = 0.0
    for rank in range(1, max_hubs + 1):
        best = (
            candidate_savings(_marginal_gains(gains, selected_nodes))
            .orderBy(desc("saving"), "candidate_node")
            .first()
        )
        if best is None:
            break
        selected_nodes.append(best.candidate_node)
        running_saving += best.saving
        result_rows.append(
            (rank, best.candidate_node, best.n_farms, best.saving, running_saving)
        )
    schema = "pick int, candidate_node bigint, n_farms bigint, saving double, running_saving double"
    return gains.sparkSession.createDataFrame(result_rows, schema)


def _marginal_gains(gains: DataFrame, selected_nodes: list[int]) -> DataFrame:
    """Return the gains in excess of each farm node's best gain from ``selected_nodes``."""
    baseline = (
        gains.where(col("candidate_node").isin(selected_nodes))
        .groupBy("farm_node")
        .agg(F.max("gain").alias("taken"))
    )
    return (
        gains.join(baseline, "farm_node", "left")
        .withColumn("gain", expr("gain - nvl(taken, 0)"))
        .where("gain > 0")
    )
