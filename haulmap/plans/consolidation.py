"""Hub consolidation: select a subset of hubs to keep open."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from haulmap.operators.ordered import top_n_rows
from haulmap.plans.chain import SupplyChain
from haulmap.plans.live_routes import LiveRoutes
from haulmap.plans.routing import FIRST_LEG, chain_legs, cheapest_legs
from haulmap.runtime.scratch import materialize_and_count, materialize, measured, spill
from haulmap.runtime.threads import run_concurrently

CLOSING_ORDER = ("stranded", "loss", "merit", "hub_node")


def consolidate_hubs(chain: SupplyChain, keep_fraction: float) -> DataFrame:
    """Greedily close hubs until ``keep_fraction`` of them remain, limiting the increase in total route cost.

    Each iteration routes the farms to their two cheapest open hubs. Hubs are ranked by the number of farms a
    closure would leave unrouted, then by the cost it would add, then by descending downstream cost. The top hubs,
    half as many as still have to close, are candidates. A candidate closes unless it and a higher-ranked one are
    some farm's top two choices. The rest are re-evaluated in the next iteration, after the paths are updated.

    Returns:
        ``hub_node, is_kept``, and each hub's routed farm count and total route cost before and after:
        ``n_farms_before, cost_before, n_farms_after, cost_after``.
    """
    if not 0 < keep_fraction <= 1:
        raise ValueError(
            f"the share of hubs to keep must be above 0 and at most 1, not {keep_fraction}"
        )
    spark = chain.terminals.sparkSession
    later_stages = chain.stages[1:]

    def score_hubs() -> tuple[DataFrame, int]:
        downstream = chain_legs(
            spill(cheapest_legs(chain.network, chain.terminals, later_stages)),
            later_stages,
        )
        scores = downstream.selectExpr("hub_node", "-total_cost AS merit")
        return materialize_and_count(
            chain.nodes_of("hub")
            .selectExpr("node AS hub_node")
            .join(scores, "hub_node", "left"),
            spill,
        )

    (hubs, n_open), first_leg = run_concurrently(
        spark, score_hubs, lambda: LiveRoutes.grow(chain, FIRST_LEG, 2)
    )
    n_to_keep = math.ceil(n_open * keep_fraction)
    open_hubs = hubs
    baseline = choice_summary = _summarise_hub_choices(first_leg, hubs)
    while n_open > n_to_keep:
        decisions = _mark_closures(
            choice_summary, open_hubs, n_best=math.ceil((n_open - n_to_keep) / 2)
        )
        decisions, metrics = measured(decisions, spill, n_open="count_if(stays)")
        open_hubs = decisions.where("stays").drop("stays")
        n_open = metrics["n_open"]
        first_leg.change_facilities(
            "hub",
            decisions.where("NOT stays").selectExpr("hub_node AS node"),
            is_open=False,
        )
        choice_summary = _summarise_hub_choices(first_leg, hubs)
    return (
        hubs.select("hub_node")
        .join(
            open_hubs.select("hub_node", lit(True).alias("is_kept")), "hub_node", "left"
        )
        .join(_hub_loads(baseline, "before"), "hub_node", "left")
        .join(_hub_loads(choice_summary, "after"), "hub_node", "left")
        .fillna(False)
        .fillna(0)
    )


def _summarise_hub_choices(first_leg: LiveRoutes, hubs: DataFrame) -> DataFrame:
    """Aggregate farms by first- and second-choice hub into ``hub_node, partner, n_farms, total, next_total``.

    Each total sums the end-to-end route costs via that hub, and is null if its downstream route is incomplete.
    """
    choices = first_leg.choices.selectExpr(
        "origin AS node", "get(choices, 0) AS best", "get(choices, 1) AS next"
    )
    farms = choices.where("best IS NOT NULL").join(
        first_leg.chain.nodes_of("farm"), "node"
    )
    pairs = farms.groupBy(
        col("best.source").alias("hub_node"), col("next.source").alias("partner")
    ).agg(
        F.sum("n_sites").alias("n_farms"),
        *(
            F.sum(col("n_sites") * col(f"{choice}.cost")).alias(choice)
            for choice in ("best", "next")
        ),
    )
    scored_pairs = pairs.join(hubs, "hub_node").join(
        hubs.toDF("partner", "next_merit"), "partner", "left"
    )
    total_exprs = (
        "best - n_farms * merit AS total",
        "next - n_farms * next_merit AS next_total",
    )
    return materialize(
        scored_pairs.selectExpr("hub_node", "partner", "n_farms", *total_exprs)
    )


def _mark_closures(
    choice_summary: DataFrame, open_hubs: DataFrame, n_best: int
) -> DataFrame:
    """Add ``stays``, set to false for each of the top ``n_best`` closure candidates with no higher-ranked partner."""
    totals = choice_summary.groupBy("hub_node").agg(
        expr(
            "sum(if(total IS NOT NULL AND next_total IS NULL, n_farms, 0)) AS stranded"
        ),
        expr("sum(next_total - total) AS loss"),
    )
    impacts = materialize(
        open_hubs.join(totals, "hub_node", "left").fillna(0, ["stranded", "loss"])
    )
    candidates = materialize(top_n_rows(impacts, CLOSING_ORDER, n_best))
    # Any partner that outranks a candidate is also a candidate, so only candidates need comparing.
    ranks = candidates.select("hub_node", struct(*CLOSING_ORDER))
    pairs = choice_summary.join(ranks.toDF("hub_node", "own"), "hub_node").join(
        ranks.toDF("partner", "other"), "partner"
    )
    deferred = pairs.selectExpr("greatest(own, other).hub_node AS hub_node")
    to_close = candidates.join(deferred, "hub_node", "left_anti")
    return open_hubs.join(
        to_close.selectExpr("hub_node", "false AS stays"), "hub_node", "left"
    ).fillna(True)


def _hub_loads(choice_summary: DataFrame, suffix: str) -> DataFrame:
    by_hub = choice_summary.where("total IS NOT NULL").groupBy("hub_node")
    return by_hub.agg(
        F.sum("n_farms").alias(f"n_farms_{suffix}"),
        F.sum("total").alias(f"cost_{suffix}"),
    )
