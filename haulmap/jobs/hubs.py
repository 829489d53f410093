"""Jobs for hub location planning and farm-to-hub assignment."""

from pyspark.sql import DataFrame, SparkSession

from haulmap.operators.network import Network, open_roads
from haulmap.operators.tours import SEGMENT_SIZE
from haulmap.operators.transport import LAST_WIDTH
from haulmap.plans import balancing, collection, consolidation, hubs, new_hubs
from haulmap.plans.chain import SupplyChain
from haulmap.plans.sites import VertexSnapper, get_submission_points
from haulmap.runtime.scratch import materialize
from haulmap.sources.tables import Inputs


def hub_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every network node's cheapest hub and the cost of reaching it."""
    return hubs.service_areas(*_load_network_and_facilities(spark, data_dir))


def three_cheapest_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each farm node's three cheapest hubs, as first choice and fallbacks."""
    return hubs.hub_choices(SupplyChain.read(spark, data_dir), 3)


def hub_mill_costs_in_budget(
    spark: SparkSession, data_dir: str, budget: float = 400.0
) -> DataFrame:
    """List every mill that each hub can reach within a cost budget."""
    return hubs.mills_in_budget(*_load_network_and_facilities(spark, data_dir), budget)


def hub_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how closing each active hub individually would affect the farms it serves."""
    return hubs.closure_impact(SupplyChain.read(spark, data_dir))


def candidate_hub_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each submitted hub location independently by how much it would reduce the farms' first-leg costs."""
    candidates, gains = _compute_candidate_savings(spark, data_dir)
    savings = new_hubs.candidate_savings(gains)
    return (
        candidates.toDF("candidate_node")
        .join(savings, "candidate_node", "left")
        .fillna(0)
    )


def new_hub_selection(
    spark: SparkSession, data_dir: str, max_picks: int = 10
) -> DataFrame:
    """Greedily select new hubs from the submissions, taking the largest first-leg cost saving at each step."""
    return new_hubs.pick_new_hubs(
        _compute_candidate_savings(spark, data_dir)[1], max_picks
    )


def balanced_hub_assignment(
    spark: SparkSession,
    data_dir: str,
    headroom: int = 2,
    tolerance: float = 0.1,
    max_width: int = LAST_WIDTH,
) -> DataFrame:
    """Assign farms to hubs at near-minimum cost, capping each hub at ``headroom`` times its share of farms.

    Fails if the result cannot be proven to be within ``tolerance``; increase ``max_width`` to try with larger tasks.
    """
    return balancing.balance_hubs(
        SupplyChain.read(spark, data_dir), headroom, tolerance, max_width
    )


def hub_consolidation(
    spark: SparkSession, data_dir: str, keep_share: float = 0.5
) -> DataFrame:
    """Choose which hubs to keep to minimise the increase in farm costs; return each hub's load before and after."""
    return consolidation.consolidate_hubs(SupplyChain.read(spark, data_dir), keep_share)


def hub_collection_tours(
    spark: SparkSession, data_dir: str, segment_size: int = SEGMENT_SIZE
) -> DataFrame:
    """Plan one low-cost collection tour per hub that visits all its farms; return one row per hop.

    A hub may have any number of stops; they are ordered in segments of at most ``segment_size``.
    """
    return collection.plan_collection_tours(
        SupplyChain.read(spark, data_dir), segment_size
    )


def _load_network_and_facilities(
    spark: SparkSession, data_dir: str
) -> tuple[Network, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return (
        Network.build(
            open_roads(inputs["road_edges"]), positions=inputs.get("road_vertices")
        ),
        inputs["facilities"],
    )


def _compute_candidate_savings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the submitted hub nodes that have no existing hub, and the farms' savings from each."""
    inputs = Inputs(spark, data_dir)
    chain = SupplyChain.read(spark, data_dir)
    submitted_hubs = get_submission_points(
        inputs.feed("site_submissions").where("stage = 'hub'")
    )
    nodes = (
        VertexSnapper(inputs["road_vertices"])
        .snap(submitted_hubs)
        .select("node")
        .distinct()
    )
    candidates = materialize(nodes.join(chain.nodes_of("hub"), "node", "left_anti"))
    return candidates, new_hubs.candidate_gains(chain, candidates)
