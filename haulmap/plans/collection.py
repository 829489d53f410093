"""Collection tours: round trips from each hub to collect the harvest of its farms."""

from pyspark.sql import DataFrame

from haulmap.operators.shortest_paths import cheapest_sources
from haulmap.operators.tours import SEGMENT_SIZE, plan_tours
from haulmap.plans.chain import SupplyChain

# Relative tolerance for floating-point error when the same costs are summed in a different order.
ROUNDING_TOLERANCE = 1e-9


def plan_collection_tours(
    chain: SupplyChain, segment_size: int = SEGMENT_SIZE
) -> DataFrame:
    """Plan one tour per hub and return its hops as ``hub_node, to_node, n_farms, step, from_node, cost``.

    A tour stops once at every farm node with a complete route through the hub. Its last hop returns to the
    hub with ``n_farms`` 0. Hubs without such nodes have no tour. Each hop follows the cheapest path, which may
    pass through any node, and a tour costs at most twice the optimum. ``segment_size`` is passed to ``plan_tours``.
    """
    stops = chain.counted_routes.selectExpr(
        "hub_node AS depot", "farm_node AS node", "n_farms"
    ).where("node != depot")
    hops = plan_tours(chain.network, stops, search_limits(chain), segment_size)
    return hops.join(
        stops.withColumnRenamed("node", "to_node"), ["depot", "to_node"], "left"
    ).selectExpr(
        "depot AS hub_node",
        "to_node",
        "nvl(n_farms, 0) AS n_farms",
        "int(step) AS step",
        "from_node",
        "cost",
    )


def search_limits(chain: SupplyChain) -> DataFrame:
    """Return ``node, ceiling``: the cost to each node's second-cheapest hub, or to its only reachable hub.

    A hop in a hub's spanning tree costs at most the more expensive of its endpoints' legs, and that leg costs at
    most a detour to a hub via any node on the hop. Every such node is therefore at least as close to one endpoint
    as to any hub. The second-cheapest hub is used because a stop may share a node with a hub it cannot ship to.
    """
    nearest_hubs = cheapest_sources(
        chain.network, chain.nodes_of("hub").select("node"), keep=2
    )
    return nearest_hubs.selectExpr(
        "node", f"element_at(labels, -1).cost * {1 + ROUNDING_TOLERANCE}D AS ceiling"
    )
