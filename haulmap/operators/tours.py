"""Plan low-cost tours from depots through their stops without computing all-pairs costs.

One search per depot labels the nodes around its stops with their nearest stops. Different labels at the two ends
of an edge define a hop between neighbouring stops, and this sparse graph contains a minimum spanning tree of all
the stops (Mehlhorn, 1988). A preorder traversal of that tree costs at most twice the optimal tour. Edge exchanges
then improve the tour, and exact costs are computed only for its final hops.

A long tour is never loaded into a single task: its tree is built and traversed across tasks, and the tour is
optimised in segments of consecutive stops, with the segment boundaries shifted on each pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
)

from haulmap.operators.components import spanning_forest
from haulmap.operators.lookup import Salting
from haulmap.operators.network import Network
from haulmap.operators.shortest_paths import cheapest_sources, pair_costs
from haulmap.operators.tour_search import optimise_order, build_cost_matrix
from haulmap.operators.tree_walks import preorder_traversal
from haulmap.runtime.columns import Columns, to_numpy_arrays, runs, concat_columns
from haulmap.runtime.scratch import materialize_and_count, measured, release, spill
from haulmap.runtime.tasks import map_whole_groups, task_count

# Number of nearest stops to label each node with, per depot.
N_NEAREST_STOPS = 5
# Maximum number of stops optimised together. A task needs about 50 bytes per pair of stops.
SEGMENT_SIZE = 1_000
# Segment boundary offset for each pass over a long tour, as a fraction of the segment size.
SEGMENT_OFFSETS = (0, 0.5, 0.25)

# One row per visit: the depot at step 0, the stops, then the depot again. ``bound`` is an upper bound on the
# cost of the incoming hop.
_VISITS_SCHEMA = "depot bigint, step bigint, node bigint, bound double"


def plan_tours(
    network: Network,
    stops: DataFrame,
    ceilings: DataFrame | None = None,
    stretch: int = SEGMENT_SIZE,
) -> DataFrame:
    """Plan one tour per depot and return its hops as ``depot, step, from_node, to_node, cost``, numbered from 1.

    Each hop has its shortest-path cost, and each tour costs at most twice the optimum.

    Args:
        network: the network to route on, with a single scenario.
        stops: ``depot, node``, both network nodes. A node may be a stop for several depots. Duplicate rows,
            rows with nulls and stops located at their own depot are ignored.
        ceilings: per-node cost limits as ``node, ceiling``; a node is not labelled with stops beyond its limit.
            The limits keep each depot's search local and must not prune the paths of the stops' spanning tree.
        stretch: the maximum number of stops per segment. Larger values are slower but give cheaper long tours.

    Raises:
        ValueError: if a stop is unreachable from its depot, or ``stretch`` is less than 4.
    """
    if stretch < 4:
        raise ValueError(
            f"a stretch needs 4 or more stops to have another order, not {stretch}"
        )
    stops = spill(
        stops.selectExpr("bigint(depot)", "bigint(node)")
        .where("node != depot")
        .distinct()
    )
    stop_counts = stops.groupBy("depot").agg(count("*").alias("n_stops"))
    stop_counts, metrics = measured(
        stop_counts,
        n_hops="nvl(sum(n_stops + 1), 0)",
        n_long=f"count_if(n_stops > {stretch})",
    )
    tour_nodes = stops.union(stop_counts.select("depot", "depot"))
    hops, n_candidate_hops = materialize_and_count(
        neighbouring_stops(network, tour_nodes, ceilings), spill
    )
    n_tasks = task_count(stops.sparkSession, n_candidate_hops)

    long_depots = stop_counts.where(col("n_stops") > stretch).select("depot")
    salting = Salting.from_counts(stop_counts, "depot") if metrics["n_long"] else None
    short_tour_hops = (
        salting.join(hops, long_depots, struct("a", "b"), "anti") if salting else hops
    )
    visits = map_whole_groups(
        short_tour_hops, ["depot"], _plan_short_tours, _VISITS_SCHEMA, n_tasks=n_tasks
    )
    if salting:
        long_tour_nodes = salting.join(tour_nodes, long_depots, "node", "semi")
        long_tour_hops = spill(
            salting.join(hops, long_depots, struct("a", "b"), "semi")
        )
        visits = visits.unionByName(
            _plan_long_tours(network, long_tour_nodes, long_tour_hops, stretch, n_tasks)
        )

    visits = spill(visits)
    hop_costs, n_routed_hops = materialize_and_count(
        pair_costs(network, _visits_to_hops(visits)), spill
    )
    release(stops, hops, visits)
    if n_routed_hops != metrics["n_hops"]:
        raise ValueError("some stops cannot be reached from their depots")
    return hop_costs.select("depot", "step", "from_node", "to_node", "cost")


def neighbouring_stops(
    network: Network, tour_nodes: DataFrame, ceilings: DataFrame | None = None
) -> DataFrame:
    """Return candidate hops between neighbouring ``depot, node`` rows as ``depot, a, b, cost``, with ``a < b``.

    For each edge, the nearest tour node at one end is paired with the ``N_NEAREST_STOPS`` nearest at the other.
    Each cost is that of some path, not necessarily the shortest. The minimum spanning trees of these hops have
    the same cost as those of the all-pairs shortest paths between the tour nodes.
    """
    labels_df = cheapest_sources(
        network,
        tour_nodes.selectExpr("depot AS search", "node"),
        N_NEAREST_STOPS,
        ceilings=ceilings,
    )
    # Include the block in the join key to reduce skew from high-degree nodes.
    block_labels = spill(
        network.locate(labels_df).select("block", "search", "node", "labels")
    )
    directions_expr = "inline(array((at_a[0] AS near, at_b AS beyond), (at_b[0] AS near, at_a AS beyond)))"
    edge_hops = (
        network.links.join(
            block_labels.toDF("block", "depot", "a", "at_a"), ["block", "a"]
        )
        .join(block_labels.toDF("block", "depot", "b", "at_b"), ["block", "depot", "b"])
        .selectExpr("depot", "cost", directions_expr)
        .selectExpr("depot", "cost", "near", "explode(beyond) AS far")
        .selectExpr(
            "depot",
            "near.source AS a",
            "far.source AS b",
            "near.cost + cost + far.cost AS cost",
        )
    )
    # With zero-cost edges, other stops can fill every label slot on a stop's own node, leaving it without hops.
    stop_labels = block_labels.withColumnRenamed("search", "depot").join(
        tour_nodes, ["depot", "node"], "semi"
    )
    hops = edge_hops.union(
        stop_labels.selectExpr("depot", "node", "labels[0].source", "labels[0].cost")
    ).where("a != b")
    by_endpoints = hops.groupBy(
        "depot", least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return by_endpoints.agg(F.min("cost").alias("cost"))


def _visits_to_hops(visits: DataFrame) -> DataFrame:
    """Convert visits to ``depot, step, from_node, to_node, bound``, plus the ``origin, destination`` to search.

    The origin is the endpoint whose other hop costs more. A search from a remote stop uses up its bound on the
    way in, whereas a search toward that stop would explore the whole area within the bound.
    """
    prev_visits = visits.selectExpr(
        "depot", "step + 1 AS step", "node AS from_node", "bound AS before"
    )
    next_visits = visits.selectExpr("depot", "step - 1 AS step", "bound AS after")
    hops = visits.withColumnRenamed("node", "to_node").join(
        prev_visits, ["depot", "step"]
    )
    return hops.join(next_visits, ["depot", "step"], "left").selectExpr(
        "* EXCEPT (before, after)",
        "if(after > before, to_node, from_node) AS origin",
        "if(after > before, from_node, to_node) AS destination",
    )


def _plan_long_tours(
    network: Network, tour_nodes: DataFrame, hops: DataFrame, stretch: int, n_tasks: int
) -> DataFrame:
    """Build each depot's tour from a preorder traversal of its spanning tree, then optimise it by segment."""
    # Salt the joins, because a stop next to a high-degree node can have a very large number of neighbours.
    salting_a = Salting.of(hops, "depot", "a")
    salting_b = Salting.of(hops, "depot", "b")
    hop_key = struct("a", "b")

    def join_endpoints(node_values: DataFrame) -> DataFrame:
        joined_df = salting_a.join(
            hops, node_values.toDF("depot", "a", "at_a"), hop_key
        )
        return salting_b.join(
            joined_df, node_values.toDF("depot", "b", "at_b"), hop_key
        )

    # Surrogate IDs ordered by depot and block distinguish tours that share a node and preserve locality.
    node_blocks = (
        network.locate(tour_nodes)
        .groupBy("depot", "node")
        .agg(F.min("block").alias("block"))
    )
    node_ids = spill(
        node_blocks.orderBy("depot", "block", "node").select(
            "depot", "node", monotonically_increasing_id()
        )
    )
    edges = join_endpoints(node_ids).selectExpr(
        "at_a AS a",
        "at_b AS b",
        "cost AS weight",
        "at_a AS area",
        "depot",
        "a AS one",
        "b AS other",
        "at_a AS home",
    )
    tree = spanning_forest(edges).toDF("cost", "root", "a", "b", "area")
    departures = tour_nodes.where("node = depot").selectExpr(
        "depot", "0L AS step", "node", "0D AS bound"
    )
    visits = spill(departures.union(preorder_traversal(tree)))
    for offset in SEGMENT_OFFSETS:
        segmented_df = visits.selectExpr(
            "*", f"(step + {int(offset * stretch)}) div {stretch} AS stretch"
        )
        segment_hops = join_endpoints(
            segmented_df.select("depot", "node", "stretch")
        ).where("at_a = at_b")
        rows = segmented_df.unionByName(
            segment_hops.selectExpr("depot", "at_a AS stretch", "a", "b", "cost"),
            allowMissingColumns=True,
        )
        optimised_df = spill(
            map_whole_groups(
                rows,
                ["depot", "stretch"],
                _optimise_segments,
                _VISITS_SCHEMA,
                ["step"],
                n_tasks,
            )
        )
        release(visits)
        visits = optimised_df
    release(node_ids, hops)
    return visits


def _plan_short_tours(hops: pa.Table) -> Columns:
    """Plan a complete tour for each depot through all stops reachable via ``hops``."""

    def iter_tours() -> Iterator[Columns]:
        depots, a, b, cost = to_numpy_arrays(hops, "depot", "a", "b", "cost")
        for run in runs(depots):
            depot = depots[run.start]
            nodes = np.concatenate(
                [[depot], np.setdiff1d([a[run], b[run]], depot), [depot]]
            )
            cost_matrix = build_cost_matrix(nodes, a[run], b[run], cost[run])
            reachable = np.isfinite(cost_matrix[0])
            yield _order_visits(
                depot,
                0,
                nodes[reachable],
                0.0,
                cost_matrix[np.ix_(reachable, reachable)],
            )

    return concat_columns(*iter_tours())


def _optimise_segments(rows: pa.Table) -> Columns:
    """Reorder each segment, keeping its first and last visits fixed. Rows with a null ``step`` are its hops."""

    def iter_segments() -> Iterator[Columns]:
        for run in runs(*to_numpy_arrays(rows, "depot", "stretch")):
            segment = rows[run]
            depot, step, node, bound = to_numpy_arrays(
                segment.filter(segment["step"].is_valid()),
                "depot",
                "step",
                "node",
                "bound",
            )
            hops = zip(
                to_numpy_arrays(
                    segment.filter(segment["step"].is_null()), "a", "b", "cost"
                ),
                (node[:-1], node[1:], bound[1:]),
            )
            yield _order_visits(
                depot[0],
                step[0],
                node,
                bound[0],
                build_cost_matrix(node, *map(np.concatenate, hops)),
            )

    return concat_columns(*iter_segments())


def _order_visits(
    depot: int,
    first_step: int,
    nodes: np.ndarray,
    first_bound: float,
    cost_matrix: np.ndarray,
) -> Columns:
    order = optimise_order(cost_matrix)
    return {
        "depot": np.full(len(order), depot),
        "step": first_step + np.arange(len(order)),
        "node": nodes[order],
        "bound": np.append(first_bound, cost_matrix[order[:-1], order[1:]]),
    }
