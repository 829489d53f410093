"""Depth-first traversal of trees of any size and shape, using the Euler tour technique (Tarjan and Vishkin, 1985)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from haulmap.operators.cycles import rank_cycles
from haulmap.operators.lookup import salted_lookup
from haulmap.operators.ordered import OrderedGroups
from haulmap.runtime.scratch import spill


def preorder_traversal(links: DataFrame) -> DataFrame:
    """Return each tree's nodes in depth-first preorder, as ``root, step, node, cost``.

    ``links`` contains the endpoints ``a`` and ``b``, the ``cost``, the tree's ``root`` node, and ``area``, a
    locality key that neighbouring links tend to share. Different trees may use the same nodes. Steps start at 1, and
    the last returns to the root. A step's ``cost`` is the tour cost since the previous step, so a tree's steps
    sum to twice its total link cost.
    """
    indexed_links = spill(links.withColumn("link", monotonically_increasing_id()))
    arc_structs = "(2 * link AS arc, a AS from_node, b AS to_node), (2 * link + 1 AS arc, b AS from_node, a AS to_node)"
    arcs = indexed_links.selectExpr(
        "root", "link", "cost", "area", f"inline(array({arc_structs}))"
    )
    tour = spill(
        arcs.join(
            rank_cycles(_euler_tour_successors(arcs)).selectExpr(
                "item AS arc", "position"
            ),
            "arc",
        )
    )
    tour_starts = tour.groupBy("root").agg(
        expr("min(if(from_node = root, position, NULL)) AS start"),
        count("*").alias("n_arcs"),
    )
    tour = salted_lookup(tour, tour_starts, "root", spread_by="arc")
    tour = tour.selectExpr(
        "root", "link", "to_node", "cost", "pmod(position - start, n_arcs) AS position"
    )
    # The first traversal of a link leads away from the root, and is the only one that reaches an unvisited node.
    tour = tour.selectExpr(
        "*", "int(position = min(position) OVER (PARTITION BY link)) AS new"
    )
    tour = (
        OrderedGroups.of(tour, ["root"], ["position"]).with_totals(new=col("new")).rows
    )
    return tour.groupBy("root", expr("running_new - new + 1 AS step")).agg(
        expr("nvl(max(if(new = 1, to_node, NULL)), root) AS node"),
        F.sum("cost").alias("cost"),
    )


def _euler_tour_successors(arcs: DataFrame) -> DataFrame:
    """Return ``item, next, area``, mapping each arc into a node to the arc out over its next link, wrapping around."""
    node_key = ["root", "from_node"]
    outgoing = (
        OrderedGroups.of(arcs.select(*node_key, "arc", "area"), node_key, ["arc"])
        .with_next("after", "arc")
        .rows
    )
    first_arcs = arcs.groupBy(*node_key).agg(F.min("arc").alias("next"))
    last_arcs = outgoing.where("after IS NULL").join(first_arcs, node_key)
    successors = (
        outgoing.where("after IS NOT NULL")
        .withColumn("next", col("after.arc"))
        .unionByName(last_arcs)
    )
    return successors.selectExpr("arc ^ 1 AS item", "next", "area")
