"""Contract a network while preserving the shortest-path costs between its protected nodes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from haulmap.operators.components import connected_components
from haulmap.operators.network import cheapest_links, partition_links
from haulmap.runtime.columns import Columns, to_numpy_arrays, table_to_columns
from haulmap.runtime.scratch import materialize, measured
from haulmap.runtime.tasks import apply_per_block


def contract_network(
    links: DataFrame, protected_nodes: DataFrame, positions: DataFrame | None = None
) -> DataFrame:
    """Prune dead ends, then contract degree-2 chains, preserving every ``node`` in ``protected_nodes``.

    ``links`` and the result have columns ``a, b, cost, edge_id``, with ``a < b`` and one row per node pair.
    A merged link takes the minimum ``edge_id`` of the links it replaces.
    """
    links, n_blocks = partition_links(
        links.select("a", "b", "cost", "edge_id"), positions
    )
    while True:
        nodes, metrics = measured(
            _unprotected_nodes(links, protected_nodes), dead_ends="count_if(degree = 1)"
        )
        if not metrics["dead_ends"]:
            return _contract_chains(links, nodes.where("degree = 2").select("node"))
        interior_nodes = nodes.where("block = last_block").select("block", "node")
        links = materialize(
            apply_per_block(
                _prune_dead_ends,
                links.schema,
                n_blocks,
                links=links,
                inner=interior_nodes,
            )
        )


def _unprotected_nodes(links: DataFrame, protected_nodes: DataFrame) -> DataFrame:
    by_node = links.selectExpr("explode(array(a, b)) AS node", "block").groupBy("node")
    nodes = by_node.agg(
        count("*").alias("degree"),
        F.min("block").alias("block"),
        F.max("block").alias("last_block"),
    )
    return nodes.join(protected_nodes, "node", "left_anti")


def _prune_dead_ends(block: int, links: pa.Table, inner: pa.Table) -> Columns:
    """Remove dead ends of any depth within a block, deferring those that cross its boundary to the next pass."""
    nodes, (a, b) = np.unique(to_numpy_arrays(links, "a", "b"), return_inverse=True)
    is_removable = np.isin(nodes, *to_numpy_arrays(inner, "node"))
    endpoints = np.append(a, b)
    # Once a node has degree 1, the sum of its incident link indices is the index of the remaining link.
    degree = np.bincount(endpoints)
    link_idx_sum = np.zeros(len(nodes), dtype=np.int64)
    np.add.at(link_idx_sum, endpoints, np.tile(np.arange(len(a)), 2))
    keep_mask = np.ones(len(a), dtype=bool)
    frontier = np.arange(len(nodes))
    while len(
        leaf_links := np.unique(
            link_idx_sum[frontier[is_removable[frontier] & (degree[frontier] == 1)]]
        )
    ):
        keep_mask[leaf_links], frontier = False, np.append(a[leaf_links], b[leaf_links])
        np.subtract.at(degree, frontier, 1)
        np.subtract.at(link_idx_sum, frontier, np.tile(leaf_links, 2))
    links = links.filter(keep_mask)
    return table_to_columns(links) | {"block": np.full(len(links), block)}


def _contract_chains(links: DataFrame, chain_nodes: DataFrame) -> DataFrame:
    """Replace each chain of degree-2 ``chain_nodes`` with a single link between the chain's endpoints."""
    for side in "ab":
        links = links.join(
            chain_nodes.selectExpr(f"node AS {side}", f"node AS through_{side}"),
            side,
            "left",
        )
    links = materialize(links.withColumn("node", coalesce("through_a", "through_b")))
    is_interior = "through_a IS NOT NULL AND through_b IS NOT NULL"
    node_to_chain = connected_components(
        links.where(is_interior).withColumnRenamed("block", "area")
    )
    chain_links = links.where("node IS NOT NULL").join(node_to_chain, "node", "left")
    chain_endpoint = expr(
        "CASE WHEN through_a IS NULL THEN a WHEN through_b IS NULL THEN b END"
    )
    merged = chain_links.groupBy(coalesce("component", "node").alias("run"))
    merged = merged.agg(
        F.min(chain_endpoint).alias("a"),
        F.max(chain_endpoint).alias("b"),
        F.sum("cost").alias("cost"),
        F.min("edge_id").alias("edge_id"),
    ).drop("run")
    return cheapest_links(
        merged.union(links.where("node IS NULL").select(merged.columns))
    ).drop("n_edges")
