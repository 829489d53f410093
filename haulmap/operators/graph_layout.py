"""Multilevel graph layout: approximate node coordinates from a network's edges alone.

The graph is coarsened by merging adjacent nodes, first in Spark until it fits in one task, then locally until a
few hundred nodes remain. Those are embedded by classical multidimensional scaling (MDS). During refinement, each
node starts at its cluster's position and moves toward its neighbours.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, lit

from haulmap.operators.components import label_components
from haulmap.operators.lookup import salted_lookup
from haulmap.runtime.columns import Columns, to_numpy_arrays, mark_run_starts
from haulmap.runtime.scratch import materialize_and_count, spill
from haulmap.runtime.tasks import apply_per_block, get_max_task_rows

COARSEST_NODES = 256
SMOOTHING_STEPS = 30
# Connected components are placed randomly in a square of this side length, much larger than any component.
SCATTER_EXTENT = 1e7


def graph_positions(links: DataFrame) -> DataFrame:
    """Return ``vertex_id, x, y`` for the endpoints ``a`` and ``b`` of ``links``; adjacent nodes tend to lie close."""
    return _place(links.selectExpr("a", "b", "1D AS weight"), 0).withColumnRenamed(
        "node", "vertex_id"
    )


def _place(links: DataFrame, level: int) -> DataFrame:
    grouped = links.where("a != b").groupBy(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    links, n_links = materialize_and_count(
        grouped.agg(F.sum("weight").alias("weight")), spill
    )
    if n_links <= get_max_task_rows(links.sparkSession):
        single_block = links.withColumn("block", lit(0))
        return spill(
            apply_per_block(
                _layout_locally,
                "node bigint, x double, y double",
                1,
                links=single_block,
            )
        )

    arcs = links.selectExpr(
        "inline(array((a AS node, b AS other), (b AS node, a AS other)))", "weight"
    )
    min_hash_expr = f"min(least((xxhash64(node, {level}) AS lot, node AS id), (xxhash64(other, {level}) AS lot, other AS id)))"
    clusters = spill(arcs.groupBy("node").agg(expr(f"{min_hash_expr}.id AS cluster")))
    arcs = spill(
        salted_lookup(
            arcs, clusters.toDF("other", "cluster"), "other", spread_by="node"
        )
    )
    coarse_arcs = salted_lookup(
        arcs, clusters.toDF("node", "a"), "node", spread_by="other"
    )
    cluster_positions = _place(
        coarse_arcs.selectExpr("a", "cluster AS b", "weight"), level + 1
    ).withColumnRenamed("node", "cluster")
    nearby_clusters = arcs.select("node", "cluster").union(clusters)
    nearby_clusters = salted_lookup(
        nearby_clusters, cluster_positions, "cluster", spread_by="node", how="left"
    )
    mean_exprs = (
        f"avg(nvl({axis}, hash(cluster, '{axis}') * {SCATTER_EXTENT / 2**32}D)) AS {axis}"
        for axis in "xy"
    )
    return spill(nearby_clusters.groupBy("node").agg(*map(expr, mean_exprs)))


def _layout_locally(_: int, links: pa.Table) -> Columns:
    a, b, weight = to_numpy_arrays(
        links.sort_by([("a", "ascending"), ("b", "ascending")]), "a", "b", "weight"
    )
    nodes, (a, b) = np.unique([a, b], return_inverse=True)
    arcs = np.append(a, b), np.append(b, a), np.tile(weight, 2)
    x, y = _embed(*arcs, np.ones(len(nodes)), np.random.default_rng(0))
    return {"node": nodes, "x": x, "y": y}


def _embed(
    src: np.ndarray, dst: np.ndarray, weight: np.ndarray, size: np.ndarray, rng
) -> np.ndarray:
    """Return x and y rows for nodes that each represent ``size`` original nodes. Pass every edge in both directions."""
    linked_nodes, (src, dst) = np.unique([src, dst], return_inverse=True)
    positions = rng.random((2, len(size))) * SCATTER_EXTENT
    size = size[linked_nodes]
    if len(linked_nodes) <= COARSEST_NODES:
        embedding = _embed_by_distances(
            src, dst, weight, size, positions[:, linked_nodes]
        )
    else:
        affinity_order = np.lexsort(
            [size[dst] / weight * rng.uniform(1, 1.2, len(src)), src]
        )
        best_edges = affinity_order[mark_run_starts(src[affinity_order])]
        _, cluster = np.unique(
            label_components(len(linked_nodes), src[best_edges], dst[best_edges]),
            return_inverse=True,
        )
        is_cut_edge = cluster[src] != cluster[dst]
        pair_keys, pair_idx = np.unique(
            (cluster[src] * len(linked_nodes) + cluster[dst])[is_cut_edge],
            return_inverse=True,
        )
        coarse_graph = (
            *np.divmod(pair_keys, len(linked_nodes)),
            np.bincount(pair_idx, weight[is_cut_edge]),
            np.bincount(cluster, size),
        )
        embedding = _embed(*coarse_graph, rng)[:, cluster]
        normalized_weight = weight / np.bincount(src, weight)[src]
        for _ in range(SMOOTHING_STEPS):
            embedding = (
                embedding
                + [
                    np.bincount(src, normalized_weight * axis[dst])
                    for axis in embedding
                ]
            ) / 2
    positions[:, linked_nodes] = embedding
    return positions


def _embed_by_distances(
    src: np.ndarray,
    dst: np.ndarray,
    weight: np.ndarray,
    size: np.ndarray,
    positions: np.ndarray,
):
    """Embed each component by MDS around one of its ``positions``. Edges representing fewer roads are longer."""
    distance = np.where(np.eye(len(size)), 0, np.inf)
    distance[src, dst] = (size[src] * size[dst]) ** 0.375 / weight**0.5
    for node in range(len(size)):
        distance = np.minimum(distance, distance[:, [node]] + distance[node])
    component = label_components(len(size), src, dst)
    for root in np.unique(component):
        distance2 = distance[component == root][:, component == root] ** 2
        eigvals, eigvecs = np.linalg.eigh(
            distance2.mean(axis=0)
            + distance2.mean(axis=1)[:, None]
            - distance2.mean()
            - distance2
        )
        positions[:, component == root] = (
            positions[:, [root]] + (eigvecs[:, -2:] * np.sqrt(np.abs(eigvals[-2:]))).T
        )
    return positions
