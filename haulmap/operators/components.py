"""Connected components and spanning forests by repeated local contraction."""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, spark_partition_id

from haulmap.runtime.columns import Columns, to_numpy_arrays, table_to_columns
from haulmap.runtime.scratch import materialize_and_count, materialize, measured
from haulmap.runtime.tasks import apply_per_block, task_count


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in ``links``, labeling each component with its minimum node ID.

    ``links`` has endpoints ``a`` and ``b``, and ``area``, a locality key that neighboring edges tend to
    share. Edges are range-partitioned by ``area`` and contracted within each partition. The much smaller
    graph of local components that share a node is then solved recursively. A path of any length
    therefore takes only a few rounds, and a large component is spread over many tasks.
    """
    links, n_links = materialize_and_count(
        links.selectExpr("bigint(a) AS a", "bigint(b) AS b", "bigint(area) AS area")
    )
    n_tasks = task_count(links.sparkSession, n_links)
    partitioned = (
        links.coalesce(1)
        if n_tasks == 1
        else links.repartitionByRange(n_tasks, "area", "a", "b")
    )
    local_components = partitioned.mapInArrow(
        _contract_partition, "node bigint, piece bigint, area bigint"
    )
    if n_tasks == 1:
        return local_components.selectExpr("node", "piece AS component")
    local_components = materialize(
        local_components.selectExpr(
            "*", "min(piece) OVER (PARTITION BY node) AS lowest"
        )
    )
    component_links = (
        local_components.where("piece != lowest")
        .groupBy("lowest", "piece")
        .agg(F.min("area"))
    )
    merged = connected_components(
        component_links.toDF("a", "b", "area")
    ).withColumnRenamed("node", "lowest")
    nodes = local_components.select("node", "lowest").distinct()
    return nodes.join(merged, "lowest", "left").selectExpr(
        "node", "coalesce(component, lowest) AS component"
    )


def mst_merge_weights(links: DataFrame) -> DataFrame:
    """Return ``group, weight`` for each minimum spanning forest edge: the weights at which components merge.

    ``links`` has the columns required by ``spanning_forest``, plus the ``group`` of its endpoints.
    """
    return spanning_forest(
        links.selectExpr("bigint(`group`)", "a", "b", "weight", "area")
    ).select("group", "weight")


def spanning_forest(links: DataFrame) -> DataFrame:
    """Return the ``weight`` and any extra columns of the edges in a minimum spanning forest.

    ``links`` has ``a``, ``b`` and ``area`` as in ``connected_components``, plus ``weight``. The endpoints are not
    returned; extra ID columns break ties and identify the selected edges. Each task finalizes the merges of
    components local to its partition. This leaves a forest over the nodes shared between partitions, which is
    solved the same way with fewer tasks.
    """
    finalized = []
    n_tasks = math.inf
    spark = links.sparkSession
    sort_columns = ["weight", *links.drop("a", "b", "weight", "area").columns]
    links, n_links = materialize_and_count(
        links.selectExpr(
            "bigint(a)",
            "bigint(b)",
            "bigint(area)",
            "double(weight)",
            *sort_columns[1:],
        )
    )
    schema = links.schema.toNullable()
    while n_links:
        n_tasks = min(task_count(spark, n_links), n_tasks)
        partitioned = links.repartitionByRange(n_tasks, "area", "a", "b").withColumn(
            "block", spark_partition_id()
        )
        partitioned = materialize(partitioned)
        node_blocks = (
            partitioned.selectExpr("explode(array(a, b)) AS node", "block")
            .groupBy("node")
            .agg(collect_set("block"))
        )
        boundary_nodes = (
            node_blocks.toDF("node", "blocks")
            .where("size(blocks) > 1")
            .selectExpr("node", "explode(blocks) AS block")
        )
        forest = apply_per_block(
            partial(_local_spanning_forest, sort_columns),
            schema,
            n_tasks,
            links=partitioned,
            seams=boundary_nodes,
        )
        forest, metrics = measured(forest, links="count(a)")
        finalized.append(forest.where("a IS NULL"))
        links = forest.where("a IS NOT NULL")
        n_links = metrics["links"]
        n_tasks = max(1, n_tasks // 2)
    return reduce(DataFrame.union, finalized, links).select(sort_columns)


def label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes ``0..n_nodes-1`` with the minimum node ID in their component, within a single task."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    return root


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        a, b, area = to_numpy_arrays(
            pa.Table.from_batches(partition_batches), "a", "b", "area"
        )
        nodes, first_idx, endpoints = np.unique(
            [a, b], return_index=True, return_inverse=True
        )
        component = nodes[label_components(len(nodes), *endpoints)]
        yield pa.record_batch(
            {"node": nodes, "piece": component, "area": area[first_idx % len(a)]}
        )


def _local_spanning_forest(
    rank: list[str], _: int, links: pa.Table, seams: pa.Table
) -> Columns:
    """Run Kruskal's algorithm on one partition.

    If both components contain a boundary node from ``seams``, their merge is deferred as an edge between those nodes.
    """
    links = links.sort_by([(name, "ascending") for name in rank])
    boundary_nodes = set(seams["node"].to_pylist())
    parent = {}
    selected_rows = []
    endpoints = []

    def find(node: int) -> int:
        while node in parent:
            parent[node] = node = parent.get(parent[node], parent[node])
        return node

    for row, link in enumerate(zip(links["a"].to_pylist(), links["b"].to_pylist())):
        child, root = sorted(map(find, link), key=boundary_nodes.__contains__)
        if child != root:
            parent[child] = root
            selected_rows.append(row)
            endpoints.append((child, root) if child in boundary_nodes else (None, None))
    return table_to_columns(links.take(np.int64(selected_rows))) | {
        "a": [a for a, _ in endpoints],
        "b": [b for _, b in endpoints],
    }
