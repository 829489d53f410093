"""List ranking: compute each item's position in a cycle of any length from successor pointers.

Each task contracts the paths within its partition into single weighted items. These form much shorter cycles,
which are ranked recursively. An item's position is then that of its path's head plus its distance from the head.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from haulmap.operators.components import label_components
from haulmap.runtime.columns import Columns, to_numpy_arrays
from haulmap.runtime.scratch import materialize_and_count, measured
from haulmap.runtime.tasks import map_batches, task_count

# If more than this fraction of items remains after contraction, area is a poor key for co-locating successors.
POOR_SHRINK_RATIO = 0.75

_PATHS_SCHEMA = (
    "item bigint, head bigint, distance bigint, next bigint, weight bigint, area bigint"
)


def rank_cycles(items: DataFrame) -> DataFrame:
    """Return ``item, cycle, position``, where ``cycle`` is the ID of the item at position 0.

    ``items`` has ``item``, its successor ``next``, and ``area``, a locality key that adjacent items tend to share.
    Every item must be the ``next`` of exactly one item. Each task holds only its partition, regardless of cycle length.
    """
    weighted = items.selectExpr(
        "bigint(item)", "bigint(next)", "1L AS weight", "bigint(area)"
    )
    return _rank_recursively(*materialize_and_count(weighted))


def _rank_recursively(items: DataFrame, n_items: int, depth: int = 0) -> DataFrame:
    n_tasks = task_count(items.sparkSession, n_items)
    partitioned = (
        items.coalesce(1)
        if n_tasks == 1
        else items.repartitionByRange(n_tasks, "area", "item")
    )
    paths, metrics = measured(
        map_batches(partitioned, _contract_paths, _PATHS_SCHEMA), n_open="count(next)"
    )
    if not metrics["n_open"]:
        return paths.selectExpr("item", "head AS cycle", "distance AS position")
    area_expr = "area"
    if metrics["n_open"] > POOR_SHRINK_RATIO * n_items:
        # Randomly co-locate items with their successors, which pairs up half of them regardless of their order.
        area_expr = f"if(xxhash64(item, {depth}) > 0, item, next) AS area"
    head_ranks = _rank_recursively(
        paths.dropna().selectExpr("item", "next", "weight", area_expr),
        metrics["n_open"],
        depth + 1,
    )
    joined = paths.join(head_ranks.withColumnRenamed("item", "head"), "head", "left")
    return joined.selectExpr(
        "item", "nvl(cycle, head) AS cycle", "nvl(position, 0) + distance AS position"
    )


def _contract_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each item's path head and distance from it. Heads of paths that exit the partition also summarize them."""
    if not (partition_batches := list(batches)):
        return
    items = pa.Table.from_batches(partition_batches).sort_by("item")
    item, next_item, weight, area = to_numpy_arrays(
        items, "item", "next", "weight", "area"
    )
    row_idx = np.arange(len(item))
    successor = np.searchsorted(item, next_item) % len(item)
    has_local_next = item[successor] == next_item
    head = row_idx.copy()
    head[successor[has_local_next]] = row_idx[has_local_next]
    component = label_components(len(item), row_idx, head)
    local_cycles = np.setdiff1d(component, component[~has_local_next])
    head[local_cycles] = local_cycles

    distance = np.where(head == row_idx, 0, weight[head])
    while (head[head] != head).any():
        distance = distance + distance[head]
        head = head[head]
    tail = np.full(len(item), -1)
    tail[head[~has_local_next]] = row_idx[~has_local_next]
    summary = {
        "next": pa.array(next_item[tail], mask=tail < 0),
        "weight": (distance + weight)[tail],
        "area": area,
    }
    yield {"item": item, "head": item[head], "distance": distance} | summary
