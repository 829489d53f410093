"""Traverse and aggregate parent-pointer forests by pointer doubling: depth ``d`` takes ``log2(d)`` joins."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from haulmap.operators.lookup import salted_lookup
from haulmap.runtime.columns import (
    Columns,
    to_numpy_arrays,
    table_to_columns,
    factorize_keys,
)
from haulmap.runtime.scratch import measured, release, spill
from haulmap.runtime.tasks import map_whole_groups, task_count


def walk_to_roots(
    pointers: DataFrame, start_nodes: DataFrame, tree: Sequence[str]
) -> DataFrame:
    """Expand each row of ``start_nodes`` into one row per ``node`` on its path to the root, numbered by ``step``.

    ``pointers`` contains ``*tree, node, parent`` for all non-root nodes. ``start_nodes`` contains
    ``*tree, node`` and any passthrough columns; the start node itself is step 0.
    """
    paths = spill(start_nodes.selectExpr("*", "0 AS step"))
    jumps = pointers.selectExpr(*tree, "node AS leap_from", "parent AS node")
    jump_length = 1
    n_tasks = task_count(pointers.sparkSession, pointers.count())
    while True:
        ancestors = jumps.selectExpr(*tree, "leap_from AS node", "node AS further")
        # Salt the join: all paths to a root converge on the last few nodes, which skews the key.
        combined = paths.unionByName(jumps, allowMissingColumns=True)
        advanced = salted_lookup(
            combined, ancestors, *tree, "node", spread_by=struct(*combined.columns)
        )
        advanced = advanced.withColumns(
            {"node": col("further"), "step": col("step") + jump_length}
        ).drop("further")
        jump_length *= 2
        advanced, metrics = measured(
            advanced.coalesce(n_tasks), spill, last_step="max(step)"
        )
        paths = paths.union(advanced.where("leap_from IS NULL").select(paths.columns))
        jumps = advanced.where("leap_from IS NOT NULL").select(jumps.columns)
        if metrics["last_step"] != jump_length - 1:
            return paths


def subtree_totals(nodes: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate each column in ``aggregates`` over every node's subtree, including the node itself.

    ``nodes`` contains ``node``, its ``parent`` (null for a root) and the value columns. ``aggregates`` maps
    each column to a SQL aggregate function, which must be associative, such as ``sum`` or ``bit_xor``.
    """
    agg_exprs = [
        expr(f"{aggregate}({name}) AS {name}") for name, aggregate in aggregates.items()
    ]
    stale_dfs = []
    while True:
        ancestors = nodes.selectExpr("node AS parent", "parent AS further")
        active_nodes = salted_lookup(
            nodes.where("parent IS NOT NULL"), ancestors, "parent", spread_by="node"
        )
        fan_out_expr = (
            "inline(array((node, further AS parent), (parent AS node, NULL AS parent)))"
        )
        contributions = active_nodes.selectExpr(fan_out_expr, *aggregates).unionByName(
            nodes.where("parent IS NULL")
        )
        aggregated = contributions.groupBy("node").agg(
            F.max("parent").alias("parent"), *agg_exprs
        )
        nodes, metrics = measured(aggregated, spill, pointers="count(parent)")
        release(*stale_dfs)
        stale_dfs = [nodes]
        if not metrics["pointers"]:
            return nodes.drop("parent")


def accumulate_flow(
    pointers: DataFrame, tree: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Return ``*tree, node, parent`` with the total flow from node to parent for each integer column in ``amounts``.

    ``pointers`` contains those columns for all non-root nodes, with the amounts originating at each node, plus
    each node's ``block``, a partition of the forest that fits in one task per value of ``tree[0]``. Flow is
    summed within blocks, then over the much smaller forest of block entry nodes, and
    then within blocks again. Paths are never materialized.
    """
    columns = [*tree, "node", "parent"]
    node_key = struct(*tree, "node")

    def sum_within_blocks(df: DataFrame) -> DataFrame:
        schema = ", ".join(f"{name} bigint" for name in (*columns, "exit", *amounts))
        return map_whole_groups(
            df, ["block", tree[0]], partial(_flow_in_blocks, tree, amounts), schema
        )

    local_flow = spill(sum_within_blocks(pointers))
    outflow_by_exit = local_flow.where("parent = exit").groupBy(
        *tree, col("exit").alias("node")
    )
    entry_nodes = outflow_by_exit.agg(*(F.sum(name).alias(name) for name in amounts))
    entry_nodes = entry_nodes.join(
        local_flow.select(*tree, "node", "exit"), [*tree, "node"], "left"
    )
    next_entry = when(col("exit").isNotNull(), struct(*tree, col("exit").alias("node")))
    entry_nodes = entry_nodes.select(
        node_key.alias("node"), next_entry.alias("parent"), *amounts
    )
    entry_nodes, metrics = measured(entry_nodes, spill, crossings="count(parent)")
    if not metrics["crossings"]:
        return local_flow.drop("exit")
    inflow = subtree_totals(entry_nodes, **dict.fromkeys(amounts, "sum"))
    with_inflow = pointers.join(
        inflow.select("node.*", struct(*amounts).alias("inflow")),
        [*tree, "node"],
        "left",
    )
    with_inflow = with_inflow.selectExpr(
        "block",
        *columns,
        *(f"{name} + nvl(inflow.{name}, 0) AS {name}" for name in amounts),
    )
    return sum_within_blocks(with_inflow).drop("exit")


def _flow_in_blocks(
    tree: Sequence[str], amounts: Sequence[str], pointers: pa.Table
) -> Columns:
    """Sum each node's subtree up to the block boundary; ``exit`` is its first ancestor outside the block."""
    node, parent = to_numpy_arrays(pointers, "node", "parent")
    codes, _ = factorize_keys(
        *(np.tile(key, 2) for key in to_numpy_arrays(pointers, "block", *tree)),
        np.append(node, parent),
    )
    row_by_code = np.full(len(codes), -1)
    row_by_code[codes[: len(node)]] = np.arange(len(node))
    ancestors = row_by_code[codes[len(node) :]]
    exits = parent.copy()
    totals = np.column_stack(to_numpy_arrays(pointers, *amounts))
    while len(active := np.flatnonzero(ancestors >= 0)):
        np.add.at(totals, ancestors[active], totals[active])
        exits[active], ancestors[active] = (
            exits[ancestors[active]],
            ancestors[ancestors[active]],
        )
    return table_to_columns(pointers) | {"exit": exits, **dict(zip(amounts, totals.T))}
