"""Multi-source shortest paths on a network too large for one machine.

The search is block-centric (Tian et al., PVLDB 2013). In each superstep, every active block relaxes its
own edges to a fixpoint, and Spark shuffles the updated labels of boundary nodes (``gates``) to the
neighbouring blocks. The number of supersteps therefore depends on how many blocks a path crosses, not
how many edges. Between supersteps, a block stores only the labels of its boundary and source nodes, plus
a four-byte cost bound per node used to prune later updates. Inactive blocks are neither read nor written,
so the cost of a superstep is proportional to its frontier. A final pass propagates labels within each
block and returns the requested nodes.

Large numbers of searches are split into batches, and each batch uses its own replica of the blocks it
reaches. The replica of block ``b`` for batch ``k`` has ID ``k * n_blocks + b``.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from haulmap.operators.network import Network
from haulmap.operators.ordered import OrderedGroups
from haulmap.operators.relaxation import BlockSearch, Labels
from haulmap.runtime.block_table import BlockTable
from haulmap.runtime.columns import (
    Columns,
    to_numpy_arrays,
    build_list_array,
    mark_run_starts,
    concat_columns,
)
from haulmap.runtime.scratch import materialize_and_count, materialize, measured, spill
from haulmap.runtime.tasks import apply_per_block, get_max_task_rows

# SQL expression for a result row's labels, excluding the one whose source is the node itself.
OTHER_LABELS_EXPR = "filter(labels, label -> label.source != node)"

_FIELD_TYPES = {"cost": "double", "source": "bigint", "hops": "bigint", "via": "bigint"}
# Partition key for all messages between blocks. Each block's own state is stored under its block ID.
_OFFERS = -1


def cheapest_sources(
    network: Network,
    sources: DataFrame,
    keep: int = 1,
    at: DataFrame | None = None,
    budget: float = math.inf,
    ceilings: DataFrame | None = None,
    trace: bool = False,
    batch_size: int | None = None,
    n_batches: int | None = None,
) -> DataFrame:
    """Label each node with its ``keep`` lowest-cost sources, breaking ties by lowest source ID.

    Args:
        network: the network to search.
        sources: ``node``, with an optional initial ``cost`` and ``search`` ID. Each ``search`` value
            is an independent search; all searches run in the same supersteps.
        keep: the number of distinct sources to retain per node. A source also labels its own node.
        at: the ``node`` values to return, optionally per ``search``. Defaults to all reached nodes.
        budget: the maximum path cost; more expensive paths are pruned.
        ceilings: per-node cost limits as ``node, ceiling``; paths that exceed a node's limit are pruned there.
        trace: also record each path's ``hops`` and ``via``, the next node toward the source. Ties between
            equal-cost paths are broken by fewest hops, then lowest ``via``.
        batch_size: the maximum number of searches per task, when each source is a separate search. If
            ``sources`` has an ``area`` column, which must be non-null, the limit applies per area: searches in
            different areas are assumed to overlap little and share block replicas.
        n_batches: alternative to ``batch_size``; the number of batches when ``sources`` already has a
            zero-based ``batch`` column.

    Returns:
        ``scenario, search, node, labels``, where ``labels`` is an array of ``struct<cost, source>``, best first.
        With ``trace``, also includes the node's lowest ``block``. Nodes without edges are omitted.
    """
    fields = ("cost", "source", "hops", "via") if trace else ("cost", "source")
    rules = _Rules(keep, budget, fields, network.n_blocks)
    if n_batches is None:
        sources, n_batches = _batch_sources(network, sources, batch_size)
    tables = {"packed": network.blocks}
    if ceilings is not None:
        tables["ceilings"] = _pack_cost_limits(network, ceilings)
    if network.gates is not None:
        tables["gates"] = network.gates
    replicas = _Copies(tables, network.n_blocks, n_batches)
    known = network.locate(sources).selectExpr(
        f"int(batch * {network.n_blocks} + block) AS block",
        "true AS fresh",
        "bigint(search) AS search" if "search" in sources.columns else "0L AS search",
        "bigint(node) AS node",
        "double(cost) AS cost" if "cost" in sources.columns else "0D AS cost",
        "bigint(node) AS source",
        *(["0L AS hops", "bigint(node) AS via"] if trace else []),
        "binary(NULL) AS bound",
    )
    reached_blocks = range(network.n_blocks)
    if n_batches > 1:
        known, metrics = measured(known, blocks="collect_set(block)")
        reached_blocks = list(metrics["blocks"])
    if network.gates is not None:
        known, reached_blocks = _converge_boundary_labels(
            replicas, known, reached_blocks, rules
        )
    inputs = replicas.tables_for(reached_blocks)
    if at is not None:
        inputs["wanted"] = replicas.repeat(network.locate(at), reached_blocks)
    schema = f"block int, search bigint, node bigint, labels array<struct<{rules.label_schema}>>"
    labels_df = apply_per_block(
        rules.report, schema, replicas.n_tasks(reached_blocks), known=known, **inputs
    )
    scenario_expr = f"block % {network.n_scenarios} AS scenario"
    return labels_df.selectExpr(
        scenario_expr, "search", "node", "labels", *(["block"] if trace else [])
    )


def cost_matrix(
    network: Network,
    origins: DataFrame,
    destinations: DataFrame,
    budget: float = math.inf,
    ceilings: DataFrame | None = None,
) -> DataFrame:
    """Return shortest-path costs as ``origin, destination, cost`` for connected pairs of distinct nodes.

    ``origins`` and ``destinations`` each have a ``node`` column. One search runs per destination, so pass
    the smaller set as ``destinations``; the network is undirected, so costs are symmetric. ``destinations``
    may have an ``area`` column, like ``sources`` in ``cheapest_sources``.
    """
    sources = destinations.selectExpr(
        "node AS search", "node", *{"area"}.intersection(destinations.columns)
    )
    # A block of size n has about sqrt(n) boundary nodes, and in the worst case each search labels all of them.
    limits = {
        "budget": budget,
        "ceilings": ceilings,
        "batch_size": math.isqrt(get_max_task_rows(origins.sparkSession)),
    }
    labels_df = cheapest_sources(network, sources, at=origins.select("node"), **limits)
    pairs = labels_df.selectExpr(
        "node AS origin", "search AS destination", "labels[0].cost AS cost"
    )
    return pairs.where("origin != destination")


def pair_costs(network: Network, pairs: DataFrame) -> DataFrame:
    """Add the shortest-path ``cost`` to ``pairs``, which must have ``origin, destination`` and a finite ``bound``.

    Each pair runs as a separate search that stops just past its bound, so the work scales with pair distance
    rather than network size. Pairs whose cost exceeds their bound by more than 1 percent are dropped.
    """
    # Each search starts at minus its cost limit and stops at zero. Rounding the limit to a few significant
    # bits keeps round costs exact.
    unit_expr = "pow(2, floor(log2(bound)) - 8)"
    limit_expr = f"if(bound > 0, (floor(bound / {unit_expr}) + 2) * {unit_expr}, 0D) AS _allowance"
    pairs = spill(
        pairs.selectExpr("*", "monotonically_increasing_id() AS _pair", limit_expr)
    )
    sources = pairs.selectExpr(
        "_pair AS search", "origin AS node", "0 - _allowance AS cost"
    )
    labels_df = cheapest_sources(
        network,
        sources,
        at=pairs.selectExpr("_pair AS search", "destination AS node"),
        budget=0,
    )
    joined_df = pairs.join(
        labels_df.selectExpr("search AS _pair", "labels[0].cost AS _balance"), "_pair"
    )
    return joined_df.withColumn("cost", expr("_allowance + _balance")).drop(
        "_pair", "_allowance", "_balance"
    )


def _pack_cost_limits(network: Network, ceilings: DataFrame) -> BlockTable:
    """Pack limits into one row of ``node`` and ``ceiling`` arrays per block, which is cheap to move each superstep."""
    by_block = (
        network.locate(ceilings)
        .repartitionById(network.n_blocks, "block")
        .groupBy("block")
    )
    by_block = by_block.agg(expr("collect_list((node, ceiling)) AS limits"))
    return BlockTable.of(
        by_block.select("block", "limits.node", "limits.ceiling"),
        network.n_blocks,
        grouped=True,
    )


def _batch_sources(
    network: Network, sources: DataFrame, batch_size: int | None
) -> tuple[DataFrame, int]:
    """Return ``sources`` with a ``batch`` column, and the number of batches.

    Sources in the same block are batched together because they tend to reach the same blocks.
    """
    if batch_size:
        area_cols = ["area"] if "area" in sources.columns else []
        sources, max_group_size = materialize_and_count(sources)
        if area_cols and max_group_size > batch_size:
            max_group_size = (
                sources.groupBy(area_cols).count().agg(F.max("count")).first()[0]
            )
        if max_group_size > batch_size:
            located_df = materialize(
                network.locate(sources)
                .groupBy(sources.columns)
                .agg(F.min("block").alias("home"))
            )
            ranked_df = (
                OrderedGroups.of(located_df, area_cols, ["home", "search"])
                .with_totals(sources=lit(1))
                .rows
            )
            batch_expr = f"(running_sources - 1) div {batch_size} AS batch"
            batched_df, metrics = measured(
                ranked_df.selectExpr(*sources.columns, batch_expr),
                last="nvl(max(batch), 0)",
            )
            return batched_df, metrics["last"] + 1
    return sources.withColumn("batch", lit(0)), 1


@dataclass(frozen=True)
class _Copies:
    """Distributes a search's static input tables to the block replicas."""

    tables: dict[str, BlockTable]
    n_blocks: int
    n_batches: int

    def n_tasks(self, replica_ids: Collection[int]) -> int:
        return min(self.n_blocks * self.n_batches, 4 * len(replica_ids))

    def tables_for(self, replica_ids: Collection[int]) -> dict[str, DataFrame]:
        blocks = {replica_id % self.n_blocks for replica_id in replica_ids}
        return {
            name: self.repeat(table.only(blocks), replica_ids)
            for name, table in self.tables.items()
        }

    def repeat(self, rows: DataFrame, replica_ids: Collection[int]) -> DataFrame:
        """Replicate each row once per listed replica of its block. The broadcast table has one row per task."""
        if self.n_batches == 1:
            return rows
        replicas_df = rows.sparkSession.createDataFrame(
            pa.table({"copy": pa.array(replica_ids, pa.int32())})
        )
        replicated_df = rows.join(
            broadcast(replicas_df), col("block") == col("copy") % self.n_blocks
        )
        return replicated_df.withColumn("block", col("copy")).drop("copy")


def _converge_boundary_labels(
    replicas: _Copies,
    offers: DataFrame,
    active_blocks: Collection[int],
    rules: "_Rules",
) -> tuple[DataFrame, list[int]]:
    """Exchange labels between blocks until convergence, and return the final state and the blocks reached.

    Termination is guaranteed because edge costs are non-negative.
    """
    schema = f"block int, fresh boolean, search bigint, node bigint, {rules.label_schema}, bound binary"
    write_state = partial(
        BlockTable.of,
        n_blocks=replicas.n_blocks * replicas.n_batches,
        key="home",
        grouped=True,
    )
    latest_tables: dict[int, BlockTable] = {}

    def read_state(partition_keys: Collection[int]) -> DataFrame:
        keys_by_table = defaultdict(list)
        for key in latest_tables.keys() & partition_keys:
            keys_by_table[latest_tables[key]].append(key)
        return reduce(
            DataFrame.unionByName,
            (table.only(keys) for table, keys in keys_by_table.items()),
        ).drop("home")

    while active_blocks:
        known = read_state([*active_blocks, _OFFERS]) if latest_tables else offers
        inputs = replicas.tables_for(active_blocks)
        updated_df = apply_per_block(
            rules.exchange,
            schema,
            replicas.n_tasks(active_blocks),
            known=known,
            **inputs,
        )
        updated_df = updated_df.selectExpr("*", f"if(fresh, {_OFFERS}, block) AS home")
        table, metrics = measured(
            updated_df, write_state, blocks="collect_set(if(fresh, block, NULL))"
        )
        previous_tables = set(latest_tables.values())
        latest_tables |= dict.fromkeys([*active_blocks, _OFFERS], table)
        for stale_table in previous_tables.difference(latest_tables.values()):
            stale_table.release()
        active_blocks = list(metrics["blocks"])
    reached_blocks = sorted(latest_tables.keys() - {_OFFERS})
    return read_state(reached_blocks), reached_blocks


@dataclass(frozen=True)
class _Rules:
    """Search configuration and the per-block task functions that use it."""

    keep: int
    budget: float
    fields: tuple[str, ...]
    n_blocks: int

    @property
    def label_schema(self) -> str:
        return ", ".join(f"{field} {_FIELD_TYPES[field]}" for field in self.fields)

    def exchange(
        self,
        block: int,
        packed: pa.Table,
        gates: pa.Table,
        known: pa.Table,
        ceilings: pa.Table | None = None,
    ) -> Columns:
        """Merge incoming labels and return the block's updated state and its messages to other blocks."""
        graph = self._graph(packed, ceilings)
        gates = gates.sort_by("node")
        bounds, merged = _extract_bounds(known), graph.best_of(self._labels(known))
        improved = merged.without(self._labels(known.filter(pc.invert(known["fresh"]))))
        candidates = [merged]
        for propagated in graph.spread(improved, bounds):
            bounds = graph.tightened(bounds, propagated)
            candidates.append(
                propagated.take(propagated.matches(gates.select(["node"])))
            )
        best = graph.best_of(Labels.concat(candidates))

        updates = best.without(merged)
        node_blocks = (
            gates["blocks"]
            .take(np.searchsorted(*to_numpy_arrays(gates, "node"), updates.node))
            .combine_chunks()
        )
        label_idx = node_blocks.value_parent_indices().to_numpy()
        replica_ids = block - block % self.n_blocks + node_blocks.flatten().to_numpy()
        labels = Labels.concat([best, updates.take(label_idx[replica_ids != block])])
        target_blocks = np.concatenate(
            [np.full(len(best.node), block), replica_ids[replica_ids != block]]
        )
        key_cols = {
            "block": target_blocks,
            "fresh": target_blocks != block,
            "search": labels.search,
            "node": labels.node,
        }
        return concat_columns(
            key_cols | dict(zip(self.fields, labels.rank)),
            {
                "block": [block] * len(bounds),
                "search": list(bounds),
                "bound": [b.tobytes() for b in bounds.values()],
            },
        )

    def report(
        self,
        block: int,
        packed: pa.Table,
        known: pa.Table,
        gates: pa.Table | None = None,
        wanted: pa.Table | None = None,
        ceilings: pa.Table | None = None,
    ) -> Iterator[Columns]:
        """Propagate the final labels within the block. A boundary node is emitted only by its lowest block."""

        def filter_output(labels: Labels) -> Labels:
            if wanted is not None:
                labels = labels.take(labels.matches(wanted))
            if gates is not None:
                non_owned = gates.filter(
                    pc.less(pc.list_element(gates["blocks"], 0), block % self.n_blocks)
                )
                labels = labels.take(~labels.matches(non_owned.select(["node"])))
            return labels

        graph = self._graph(packed, ceilings)
        for settled in map(
            filter_output, graph.spread(self._labels(known), _extract_bounds(known))
        ):
            starts = np.flatnonzero(mark_run_starts(settled.search, settled.node))
            yield {
                "block": np.full(len(starts), block),
                "search": settled.search[starts],
                "node": settled.node[starts],
                "labels": build_list_array(
                    np.diff(starts, append=len(settled.node)),
                    dict(zip(self.fields, settled.rank)),
                ),
            }

    def _graph(self, packed: pa.Table, ceilings: pa.Table | None) -> BlockSearch:
        if ceilings is not None:
            ceilings = pa.table(
                {name: pc.list_flatten(ceilings[name]) for name in ("node", "ceiling")}
            )
        return BlockSearch(packed, self.keep, self.budget, ceilings)

    def _labels(self, known: pa.Table) -> Labels:
        labels = known.filter(known["node"].is_valid())
        return Labels(
            *to_numpy_arrays(labels, "search", "node"),
            to_numpy_arrays(labels, *self.fields),
        )


def _extract_bounds(known: pa.Table) -> dict[int, np.ndarray]:
    """Return the block's cost bounds, keyed by search.

    Each row of ``known`` holds either one label or, when ``node`` is null, one search's bounds for the whole block.
    """
    rows = known.select(["search", "bound"]).drop_null().to_pylist()
    return {
        row["search"]: np.frombuffer(row["bound"], dtype=np.float32) for row in rows
    }
