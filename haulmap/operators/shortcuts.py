"""A persistent overlay of shortcuts between the boundary nodes of a network's blocks, for long-distance cost queries.

Each block is contracted to a few shortcuts that preserve the costs between its boundary nodes (``gates``). Adjacent
blocks are merged while they fit in a task, which turns most boundary nodes into interior nodes, and are contracted
again to form the next level (Delling et al., 2011). A query sweeps up the levels, searches the remaining core, and
sweeps back down. It takes two passes per level regardless of how many blocks a path crosses, and the number of
levels is logarithmic in the number of blocks.

The core is a single block, unless the network is so large that its boundary nodes alone do not fit in a task. In
that case the core is searched like any other network, in passes over its few blocks.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence

from haulmap.operators.contraction import Arcs, UpwardArcs, contract_graph
from haulmap.operators.network import Network
from haulmap.operators.ordered import OrderedGroups
from haulmap.operators.shortest_paths import cheapest_sources
from haulmap.runtime.columns import Columns, to_numpy_arrays, build_list_array
from haulmap.runtime.scratch import materialize_and_count, materialize, measured
from haulmap.runtime.tasks import apply_per_block, get_max_task_rows
from haulmap.sources import files

# Maximum number of searches processed together in a task, as the columns of one cost matrix.
SEARCHES_PER_BATCH = 16

_ARC_COLUMNS = ("tail", "head", "cost")
_CELL_SCHEMA = """block int, nodes array<bigint>, kept array<bigint>, step_sizes array<bigint>,
    tail array<int>, head array<int>, cost array<double>, shortcuts array<struct<a: bigint, b: bigint, cost: double>>"""
_COSTS_SCHEMA = "block int, batch int, search bigint, node bigint, cost double"


@dataclass(frozen=True)
class Level:
    """One level of the overlay, with up to ``n_blocks`` blocks.

    ``cells`` has one row per block: its nodes, their upward arcs, and the nodes retained in the next level (``kept``).
    """

    cells: DataFrame
    n_blocks: int

    def homes(self, nodes: str = "nodes") -> DataFrame:
        """Explode the array column named by ``nodes`` (``"nodes"`` or ``"kept"``) into ``block, node`` rows."""
        return self.cells.selectExpr("block", f"explode({nodes}) AS node")

    def merged(self, n_blocks: int) -> Network:
        """Coalesce the shortcuts into a network of ``n_blocks`` blocks. Blocks with consecutive IDs are adjacent."""
        links = self.cells.selectExpr(
            f"int(block div {self.n_blocks // n_blocks}) AS block", "inline(shortcuts)"
        )
        return Network.from_blocks(links, n_blocks)


@dataclass(frozen=True)
class Overlay:
    """A multilevel overlay: ``levels`` ordered bottom-up from the original blocks, plus the top-level ``core``."""

    levels: tuple[Level, ...]
    core: Network

    @classmethod
    def build(cls, network: Network, cell_links: int | None = None) -> "Overlay":
        """Build an overlay by contracting a single-scenario network.

        ``cell_links`` caps the number of links in a merged block and defaults to the per-task row limit.
        """
        if network.n_scenarios != 1:
            raise ValueError("an overlay holds the costs of one scenario")
        levels = []
        max_links = cell_links or get_max_task_rows(network.blocks.rows.sparkSession)
        while True:
            tables = {"packed": network.blocks.rows} | (
                {"gates": network.gates.rows} if network.gates else {}
            )
            contracted = apply_per_block(
                _contract_block, _CELL_SCHEMA, network.n_blocks, **tables
            )
            cells, metrics = measured(
                contracted,
                blocks="collect_list(block)",
                sizes="collect_list(size(shortcuts))",
            )
            levels.append(Level(cells, network.n_blocks))
            shortcut_counts = dict(zip(metrics["blocks"], metrics["sizes"]))
            network = levels[-1].merged(
                _coalesced_block_count(shortcut_counts, network.n_blocks, max_links)
            )
            if network.n_blocks in (1, levels[-1].n_blocks):
                return cls(tuple(levels), network)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Overlay | None":
        """Load an overlay written by ``save``, or return ``None`` if it is missing or only partially written."""
        if not (manifest := files.read_manifest(spark, path)):
            return None
        read_cells = spark.read.schema(_CELL_SCHEMA).parquet
        levels = tuple(
            Level(read_cells(f"{path}/level-{k}"), n_blocks)
            for k, n_blocks in enumerate(manifest["levels"])
        )
        return cls(levels, levels[-1].merged(manifest["core"]))

    def save(self, path: str) -> None:
        """Write each level as a Parquet table, then write the manifest last."""
        for index, level in enumerate(self.levels):
            level.cells.write.parquet(f"{path}/level-{index}", mode="overwrite")
        block_counts = {
            "levels": [level.n_blocks for level in self.levels],
            "core": self.core.n_blocks,
        }
        files.write_manifest(self.levels[0].cells.sparkSession, path, 0, **block_counts)

    def cost_matrix(self, origins: DataFrame, destinations: DataFrame) -> DataFrame:
        """Return shortest-path costs as ``origin, destination, cost`` for each connected pair of distinct nodes.

        Both inputs need a ``node`` column; pass the smaller one as ``destinations``. Link costs are not summed in
        path order, so results may differ from those of a plain search by floating-point rounding.
        """
        base_level, (searches, n_batches) = self.levels[0], _batch_destinations(
            destinations
        )
        frontier = searches.join(base_level.homes(), "node")
        starts = []
        for level, parent in zip(self.levels, (*self.levels[1:], self.core)):
            starts.append(materialize(frontier))
            active_cells = level.cells.join(
                starts[-1].select("block", "batch").distinct(), "block"
            )
            reached = _run_sweep_pass(
                level.n_blocks, n_batches, active_cells, starts=starts[-1]
            )
            frontier = reached.withColumn(
                "block", expr(f"int(block div {level.n_blocks // parent.n_blocks})")
            )

        core_labels = cheapest_sources(
            self.core, frontier.drop("block"), n_batches=n_batches
        )
        final = core_labels.selectExpr("search", "node", "labels[0].cost AS cost").join(
            searches["search", "batch"], "search"
        )
        origin_blocks = (
            origins.select("node")
            .join(base_level.homes(), "node")
            .groupBy("node")
            .agg(F.min("block").alias("block"))
        )
        batch_ids = explode(sequence(lit(0), lit(n_batches - 1)))
        for level, level_starts in reversed(list(zip(self.levels, starts))):
            targets = (
                origin_blocks if level is base_level else level.homes()
            ).withColumn("batch", batch_ids)
            tables = {
                "starts": level_starts,
                "final": final.join(level.homes("kept"), "node"),
                "wanted": targets,
            }
            cells = level.cells.withColumn("batch", batch_ids)
            final = _run_sweep_pass(level.n_blocks, n_batches, cells, **tables).drop(
                "block"
            )
        return final.selectExpr(
            "node AS origin", "search AS destination", "cost"
        ).where("origin != destination")


def _coalesced_block_count(
    n_links: dict[int, int], n_blocks: int, max_links: int
) -> int:
    """Repeatedly halve ``n_blocks``, a power of two, while no merged block would exceed ``max_links`` links."""
    while n_blocks > 1:
        merged_counts = Counter()
        for block, size in n_links.items():
            merged_counts[block // 2] += size
        if max(merged_counts.values(), default=0) > max_links:
            break
        n_links, n_blocks = merged_counts, n_blocks // 2
    return n_blocks


def _batch_destinations(destinations: DataFrame) -> tuple[DataFrame, int]:
    """Return a ``search, node, cost, batch`` row for each distinct destination, and the number of batches."""
    searches, n_searches = materialize_and_count(
        destinations.selectExpr("node AS search", "node", "0D AS cost")
        .dropna()
        .distinct()
    )
    if n_searches <= SEARCHES_PER_BATCH:
        return searches.withColumn("batch", lit(0)), 1
    numbered = (
        OrderedGroups.of(searches, [], ["search"]).with_totals(searches=lit(1)).rows
    )
    batch_expr = f"int((running_searches - 1) div {SEARCHES_PER_BATCH}) AS batch"
    return materialize(numbered.selectExpr(*searches.columns, batch_expr)), math.ceil(
        n_searches / SEARCHES_PER_BATCH
    )


def _run_sweep_pass(
    n_blocks: int, n_batches: int, cells: DataFrame, **tables: DataFrame
) -> DataFrame:
    """Apply ``_sweep`` to each ``(block, batch)`` pair in ``cells`` in a single pass."""
    group_key = expr(f"batch * {n_blocks} + block")
    tables = {
        name: df.withColumn("block", group_key)
        for name, df in dict(tables, cell=cells.drop("shortcuts")).items()
    }
    return apply_per_block(
        partial(_sweep, n_blocks), _COSTS_SCHEMA, n_blocks * n_batches, **tables
    )


def _contract_block(
    block: int, packed: pa.Table, gates: pa.Table | None = None
) -> Columns:
    nodes, *links = (
        packed[name][0].values.to_numpy() for name in ("nodes", "a", "b", "cost")
    )
    is_boundary = np.isin(nodes, [] if gates is None else gates["node"].to_numpy())
    shortcuts, upward_arcs = contract_graph(Arcs(*links), is_boundary)
    endpoints = np.union1d(shortcuts.tail, shortcuts.head)
    # A boundary node that only joins two dead ends has no shortcuts. Add a self-loop to retain it in the next level.
    isolated = np.setdiff1d(np.flatnonzero(is_boundary), endpoints)
    shortcuts = Arcs.concat(
        shortcuts, Arcs(isolated, isolated, np.zeros(len(isolated)))
    )
    columns = {
        "nodes": nodes,
        "kept": nodes[np.union1d(endpoints, isolated)],
        "step_sizes": upward_arcs.step_sizes,
    }
    cell = {
        name: build_list_array([len(values)], values)
        for name, values in (columns | upward_arcs.arcs._asdict()).items()
    }
    shortcut_fields = {
        "a": nodes[shortcuts.tail],
        "b": nodes[shortcuts.head],
        "cost": shortcuts.cost,
    }
    return cell | {
        "block": [block],
        "shortcuts": build_list_array([len(shortcuts.cost)], shortcut_fields),
    }


def _sweep(
    n_blocks: int,
    pair: int,
    cell: pa.Table,
    starts: pa.Table,
    final: pa.Table | None = None,
    wanted: pa.Table | None = None,
) -> Iterator[Columns]:
    """Propagate costs through one cell for one batch of searches.

    The upward sweep yields the costs from ``starts`` to the retained nodes. Given those nodes' ``final`` costs,
    the downward sweep yields the costs to the target nodes in ``wanted``.
    """
    seed_arrays = (
        to_numpy_arrays(table, "search", "node", "cost")
        for table in (starts, final)
        if table is not None
    )
    search, node, cost = map(np.concatenate, zip(*seed_arrays))
    if not len(node):
        return
    nodes, retained_nodes, step_sizes, *arcs = (
        cell[name][0].values.to_numpy()
        for name in ("nodes", "kept", "step_sizes", *_ARC_COLUMNS)
    )
    upward_arcs, (searches, col_idx) = UpwardArcs(Arcs(*arcs), step_sizes), np.unique(
        search, return_inverse=True
    )
    costs = np.full((len(nodes), len(searches)), np.inf)
    np.minimum.at(costs, (np.searchsorted(nodes, node), col_idx), cost)
    if len(starts):
        upward_arcs.climb(costs)
    if wanted is not None:
        upward_arcs.descend(costs)
    output_nodes = retained_nodes if wanted is None else wanted["node"].to_numpy()
    costs = costs[np.searchsorted(nodes, output_nodes)]
    (row_idx, col_idx), (batch, block) = np.nonzero(np.isfinite(costs)), divmod(
        pair, n_blocks
    )
    key_columns = {
        "block": np.full(len(row_idx), block),
        "batch": np.full(len(row_idx), batch),
    }
    yield key_columns | {
        "search": searches[col_idx],
        "node": output_nodes[row_idx],
        "cost": costs[row_idx, col_idx],
    }
