"""Shortest-path trees, stored by block and repaired incrementally when costs or sources change.

Each block stores the labels of all its nodes and the messages (``offers``) it sends to neighbouring blocks at
boundary nodes. An update starts in the blocks that contain the change. If a boundary node's cost increases,
downstream blocks are invalidated and only remove labels until invalidation completes; otherwise stale labels
would keep reinforcing each other. Blocks with missing labels or cheaper incoming paths then propagate labels
until convergence. Unaffected blocks are neither shuffled nor written. Removing a source needs no invalidation
passes: every label records its source, so all blocks drop that source's labels in the first pass.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from haulmap.operators import tree_repair
from haulmap.operators.network import partition_links
from haulmap.operators.tree_repair import FOUND_TYPE, PACKED_BLOCK_SCHEMA
from haulmap.runtime.block_table import BlockTable
from haulmap.runtime.packing import explode_packed
from haulmap.runtime.scratch import materialize_and_count, materialize, measured
from haulmap.runtime.tasks import apply_per_block
from haulmap.runtime.threads import run_concurrently
from haulmap.sources import files
from haulmap.sources.tables import empty_table

# Recompute from scratch if every block and more than this fraction of links change, as few labels would stay valid.
SWEEP_FRACTION = 0.1
# Each block alternates between these directories, so that its last committed version is never overwritten.
COPIES = (0, 1)
# Trees saved with a different block layout version are rebuilt.
LAYOUT_VERSION = 2

_COST_EXPR = "nvl(double(cost), double('inf')) AS cost"


class RepairWorklist:
    """Tracks the blocks that an incremental repair still has to process."""

    def __init__(self):
        self._waiting: set[int] = set()

    def next_pass(self, reports: dict[int, dict]) -> tuple[set[int], bool]:
        """Return the next blocks and whether they may propagate labels, given the ``reports`` of changed blocks."""
        self._waiting.update(
            block for block, report in reports.items() if report["is_open"]
        )
        self._waiting.update(*(report["woken"] for report in reports.values()))
        if invalidated := set().union(
            *(report["alarmed"] for report in reports.values())
        ):
            return invalidated, False
        blocks, self._waiting = self._waiting, set()
        return blocks, True


class PathTrees:
    """Shortest-path trees holding each node's ``keep`` cheapest sources per search, ties broken by lowest source ID.

    Results always match a full recomputation with ``cheapest_sources``. Create instances with ``grow`` or ``load``.

    Attributes:
        unsaved: the blocks that have changed since the last ``save``.
    """

    def __init__(self, spark: SparkSession, keep: int, n_blocks: int, n_links: int):
        self._spark = spark
        self._keep = keep
        self._n_blocks = n_blocks
        self._n_links = n_links
        self._stored: dict[int, BlockTable] = {}
        self._neighbours: dict[int, list[int]] = {}
        self.unsaved: set[int] = set()

    @classmethod
    def grow(
        cls,
        links: DataFrame,
        sources: DataFrame,
        targets: DataFrame,
        n_searches: int,
        keep: int,
        positions: DataFrame | None = None,
    ) -> "PathTrees":
        """Build the trees from scratch.

        Args:
            links: ``edge_id, a, b, cost``. A null cost marks a closed link that may open later.
            sources, targets: zero-based ``search`` and ``node``, for path origins and nodes to report in ``labels``.
            positions: see ``partition_links``.
        """
        # Repairs do little work per block, so runtime depends on the number of passes. Larger blocks need fewer.
        links, n_blocks = partition_links(links.where("a != b"), positions, fewest=True)
        links, n_links = materialize_and_count(
            links.selectExpr("block", "edge_id", "a", "b", _COST_EXPR)
        )
        lookup = (
            links.selectExpr("explode(array(a, b)) AS node", "block")
            .groupBy("node")
            .agg(collect_set("block"))
        )
        lookup = materialize(lookup.toDF("node", "blocks")).selectExpr(
            "node", "explode(blocks) AS block", "blocks"
        )
        boundary_nodes = lookup.selectExpr(
            "block", "node", "explode(array_remove(blocks, block)) AS sharer"
        )
        sources, targets = (
            df.selectExpr("bigint(search)", "node").join(lookup, "node")
            for df in (sources, targets)
        )
        # A boundary node is reported only by its lowest-numbered block.
        inputs = {
            "sources": sources.drop("blocks"),
            "wanted": targets.where("block = array_min(blocks)").drop("blocks"),
        }
        trees = cls(links.sparkSession, keep, n_blocks, n_links)
        work = partial(tree_repair.plant, keep, n_searches)
        trees._settle(
            _apply_to_packed_blocks(
                work, n_blocks, links=links, gates=boundary_nodes, **inputs
            )
        )
        return trees

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, made_from: str = ""
    ) -> "PathTrees | None":
        """Load the trees last saved at ``path``.

        Returns ``None`` if there are none, or if the input fingerprint ``made_from`` or the layout version differs.
        """
        manifest = files.read_manifest(spark, path)
        if (
            not manifest
            or manifest["made_from"] != made_from
            or manifest.get("layout") != LAYOUT_VERSION
        ):
            return None
        trees = cls(spark, manifest["keep"], manifest["n_blocks"], manifest["n_links"])
        trees._open(path, manifest["blocks"])
        return trees

    def save(
        self, path: str, made_from: str = "", *concurrent_steps: Callable[[], None]
    ) -> None:
        """Write the ``unsaved`` blocks alongside ``concurrent_steps``, and commit once all have succeeded.

        A failure before the commit leaves the previously saved version intact.
        """
        if not self.unsaved and not concurrent_steps:
            return
        previous = files.read_manifest(self._spark, path) or {
            "version": -1,
            "blocks": [],
        }
        copy_by_block = {block: copy for block, copy, _ in previous["blocks"]}
        copy_by_block |= {
            block: 1 - copy_by_block.get(block, 1) for block in self.unsaved
        }

        def write_copy(copy: int) -> None:
            if blocks := [
                block for block in self.unsaved if copy_by_block[block] == copy
            ]:
                writer = (
                    self._rows(blocks)
                    .write.option("partitionOverwriteMode", "dynamic")
                    .partitionBy("block")
                )
                writer.parquet(f"{path}/copy-{copy}", mode="overwrite")

        run_concurrently(
            self._spark,
            *concurrent_steps,
            *(partial(write_copy, copy) for copy in COPIES),
        )
        blocks = [
            (block, copy_by_block[block], neighbours)
            for block, neighbours in self._neighbours.items()
        ]
        settings = {
            "keep": self._keep,
            "n_blocks": self._n_blocks,
            "n_links": self._n_links,
            "made_from": made_from,
        }
        files.write_manifest(
            self._spark,
            path,
            previous["version"] + 1,
            **settings,
            layout=LAYOUT_VERSION,
            blocks=blocks,
        )
        self._open(path, blocks)

    @property
    def labels(self) -> DataFrame:
        """The ``search, node, labels`` rows of target nodes reachable from a source. Valid until the next change."""
        return explode_packed(
            self._rows(self._stored), "block", "found", FOUND_TYPE
        ).select("found.*")

    def update(
        self, costs: DataFrame | None = None, sources: DataFrame | None = None
    ) -> bool:
        """Repair the trees and return whether any target node's labels may have changed.

        Args:
            costs: one ``edge_id, cost`` row per link; null closes it. Unknown links and unchanged costs are ignored.
            sources: ``search, node, is_open`` rows for the sources to add or remove.
        """
        blocks = self._rows(self._stored)
        changes = {}
        affected = set()
        n_changed = {}
        if costs is not None:
            lookup = explode_packed(blocks, "block", "edge_id", "bigint")
            changes["costs"] = costs.selectExpr("edge_id", _COST_EXPR).join(
                lookup, "edge_id"
            )
        if sources is not None:
            lookup = explode_packed(blocks, "block", "nodes", "bigint").toDF(
                "block", "node"
            )
            changes["sources"] = sources.selectExpr(
                "bigint(search)", "node", "is_open"
            ).join(lookup, "node")
        for name, df in changes.items():
            changes[name], metrics = measured(
                df, blocks="collect_set(block)", n_rows="count(*)"
            )
            affected, n_changed[name] = (
                affected.union(metrics["blocks"]),
                metrics["n_rows"],
            )
        if not affected:
            return False
        rebuild = (
            affected == self._stored.keys()
            and n_changed.get("costs", 0) > 1 + SWEEP_FRACTION * self._n_links
        )
        return (
            self._settle(
                self._visit(affected, may_spread=True, afresh=rebuild, **changes)
            )
            or rebuild
        )

    def close(self, sources: DataFrame) -> bool:
        """Remove the given ``search, node`` sources. Equivalent to using ``update``, but needs fewer passes."""
        blocks = self._rows(self._stored)
        messages = blocks.selectExpr("inline(offers)").select(
            "block", "search", "source"
        )
        source_refs = blocks.selectExpr("block", "inline(held)").union(messages)
        closed = sources.selectExpr("bigint(search)", "bigint(node)").join(
            source_refs, ["search", "node"]
        )
        closed, metrics = measured(closed, blocks="collect_set(block)")
        return bool(metrics["blocks"]) and self._settle(
            self._visit(set(metrics["blocks"]), may_spread=True, closed=closed)
        )

    def _settle(self, updates: DataFrame) -> bool:
        """Store the first pass's ``updates``, iterate to convergence, and return whether target labels may differ."""
        store = partial(BlockTable.of, n_blocks=self._n_blocks, grouped=True)
        worklist = RepairWorklist()
        changed = False
        while True:
            table, metrics = measured(
                updates, store, reports="collect_list(to_json(struct(block, news.*)))"
            )
            reports = {
                report["block"]: report
                for report in map(json.loads, metrics["reports"])
            }
            self._neighbours |= {
                block: report["neighbours"] for block, report in reports.items()
            }
            self._replace(dict.fromkeys(reports, table), table)
            self.unsaved.update(reports)
            changed |= any(report["matters"] for report in reports.values())
            blocks, may_spread = worklist.next_pass(reports)
            if not blocks:
                return changed
            updates = self._visit(blocks, may_spread)

    def _visit(
        self,
        blocks: set[int],
        may_spread: bool,
        afresh: bool = False,
        **tables: DataFrame,
    ) -> DataFrame:
        if not afresh and (
            senders := set().union(*(self._neighbours[block] for block in blocks))
        ):
            tables["offers"] = self._rows(senders).selectExpr("inline(offers)")
        work = partial(tree_repair.visit, self._keep, may_spread, afresh)
        n_tasks = min(self._n_blocks, 4 * len(blocks))
        return _apply_to_packed_blocks(
            work,
            n_tasks,
            stored=self._rows(blocks).drop("held", "found", "news"),
            **tables,
        )

    def _rows(self, blocks: Collection[int]) -> DataFrame:
        blocks_by_table = defaultdict(list)
        for block in blocks:
            blocks_by_table[self._stored[block]].append(block)
        dfs = [table.only(block_ids) for table, block_ids in blocks_by_table.items()]
        return reduce(
            DataFrame.unionByName,
            dfs or [empty_table(self._spark, PACKED_BLOCK_SCHEMA)],
        )

    def _open(self, path: str, blocks: list) -> None:
        empty_df = empty_table(self._spark, PACKED_BLOCK_SCHEMA)
        block_ids = frozenset(block for block, _, _ in blocks)
        copies = [
            BlockTable(empty_df, "block", f"{path}/copy-{copy}", block_ids)
            for copy in COPIES
        ]
        self._replace({block: copies[copy] for block, copy, _ in blocks})
        self._neighbours, self.unsaved = {
            block: neighbours for block, _, neighbours in blocks
        }, set()

    def _replace(self, updates: dict[int, BlockTable], *new_tables: BlockTable) -> None:
        """Update the block-to-table mapping and release scratch tables that are no longer referenced."""
        known_tables = {*self._stored.values(), *new_tables}
        self._stored |= updates
        for superseded in known_tables.difference(self._stored.values()):
            superseded.release()


def _apply_to_packed_blocks(
    work: Callable, n_tasks: int, **tables: DataFrame
) -> DataFrame:
    return apply_per_block(
        partial(tree_repair.on_packed, work), PACKED_BLOCK_SCHEMA, n_tasks, **tables
    )
