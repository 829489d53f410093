"""Build a clean undirected network from a raw edge list and partition it into blocks for graph search."""

from dataclasses import dataclass, replace
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct
from pyspark.sql.types import NumericType

from haulmap.functions.geometry import has_finite_coordinates
from haulmap.functions.values import open_cost
from haulmap.operators.graph_layout import graph_positions
from haulmap.operators.lookup import Salting
from haulmap.operators.spatial_blocks import SpatialBlocks
from haulmap.runtime.block_table import BlockTable
from haulmap.runtime.columns import Columns, to_numpy_arrays, build_list_array
from haulmap.runtime.scratch import measured
from haulmap.runtime.tasks import apply_per_block, task_count, get_max_task_rows

# Links without coordinates default to the origin, provided they make up at most this fraction of one block.
MAX_UNPLACED_FRACTION = 0.01

_PACKED_SCHEMA = (
    "block int, nodes array<bigint>, a array<int>, b array<int>, cost array<double>"
)


def cost_column(edges: DataFrame, cost: Column | str) -> Column:
    """Resolve a column name, SQL expression or Column, and validate that it yields a single numeric column."""
    try:
        if isinstance(cost, str):
            cost = col(f"`{cost}`") if cost in edges.columns else expr(cost)
        fields = edges.select("source_node", cost).schema.fields[1:]
    except AnalysisException as error:
        raise ValueError(
            f"the cost cannot be computed from the columns {edges.columns}"
        ) from error
    if len(fields) != 1 or not isinstance(fields[0].dataType, NumericType):
        actual_schema = ", ".join(field.simpleString() for field in fields)
        raise ValueError(f"the cost must be one number per edge, not {actual_schema}")
    return cost


def all_roads(edges: DataFrame, cost: Column | str = "haul_cost") -> DataFrame:
    """Return ``edge_id, a, b, cost`` (``a <= b``) for edges with non-null endpoints. Closed edges have a null cost."""
    return edges.where("source_node IS NOT NULL AND target_node IS NOT NULL").select(
        "edge_id",
        expr("bigint(least(source_node, target_node)) AS a"),
        expr("bigint(greatest(source_node, target_node)) AS b"),
        open_cost(cost_column(edges, cost)).alias("cost"),
    )


def open_roads(edges: DataFrame, cost: Column | str = "haul_cost") -> DataFrame:
    """Return the rows of ``all_roads`` that have a finite, non-negative cost."""
    return all_roads(edges, cost).where("cost IS NOT NULL")


def cheapest_links(roads: DataFrame) -> DataFrame:
    """Deduplicate roads to the cheapest per pair of distinct nodes, returning ``a, b, cost, edge_id, n_edges``."""
    grouped = roads.where("a != b").groupBy("a", "b")
    cheapest = grouped.agg(
        F.min(struct("cost", "edge_id")).alias("best"), count("*").alias("n_edges")
    )
    return cheapest.select("a", "b", "best.*", "n_edges")


def both_ways(links: DataFrame) -> DataFrame:
    """Explode each link into one row per direction, replacing ``a`` and ``b`` with ``from_node`` and ``to_node``."""
    directions = (
        "inline(array((a AS from_node, b AS to_node), (b AS from_node, a AS to_node)))"
    )
    return links.selectExpr(directions, "* EXCEPT (a, b)")


def with_endpoint_values(links: DataFrame, node_values: DataFrame) -> DataFrame:
    """Add ``at_a`` and ``at_b`` by left-joining the (node, value) rows of ``node_values``. Skewed keys are salted."""
    salting = Salting.of(links.selectExpr("explode(array(a, b)) AS node"), "node")
    for end, other in ("ab", "ba"):
        links = salting.on(end).join(
            links, node_values.toDF(end, f"at_{end}"), struct("edge_id", other), "left"
        )
    return links


def partition_links(
    links: DataFrame,
    positions: DataFrame | None,
    n_scenarios: int = 1,
    fewest: bool = False,
) -> tuple[DataFrame, int]:
    """Partition ``edge_id, a, b, cost`` rows into spatially compact, balanced blocks.

    ``positions`` has one ``vertex_id, x, y`` row per vertex. It only affects partitioning, never results,
    so it may be approximate, incomplete or ``None``. If too many links lack coordinates, all positions
    are derived from the graph itself. ``n_scenarios`` is the number of variants of the same network in
    ``links``. With ``fewest``, the block count is the minimum that respects the task row limit; otherwise
    a smaller network is split further to use idle cores.

    Returns the links with a ``block`` column, and the number of blocks.
    """
    spark = links.sparkSession
    metrics = {"links": "count(*)", "unplaced": "count_if(x IS NULL)"}
    located, counts = measured(_with_link_positions(links, positions), **metrics)
    n_links = counts["links"] // n_scenarios
    n_blocks = (
        max(1, ceil(n_links / get_max_task_rows(spark)))
        if fewest
        else task_count(spark, n_links)
    )
    max_nulls = (
        MAX_UNPLACED_FRACTION * min(get_max_task_rows(spark), counts["links"])
        if n_blocks > 1
        else counts["links"]
    )
    if max_nulls < counts["unplaced"] < counts["links"]:
        located, counts = measured(_impute_positions(located), **metrics)
    if max_nulls < counts["unplaced"]:
        located, _ = measured(
            _with_link_positions(located.drop("x", "y"), graph_positions(located)),
            **metrics,
        )
    # Add a few millimetres of jitter so that links with identical coordinates can be split across blocks.
    located = located.withColumns(
        {
            axis: expr(f"nvl({axis}, 0) + hash(edge_id, '{axis}') * 1e-12")
            for axis in "xy"
        }
    )
    layout = SpatialBlocks.fit(located, counts["links"], n_blocks)
    return located.withColumn("block", layout.block()).drop("x", "y"), layout.n_blocks


def _with_link_positions(links: DataFrame, positions: DataFrame | None) -> DataFrame:
    """Add each link's midpoint as ``x, y``, falling back to the one known endpoint, or null if neither is known."""
    if positions is None:
        return links.selectExpr("*", "double(NULL) AS x", "double(NULL) AS y")
    valid_positions = positions.where(has_finite_coordinates()).selectExpr(
        "vertex_id", "(x, y) AS point"
    )
    return with_endpoint_values(links, valid_positions).selectExpr(
        *links.columns,
        "coalesce(at_a.x / 2 + at_b.x / 2, at_a.x, at_b.x) AS x",
        "coalesce(at_a.y / 2 + at_b.y / 2, at_a.y, at_b.y) AS y",
    )


def _impute_positions(links: DataFrame) -> DataFrame:
    located = links.where("x IS NOT NULL")
    endpoints = located.selectExpr(
        "explode(array(a, b)) AS node", "(cost, x, y) AS link"
    )
    node_positions = endpoints.groupBy("node").agg(F.min("link"))
    imputed = with_endpoint_values(
        links.where("x IS NULL"), node_positions
    ).withColumns({axis: expr(f"coalesce(at_a, at_b).{axis}") for axis in "xy"})
    return located.unionByName(imputed.select(links.columns))


@dataclass(frozen=True)
class Network:
    """One or more scenarios of a road network, partitioned into compact blocks of bounded size.

    Partitioning is by link rather than by node (a vertex cut), so a high-degree node is split like any
    other dense area. A node with links in several blocks is a boundary node, or gate.

    Attributes:
        blocks: one packed row per block, which keeps shuffles cheap: ``block``, its ``nodes``, and each
            link's ``cost`` and endpoint indices ``a`` and ``b`` into ``nodes``.
        gates: one ``block, node, blocks`` row per boundary node and block; ``None`` with one block per scenario.
        n_blocks: the total number of blocks across all scenarios.
        n_scenarios: the number of scenarios. Block ``k`` belongs to scenario ``k % n_scenarios``.
    """

    blocks: BlockTable
    gates: BlockTable | None
    n_blocks: int
    n_scenarios: int

    @classmethod
    def build(
        cls, *scenarios: DataFrame, positions: DataFrame | None = None
    ) -> "Network":
        """Build one network from the ``open_roads`` of each scenario, numbered from 0, to search them together."""
        n_scenarios = len(scenarios)
        tagged = (
            roads.withColumn("scenario", lit(scenario_id))
            for scenario_id, roads in enumerate(scenarios)
        )
        links, blocks_per_scenario = partition_links(
            reduce(DataFrame.union, tagged).where("a != b"), positions, n_scenarios
        )
        links = links.selectExpr(
            f"block * {n_scenarios} + scenario AS block", "a", "b", "cost"
        )
        return cls.from_blocks(links, blocks_per_scenario, n_scenarios)

    @classmethod
    def from_blocks(
        cls, links: DataFrame, blocks_per_scenario: int, n_scenarios: int = 1
    ) -> "Network":
        """Build a network from ``block, a, b, cost`` rows already partitioned by ``partition_links``."""
        n_blocks = blocks_per_scenario * n_scenarios
        packed = apply_per_block(
            _pack_block,
            _PACKED_SCHEMA,
            n_blocks,
            links=links.select("block", "a", "b", "cost"),
        )
        network = cls(
            BlockTable.of(packed, n_blocks, grouped=True), None, n_blocks, n_scenarios
        )
        if blocks_per_scenario == 1:
            return network
        shared = network.nodes.selectExpr(
            "*", "count(*) OVER (PARTITION BY scenario, node) AS n"
        ).where("n > 1")
        boundary_nodes = shared.groupBy("scenario", "node").agg(
            expr("sort_array(collect_list(block)) AS blocks")
        )
        boundary_nodes = boundary_nodes.selectExpr(
            "explode(blocks) AS block", "node", "blocks"
        )
        return replace(network, gates=BlockTable.of(boundary_nodes, n_blocks))

    @property
    def nodes(self) -> DataFrame:
        """One ``scenario, block, node`` row for each linked node in each block that contains it."""
        scenario_expr = f"block % {self.n_scenarios} AS scenario"
        return self.blocks.rows.selectExpr(
            scenario_expr, "block", "explode(nodes) AS node"
        )

    @property
    def links(self) -> DataFrame:
        """One ``block, a, b, cost`` row per link."""
        endpoint_exprs = (f"transform({end}, at -> nodes[at]) AS {end}" for end in "ab")
        decoded = self.blocks.rows.selectExpr("block", *endpoint_exprs, "cost")
        return decoded.selectExpr("block", "inline(arrays_zip(a, b, cost))")

    def locate(self, df: DataFrame) -> DataFrame:
        """Join each row to every ``block`` that contains its ``node``, across all scenarios."""
        return df.join(self.nodes.drop("scenario"), "node")


def _pack_block(block: int, links: pa.Table) -> Columns:
    a, b, cost = to_numpy_arrays(links, "a", "b", "cost")
    nodes, endpoint_indices = np.unique([a, b], return_inverse=True)
    packed = {
        "nodes": nodes,
        "a": endpoint_indices[0],
        "b": endpoint_indices[1],
        "cost": cost,
    }
    return {"block": [block]} | {
        name: build_list_array([len(values)], values) for name, values in packed.items()
    }
