"""Incremental routing: update each leg's shortest-path trees as roads and facilities change."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from haulmap.operators.network import all_roads
from haulmap.operators.path_trees import PathTrees
from haulmap.operators.shortest_paths import OTHER_LABELS_EXPR
from haulmap.plans.chain import SupplyChain
from haulmap.plans.routing import (
    chain_legs,
    first_choices,
    leg_endpoints,
    with_same_node_legs,
)
from haulmap.runtime.scratch import spill
from haulmap.sources.identity import fingerprint_tables


@dataclass(frozen=True)
class LiveRoutes:
    """Tracks the ``n_choices`` cheapest destinations per leg through ``stages``. Updates invalidate earlier results."""

    chain: SupplyChain
    stages: Sequence[str]
    n_choices: int
    trees: PathTrees

    @classmethod
    def grow(
        cls, chain: SupplyChain, stages: Sequence[str] | None = None, n_choices: int = 1
    ) -> "LiveRoutes":
        """Route the chain from scratch, by default through all its stages."""
        stages = stages or chain.stages
        n_labels = n_choices + (not chain.same_node_legs)
        endpoints = leg_endpoints(chain.terminals, stages)
        origins, destinations = (
            df.selectExpr("search - 1 AS search", "node") for df in endpoints
        )
        roads = all_roads(chain.edges, chain.cost)
        trees = PathTrees.grow(
            roads, destinations, origins, len(stages) - 1, n_labels, chain.positions
        )
        return cls(chain, stages, n_choices, trees)

    @classmethod
    def load(cls, chain: SupplyChain, path: str, made_from: str) -> "LiveRoutes | None":
        """Load the whole chain's cheapest legs from trees saved at ``path`` with fingerprint ``made_from``, if any."""
        trees = PathTrees.load(chain.edges.sparkSession, path, made_from)
        return trees and cls(chain, chain.stages, 1, trees)

    def change_roads(self, edges: DataFrame) -> bool:
        """Apply the new state of the given ``edges``. Return whether any choice may have changed."""
        return self.trees.update(costs=all_roads(edges, self.chain.cost))

    def change_facilities(self, stage: str, nodes: DataFrame, is_open: bool) -> bool:
        """Open or close the ``stage`` destinations at ``nodes``. Return whether any choice may have changed."""
        search = lit(list(self.stages)[1:].index(stage)).alias("search")
        if not is_open:
            return self.trees.close(nodes.select(search, "node"))
        return self.trees.update(
            sources=nodes.select(search, "node", lit(True).alias("is_open"))
        )

    @property
    def choices(self) -> DataFrame:
        """The current choices, with the same schema as ``leg_choices``: ``scenario, leg, origin, choices``."""
        choices_expr = (
            "labels"
            if self.chain.same_node_legs
            else f"slice({OTHER_LABELS_EXPR}, 1, {self.n_choices})"
        )
        leg_expr = "int(search) + 1 AS leg"
        return self.trees.labels.selectExpr(
            "0 AS scenario", leg_expr, "node AS origin", f"{choices_expr} AS choices"
        )

    def find_routes(self) -> DataFrame:
        """Return a snapshot of the current routes. Unlike ``choices``, it remains valid after updates."""
        legs = first_choices(self.choices)
        if self.chain.same_node_legs:
            legs = with_same_node_legs(legs, self.chain.terminals, self.stages)
        return chain_legs(spill(legs), self.stages).drop("scenario")


def chain_fingerprint(chain: SupplyChain) -> str:
    """Return a fingerprint of the chain's rules and input tables, which stored trees must match to be reused."""
    rules = chain.cost, tuple(chain.stages), chain.same_node_legs
    return f"{rules} {fingerprint_tables(chain.edges, chain.farms, chain.facilities)}"


def closure_detours(chain: SupplyChain, closures: dict[str, DataFrame]) -> DataFrame:
    """Compute how farm routes change when each named set of edges is closed in isolation.

    The chain is routed once. Each closure then updates the trees incrementally and reopens the previous one's roads.

    Returns:
        ``closure, farm_node, n_farms, hub_node, total_cost, new_hub_node, new_total_cost`` for nodes whose hub
        or total cost changes. The ``new_`` columns are null if the node no longer has a route.
    """
    live_routes = LiveRoutes.grow(chain)
    to_reopen = chain.edges.limit(0)
    results = []
    route_cols = ("farm_node", "hub_node", "total_cost")
    farm_nodes = chain.nodes_of("farm").toDF("farm_node", "n_farms")
    baseline = spill(
        live_routes.find_routes().select(*route_cols).join(farm_nodes, "farm_node")
    )
    for name, edges in closures.items():
        closed = edges.selectExpr("edge_id", "double(NULL) AS cost").distinct()
        restored = (
            all_roads(to_reopen, chain.cost)
            .select("edge_id", "cost")
            .join(closed, "edge_id", "left_anti")
        )
        live_routes.trees.update(costs=closed.union(restored))
        to_reopen = chain.edges.join(closed, "edge_id", "left_semi")
        rerouted = (
            live_routes.find_routes()
            .select(*route_cols)
            .toDF("farm_node", "new_hub_node", "new_total_cost")
        )
        results.append(
            baseline.join(rerouted, "farm_node", "left").withColumn(
                "closure", lit(name)
            )
        )
    changed = reduce(DataFrame.union, results).where(
        "NOT (hub_node <=> new_hub_node AND total_cost <=> new_total_cost)"
    )
    return changed.select(
        "closure",
        "farm_node",
        "n_farms",
        "hub_node",
        "total_cost",
        "new_hub_node",
        "new_total_cost",
    )
