"""Supply chain model on a road network, the entry point for most analyses."""

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from haulmap.operators.lookup import Salting, skew_threshold
from haulmap.operators.network import Network, cost_column, open_roads
from haulmap.operators.shortcuts import Overlay
from haulmap.plans.routing import STAGES, chain_legs, cheapest_legs, validate_stages
from haulmap.runtime.scratch import materialize, measured, spill
from haulmap.runtime.tasks import repartition_across_cores
from haulmap.runtime.threads import run_concurrently
from haulmap.sources.bucketed_table import BucketedTable
from haulmap.sources.identity import fingerprint_tables
from haulmap.sources.schemas import conform_to_schema, rename_conflicting_column
from haulmap.sources.tables import Inputs


@dataclass(frozen=True, eq=False)
class SupplyChain:
    """Input tables and routing rules for one analysis. Results are computed lazily and cached.

    On each leg, a node ships to the next-stage node with the cheapest path, breaking ties by lowest node ID.
    Legs are chosen greedily, so a route is not necessarily the cheapest end to end. Sites are located by
    their stored ``node``, and sites on the same node are routed once.

    Attributes:
        edges: undirected road edges. Edges without both endpoints or a finite, non-negative cost are ignored.
        farms: first-stage sites. Extra columns are passed through.
        facilities: sites of the later stages, distinguished by ``stage``.
        positions: optional ``vertex_id, x, y`` table. Avoids deriving positions from the roads and
            does not affect results.
        cost: a column of ``edges``, or a SQL formula or expression over its columns.
        stages: the stages to route through, in order.
        same_node_legs: whether a site may ship to a facility on its own node, at zero cost.
        farm_store: directory for a copy of the farms, bucketed by node. The first analysis of these farms writes
            it, so later analyses can skip counting and shuffling them.

    Raises:
        ValueError: if a required column, the cost or the stages are invalid. Raised before any Spark job runs.
    """

    edges: DataFrame
    farms: DataFrame
    facilities: DataFrame
    positions: DataFrame | None = None
    cost: Column | str = "haul_cost"
    stages: Sequence[str] = STAGES
    same_node_legs: bool = False
    farm_store: str | None = None

    def __post_init__(self):
        for name, table in (
            ("edges", "road_edges"),
            ("farms", "farms"),
            ("facilities", "facilities"),
        ):
            object.__setattr__(
                self, name, conform_to_schema(getattr(self, name), table)
            )
        cost_column(self.edges, self.cost)
        validate_stages(self.stages)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, **rules) -> "SupplyChain":
        """Load a supply chain from the tables in ``data_dir``."""
        inputs = Inputs(spark, data_dir)
        loaders = (
            partial(inputs.__getitem__, table)
            for table in ("road_edges", "farms", "facilities")
        )
        return cls(
            *run_concurrently(spark, *loaders, partial(inputs.get, "road_vertices")),
            **rules,
        )

    @property
    def roads(self) -> DataFrame:
        """The usable edges, as ``edge_id, a, b, cost``."""
        return open_roads(self.edges, self.cost)

    @cached_property
    def network(self) -> Network:
        """The road network, prepared for shortest-path searches."""
        return self._lay_out(self.roads)

    @property
    def terminals(self) -> DataFrame:
        """Site counts per stage and node, as ``stage, node, n_sites``."""
        return self._census.terminals

    def nodes_of(self, stage: str) -> DataFrame:
        """Return ``node, n_sites`` for the given stage."""
        return self.terminals.where(col("stage") == stage).drop("stage")

    @cached_property
    def legs(self) -> DataFrame:
        """The cheapest legs as ``scenario`` 0 and ``leg, origin, destination, cost``, including incomplete routes."""
        return spill(
            cheapest_legs(
                self.network, self.terminals, self.stages, self.same_node_legs
            )
        )

    @cached_property
    def routes(self) -> DataFrame:
        """One row per first-stage node with a complete route: its nodes, leg costs and ``total_cost``."""
        return spill(self.find_routes())

    def find_routes(self) -> DataFrame:
        """Return ``routes`` without persisting them, for callers that manage their own storage."""
        return chain_legs(self.legs, self.stages).drop("scenario")

    def with_routes(self, routes: DataFrame) -> "SupplyChain":
        """Return a copy that uses precomputed, persisted ``routes``."""
        return copy(self)._knowing(routes=routes)

    def with_sites(self, farms: DataFrame, facilities: DataFrame) -> "SupplyChain":
        """Return a copy with different sites, reusing this chain's network."""
        return replace(self, farms=farms, facilities=facilities)._knowing(
            network=self.network
        )

    def with_edges(self, edges: DataFrame) -> "SupplyChain":
        """Return a copy with different edges, reusing this chain's site counts."""
        return replace(self, edges=edges)._knowing(_census=self._census)

    def with_cost(self, cost: Column | str) -> "SupplyChain":
        """Return a copy with a different cost, reusing this chain's site counts and stored farms."""
        return replace(self, cost=cost)._knowing(_census=self._census)

    def overlay(self, cache_dir: str | None = None) -> Overlay:
        """Return the network's shortcut overlay. With ``cache_dir``, it is only built for new roads or costs."""
        if cache_dir is None:
            return Overlay.build(self.network)
        path = f"{cache_dir}/overlay-{fingerprint_tables(self.roads)[:16]}"
        if not (overlay := Overlay.load(self.edges.sparkSession, path)):
            overlay = Overlay.build(self.network)
            overlay.save(path)
        return overlay

    def routes_by_scenario(self, *edge_tables: DataFrame) -> DataFrame:
        """Compute routes for several edge tables in one search, identified by a zero-based ``scenario``."""
        network = self._lay_out(
            *(open_roads(table, self.cost) for table in edge_tables)
        )
        return chain_legs(
            spill(
                cheapest_legs(network, self.terminals, self.stages, self.same_node_legs)
            ),
            self.stages,
        )

    def join_farms(
        self, lookup: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Select ``farm_id``, ``node`` and ``columns`` from the farms and join ``lookup`` on ``node``."""
        return self._joined(
            lookup, ["farm_id", "node", *(f"`{name}`" for name in columns)], how
        )

    def routed_farms(self, *columns: str) -> DataFrame:
        """Return ``farm_id``, ``columns`` and the route columns for each routed farm."""
        routed = self.join_farms(
            self.routes.withColumnRenamed("farm_node", "node"), *columns
        )
        return routed.withColumnRenamed("node", "farm_node")

    def farms_with_totals(self, *columns: str) -> DataFrame:
        """Return ``farm_id``, ``node``, ``columns`` and ``total_cost`` (null if unrouted) for every farm."""
        return self.join_farms(
            self.routes.selectExpr("farm_node AS node", "total_cost"),
            *columns,
            how="left",
        )

    @property
    def farm_costs(self) -> DataFrame:
        """All columns of the routed farms plus ``total_cost``. An existing column with that name is renamed."""
        names = rename_conflicting_column(self.farms, "total_cost").columns
        renamed = [
            col(f"`{old}`").alias(new) for old, new in zip(self.farms.columns, names)
        ]
        joined = self._joined(
            self.routes.selectExpr("farm_node AS node", "total_cost"), renamed
        )
        joined = joined.select(*(f"`{name}`" for name in names), "total_cost")
        return (
            joined
            if self.farm_store
            else repartition_across_cores(joined, self._census.n_farms)
        )

    @property
    def assignments(self) -> DataFrame:
        """Hub assignments of the routed farms, as ``farm_id, farm_node, hub_node, geom``."""
        return self.routed_farms("geom").select(
            "farm_id", "farm_node", "hub_node", "geom"
        )

    @property
    def counted_routes(self) -> DataFrame:
        """The routes with ``n_farms``, for queries that need farm counts rather than individual farms."""
        return self.routes.join(
            self.nodes_of("farm").toDF("farm_node", "n_farms"), "farm_node"
        )

    def _joined(
        self, lookup: DataFrame, columns: Sequence[Column | str], how: str = "inner"
    ) -> DataFrame:
        if self._census.buckets:
            return self._census.buckets.join(lookup, columns, how)
        return self._census.salting.join(
            self.farms.select(*columns), lookup, "farm_id", how
        )

    def _knowing(self, **cached_values) -> "SupplyChain":
        """Populate this new chain's cached properties with precomputed values."""
        vars(self).update(cached_values)
        return self

    def _lay_out(self, *scenarios: DataFrame) -> Network:
        """Build a network and concurrently compute the terminals, which every search needs next."""
        build = partial(Network.build, *scenarios, positions=self.positions)
        return run_concurrently(self.edges.sparkSession, build, lambda: self._census)[0]

    @cached_property
    def _census(self) -> "_Census":
        if self.farm_store:
            bucketed = BucketedTable.of(
                self.farms, self.farm_store, "node", spread_by="farm_id"
            )
            facilities = _site_counts(self.farms.limit(0), self.facilities)
            counts = facilities.union(
                bucketed.counts.selectExpr("'farm'", "node", "n_rows")
            ).where("node IS NOT NULL")
            return _Census(
                materialize(counts), bucketed.n_rows, bucketed.salting, bucketed
            )
        farm_count_expr = "if(stage = 'farm', n_sites, 0)"
        metric_exprs = {
            "farms": f"coalesce(sum({farm_count_expr}), 0)",
            "most": f"coalesce(max({farm_count_expr}), 0)",
        }
        counts, metrics = measured(
            _site_counts(self.farms, self.facilities), **metric_exprs
        )
        salting = Salting(("node",))
        if metrics["most"] > skew_threshold(self.farms.sparkSession, metrics["farms"]):
            salting = Salting.from_counts(
                counts.where("stage = 'farm'").drop("stage"), "node"
            )
        return _Census(counts.where("node IS NOT NULL"), metrics["farms"], salting)


class _Census(NamedTuple):
    terminals: DataFrame
    n_farms: int
    salting: Salting
    buckets: BucketedTable | None = None


def stage_nodes(farms: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return ``stage, node, n_sites`` for each stage's distinct non-null nodes."""
    return _site_counts(farms, facilities).where("node IS NOT NULL")


def _site_counts(farms: DataFrame, facilities: DataFrame) -> DataFrame:
    facility_sites = facilities.where(col("stage").isin(*STAGES[1:])).select(
        "stage", "node"
    )
    sites = farms.selectExpr("'farm' AS stage", "node").union(facility_sites)
    return sites.groupBy("stage", "node").agg(count("*").alias("n_sites"))
