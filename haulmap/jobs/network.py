"""Jobs that inspect, simplify and extend the road network."""

from pyspark.sql import DataFrame, SparkSession

from haulmap.operators.network import both_ways, cheapest_links, open_roads
from haulmap.operators.pruning import contract_network
from haulmap.plans import roads, scenarios, upgrades
from haulmap.plans.chain import SupplyChain, stage_nodes
from haulmap.plans.edge_costs import cost_history
from haulmap.plans.tracks import (
    TrackTopology,
    get_max_id,
    split_tracks,
    tie_tracks,
    validate_tracks,
)
from haulmap.sources.tables import Inputs, Outputs

# All columns that hold node ids; new node ids must not collide with any of their values.
_NODE_COLUMNS = {
    "road_vertices": ["vertex_id"],
    "road_edges": ["source_node", "target_node"],
    "farms": ["node"],
    "facilities": ["node"],
}


def undirected_arcs(
    spark: SparkSession, data_dir: str, cost: str = "haul_cost"
) -> DataFrame:
    """Convert the raw edge list to bidirectional arcs with one cost per pair of adjacent nodes."""
    return both_ways(
        cheapest_links(open_roads(Inputs(spark, data_dir)["road_edges"], cost))
    )


def terminal_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stage's site nodes and whether they lie on an open road."""
    inputs = Inputs(spark, data_dir)
    return roads.mark_on_road(
        stage_nodes(inputs["farms"], inputs["facilities"]),
        open_roads(inputs["road_edges"]),
    )


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the network's connected components to identify disconnected subnetworks."""
    inputs = Inputs(spark, data_dir)
    return roads.road_components(
        open_roads(inputs["road_edges"]), inputs["road_vertices"]
    )


def island_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the shortest new link from each disconnected component with farms to the main network."""
    inputs = Inputs(spark, data_dir)
    return roads.island_links(
        network_components(spark, data_dir), inputs["road_vertices"], inputs["farms"]
    )


def critical_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cut edges whose removal would disconnect farms from all exporters."""
    return roads.critical_roads(SupplyChain.read(spark, data_dir))


def simplify_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an edge table with dead ends pruned and degree-2 nodes contracted, preserving costs between sites."""
    chain = SupplyChain.read(spark, data_dir)
    sites = chain.farms.select("node").union(chain.facilities.select("node")).distinct()
    links = contract_network(cheapest_links(chain.roads), sites, chain.positions)
    edges = links.selectExpr(
        "edge_id", "a AS source_node", "b AS target_node", "cost AS haul_cost"
    )
    stored = Outputs(spark, out_dir).replace("simplified_edges", edges)
    return stored.selectExpr(
        "source_node AS node_a", "target_node AS node_b", "haul_cost AS cost"
    )


def build_track_topology(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write newly mapped tracks as edges and vertices, snapping their endpoints to each other and the network."""
    topology = _track_topology(Inputs(spark, data_dir))
    outputs = Outputs(spark, out_dir)
    outputs.replace("rejected_tracks", topology.rejected)
    outputs.replace("track_vertices", topology.new_vertices)
    outputs.replace("track_edges", topology.edges)
    endpoint_cols = (
        f"{end}_{name}" for end in ("source", "target") for name in ("x", "y", "vertex")
    )
    return topology.tracks.select("track_id", *endpoint_cols, "length_m")


def split_tracks_at_crossings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spacing_m: float = 1.0,
) -> DataFrame:
    """Split newly mapped tracks where they cross or touch so that routes can turn there, and write the segments."""
    (valid, rejected), outputs = validate_tracks(
        Inputs(spark, data_dir)["road_tracks"]
    ), Outputs(spark, out_dir)
    outputs.replace("rejected_tracks", rejected)
    segments = outputs.replace("track_pieces", split_tracks(valid, spacing_m))
    coords = (
        f"element_at(geom, {n}).{axis} AS {end}_{axis}"
        for n, end in ((1, "start"), (-1, "end"))
        for axis in "xy"
    )
    return segments.selectExpr("track_id", "piece", *coords, "length_m", "haul_cost")


def new_track_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly mapped tracks to the network and report each farm node's cost saving or newly available route."""
    return scenarios.track_savings(
        SupplyChain.read(spark, data_dir), _track_topology(Inputs(spark, data_dir))
    )


def road_upgrade_savings(
    spark: SparkSession, data_dir: str, factor: float = 0.5
) -> DataFrame:
    """Score each road by the reduction in total farm costs if only its cost were multiplied by ``factor``."""
    return upgrades.compute_upgrade_savings(SupplyChain.read(spark, data_dir), factor)


def edge_cost_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the edge cost history with contiguous validity periods (SCD Type 2) for point-in-time queries."""
    inputs = Inputs(spark, data_dir)
    history = cost_history(inputs["road_edges"], inputs.feed("edge_cost_updates"))
    return Outputs(spark, out_dir).replace("edge_cost_history", history)


def _track_topology(inputs: Inputs) -> TrackTopology:
    node_id_dfs = (
        inputs[table].select(columns)
        for table, columns in _NODE_COLUMNS.items()
        if inputs.has(table)
    )
    return tie_tracks(
        inputs["road_tracks"], inputs["road_vertices"], get_max_id(*node_id_dfs)
    )
