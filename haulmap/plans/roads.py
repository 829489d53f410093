"""Road network connectivity: connected components and critical edges (bridges)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit

from haulmap.functions.geometry import has_finite_coordinates
from haulmap.operators.components import connected_components
from haulmap.operators.lookup import salted_lookup
from haulmap.operators.nearest import NeighbourIndex
from haulmap.operators.network import Network, partition_links
from haulmap.operators.shortest_paths import cheapest_sources
from haulmap.operators.trees import subtree_totals
from haulmap.plans.chain import SupplyChain
from haulmap.plans.flows import harvest_by_node
from haulmap.runtime.scratch import materialize, measured, spill


def mark_on_road(nodes: DataFrame, roads: DataFrame) -> DataFrame:
    """Add an ``on_road`` flag that is true if a road connects ``node`` to another node."""
    endpoints = (
        roads.where("a != b").selectExpr("explode(array(a, b)) AS node").distinct()
    )
    flagged = nodes.join(endpoints.withColumn("on_road", lit(True)), "node", "left")
    return flagged.select(*nodes.columns, "on_road").fillna(False, ["on_road"])


def road_components(roads: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return ``node, component, n_nodes, is_main`` for all vertices and road endpoints.

    ``is_main`` flags the largest connected component.
    """
    links, _ = partition_links(roads, vertices)
    components = connected_components(links.withColumnRenamed("block", "area"))
    nodes = components.union(vertices.select("vertex_id", "vertex_id")).groupBy("node")
    nodes = materialize(nodes.agg(F.min("component").alias("component")))
    sizes = nodes.groupBy("component").agg(count("*").alias("n_nodes"))
    sizes, largest = measured(
        sizes, spill, component="min_by(component, (-n_nodes, component))"
    )
    is_main = col("component") == lit(largest["component"])
    nodes_with_size = salted_lookup(nodes, sizes, "component", spread_by="node")
    return nodes_with_size.select(
        "node", "component", "n_nodes", is_main.alias("is_main")
    )


def island_links(
    components: DataFrame, vertices: DataFrame, farms: DataFrame
) -> DataFrame:
    """Find the closest node pair between the main component and each other component that contains farms.

    Returns ``component, n_farms, island_node, main_node, gap_m``.
    """
    farm_counts = components.where("NOT is_main").join(
        farms.groupBy("node").count(), "node"
    )
    farm_counts = spill(
        farm_counts.groupBy("component").agg(F.sum("count").alias("n_farms"))
    )
    points = components.join(
        vertices.where(has_finite_coordinates()).selectExpr(
            "vertex_id AS node", "x", "y"
        ),
        "node",
    )
    main_index = NeighbourIndex(
        points.where("is_main").selectExpr("node AS main_node", "x", "y"), ["main_node"]
    )
    island_nodes = points.where("NOT is_main").join(farm_counts, "component")
    island_nodes = island_nodes.selectExpr(
        "component", "n_farms", "node AS island_node", "x", "y"
    )
    node_pairs = (
        main_index.join(island_nodes)
        .selectExpr("*", "inline(neighbours)")
        .groupBy("component", "n_farms")
    )
    return node_pairs.agg(
        expr("min((distance2, island_node, main_node)) AS tie")
    ).selectExpr(
        "component",
        "n_farms",
        "tie.island_node",
        "tie.main_node",
        "sqrt(tie.distance2) AS gap_m",
    )


def critical_roads(chain: SupplyChain) -> DataFrame:
    """Return ``edge_id, n_farms, harvest_kg`` for each road whose removal disconnects farms from all exporters.

    Such a road is a bridge: it is in every spanning forest rooted at the exporters and is the only edge leaving
    the subtree below it. Both endpoints of each edge are labelled with a hash of its id. XORing the hashes
    over a subtree cancels the internal edges, so the result equals an edge's hash exactly when it is the only
    edge leaving that subtree (Pritchard and Thurimella, 2011). The false positive probability is 2**-64 per edge.
    """
    roads = chain.roads.where("a != b")
    network = Network.build(
        roads.withColumn("cost", lit(1.0)), positions=chain.positions
    )
    reachable = cheapest_sources(network, chain.nodes_of("exporter"), trace=True)
    forest = reachable.selectExpr("node", "nullif(labels[0].via, node) AS parent")
    endpoints = roads.selectExpr(
        "explode(array(a, b)) AS node", "xxhash64(edge_id) AS mark", "edge_id"
    )
    hashed_forest = forest.join(
        endpoints.groupBy("node").agg(bit_xor("mark").alias("mark")), "node"
    )
    forest_with_harvest = hashed_forest.join(
        harvest_by_node(chain.farms), "node", "left"
    )
    subtrees = subtree_totals(
        spill(forest_with_harvest), mark="bit_xor", n_farms="sum", harvest_kg="sum"
    )
    farm_subtrees = subtrees.where("n_farms > 0").join(
        chain.nodes_of("exporter"), "node", "left_anti"
    )
    return farm_subtrees.join(endpoints, ["node", "mark"]).select(
        "edge_id", "n_farms", "harvest_kg"
    )
