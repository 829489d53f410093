"""Distributed ring ordering and multipolygon assembly for boundaries too large for one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    monotonically_increasing_id,
    nvl,
)

from haulmap.operators.components import connected_components
from haulmap.operators.cycles import rank_cycles
from haulmap.operators.lookup import Salting, salted_lookup
from haulmap.operators.rings import EDGE_COLUMNS, polygonize
from haulmap.operators.spatial_blocks import SpatialBlocks
from haulmap.runtime.scratch import materialize_and_count, materialize, measured, spill
from haulmap.runtime.tasks import task_count, get_max_task_rows


def regions_within(edges: DataFrame) -> DataFrame:
    """Polygonize ``group`` and ``EDGE_COLUMNS`` into ``group, geom``. Each edge must have its region on the left.

    Boundaries that fit in a task are traced locally, many at a time. Larger ones are ordered across tasks, with the
    same result. If rounding has broken a large boundary so that edges and successors are no longer one-to-one, it
    falls back to a single task, which closes the gap.
    """
    spark, (edges, n_edges) = edges.sparkSession, materialize_and_count(
        edges.select(col("group").cast("bigint"), *EDGE_COLUMNS)
    )
    if n_edges <= get_max_task_rows(spark):
        return polygonize(edges, ["group"])
    agg_exprs = (
        "count(*) AS n_sides",
        "avg(y1) AS middle",
        "avg(abs(y1 - y2)) AS slab_height",
    )
    group_stats = edges.groupBy("group").agg(*map(expr, agg_exprs))
    large_groups, metrics = measured(
        group_stats.where(col("n_sides") > get_max_task_rows(spark)),
        spill,
        n_sides="sum(n_sides)",
    )
    if not metrics["n_sides"]:
        return polygonize(edges, ["group"])

    # There is at most one large group per task, which bounds the size of the per-group broadcast tables.
    large_group_edges = edges.join(broadcast(large_groups), "group", "left_semi")
    area = SpatialBlocks.fit(
        large_group_edges.selectExpr("x1 AS x", "y1 AS y"),
        metrics["n_sides"],
        task_count(spark, metrics["n_sides"]),
    ).block("x1", "y1")
    indexed_edges = _with_item_ids(large_group_edges.withColumn("area", area))
    # Where parts share a vertex, taking the sharpest left turn stays on the same part.
    successors = materialize(_find_successors(indexed_edges, ["group"], "max_by"))
    successor_counts = successors.groupBy("group").agg(
        count_distinct("next").alias("n_sides")
    )
    closed_groups = broadcast(
        spill(large_groups.join(successor_counts, ["group", "n_sides"]))
    )
    walks = rank_cycles(
        successors.join(closed_groups, "group", "left_semi")
    ).selectExpr("item", "cycle AS walk")
    part_edges = _with_parts(
        materialize(indexed_edges.join(walks, "item").join(closed_groups, "group"))
    )
    local_regions = polygonize(
        edges.join(closed_groups, "group", "left_anti"), ["group"]
    )
    return local_regions.unionByName(
        assemble_multipolygons(order_ring_vertices(part_edges, col("area")))
    )


def order_ring_vertices(edges: DataFrame, area: Column) -> DataFrame:
    """Return ``group, part, ring, position, x, y, swept``, numbering each ring's vertices from 0 at its minimum (x, y).

    ``edges`` has columns ``group, part, x1, y1, x2, y2``. A ``part`` is connected through shared edges and lies to the
    left of its boundary edges. ``area`` is a locality key shared by nearby edges. ``swept`` sums to twice a ring's
    signed area, which is positive for a part's shell and negative for its holes.
    """
    indexed_edges = _with_item_ids(
        edges.select("group", "part", *EDGE_COLUMNS, area.alias("area"))
    )
    # Where rings of one part touch, the sharpest right turn follows the same hole or exterior, so no ring self-touches.
    ranks = rank_cycles(
        _find_successors(indexed_edges, ["group", "part"], "min_by")
    ).withColumnRenamed("cycle", "ring")

    ranked_edges = materialize(indexed_edges.join(ranks, "item"))
    rings = spill(
        ranked_edges.groupBy("ring").agg(
            expr("min((x1, y1, position)) AS start"), count("*").alias("n_sides")
        )
    )
    ring_edges = Salting.from_counts(rings.drop("start"), "ring").join(
        ranked_edges, rings, "item"
    )
    return ring_edges.selectExpr(
        "group",
        "part",
        "ring",
        "pmod(position - start.position, n_sides) AS position",
        "x1 AS x",
        "y1 AS y",
        "(x1 - start.x1) * (y2 - start.y1) - (y1 - start.y1) * (x2 - start.x1) AS swept",
    )


def assemble_multipolygons(vertices: DataFrame) -> DataFrame:
    """Build ``group, geom`` from ``order_ring_vertices``, sorting parts largest first and holes by minimum vertex.

    This only collects vertices whose order is already known, so memory use is bounded by the output row.
    """
    points = expr(
        "sort_array(collect_list((position, (x, y) AS point))).point AS points"
    )
    rings = vertices.groupBy("group", "part", "ring").agg(
        points, F.sum("swept").alias("swept")
    )
    closed_ring = "(swept < 0 AS is_hole, array_append(points, points[0]) AS points)"
    parts = rings.groupBy("group", "part").agg(
        expr(f"sort_array(collect_list({closed_ring})).points"), F.max("swept")
    )
    largest_first = expr(
        "sort_array(collect_list((swept, rings)), false).rings AS geom"
    )
    return (
        parts.toDF("group", "part", "rings", "swept")
        .groupBy("group")
        .agg(largest_first)
    )


def _with_item_ids(edges: DataFrame) -> DataFrame:
    return materialize(edges.withColumn("item", monotonically_increasing_id()))


def _find_successors(
    indexed_edges: DataFrame, group_keys: list[str], agg_func: str
) -> DataFrame:
    """Return ``group, item, area, next``, choosing each edge's successor by ``agg_func`` over the left-turn angle."""
    outgoing = indexed_edges.selectExpr(
        *group_keys, "x1 AS x2", "y1 AS y2", "x2 AS x3", "y2 AS y3", "item AS next"
    )
    turn_angle = "atan2((x2 - x1) * (y3 - y2) - (y2 - y1) * (x3 - x2), (x2 - x1) * (x3 - x2) + (y2 - y1) * (y3 - y2))"
    candidates = indexed_edges.join(outgoing, [*group_keys, "x2", "y2"]).groupBy(
        "group", "item", "area"
    )
    return candidates.agg(expr(f"{agg_func}(next, {turn_angle}) AS next"))


def _with_parts(edges: DataFrame) -> DataFrame:
    """Label each edge with the ``part`` that its closed ``walk`` bounds.

    A clockwise walk encloses only holes. A ray cast toward negative x from its minimum (x, y) vertex passes through
    its part, so it first hits another walk of that part. Following these hits links every hole to its shell without
    containment tests. Each ray is tested only against edges in its horizontal slab, sized to the mean edge height.
    """
    twice_signed_area = expr(
        "sum((x1 - x2) * ((y1 - middle) + (y2 - middle))) AS swept"
    )
    walks = edges.groupBy("group", "walk", "slab_height").agg(
        twice_signed_area, expr("min((x1 AS x, y1 AS y, area)) AS start")
    )
    rays = walks.where("swept < 0").selectExpr(
        "group", "walk AS a", "start.*", "floor(start.y / slab_height) AS slab"
    )
    slabs = (
        "explode(sequence(floor(y2 / slab_height), floor(y1 / slab_height))) AS slab"
    )
    downward_edges = edges.where("y2 < y1").selectExpr(
        "group", "walk", "item", *EDGE_COLUMNS, slabs
    )
    # Rays pass just above their origin vertex, so among edges ending at one point they hit the one tilted toward them.
    hits = (
        salted_lookup(downward_edges, spill(rays), "group", "slab", spread_by="item")
        .where("y2 <= y AND y < y1 AND NOT (x2 = x AND y2 = y)")
        .selectExpr(
            "a",
            "area",
            "walk",
            "x",
            "(x1 - x2) / (y1 - y2) AS lean",
            "x2 + lean * (y - y2) AS crossing",
        )
        .where("crossing <= x")
    )
    first_hits = hits.groupBy("a", "area").agg(
        expr("max_by(walk, (crossing, lean)) AS b")
    )
    parts = connected_components(first_hits).toDF("walk", "part")
    return salted_lookup(edges, parts, "walk", spread_by="item", how="left").withColumn(
        "part", nvl("part", "walk")
    )
