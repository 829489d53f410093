"""Hub catchments: the areas covered by the farms assigned to each hub."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, inline, lit, size, when

from haulmap.functions.geometry import finite_points, with_position, with_srid
from haulmap.functions.polygons import area, centroid, perimeter
from haulmap.functions.values import snap_to_limits
from haulmap.operators.alpha_shapes import alpha_shapes
from haulmap.operators.hulls import convex_hulls
from haulmap.operators.overlay import PolygonIndex
from haulmap.runtime.scratch import materialize


def outline_hubs(assignments: DataFrame, alpha: float | None = None) -> DataFrame:
    """Compute the alpha shape of the farm positions for each ``hub_node`` and add ``srid``.

    Only the first point of each farm is used. The hub's own position is not included.
    """
    outlines = alpha_shapes(_farm_positions(assignments), alpha)
    return with_srid(outlines.withColumnRenamed("group", "hub_node"))


def valid_outlines(assignments: DataFrame, alpha: float | None = None) -> DataFrame:
    """Materialize the rows of ``outline_hubs`` that have a non-null geometry."""
    return materialize(outline_hubs(assignments, alpha).where("geom IS NOT NULL"))


def unoutlined_hubs(routes: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return ``hub_node, n_points, status`` for hubs in use that have no outline from ``outline_hubs``."""
    hubs = (
        routes.select("hub_node")
        .distinct()
        .join(outlines, "hub_node", "left")
        .where("geom IS NULL")
    )
    return hubs.fillna(0, ["n_points"]).select(
        "hub_node", "n_points", _status_column(lit(False))
    )


def outline_status(assignments: DataFrame) -> DataFrame:
    """Return ``hub_node, n_farms, n_points, status`` for each hub in use, without computing alpha shapes."""
    hubs = assignments.groupBy("hub_node").agg(count("*").alias("n_farms"))
    hulls = convex_hulls(_farm_positions(assignments)).withColumnRenamed(
        "group", "hub_node"
    )
    hubs = hubs.join(hulls, "hub_node", "left").fillna(0, ["n_points"])
    return hubs.select(
        "hub_node", "n_farms", "n_points", _status_column(size("hull") > 3)
    )


def plot_hulls(assignments: DataFrame) -> DataFrame:
    """Return ``hub_node, n_points, area_m2, perimeter_m, centroid_x, centroid_y`` for the hull of each hub's plots."""
    plots = assignments.select(col("hub_node").alias("group"), inline(finite_points()))
    hulls = convex_hulls(plots).where("size(hull) > 3")
    hulls = hulls.selectExpr(
        "group AS hub_node", "n_points", "array(array(hull)) AS geom"
    )
    metrics = with_area_and_perimeter(hulls).withColumn("centroid", centroid())
    return metrics.selectExpr(
        "* EXCEPT (geom, centroid)",
        "centroid.x AS centroid_x",
        "centroid.y AS centroid_y",
    )


def with_area_and_perimeter(outlines: DataFrame) -> DataFrame:
    """Add ``area_m2`` and ``perimeter_m``."""
    return outlines.withColumns({"area_m2": area(), "perimeter_m": perimeter()})


def overlapping_catchments(outlines: DataFrame, min_overlap_m2: float) -> DataFrame:
    """Return ``hub_a, hub_b, overlap_m2, share_a, share_b`` for overlaps larger than ``min_overlap_m2``."""
    pairs = _index(outlines).overlaps().where(col("area") > min_overlap_m2)
    areas = outlines.select("hub_node", area())
    pairs = pairs.join(areas.toDF("a", "area_a"), "a").join(
        areas.toDF("b", "area_b"), "b"
    )
    return pairs.withColumn(
        "overlap_m2", snap_to_limits("area", "area_a", "area_b")
    ).selectExpr(
        "a AS hub_a",
        "b AS hub_b",
        "overlap_m2",
        "overlap_m2 / area_a AS share_a",
        "overlap_m2 / area_b AS share_b",
    )


def covering_catchments(outlines: DataFrame, points: DataFrame, key: str) -> DataFrame:
    """Return ``key, n_catchments, hub_node`` per point: the number of covering outlines and their lowest hub ID."""
    matches = _index(outlines).covering(points).groupBy(key)
    matches = matches.agg(
        count("*").cast("int").alias("n_catchments"), F.min("id").alias("hub_node")
    )
    return points.select(key).join(matches, key, "left").fillna(0, ["n_catchments"])


def zonal_costs(outlines: DataFrame, raster: DataFrame) -> DataFrame:
    """Return ``hub_node, n_cells, min_cost, mean_cost, max_cost`` over the cells whose centre each outline covers."""
    cells = (
        _index(outlines)
        .covering(raster.select("x", "y", "value"))
        .groupBy(col("id").alias("hub_node"))
    )
    summary = cells.agg(
        count("*").alias("n_cells"),
        F.min("value").alias("min_cost"),
        avg("value").alias("mean_cost"),
        F.max("value").alias("max_cost"),
    )
    return (
        outlines.select("hub_node")
        .join(summary, "hub_node", "left")
        .fillna(0, ["n_cells"])
    )


def supply_areas(outlines: DataFrame, routes: DataFrame) -> DataFrame:
    """Union the outlines of each mill's hubs into ``mill_node, n_hubs, summed_area_m2, area_m2, geom``."""
    mills = routes.selectExpr("hub_node", "mill_node AS group").distinct()
    members = outlines.join(mills, "hub_node").selectExpr(
        "group", "hub_node AS id", "geom"
    )
    totals = members.groupBy("group").agg(
        count("*").alias("n_hubs"), F.sum(area()).alias("summed_area_m2")
    )
    merged = totals.join(PolygonIndex(members).unions(), "group").withColumnRenamed(
        "group", "mill_node"
    )
    union_area = snap_to_limits(area(), "summed_area_m2").alias("area_m2")
    return merged.select("mill_node", "n_hubs", "summed_area_m2", union_area, "geom")


def _farm_positions(assignments: DataFrame) -> DataFrame:
    return (
        with_position(assignments)
        .where("x IS NOT NULL")
        .selectExpr("hub_node AS group", "x", "y")
    )


def _status_column(has_area: Column) -> Column:
    status = (
        when(col("n_points") < 3, "too_few_points")
        .when(has_area, "ok")
        .otherwise("collinear")
    )
    return status.alias("status")


def _index(outlines: DataFrame) -> PolygonIndex:
    return PolygonIndex(outlines.selectExpr("hub_node AS id", "geom"))
