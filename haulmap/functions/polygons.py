"""Measurements for multipolygons with counter-clockwise exterior rings and clockwise holes."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit, when

from haulmap.functions.geometry import make_point

# Twice the signed area of the triangle formed by a ring's first vertex and the edge from a to b.
# Using that vertex as the origin avoids catastrophic cancellation for map coordinates in the millions.
_FAN_CROSS_PRODUCT_SQL = (
    "((a.x - ring[0].x) * (b.y - ring[0].y) - (a.y - ring[0].y) * (b.x - ring[0].x))"
)


def transform_edges(
    geom: str = "geom", edge_sql: str = "(a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2)"
) -> Column:
    """Return an array of ``edge_sql`` evaluated for each edge, from vertex ``a`` to vertex ``b`` of ``ring``."""
    starts = "slice(ring, 1, size(ring) - 1)"
    ends = "slice(ring, 2, size(ring) - 1)"
    return expr(
        f"flatten(transform(flatten({geom}), ring -> zip_with({starts}, {ends}, (a, b) -> {edge_sql})))"
    )


def area(geom: str = "geom") -> Column:
    """Return the area, excluding holes."""
    return _sum_over_edges(geom, _FAN_CROSS_PRODUCT_SQL) / 2


def perimeter(geom: str = "geom") -> Column:
    """Return the total length of all rings, including holes."""
    return _sum_over_edges(geom, "hypot(b.x - a.x, b.y - a.y)")


def vertex_count(geom: str = "geom") -> Column:
    """Return the number of vertices, excluding the closing point of each ring."""
    return expr(f"bigint(size(flatten(flatten({geom}))) - size(flatten({geom})))")


def centroid(geom: str = "geom") -> Column:
    """Return the area-weighted centroid. Its coordinates are null if the area is zero."""

    def centroid_coordinate(axis: str) -> Column:
        origin = f"flatten(flatten({geom}))[0].{axis}"
        moment = _sum_over_edges(
            geom,
            f"{_FAN_CROSS_PRODUCT_SQL} * (a.{axis} + b.{axis} + ring[0].{axis} - 3 * {geom}[0][0][0].{axis})",
        )
        return when(area(geom) != 0, expr(origin) + moment / (6 * area(geom)))

    return make_point(centroid_coordinate("x"), centroid_coordinate("y"))


def _sum_over_edges(geom: str, edge_sql: str) -> Column:
    return aggregate(
        transform_edges(geom, edge_sql), lit(0.0), lambda acc, term: acc + term
    )
