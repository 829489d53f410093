"""Planar geometry as plain structs and arrays, so Spark can apply column pruning and code generation.

A point is ``struct<x, y>``, a multipoint or line is an array of points, and a multipolygon is an
array of polygons, each an array of closed rings with the exterior ring first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    hypot,
    lit,
    size,
    struct,
    try_element_at,
    when,
    zip_with,
)

from haulmap.functions.values import as_column, is_finite

# WGS 84 / UTM zone 15N, in metres.
DEFAULT_SRID = 32615

POINT = "struct<x:double,y:double>"
POINTS = f"array<{POINT}>"
MULTIPOLYGON = f"array<array<{POINTS}>>"


def make_point(x: Column | str = "x", y: Column | str = "y") -> Column:
    """Build a point struct from its coordinates."""
    return struct(as_column(x).alias("x"), as_column(y).alias("y"))


def single_point_geometry(x: Column | str = "x", y: Column | str = "y") -> Column:
    """Build a multipoint containing one point, as used for a newly registered site."""
    return array(make_point(x, y))


def has_finite_coordinates(x: Column | str = "x", y: Column | str = "y") -> Column:
    """Return whether both coordinates are finite."""
    return is_finite(x) & is_finite(y)


def nth_point(geom: Column | str, n: int) -> Column:
    """Return point ``n`` of a multipoint (1-based; negative counts from the end), or null if out of range."""
    return try_element_at(geom, lit(n))


def finite_points(geom: Column | str = "geom") -> Column:
    """Return the points with finite coordinates, preserving their order."""
    return F.filter(geom, lambda point: has_finite_coordinates(point.x, point.y))


def point_count(geom: Column | str = "geom") -> Column:
    """Return the number of points, including invalid ones, or 0 for a null geometry."""
    return coalesce(array_size(geom), lit(0))


def squared_distance(a: Column, b: Column) -> Column:
    """Return the squared Euclidean distance, for ranking points without square root rounding error."""
    dx, dy = a.x - b.x, a.y - b.y
    return dx * dx + dy * dy


def distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return hypot(a.x - b.x, a.y - b.y)


def line_length(line: Column | str = "geom") -> Column:
    """Return the length of a line with at least one point."""
    n_segments = size(line) - 1
    segment_lengths = zip_with(
        F.slice(line, 1, n_segments), F.slice(line, 2, n_segments), distance
    )
    return aggregate(segment_lengths, lit(0.0), lambda acc, length: acc + length)


def truncate_coordinate(coordinate: Column | str) -> Column:
    """Truncate a coordinate toward zero. The result stays a double to avoid overflow."""
    coordinate = as_column(coordinate)
    return coordinate - coordinate % 1


def with_position(sites: DataFrame) -> DataFrame:
    """Add ``x`` and ``y`` columns from the first point of ``geom``. Both are null unless both are finite."""
    first_point = nth_point("geom", 1)
    position = when(has_finite_coordinates(first_point.x, first_point.y), first_point)
    return sites.withColumns({"x": position.x, "y": position.y})


def with_srid(layer: DataFrame, srid: int = DEFAULT_SRID) -> DataFrame:
    """Set the layer's ``srid`` column without reprojecting its coordinates."""
    return layer.withColumn("srid", lit(srid))
