"""Convert newly mapped road lines, which have no nodes yet, into network edges."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnull,
    monotonically_increasing_id,
    posexplode,
    size,
)

from haulmap.functions.geometry import (
    line_length,
    finite_points,
    nth_point,
    point_count,
)
from haulmap.functions.values import open_cost
from haulmap.operators.crossings import split_lines
from haulmap.operators.lookup import Salting
from haulmap.operators.nearest import NeighbourIndex
from haulmap.operators.ordered import OrderedGroups
from haulmap.operators.point_tree import Ellipse
from haulmap.operators.proximity import proximity_groups
from haulmap.plans.sites import split_rejects
from haulmap.runtime.scratch import materialize


@dataclass(frozen=True)
class TrackTopology:
    """Road lines with their endpoints snapped to junctions.

    Attributes:
        tracks: ``track_id, haul_cost, length_m``, plus the junction's ``x``, ``y``, existing ``vertex``
            (if any) and ``node`` for each endpoint, prefixed with ``source_`` or ``target_``.
        new_vertices: ``vertex_id, x, y`` of the junctions that match no existing vertex.
        rejected: the invalid tracks, with a ``reason``.
    """

    tracks: DataFrame
    new_vertices: DataFrame
    rejected: DataFrame

    @property
    def edges(self) -> DataFrame:
        """The tracks as an edge table, with ``track_id`` as ``edge_id``."""
        return self.tracks.selectExpr(
            "track_id AS edge_id", "source_node", "target_node", "haul_cost", "length_m"
        )


def validate_tracks(tracks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid tracks (two or more points, all finite) and the rejected tracks with a ``reason``."""
    has_invalid_point = size(finite_points()) < size("geom")
    return split_rejects(
        tracks, too_few_points=point_count() < 2, invalid_point=has_invalid_point
    )


def split_tracks(tracks: DataFrame, spacing: float = 1.0) -> DataFrame:
    """Split valid tracks with ``split_lines`` and return ``track_id, piece, geom, length_m, haul_cost``.

    A track's cost is prorated across its pieces by length. Pieces of a track closed to traffic have a null cost.
    """
    pieces = split_lines(tracks.selectExpr("track_id AS id", "geom"), spacing)
    pieces_with_cost = pieces.join(
        tracks.select(
            col("track_id").alias("id"), open_cost("haul_cost").alias("cost")
        ),
        "id",
    )
    return pieces_with_cost.selectExpr(
        "id AS track_id",
        "piece",
        "geom",
        "length AS length_m",
        "cost * share AS haul_cost",
    )


def tie_tracks(
    tracks: DataFrame, vertices: DataFrame, last_used_id: int, tolerance: float = 1.0
) -> TrackTopology:
    """Cluster track endpoints into junctions and snap those to existing vertices, both within ``tolerance``.

    A junction is located at its endpoint with the lowest x, then y. Mid-track crossings create no junctions.
    New nodes get sequential IDs after ``last_used_id``.
    """
    valid_tracks, rejected = validate_tracks(tracks)
    endpoints_expr = posexplode(
        array(nth_point("geom", 1), nth_point("geom", -1))
    ).alias("end", "point")
    endpoints = valid_tracks.select("track_id", endpoints_expr).select(
        "track_id", "end", "point.*"
    )
    endpoints = materialize(
        endpoints.withColumn("end_id", monotonically_increasing_id())
    )
    endpoints = materialize(proximity_groups(endpoints, "end_id", tolerance))
    junctions = materialize(
        _build_junctions(endpoints, vertices, last_used_id, tolerance)
    )

    snapped_tracks = valid_tracks.select(
        "track_id", "haul_cost", line_length().alias("length_m")
    )
    salting = Salting.of(endpoints, "group")
    for end_index, prefix in enumerate(("source", "target")):
        end_junctions = endpoints.where(col("end") == end_index).select(
            "track_id", "group"
        )
        end_junctions = salting.join(end_junctions, junctions, spread_by="track_id")
        columns = (
            f"{name} AS {prefix}_{name}" for name in ("x", "y", "vertex", "node")
        )
        snapped_tracks = snapped_tracks.join(
            end_junctions.selectExpr("track_id", *columns), "track_id"
        )
    new_vertices = junctions.where("vertex IS NULL").selectExpr(
        "node AS vertex_id", "x", "y"
    )
    return TrackTopology(materialize(snapped_tracks), new_vertices, rejected)


def get_max_id(*id_tables: DataFrame) -> int:
    """Return the maximum value across all columns of the given tables, or 0 if there is none."""
    ids = reduce(
        DataFrame.union,
        (table.selectExpr("explode(array(*)) AS id") for table in id_tables),
    )
    return ids.selectExpr("coalesce(max(id), 0)").first()[0]


def _build_junctions(
    endpoints: DataFrame, vertices: DataFrame, last_used_id: int, tolerance: float
) -> DataFrame:
    """Return ``group, x, y, vertex, node`` for each cluster of endpoints."""
    positions = (
        endpoints.groupBy("group")
        .agg(expr("min((x, y)) AS point"))
        .select("group", "point.*")
    )
    vertex_index = NeighbourIndex(
        vertices.select("vertex_id", "x", "y"),
        ["vertex_id"],
        area=Ellipse.circle(tolerance),
    )
    junctions = vertex_index.join(positions).selectExpr(
        "group", "x", "y", "get(neighbours, 0).vertex_id AS vertex"
    )
    numbered = (
        OrderedGroups.of(junctions, [], ["x", "y"])
        .with_totals(new=isnull("vertex").cast("int"))
        .rows
    )
    return numbered.selectExpr(
        *junctions.columns, f"coalesce(vertex, {last_used_id} + running_new) AS node"
    )
