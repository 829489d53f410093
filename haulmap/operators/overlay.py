"""Point-in-polygon, overlap and union for multipolygon layers, implemented as equi-joins on grid cells.

Bounding boxes are joined on a hierarchical grid whose cell size scales with each box, so large and small
shapes both cover few cells. Each shape's edges are bucketed into vertical slabs, so a point or edge is
compared with only a small fraction of a long boundary.
"""

from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
)

from haulmap.functions.geometry import POINT
from haulmap.functions.polygons import vertex_count, transform_edges
from haulmap.operators.borders import regions_within
from haulmap.operators.lookup import Salting, salted_lookup
from haulmap.operators.predicates import orientation
from haulmap.operators.rings import EDGE_COLUMNS
from haulmap.runtime.columns import to_complex_keys
from haulmap.runtime.scratch import materialize_and_count, materialize, measured, spill
from haulmap.runtime.tasks import task_count, get_max_task_rows


class PolygonIndex:
    """A spatial join index over a layer with columns ``id``, ``geom`` and optionally ``group``.

    With a ``group`` column, shapes are only matched with shapes and points in the same group.
    """

    def __init__(self, polygons: DataFrame):
        self._group = [name for name in polygons.columns if name == "group"]
        vertices = "flatten(flatten(geom))"
        extent = ", ".join(
            f"array_{agg}({vertices}.{axis}) AS {axis}{agg}"
            for agg in ("min", "max")
            for axis in "xy"
        )
        longest_side = "greatest(box.xmax - box.xmin, box.ymax - box.ymin)"
        shapes = (
            polygons.where("size(geom) > 0")
            .withColumn("n_slabs", ceil(sqrt(vertex_count())))
            .selectExpr(*self._group, "geom", f"(n_slabs, id, {extent}) AS box")
            .withColumn("scale", expr(f"pow(4, floor(log(4, {longest_side})))"))
        )
        shapes, metrics = measured(shapes, spill, scales="collect_set(scale)")
        self._scales = lit(sorted(metrics["scales"])).cast("array<double>")
        self._boxes = shapes.drop("geom")
        self._sides = shapes.select(
            *self._group, "box", explode(transform_edges()).alias("side")
        )
        self._slabs = self._sides.select(
            "box.id", col("side").alias("f"), _explode_slabs("side", "box")
        )

    def covering(self, points: DataFrame) -> DataFrame:
        """Join the distinct rows of ``points`` to the ``id`` of each shape that covers ``x, y``, boundary included."""
        cell = {"cell_i": expr("floor(x / scale)"), "cell_j": expr("floor(y / scale)")}
        cross_product = "(f.x1 - x) * (f.y2 - y) - (f.y1 - y) * (f.x2 - x)"
        on_edge = f"{cross_product} = 0 AND y BETWEEN least(f.y1, f.y2) AND greatest(f.y1, f.y2)"
        crosses_ray = (
            f"(f.x1 <= x) != (f.x2 <= x) AND ({cross_product} > 0) = (f.x2 <= x)"
        )
        salt_key, points, join_keys = (
            struct(*points.columns),
            materialize(points),
            [*self._group, "scale", *cell],
        )

        def assign_cells(scales: list[float]) -> tuple[DataFrame, DataFrame]:
            exploded = points.withColumn(
                "scale", explode(lit(scales).cast("array<double>"))
            )
            return exploded.withColumns(cell), _with_cells(
                self._boxes.where(col("scale").isin(scales)), "box"
            )

        broadcast_scales, shuffle_scales = self._scales_by_use
        point_cells, box_cells = assign_cells(broadcast_scales)
        joined = point_cells.join(broadcast(box_cells), join_keys)
        if shuffle_scales:
            # Salt the joins, since points may be skewed towards one cell and then towards one slab.
            joined = joined.unionByName(
                salted_lookup(
                    *assign_cells(shuffle_scales), *join_keys, spread_by=salt_key
                )
            )
        joined = joined.where(
            "x BETWEEN box.xmin AND box.xmax AND y BETWEEN box.ymin AND box.ymax"
        )
        candidates, n_rows = materialize_and_count(
            joined.selectExpr(
                *points.columns, "box.id", f"{_slab_index_expr('x', 'box')} AS slab"
            )
        )
        n_tasks = (
            task_count(points.sparkSession, n_rows)
            if n_rows > get_max_task_rows(points.sparkSession)
            else 0
        )
        return (
            Salting.of(candidates, "id", "slab")
            .join(candidates, self._slabs, salt_key, n_tasks=n_tasks)
            .where("x BETWEEN least(f.x1, f.x2) AND greatest(f.x1, f.x2)")
            .groupBy(*points.columns, "id", "slab")
            .agg(
                expr(
                    f"count_if({crosses_ray}) % 2 = 1 OR bool_or({on_edge}) AS covered"
                )
            )
            .where("covered")
            .drop("slab", "covered")
        )

    @cached_property
    def _scales_by_use(self) -> tuple[list[float], list[float]]:
        """The scales to broadcast (the least used, whose boxes together fit in a task) and the scales to shuffle."""
        broadcast_scales = []
        shuffle_scales = []
        row_budget = get_max_task_rows(self._boxes.sparkSession)
        counts = (
            _with_cells(self._boxes.dropna(subset="scale"), "box")
            .groupBy("scale")
            .count()
        )
        for n_cells, scale in sorted(counts.select("count", "scale").collect()):
            row_budget -= n_cells
            (broadcast_scales if row_budget >= 0 else shuffle_scales).append(scale)
        return broadcast_scales, shuffle_scales

    def overlaps(self) -> DataFrame:
        """Return ``a, b, area`` for each pair of shapes whose bounding boxes overlap, lower ID first.

        Along a vertical line, the intersection length of two shapes is a signed sum of the gaps between
        their edges. Integrating those gaps gives the intersection area without clipping or its special cases.
        """

        def build_gap_expr(x: str) -> str:
            rise_e, rise_f = (
                f"({x} - {s}.x1) / ({s}.x2 - {s}.x1) * ({s}.y2 - {s}.y1)" for s in "ef"
            )
            return f"(e.y1 - f.y1) + ({rise_e} - {rise_f})"

        mean_gap = (
            "if(g0 * g1 >= 0, abs(g0 + g1), (g0 * g0 + g1 * g1) / abs(g0 - g1)) / 2"
        )
        sign = "-signum(e.x2 - e.x1) * signum(f.x2 - f.x1)"
        return (
            self._side_pairs()
            .where("x_from < x_to")
            .selectExpr(
                "*",
                f"{build_gap_expr('x_from')} AS g0",
                f"{build_gap_expr('x_to')} AS g1",
            )
            .groupBy(
                least("e_id", "f_id").alias("a"), greatest("e_id", "f_id").alias("b")
            )
            .agg(expr(f"sum({sign} * (x_to - x_from) * {mean_gap}) / 2 AS area"))
        )

    def unions(self) -> DataFrame:
        """Return the union of each group's shapes as ``group, geom``.

        Edges are split wherever they intersect another shape's boundary. The union's boundary consists of
        the segments that lie neither between two shapes nor inside another shape.
        """
        segments = materialize(
            self._cut_sides()
            .groupBy(
                "group", least("p", "q").alias("low"), greatest("p", "q").alias("high")
            )
            .agg(
                collect_set("id").alias("owners"), expr("collect_set(p < q) AS rising")
            )
            .where("size(rising) = 1")
        )
        midpoints = segments.selectExpr(
            "*", "(low.x + high.x) / 2 AS x", "(low.y + high.y) / 2 AS y"
        )
        interior = self.covering(midpoints).where("NOT array_contains(owners, id)")
        boundary = (
            segments.join(interior, ["group", "low", "high"], "left_anti")
            .selectExpr(
                "group",
                "if(rising[0], low, high) AS p",
                "if(rising[0], high, low) AS q",
            )
            .select("group", "p.*", "q.*")
        )
        return regions_within(boundary.toDF("group", *EDGE_COLUMNS))

    def _cut_sides(self) -> DataFrame:
        """Split all edges into segments that no other boundary crosses, returning ``group, id, p, q``."""
        split_points = (
            self._side_pairs()
            .where(
                "least(e.y1, e.y2) <= greatest(f.y1, f.y2) AND least(f.y1, f.y2) <= greatest(e.y1, e.y2)"
            )
            .selectExpr("stack(2, e_id, e, f, f_id, f, e) AS (id, side, other)")
            .withColumn("cut", _split_point("side", "other"))
            .groupBy("id", "side")
            .agg(collect_set("cut").alias("cuts"))
        )
        # Both x and y are monotonic along an edge, so they give the sort order of its split points.
        endpoints = "array((side.x1 AS x, side.y1 AS y), (side.x2 AS x, side.y2 AS y))"
        sort_key = "(p.x * signum(side.x2 - side.x1) AS u, p.y * signum(side.y2 - side.y1) AS v, p AS p)"
        vertices = f"sort_array(transform(array_union({endpoints}, nvl(cuts, array())), p -> {sort_key})).p"
        segments = "arrays_zip(slice(stops, 1, size(stops) - 1), slice(stops, 2, size(stops) - 1))"
        return (
            self._sides.select("group", "box.id", "side")
            .join(split_points, ["id", "side"], "left")
            .selectExpr("group", "id", f"{vertices} AS stops")
            .selectExpr("group", "id", f"inline({segments}) AS (p, q)")
        )

    def _side_pairs(self) -> DataFrame:
        """Return unique pairs of edges ``e, f`` from shapes ``e_id, f_id`` that both span ``x_from`` to ``x_to``.

        The simpler shape's edges probe the other shape's slabs, which avoids a cross join between a long
        boundary and its many small neighbours.
        """
        return (
            self._box_pairs()
            .join(
                self._sides.selectExpr("box.id AS e_id", "side AS e"),
                expr("simpler.id = e_id"),
            )
            .where(
                "least(e.x1, e.x2) <= other.xmax AND greatest(e.x1, e.x2) >= other.xmin"
            )
            .select("e_id", "e", "other", "other.id", _explode_slabs("e", "other"))
            .join(self._slabs, ["id", "slab"])
            .withColumn(
                "x_from", expr("greatest(least(e.x1, e.x2), least(f.x1, f.x2))")
            )
            .withColumn(
                "x_to", expr("least(greatest(e.x1, e.x2), greatest(f.x1, f.x2))")
            )
            .where(f"x_from <= x_to AND {_slab_index_expr('x_from', 'other')} = slab")
            .selectExpr("e_id", "id AS f_id", "e", "f", "x_from", "x_to")
        )

    def _box_pairs(self) -> DataFrame:
        """Return unique pairs of intersecting bounding boxes as ``simpler`` and ``other``.

        The smaller box probes the larger box's grid. Pairs are deduplicated by keeping only the cell that
        contains the lower-left corner of their intersection.
        """
        probes = (
            self._boxes.selectExpr(*self._group, "box AS small", "scale AS own_scale")
            .withColumn("scale", explode(self._scales))
            .where("scale >= own_scale")
        )
        join_keys = [*self._group, "scale", "cell_i", "cell_j"]
        pairs = _with_cells(probes, "small").join(
            _with_cells(self._boxes, "box"), join_keys
        )
        pairs = pairs.where("own_scale < scale OR small.id < box.id")
        for axis, cell in (("x", "cell_i"), ("y", "cell_j")):
            start = f"greatest(small.{axis}min, box.{axis}min)"
            pairs = pairs.where(
                f"{start} <= least(small.{axis}max, box.{axis}max) AND floor({start} / scale) = {cell}"
            )
        return pairs.selectExpr(
            "least(small, box) AS simpler", "greatest(small, box) AS other"
        )


def _with_cells(boxes: DataFrame, box_col: str) -> DataFrame:
    spans = (
        f"sequence(floor({box_col}.{axis}min / scale), floor({box_col}.{axis}max / scale))"
        for axis in "xy"
    )
    return boxes.selectExpr(
        "*", *(f"explode({span}) AS cell_{index}" for span, index in zip(spans, "ij"))
    )


def _slab_index_expr(x: str, box_col: str) -> str:
    index = f"floor(({x} - {box_col}.xmin) / ({box_col}.xmax - {box_col}.xmin) * {box_col}.n_slabs)"
    return f"greatest(0, least({box_col}.n_slabs - 1, {index}))"


def _explode_slabs(side: str, box_col: str) -> Column:
    first = _slab_index_expr(f"{side}.x1", box_col)
    last = _slab_index_expr(f"{side}.x2", box_col)
    return expr(f"explode(sequence({first}, {last})) AS slab")


def _split_point(e: str, f: str) -> Column:
    """Return the point where edge ``f`` starts on or crosses the interior of edge ``e``, or null if there is none."""
    return arrow_udf(_compute_split_points, POINT)(e, f)


def _compute_split_points(e: pa.Array, f: pa.Array) -> pa.Array:
    p, q, r, s = (
        to_complex_keys(
            side.field(f"x{end}").to_numpy(), side.field(f"y{end}").to_numpy()
        )
        for side in (e, f)
        for end in (1, 2)
    )
    r_orientation = orientation(p, q, r)
    starts_on_edge = (
        (r_orientation == 0) & (np.minimum(p, q) < r) & (r < np.maximum(p, q))
    )
    crosses = (r_orientation * orientation(p, q, s) < 0) & (
        orientation(r, s, p) * orientation(r, s, q) < 0
    )
    points = r.copy()
    points[crosses] = [
        _exact_intersection(*ends)
        for ends in zip(p[crosses], q[crosses], r[crosses], s[crosses])
    ]
    null_mask = pa.array(~(starts_on_edge | crosses))
    return pa.StructArray.from_arrays(
        [points.real.copy(), points.imag.copy()], names=["x", "y"], mask=null_mask
    )


def _exact_intersection(*endpoints: complex) -> complex:
    """Intersect two lines using exact rational arithmetic, so that concurrent lines all yield the same point."""
    (px, py), (qx, qy), (rx, ry), (sx, sy) = (
        (Fraction(point.real), Fraction(point.imag)) for point in endpoints
    )
    t = ((rx - px) * (sy - ry) - (ry - py) * (sx - rx)) / (
        (qx - px) * (sy - ry) - (qy - py) * (sx - rx)
    )
    return complex(px + t * (qx - px), py + t * (qy - py))
