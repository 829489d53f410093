"""Compute alpha shapes for groups of points (Edelsbrunner, Kirkpatrick and Seidel, 1983).

Groups that fit in a task are processed in one step, thousands at a time. Larger groups are
triangulated per spatial block. Each task merges the triangles guaranteed to be retained into patches,
and alpha is derived from a spanning forest of the patches. The boundary edges, which belong to exactly
one retained patch, are then ordered across tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    when,
)

from haulmap.functions.geometry import MULTIPOLYGON
from haulmap.operators import delaunay
from haulmap.operators.borders import assemble_multipolygons, order_ring_vertices
from haulmap.operators.components import (
    connected_components,
    label_components,
    mst_merge_weights,
)
from haulmap.operators.mesh import ALPHA_SLACK, Mesh
from haulmap.operators.ordered import OrderedGroups
from haulmap.operators.spatial_blocks import SpatialBlocks
from haulmap.runtime.columns import (
    Columns,
    to_numpy_arrays,
    factorize_keys,
    to_complex_keys,
)
from haulmap.runtime.scratch import materialize_and_count, materialize, measured, spill
from haulmap.runtime.tasks import (
    map_batches,
    map_whole_groups,
    task_count,
    get_max_task_rows,
)

_OUTLINE_SCHEMA = f"group bigint, alpha double, geom {MULTIPOLYGON}"
_COUNTS_SCHEMA = "n_points bigint, n_triangles bigint, n_outside bigint"
_EDGES_SCHEMA = "group bigint, patch bigint, radius2 double, x1 double, y1 double, x2 double, y2 double"


def alpha_shapes(points: DataFrame, alpha: float | None = None) -> DataFrame:
    """Outline each group of ``group, x, y`` using its Delaunay triangles with squared circumradius <= alpha.

    Points are deduplicated. If ``alpha`` is omitted, each group uses the smallest value at which its
    triangles cover every point and are connected through shared edges.

    Returns:
        ``group, alpha, geom, n_points, n_triangles, n_outside``, where ``n_outside`` counts points not on
        any retained triangle. ``geom`` is null if a group has fewer than three points or all are collinear.
    """
    spark = points.sparkSession
    points, n_points = materialize_and_count(
        points.select("group", "x", "y").distinct()
    )
    outline_groups = partial(
        map_whole_groups,
        keys=["group"],
        order=["x", "y"],
        work=partial(_outline_points, alpha=alpha),
        schema=f"{_OUTLINE_SCHEMA}, {_COUNTS_SCHEMA}",
        n_tasks=task_count(spark, n_points),
    )
    if n_points > get_max_task_rows(spark):
        sizes = points.groupBy("group").agg(count("*").alias("n_points"))
        metric_exprs = {"points": "sum(n_points)", "groups": "count(*)"}
        large_groups, metrics = measured(
            sizes.where(f"n_points > {get_max_task_rows(spark)}"), spill, **metric_exprs
        )
        if metrics["points"]:
            # There is at most one large group per task, which bounds the size of the per-group broadcast tables.
            large_group_points, small_group_points = (
                points.join(broadcast(large_groups), "group", how)
                for how in ("left_semi", "left_anti")
            )
            layout = SpatialBlocks.fit(
                large_group_points,
                metrics["points"],
                task_count(spark, metrics["points"]),
            )
            return outline_groups(small_group_points).unionByName(
                _outline_in_blocks(
                    large_group_points, layout, large_groups, metrics["groups"], alpha
                )
            )
    return outline_groups(points)


def _outline_points(points: pa.Table, alpha: float | None) -> Columns:
    keys, x, y = to_numpy_arrays(points, "group", "x", "y")
    unique_keys, group_idx, n_points = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    coords = to_complex_keys(x, y)
    triangles, _ = delaunay.triangulate(coords, group_idx)
    radius2 = delaunay.circumcircles(coords[triangles])[1]
    start = triangles.ravel()
    end = np.roll(triangles, -1, axis=1).ravel()
    mesh = Mesh(
        coords, group_idx, start, end, np.repeat(np.arange(len(triangles)), 3), radius2
    )
    alphas, retained, geom = mesh.outline(alpha)
    is_degenerate = np.bincount(mesh.patch_group, minlength=len(unique_keys)) == 0
    return {
        "group": unique_keys,
        "alpha": pa.array(alphas, mask=is_degenerate),
        "geom": geom.take(pa.array(np.arange(len(unique_keys)), mask=is_degenerate)),
        "n_points": n_points,
        "n_triangles": np.bincount(
            mesh.patch_group[retained], minlength=len(unique_keys)
        ),
        "n_outside": n_points
        - np.bincount(
            group_idx[np.unique(triangles[retained])], minlength=len(unique_keys)
        ),
    }


def _outline_in_blocks(
    points: DataFrame,
    layout: SpatialBlocks,
    sizes: DataFrame,
    n_groups: int,
    alpha: float | None,
) -> DataFrame:
    triangles = delaunay.triangulate_in_blocks(points, layout, n_groups)
    vertex_structs = ", ".join(
        f"(x{vertex} AS x, y{vertex} AS y)" for vertex in (1, 2, 3)
    )
    vertices = triangles.selectExpr(
        "group", "radius2", f"inline(array({vertex_structs}))"
    )
    vertices = materialize(
        vertices.groupBy("group", "x", "y")
        .agg(F.min("radius2").alias("radius2"))
        .drop("x", "y")
    )
    lower_bound = F.max("radius2") if alpha is None else lit(float(alpha))
    lower_bounds = broadcast(
        spill(vertices.groupBy("group").agg(lower_bound.alias("floor")))
    )
    merge_triangles = partial(_merge_in_chunks, get_max_task_rows(points.sparkSession))
    edges = materialize(
        map_batches(
            triangles.join(lower_bounds, "group"), merge_triangles, _EDGES_SCHEMA
        )
    )
    alphas = (
        spill(_smallest_alphas(edges, lower_bounds, layout))
        if alpha is None
        else lower_bounds.toDF("group", "alpha")
    )
    is_retained = col("radius2") <= col("alpha") * (ALPHA_SLACK if alpha is None else 1)
    retained_edges = (
        edges.join(broadcast(alphas), "group").where(is_retained).drop("alpha")
    )
    area = layout.block("x1", "y1")
    outlines = assemble_multipolygons(
        order_ring_vertices(
            _border(retained_edges, area, is_connected=alpha is None), area
        )
    )

    counts = (
        triangles.selectExpr("group", "radius2", "true AS is_triangle")
        .union(vertices.selectExpr("group", "radius2", "false AS is_triangle"))
        .join(broadcast(alphas), "group")
        .withColumn("is_kept", is_retained)
        .groupBy("group", "alpha")
        .agg(
            expr("count_if(is_triangle AND is_kept) AS n_triangles"),
            expr("count_if(NOT is_triangle AND NOT is_kept) AS n_outside"),
        )
    )
    filled_columns = {
        "geom": when(col("n_triangles") == 0, array()).otherwise(col("geom")),
        "n_triangles": coalesce("n_triangles", lit(0)),
        "n_outside": coalesce("n_outside", "n_points"),
    }
    return (
        sizes.join(spill(outlines), "group", "left")
        .join(counts, "group", "left")
        .withColumns(filled_columns)
    )


def _merge_in_chunks(
    n_points: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Apply ``_patch_boundary_edges`` to chunks about the size of a triangulation of ``n_points`` points."""
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= 2 * n_points:
            yield _patch_boundary_edges(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _patch_boundary_edges(pa.Table.from_batches(chunk))


def _patch_boundary_edges(triangles: pa.Table) -> Columns:
    """Merge adjacent triangles with ``radius2 <= floor`` into patches and return their boundary edges.

    Each patch is represented by one of its triangles.
    """
    group, triangle_id, radius2, lower_bound = to_numpy_arrays(
        triangles, "group", "triangle", "radius2", "floor"
    )
    x, y = (
        np.column_stack(
            to_numpy_arrays(triangles, *delaunay.VERTEX_COLUMNS[axis::2])
        ).ravel()
        for axis in (0, 1)
    )
    triangle_idx, vertex_idx = np.divmod(np.arange(len(x)), 3)
    vertex_id = factorize_keys(group[triangle_idx], x, y)[0]
    next_idx = 3 * triangle_idx + (vertex_idx + 1) % 3
    twin = delaunay.find_twin_edges(vertex_id, vertex_id[next_idx])
    is_retained = (radius2 <= lower_bound)[triangle_idx]
    is_interior = (twin >= 0) & is_retained & is_retained[twin]
    start = np.flatnonzero(~is_interior)
    end = next_idx[~is_interior]
    patch = label_components(
        len(group), triangle_idx[is_interior], triangle_idx[twin[is_interior]]
    )[triangle_idx[start]]
    endpoints = {"x1": x[start], "y1": y[start], "x2": x[end], "y2": y[end]}
    return {
        "group": group[patch],
        "patch": triangle_id[patch],
        "radius2": radius2[patch],
    } | endpoints


def _smallest_alphas(
    sides: DataFrame, lower_bounds: DataFrame, layout: SpatialBlocks
) -> DataFrame:
    """Return ``group, alpha`` with the smallest alpha that covers every point and leaves one connected component.

    As alpha increases, each patch adds a component and each spanning forest edge removes one.
    """
    adjacency = sides.groupBy(*_undirected_edge_key()).agg(
        F.min("patch").alias("a"),
        F.max("patch").alias("b"),
        F.max("radius2").alias("weight"),
        F.min(layout.block("x1", "y1")).cast("bigint").alias("area"),
    )
    merges = mst_merge_weights(adjacency.where("a != b")).selectExpr(
        "group", "weight AS radius2", "-1 AS change"
    )
    patches = sides.select("group", "patch", "radius2").distinct()
    events = (
        patches.selectExpr("group", "radius2", "1 AS change")
        .union(merges)
        .join(lower_bounds, "group")
    )
    levels = events.groupBy("group", greatest("radius2", "floor").alias("alpha")).agg(
        F.sum("change").alias("change")
    )
    # Count components slightly above each alpha, at the effective cutoff that includes ALPHA_SLACK.
    count_event = f"(alpha * {ALPHA_SLACK}D AS level, true AS is_count, 0L AS change)"
    events_expr = (
        f"inline(array((alpha AS level, false AS is_count, change), {count_event}))"
    )
    ordered_events = OrderedGroups.of(
        materialize(levels).selectExpr("group", "alpha", events_expr),
        ["group"],
        ["level", "is_count"],
    )
    connected = ordered_events.with_totals(pieces=col("change")).rows.where(
        "is_count AND running_pieces = 1"
    )
    return connected.groupBy("group").agg(F.min("alpha").alias("alpha"))


def _undirected_edge_key() -> list[Column]:
    """Return a grouping key that is the same for both directions of an edge."""
    endpoints = "(x1 AS x, y1 AS y), (x2 AS x, y2 AS y)"
    return [col("group"), expr(f"least({endpoints})"), expr(f"greatest({endpoints})")]


def _border(sides: DataFrame, area: Column, is_connected: bool) -> DataFrame:
    """Return the edges that belong to exactly one retained patch, labeled with their ``part`` of the outline."""
    edge_window = Window.partitionBy(*_undirected_edge_key())
    sides = sides.withColumns(
        {"a": F.min("patch").over(edge_window), "b": F.max("patch").over(edge_window)}
    )
    if is_connected:
        return sides.where("a = b").withColumn("part", col("group"))
    sides = materialize(sides)
    parts = connected_components(
        sides.where("patch = a").select("a", "b", area.alias("area"))
    )
    return sides.where("a = b").join(parts.toDF("patch", "part"), "patch")
