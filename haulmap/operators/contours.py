"""Contour lines and filled bands of a sparse raster, using marching squares written as column expressions.

The raster has columns ``i, j, value``. Cell ``(i, j)`` is centered at ``(i + 0.5, j + 0.5)`` times the cell size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from haulmap.operators.grid import (
    TILE_COLUMNS,
    WORK_TILE_CELLS,
    in_own_tile,
    partition_by_tile,
)
from haulmap.operators.rings import EDGE_COLUMNS, polygonize
from haulmap.runtime.scratch import materialize_and_count
from haulmap.runtime.tasks import task_count

# The corners of a square, counter-clockwise. Edge k runs from corner k to the next one.
_CORNER_OFFSETS = ((0, 0), (1, 0), (1, 1), (0, 1))


def contour_segments(raster: DataFrame, cell_size: float, interval: int) -> DataFrame:
    """Return segments ``level, x1, y1, x2, y2`` at every multiple of ``interval``, with higher values on the left."""
    squares, _ = _build_squares(raster, cell_size, WORK_TILE_CELLS)
    segments = _with_segments(squares, interval)
    return segments.selectExpr(f"step * {interval} AS level", "p.*", "q.*").toDF(
        "level", *EDGE_COLUMNS
    )


def filled_bands(
    raster: DataFrame, cell_size: float, interval: int, tile_cells: int
) -> DataFrame:
    """Return ``band, tile_i, tile_j, geom`` for regions with values from ``band * interval`` up to the next multiple.

    Bands are clipped to tiles ``tile_cells`` wide, which bounds the size of each geometry.
    They follow the contour lines, so together they cover all squares without gaps or overlaps.
    """
    squares, n_tasks = _build_squares(raster, cell_size, tile_cells)
    adjacent_bands = (
        "inline(array((step AS band, p, q), (step - 1 AS band, q AS p, p AS q)))"
    )
    contour_edges = _with_segments(squares, interval).selectExpr(
        *TILE_COLUMNS, adjacent_bands
    )

    edge_structs = ", ".join(
        f"(corner[{k}] AS p, corner[{(k + 1) % 4}] AS q)" for k in range(4)
    )
    perimeter = _drop_opposing_edges(
        squares.selectExpr(*TILE_COLUMNS, f"inline(array({edge_structs}))")
    )
    bands = f"explode(sequence(floor(p.value / {interval}), floor(q.value / {interval}))) AS band"

    def clip_endpoint(endpoint: str, other: str) -> str:
        lower = f"band * {interval}"
        upper = f"(band + 1) * {interval}"
        return f"""CASE WHEN {endpoint}.value < {lower} THEN {_crossing_expr(other, endpoint, lower)}
            WHEN {endpoint}.value >= {upper} THEN {_crossing_expr(endpoint, other, upper)}
            ELSE ({endpoint}.x AS x, {endpoint}.y AS y) END AS {endpoint}"""

    perimeter_edges = perimeter.selectExpr("*", bands).selectExpr(
        *TILE_COLUMNS, "band", clip_endpoint("p", "q"), clip_endpoint("q", "p")
    )
    boundary = _drop_opposing_edges(
        contour_edges.union(perimeter_edges)
        .where("p != q")
        .repartition(n_tasks, *TILE_COLUMNS)
    )
    boundary = boundary.select("band", *TILE_COLUMNS, "p.*", "q.*").toDF(
        "band", *TILE_COLUMNS, *EDGE_COLUMNS
    )
    return polygonize(boundary, ["band", *TILE_COLUMNS], n_tasks)


def _build_squares(
    raster: DataFrame, cell_size: float, tile_cells: int
) -> tuple[DataFrame, int]:
    """Return the squares whose four cells all exist, and the number of tasks.

    Each row has the tile and ``i, j`` of the lower-left cell, and four ``corner`` structs. Each task holds whole
    tiles and a bounded number of squares.
    """
    raster, n_cells = materialize_and_count(raster.select("i", "j", "value"))
    n_tasks = task_count(raster.sparkSession, n_cells)
    corner_assignments = ", ".join(
        f"(i - {di} AS i, j - {dj} AS j, {k} AS k)"
        for k, (di, dj) in enumerate(_CORNER_OFFSETS)
    )
    corner_values = [expr(f"max(if(k = {k}, value, NULL)) AS v{k}") for k in range(4)]
    cells = partition_by_tile(raster, n_tasks, tile_cells).selectExpr(
        *TILE_COLUMNS, f"inline(array({corner_assignments}))", "value"
    )
    squares = (
        cells.where(in_own_tile(tile_cells))
        .groupBy(*TILE_COLUMNS, "i", "j")
        .agg(*corner_values)
        .dropna()
    )
    corners = ", ".join(
        f"((i + {di}.5D) * {cell_size}D AS x, (j + {dj}.5D) * {cell_size}D AS y, v{k} AS value)"
        for k, (di, dj) in enumerate(_CORNER_OFFSETS)
    )
    return (
        squares.selectExpr(*TILE_COLUMNS, "i", "j", f"array({corners}) AS corner"),
        n_tasks,
    )


def _with_segments(squares: DataFrame, interval: int) -> DataFrame:
    """Explode squares into one row per contour segment from ``p`` to ``q`` at level ``step * interval``.

    A segment starts on an edge that falls through the level and ends on the next edge that rises
    through it. In a saddle whose mean is below the level, it ends on the previous edge instead.
    """
    min_step, max_step = (
        f"floor(array_{agg_func}(corner.value) / {interval})"
        for agg_func in ("min", "max")
    )
    level = f"step * {interval}"
    crossed_squares = squares.where(f"{min_step} < {max_step}").selectExpr(
        "*", f"explode(sequence({min_step} + 1, {max_step})) AS step"
    )

    def at_or_above(offset: int) -> str:
        return f"corner[(k + {offset}) % 4].value >= {level}"

    falling_edges = crossed_squares.selectExpr(
        "*", "explode(array(0, 1, 2, 3)) AS k"
    ).where(f"{at_or_above(0)} AND NOT {at_or_above(1)}")
    mean = "(corner[0].value + corner[1].value + corner[3].value + corner[2].value) / 4"
    rising_edge = f"k + CASE WHEN {at_or_above(2)} AND ({at_or_above(3)} OR {mean} >= {level}) THEN 1 WHEN {at_or_above(3)} THEN 2 ELSE 3 END"
    return falling_edges.selectExpr("*", f"{rising_edge} AS r").selectExpr(
        "* EXCEPT (corner, k, r)",
        f"{_crossing_expr('corner[k]', 'corner[(k + 1) % 4]', level)} AS p",
        f"{_crossing_expr('corner[(r + 1) % 4]', 'corner[r % 4]', level)} AS q",
    )


def _crossing_expr(high: str, low: str, level: str) -> str:
    """Build SQL for a level crossing, interpolated from the high corner so adjacent squares get identical points."""
    fraction = f"(({high}.value - {level}) / ({high}.value - {low}.value))"
    x, y = (
        f"{high}.{axis} + ({low}.{axis} - {high}.{axis}) * {fraction} AS {axis}"
        for axis in "xy"
    )
    return f"({x}, {y})"


def _drop_opposing_edges(edges: DataFrame) -> DataFrame:
    """Cancel edges from ``p`` to ``q`` against reversed edges that match on all other columns."""
    keys = edges.drop("p", "q").columns
    undirected = edges.groupBy(
        *keys, least("p", "q").alias("low"), greatest("p", "q").alias("high")
    )
    undirected = undirected.agg(expr("sum(if(p < q, 1, -1)) AS net")).where("net != 0")
    return undirected.selectExpr(
        *keys, "if(net > 0, low, high) AS p", "if(net > 0, high, low) AS q"
    )
