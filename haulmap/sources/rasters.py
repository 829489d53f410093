"""Rasters as tables of georeferenced tiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from haulmap.functions.geometry import DEFAULT_SRID

TILE_CELLS = 256


def pack_tiles(
    cells: DataFrame,
    cell_width: Column | float,
    cell_height: Column | float,
    origin: tuple[float, float] = (0.0, 0.0),
    srid: int = DEFAULT_SRID,
    nodata: float | None = None,
) -> DataFrame:
    """Pack ``i, j, value`` cells into square tiles. Any other columns of ``cells`` identify the raster.

    ``origin`` is the lower-left corner of cell ``(0, 0)``. Each tile stores its own origin, the cell
    size, ``srid``, the optional ``nodata`` value, and ``values``: its cells in row-major order
    starting from the lowest y, with null for missing cells.
    """
    raster_keys = cells.drop("i", "j", "value").columns
    size = TILE_CELLS
    rows = cells.groupBy(*raster_keys, expr(f"floor(i / {size}) AS tile_i"), "j")
    rows = rows.agg(
        expr(
            f"sort_array(collect_list((int(pmod(i, {size})) AS at, array(value) AS run))) AS runs"
        )
    )
    tiles = rows.groupBy(*raster_keys, "tile_i", expr(f"floor(j / {size}) AS tile_j"))
    row_sql = (
        f"(int(pmod(j, {size})) * {size} AS at, {_build_dense_array_sql(size)} AS run)"
    )
    tiles = tiles.agg(expr(f"sort_array(collect_list({row_sql})) AS runs"))
    width = lit(cell_width).cast("double")
    height = lit(cell_height).cast("double")
    return tiles.select(
        *raster_keys,
        "tile_i",
        "tile_j",
        (origin[0] + col("tile_i") * size * width).alias("origin_x"),
        (origin[1] + col("tile_j") * size * height).alias("origin_y"),
        width.alias("cell_width"),
        height.alias("cell_height"),
        lit(srid).alias("srid"),
        lit(nodata).cast("double").alias("nodata"),
        expr(_build_dense_array_sql(size * size)).alias("values"),
    )


def unpack_tiles(tiles: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode tiles into one ``*keep_cols, i, j, x, y, value`` row per non-null cell, with its centre as ``x, y``."""
    size = TILE_CELLS
    cells = tiles.selectExpr(
        "* EXCEPT (values)", "posexplode(values) AS (at, value)"
    ).where("value IS NOT NULL")
    return cells.selectExpr(
        *keep_cols,
        f"tile_i * {size} + at % {size} AS i",
        f"tile_j * {size} + at DIV {size} AS j",
        f"origin_x + (at % {size} + 0.5D) * cell_width AS x",
        f"origin_y + (at DIV {size} + 0.5D) * cell_height AS y",
        "value",
    )


def _build_dense_array_sql(length: int) -> str:
    """Build SQL that places the sorted ``runs`` at their offsets in a null-padded array of size ``length``."""
    previous_end = "if(n = 0, 0, runs[n - 1].at + size(runs[n - 1].run))"
    gap_filled = f"flatten(transform(runs, (r, n) -> concat(array_repeat(double(NULL), r.at - {previous_end}), r.run)))"
    return f"slice(concat({gap_filled}, array_repeat(double(NULL), {length})), 1, {length})"
