"""A regular raster grid over a rectangular extent."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, floor, greatest, least, lit, when

from haulmap.runtime.scratch import spill
from haulmap.runtime.tasks import task_count

TILE_COLUMNS = ("tile_i", "tile_j")
WORK_TILE_CELLS = 64


def partition_by_tile(
    raster: DataFrame, n_tasks: int, tile_cells: int = WORK_TILE_CELLS
) -> DataFrame:
    """Repartition the cells ``i, j`` by ``tile_i, tile_j``, replicating a one-cell halo around each tile.

    Neighbourhood operations grouped by tile then need no further shuffle.
    """
    for index in "ij":
        tiles_expr = f"sequence(floor(({index} - 1) / {tile_cells}), floor(({index} + 1) / {tile_cells}))"
        raster = raster.withColumn(f"tile_{index}", explode(expr(tiles_expr)))
    return raster.repartition(n_tasks, *TILE_COLUMNS)


def in_own_tile(tile_cells: int = WORK_TILE_CELLS) -> Column:
    """Return a predicate that excludes the halo cells added by ``partition_by_tile``."""
    return expr(
        f"floor(i / {tile_cells}) = tile_i AND floor(j / {tile_cells}) = tile_j"
    )


@dataclass(frozen=True)
class Extent:
    """An axis-aligned bounding box."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float


@dataclass(frozen=True)
class Grid:
    """A grid of ``nx`` by ``ny`` equally sized cells, with cell ``(0, 0)`` at the minimum x and y."""

    extent: Extent
    nx: int = 256
    ny: int = 256

    def __post_init__(self):
        if self.nx < 1 or self.ny < 1:
            raise ValueError(
                f"a raster needs at least one cell, not {self.nx} by {self.ny}"
            )
        if not (self.width > 0 and self.height > 0):
            raise ValueError(f"a raster needs an extent with area, not {self.extent}")

    @property
    def width(self) -> float:
        """The size of the whole grid along x."""
        return self.extent.xmax - self.extent.xmin

    @property
    def height(self) -> float:
        """The size of the whole grid along y."""
        return self.extent.ymax - self.extent.ymin

    def centre(self, i, j):
        """Return the ``x`` and ``y`` of a cell's centre. Accepts Spark columns or NumPy arrays."""
        return (
            self.extent.xmin + (i + 0.5) * self.width / self.nx,
            self.extent.ymin + (j + 0.5) * self.height / self.ny,
        )

    def axes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell centre coordinates: x for each column and y for each row."""
        return self.centre(np.arange(self.nx), np.arange(self.ny))

    def position(self, x: Column, y: Column) -> tuple[Column, Column]:
        """Convert a point to fractional cell coordinates relative to the grid's lower left corner."""
        return (x - self.extent.xmin) * self.nx / self.width, (
            y - self.extent.ymin
        ) * self.ny / self.height

    def with_centres(self, cells: DataFrame) -> DataFrame:
        """Add the cell centre columns ``x`` and ``y`` to ``cells``, after ``i`` and ``j``."""
        x, y = self.centre(col("i"), col("j"))
        return cells.select(
            "i", "j", x.alias("x"), y.alias("y"), *cells.drop("i", "j").columns
        )

    def cells(self, spark: SparkSession) -> DataFrame:
        """Return ``i, j, x, y`` for every cell."""
        cell_ids = spark.range(
            0, self.nx * self.ny, numPartitions=task_count(spark, self.nx * self.ny)
        )
        return self.with_centres(
            cell_ids.selectExpr(
                f"int(id % {self.nx}) AS i", f"int(id DIV {self.nx}) AS j"
            )
        )

    def with_cell(self, points: DataFrame) -> DataFrame:
        """Add ``i`` and ``j`` to points inside the grid. Boundary points go to the higher-index cell, if any."""
        u, v = self.position(col("x"), col("y"))
        i = least(floor(u), lit(self.nx - 1))
        j = least(floor(v), lit(self.ny - 1))
        return points.withColumns({"i": i.cast("int"), "j": j.cast("int")})

    def sample(
        self, raster: DataFrame, points: DataFrame, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the bilinear interpolation of the raster's ``i, j, value`` at each point's ``x, y``.

        Points between the outermost centres and the border are clamped to those centres. Points outside get null.
        """
        last_i, last_j = self.nx - 1, self.ny - 1
        corners = raster.selectExpr(
            "i", "j", "value", "explode(array(0, 1, 2, 3)) AS corner"
        )
        stencils = corners.groupBy(
            expr("i - corner % 2 AS _i"), expr("j - corner DIV 2 AS _j")
        )
        stencils = stencils.agg(
            *(expr(f"sum(if(corner = {c}, value, 0)) AS _v{c}") for c in range(4))
        )

        x, y, extent = col("x"), col("y"), self.extent
        in_bounds = x.between(extent.xmin, extent.xmax) & y.between(
            extent.ymin, extent.ymax
        )
        u, v = (
            when(in_bounds, least(greatest(coord - 0.5, lit(0)), lit(last_idx)))
            for coord, last_idx in zip(self.position(x, y), (last_i, last_j))
        )
        indexed_points = points.withColumns(
            {"_i": floor(u), "_j": floor(v), "_s": u % 1, "_t": v % 1}
        )
        bilinear_expr = (
            "(1 - _t) * ((1 - _s) * _v0 + _s * _v1) + _t * ((1 - _s) * _v2 + _s * _v3)"
        )
        return indexed_points.join(spill(stencils), ["_i", "_j"], "left").select(
            *points.columns, expr(bilinear_expr).alias(output_col)
        )
