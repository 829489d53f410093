"""Inverse distance weighted (IDW) interpolation of scattered samples onto a raster (Shepard, 1968)."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from haulmap.operators.far_field import COINCIDENT_TOLERANCE, BoxLayout, WeightSums
from haulmap.operators.grid import Extent, Grid
from haulmap.operators.nearest import NeighbourIndex
from haulmap.operators.point_tree import UNBOUNDED_AREA, Ellipse
from haulmap.runtime.columns import Columns, to_numpy_arrays
from haulmap.runtime.scratch import materialize_and_count, measured
from haulmap.runtime.tasks import map_batches, task_count, get_max_task_rows

# Proxy points per axis in the far-field approximation. Full matches direct summation; draft is within 0.1 percent.
FULL_PRECISION = 16
DRAFT_PRECISION = 6


@dataclass(frozen=True)
class Weighting:
    """Sample selection and weighting parameters. By default, all samples are weighted by 1 / distance squared.

    Attributes:
        power: exponent in the sample weight ``(distance ** 2 + smoothing ** 2) ** (-power / 2)``.
        smoothing: flattens the peaks at the samples.
        area: search area around each cell's centre; samples outside it are ignored.
        max_points: maximum number of nearest samples to use; 0 means no limit.
        min_points: a cell with fewer samples, or none, gets ``nodata``.
        nodata: fill value for cells without enough samples.
    """

    power: float = 2.0
    smoothing: float = 0.0
    area: Ellipse = UNBOUNDED_AREA
    max_points: int = 0
    min_points: int = 0
    nodata: float = 0.0

    def __post_init__(self):
        if (
            not self.power > 0
            or min(self.smoothing, self.max_points, self.min_points) < 0
        ):
            raise ValueError(
                "power must be positive, and smoothing and the point limits not negative"
            )


@dataclass(frozen=True)
class Samples:
    """Materialized rows of finite ``x, y, value``. ``order`` lists the columns that break distance ties."""

    rows: DataFrame
    order: tuple[str, ...]
    count: int
    extent: Extent
    lowest: float
    highest: float

    @classmethod
    def of(cls, rows: DataFrame, order: Sequence[str]) -> "Samples":
        """Materialize ``rows``, which must not be empty, and compute their count, extent and value range."""
        extent_aggs = {
            f"{axis}{agg}": f"{agg}({axis})" for agg in ("min", "max") for axis in "xy"
        }
        rows, stats = measured(
            rows,
            count="count(*)",
            lowest="min(value)",
            highest="max(value)",
            **extent_aggs,
        )
        if not stats["count"]:
            raise ValueError("there are no samples to lay a raster over")
        return cls(
            rows,
            tuple(order),
            extent=Extent(*(stats.pop(name) for name in extent_aggs)),
            **stats,
        )

    def clamp(self, value: Column | str) -> Column:
        """Clamp ``value`` to the range of the sample values."""
        return least(greatest(value, lit(self.lowest)), lit(self.highest))


def interpolate(
    samples: Samples,
    grid: Grid,
    weighting: Weighting = Weighting(),
    precision: int = FULL_PRECISION,
) -> DataFrame:
    """Return ``i, j, x, y, n_used, value`` per cell. A cell with samples at its centre gets their unweighted mean."""
    if weighting.max_points:
        cells = interpolate_nearest(
            samples.rows,
            samples.order,
            grid.cells(samples.rows.sparkSession),
            weighting,
        )
    elif weighting.area != UNBOUNDED_AREA:
        cells = _interpolate_in_search_area(samples, grid, weighting)
    else:
        cells = _interpolate_global(samples, grid, weighting, precision)
    has_min_points = col("n_used") >= max(1, weighting.min_points)
    return cells.withColumn(
        "value", when(has_min_points, col("value")).otherwise(float(weighting.nodata))
    )


def interpolate_nearest(
    samples: DataFrame, order: Sequence[str], queries: DataFrame, weighting: Weighting
) -> DataFrame:
    """Interpolate at each ``x, y`` in ``queries`` from the nearest samples, adding ``n_used`` and ``value``."""

    def interpolate_batch(_, neighbours: pa.ListArray) -> Columns:
        value = weighted_means(neighbours, weighting.power, weighting.smoothing)
        return {"n_used": neighbours.value_lengths(), "value": value}

    index = NeighbourIndex(
        samples.select("x", "y", *order, "value"),
        order,
        weighting.max_points,
        weighting.area,
    )
    return index.summarise(queries, interpolate_batch, "n_used int, value double")


def weighted_means(
    neighbours: pa.ListArray, power: float, smoothing: float = 0.0
) -> pa.Array:
    """Return the weighted mean ``value`` of each neighbour list (sorted nearest first), or null if it is empty."""
    sizes = neighbours.value_lengths().to_numpy()
    flattened = neighbours.flatten()
    distance2 = flattened.field("distance2").to_numpy() + smoothing**2
    value = flattened.field("value").to_numpy()
    query = np.repeat(np.arange(len(sizes)), sizes)
    nearest = np.repeat(np.cumsum(sizes) - sizes, sizes)
    decay = (distance2[nearest] / np.maximum(distance2, COINCIDENT_TOLERANCE)) ** (
        power / 2
    )
    weight = np.where(
        distance2[nearest] < COINCIDENT_TOLERANCE,
        distance2 < COINCIDENT_TOLERANCE,
        decay,
    )
    # Sum differences from the nearest value so the result is exact when all neighbours have the same value.
    means = np.zeros(len(sizes))
    means[query] = value[nearest]
    means += np.bincount(
        query,
        weight / np.bincount(query, weight)[query] * (value - value[nearest]),
        len(sizes),
    )
    return pa.array(means, mask=sizes == 0)


def cells_near(points: DataFrame, cell_size: float, reach: float) -> DataFrame:
    """Return ``i, j, x, y`` for origin-aligned square cells, covering all centres within ``reach`` of a point.

    Only tiles around the points are generated, so empty areas add no cost regardless of the region's size.
    """
    width = math.ceil(reach / cell_size)
    tiles = points.selectExpr(
        *(f"floor({axis} / {width * cell_size}D) AS {axis}" for axis in "xy")
    ).distinct()
    tiles = tiles.selectExpr(
        *(f"explode(sequence({axis} - 1, {axis} + 1)) AS {axis}" for axis in "xy")
    ).distinct()
    tiles, n_tiles = materialize_and_count(tiles)
    tiles = tiles.repartition(
        task_count(points.sparkSession, n_tiles * width * width), "x", "y"
    )
    index_exprs = (
        f"explode(sequence({axis} * {width}, {axis} * {width} + {width - 1}))"
        for axis in "xy"
    )
    cells = tiles.selectExpr(
        *(f"{expr} AS {index}" for expr, index in zip(index_exprs, "ij"))
    )
    return cells.selectExpr(
        "i", "j", f"(i + 0.5D) * {cell_size}D AS x", f"(j + 0.5D) * {cell_size}D AS y"
    )


def _leaf_box_size(precision: int, samples_per_cell: float) -> float:
    """Return the side length of the leaf boxes, in cells.

    A box with as many cells as proxy points balances near-field and far-field work. Dense inputs use smaller boxes,
    with four samples per proxy point, so each sample is evaluated directly against fewer cells. Draft precision
    skips this adjustment because its results depend on the box size.
    """
    if precision < FULL_PRECISION:
        return precision
    return min(precision, max(2, 2 * precision / math.sqrt(samples_per_cell)))


def _interpolate_global(
    samples: Samples, grid: Grid, weighting: Weighting, precision: int
) -> DataFrame:
    """Interpolate from all samples: compute partial sums per spatial partition, then merge them by grid row."""
    box_cells = _leaf_box_size(precision, samples.count / (grid.nx * grid.ny))
    boxes = BoxLayout(
        box_cells * max(grid.width / grid.nx, grid.height / grid.ny),
        grid.extent,
        samples.extent,
    )
    (xs, ys), min_value = grid.axes(), samples.lowest

    def sum_weights(
        band: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        sums = WeightSums(
            xs, ys[band], boxes, precision, weighting.power, weighting.smoothing
        )
        for batch in batches:
            x, y, value = to_numpy_arrays(batch, "x", "y", "value")
            sums.add(x, y, value - min_value)
        sums.finish()
        rows = np.concatenate([sums.weighted, sums.coincident], axis=2)
        yield {"j": band, "sums": [row.tobytes() for row in rows]}

    def merge_partial_sums(key: tuple, partial_sums: pa.Table) -> pa.Table:
        sums = sum(
            np.frombuffer(blob.as_buffer()) for blob in partial_sums["sums"]
        ).reshape(len(xs), 2, 2)
        weight, weighted_sum = np.where(sums[:, 1, :1] > 0, sums[:, 1], sums[:, 0]).T
        i = np.arange(len(xs), dtype=np.int32)
        return pa.table(
            {
                "i": i,
                "j": np.full_like(i, key[0].as_py()),
                "value": min_value + weighted_sum / weight,
            }
        )

    spark = samples.rows.sparkSession
    # Each task streams its samples and holds only one band of the grid, so a few tasks per core are enough.
    n_tasks = min(
        task_count(spark, samples.count + grid.nx * grid.ny),
        4 * spark.sparkContext.defaultParallelism,
    )
    strip = floor((col("x") - boxes.x0) / (4 * boxes.side))
    partitioned = (
        samples.rows.select("x", "y", "value", xxhash64(*samples.order).alias("salt"))
        .repartitionByRange(n_tasks, strip, "y", "salt")
        .drop("salt")
        .sortWithinPartitions(strip, "y")
    )
    n_bands = min(
        grid.ny, math.ceil(grid.nx * grid.ny / (2 * get_max_task_rows(spark)))
    )
    bands = np.array_split(np.arange(grid.ny), n_bands)
    cells = (
        reduce(
            DataFrame.union,
            (
                map_batches(partitioned, partial(sum_weights, b), "j int, sums binary")
                for b in bands
            ),
        )
        .groupBy("j")
        .applyInArrow(merge_partial_sums, "i int, j int, value double")
        .select(
            "i",
            "j",
            lit(samples.count).alias("n_used"),
            samples.clamp("value").alias("value"),
        )
    )
    return grid.with_centres(cells)


def _interpolate_in_search_area(
    samples: Samples, grid: Grid, weighting: Weighting
) -> DataFrame:
    """Interpolate by exploding each sample position to nearby cells, aggregating map-side before the shuffle."""
    points = samples.rows.groupBy("x", "y").agg(
        F.count("*").alias("n"), F.sum("value").alias("z")
    )
    x = col("x")
    y = col("y")
    radius = weighting.area.reach
    low = grid.position(x - radius, y - radius)
    high = grid.position(x + radius, y + radius)
    for index, first, last, size in zip("ij", low, high, (grid.nx, grid.ny)):
        first, last = (
            least(greatest(bound, lit(0)), lit(size - 1)).cast("int")
            for bound in (first, last)
        )
        points = points.withColumn(index, explode(sequence(first, last)))
    centre_x, centre_y = grid.centre(col("i"), col("j"))
    pairs = points.withColumns({"dx": x - centre_x, "dy": y - centre_y})
    pairs = pairs.where(weighting.area.contains(col("dx"), col("dy")))
    pairs = pairs.selectExpr(
        "*", f"dx * dx + dy * dy + {weighting.smoothing**2}D AS d2"
    )
    weights = (
        f"double(d2 < {COINCIDENT_TOLERANCE})",
        f"pow(greatest(d2, {COINCIDENT_TOLERANCE}), {-weighting.power / 2}D)",
    )
    means = (
        F.expr(f"try_divide(sum({weight} * z), sum({weight} * n))")
        for weight in weights
    )
    cells = pairs.groupBy("i", "j").agg(
        F.sum("n").alias("n_used"), coalesce(*means).alias("value")
    )
    return (
        grid.cells(points.sparkSession)
        .join(cells, ["i", "j"], "left")
        .fillna(0, ["n_used"])
    )
