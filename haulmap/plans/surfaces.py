"""Interpolate farm total costs into cost surfaces and analyse the resulting rasters."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from haulmap.functions.geometry import has_finite_coordinates, with_position
from haulmap.operators.components import connected_components
from haulmap.operators.dense_variogram import dense_variogram
from haulmap.operators.grid import TILE_COLUMNS, Grid, in_own_tile, partition_by_tile
from haulmap.operators.idw import (
    Samples,
    Weighting,
    cells_near,
    interpolate_nearest,
    weighted_means,
)
from haulmap.operators.kriging import ExponentialVariogram, krige
from haulmap.operators.nearest import NeighbourIndex
from haulmap.operators.point_tree import Ellipse
from haulmap.runtime.columns import Columns
from haulmap.runtime.scratch import materialize_and_count, materialize, measured
from haulmap.runtime.tasks import task_count

# Break ties between equidistant samples by farm ID, then by point index within the farm's geometry.
SAMPLE_ORDER = ("farm_id", "member")
FINE_CELL_M = 100
DEFAULT_WEIGHTING = Weighting(area=Ellipse.circle(1000), max_points=12)


def get_plot_costs(farm_costs: DataFrame) -> DataFrame:
    """Return ``farm_id, member, x, y, value`` for each finite farm point, where ``value`` is the farm's total cost."""
    plots = farm_costs.selectExpr(
        "farm_id", "posexplode(geom) AS (member, point)", "total_cost AS value"
    )
    return plots.select("farm_id", "member", "point.x", "point.y", "value").where(
        has_finite_coordinates()
    )


def build_cost_samples(farm_costs: DataFrame) -> Samples:
    """Materialize the output of ``get_plot_costs`` with the statistics needed to build a grid over it."""
    return Samples.of(get_plot_costs(farm_costs), SAMPLE_ORDER)


def aggregate_samples_by_cell(samples: Samples, grid: Grid) -> DataFrame:
    """Return ``i, j, x, y, n_samples, mean_cost`` for every grid cell, including empty ones."""
    cell_stats = grid.with_cell(samples.rows).groupBy("i", "j")
    cell_stats = cell_stats.agg(
        count("*").alias("n_samples"), avg("value").alias("mean_cost")
    )
    return (
        grid.cells(cell_stats.sparkSession)
        .join(cell_stats, ["i", "j"], "left")
        .fillna(0, ["n_samples"])
    )


def interpolate_fine_surface(
    farm_costs: DataFrame,
    cell_m: float = FINE_CELL_M,
    weighting: Weighting = DEFAULT_WEIGHTING,
) -> DataFrame:
    """Return ``i, j, x, y, n_used, value`` for each fixed-size cell with a sample in its search area."""
    samples = materialize(get_plot_costs(farm_costs))
    cells = cells_near(samples, cell_m, weighting.area.reach)
    return interpolate_nearest(samples, SAMPLE_ORDER, cells, weighting).where(
        "n_used > 0"
    )


def compare_surfaces(old_raster: DataFrame, new_raster: DataFrame) -> DataFrame:
    """Return ``i, j, old_value, new_value, ratio`` for each cell present in either raster."""
    return (
        old_raster.selectExpr("i", "j", "value AS old_value")
        .join(new_raster.selectExpr("i", "j", "value AS new_value"), ["i", "j"], "full")
        .withColumn("ratio", try_divide("new_value", "old_value"))
    )


def build_overviews(raster: DataFrame, max_level: int) -> DataFrame:
    """Return a ``level, i, j, value`` pyramid: the raster, then its means over squares 2, 4, 8, ... cells wide."""
    raster = materialize(raster.select("i", "j", "value"))
    overviews = raster.withColumn(
        "level", explode(lit(list(range(1, max_level + 1))).cast("array<int>"))
    )
    overviews = overviews.groupBy(
        "level", expr("shiftright(i, level) AS i"), expr("shiftright(j, level) AS j")
    )
    return raster.selectExpr("0 AS level", "*").union(overviews.agg(avg("value")))


def smooth_raster(raster: DataFrame) -> DataFrame:
    """Apply a 3x3 binomial filter, ignoring missing cells, and return ``i, j, value``."""
    raster, n_cells = materialize_and_count(raster.select("i", "j", "value"))
    return (
        partition_by_tile(raster, task_count(raster.sparkSession, n_cells))
        .selectExpr(
            "*", "explode(array(-1, 0, 1)) AS di", "explode(array(-1, 0, 1)) AS dj"
        )
        .withColumn("weight", expr("(2 - abs(di)) * (2 - abs(dj))"))
        .groupBy(*TILE_COLUMNS, expr("i + di AS i"), expr("j + dj AS j"))
        .agg(
            expr("sum(weight * value) / sum(weight) AS value"),
            expr("bool_or(di = 0 AND dj = 0) AS is_cell"),
        )
        .where(col("is_cell") & in_own_tile())
        .select("i", "j", "value")
    )


def find_high_cost_zones(
    raster: DataFrame, farms: DataFrame, factor: float, cell_m: float = FINE_CELL_M
) -> DataFrame:
    """Return ``i, j, n_cells, mean_cost, max_cost, n_farms`` per zone of cells above ``factor`` times the mean.

    Zones are 4-connected components. Each is identified by its cell with the lowest j, then i.
    """
    indexed_cells = raster.select(
        "i", "j", "value", monotonically_increasing_id().alias("node")
    )
    cells, metrics = measured(indexed_cells, mean="coalesce(avg(value), 0)")
    high_cost_cells = cells.where(col("value") > factor * metrics["mean"])
    neighbour_keys = high_cost_cells.selectExpr(
        "node AS a", "inline(array((i, j), (i + 1 AS i, j), (i, j + 1 AS j)))"
    )
    edges = neighbour_keys.join(high_cost_cells, ["i", "j"]).selectExpr(
        "a", "node AS b", "j AS area"
    )
    cell_keys = floor(col("x") / cell_m).alias("i"), floor(col("y") / cell_m).alias("j")
    farm_counts = with_position(farms).groupBy(*cell_keys).count()
    zone_cells = high_cost_cells.join(connected_components(edges), "node").join(
        farm_counts, ["i", "j"], "left"
    )
    zones = zone_cells.groupBy("component").agg(
        expr("min((j, i)) AS first"),
        count("*").alias("n_cells"),
        avg("value").alias("mean_cost"),
        F.max("value").alias("max_cost"),
        coalesce(F.sum("count"), lit(0)).alias("n_farms"),
    )
    return zones.select(
        "first.i", "first.j", "n_cells", "mean_cost", "max_cost", "n_farms"
    )


def cross_validate_powers(
    farm_costs: DataFrame,
    powers: Sequence[int],
    weighting: Weighting = DEFAULT_WEIGHTING,
) -> DataFrame:
    """Return ``power, n_targets, mae, rmse, is_best`` from leave-one-farm-out cross-validation of each IDW power."""

    def predict(_, neighbours: pa.ListArray) -> Columns:
        return {
            f"by_{power}": weighted_means(neighbours, power, weighting.smoothing)
            for power in powers
        }

    samples = materialize(get_plot_costs(farm_costs))
    index = NeighbourIndex(
        samples, SAMPLE_ORDER, weighting.max_points, weighting.area, owner="farm_id"
    )
    predictions = index.summarise(
        samples.where("member = 0"),
        predict,
        ", ".join(f"by_{power} double" for power in powers),
    )
    error_structs = ", ".join(
        f"({power} AS power, by_{power} - value AS error)" for power in powers
    )
    errors = predictions.selectExpr(f"inline(array({error_structs}))").where(
        "error IS NOT NULL"
    )
    scores = errors.groupBy("power").agg(
        count("*").alias("n_targets"),
        expr("avg(abs(error)) AS mae"),
        expr("sqrt(avg(error * error)) AS rmse"),
    )
    summary = scores.agg(
        expr("collect_list(struct(*)) AS scores"),
        expr("min_by(power, (rmse, power)) AS best"),
    )
    return summary.selectExpr("inline(scores)", "best").selectExpr(
        "* EXCEPT (best)", "power = best AS is_best"
    )


def krige_costs(
    plots: DataFrame, targets: DataFrame, n_neighbours: int, lag_m: float, n_lags: int
) -> tuple[DataFrame, ExponentialVariogram]:
    """Return ``targets`` with ``n_used, value, std_error`` from ordinary kriging, and the fitted variogram.

    ``plots`` are deduplicated by position, averaging their values. The variogram is fitted to all pairs
    within ``n_lags`` lags of ``lag_m``, so neither the model nor the estimates depend on distant plots.
    """
    unique_points = materialize(
        plots.groupBy("x", "y").agg(avg("value").alias("value"))
    )
    model = ExponentialVariogram.fit(
        dense_variogram(unique_points, lag_m, n_lags), at="rms_distance_m"
    )
    return krige(unique_points, targets, model, n_neighbours), model
