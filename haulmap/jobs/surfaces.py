"""Jobs that interpolate farm costs onto raster surfaces and derive map layers from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, count, expr, lit

from haulmap.functions.geometry import has_finite_coordinates, with_srid
from haulmap.functions.polygons import area
from haulmap.functions.wkt import multipolygon_to_wkt
from haulmap.operators.contours import contour_segments, filled_bands
from haulmap.operators.grid import Grid
from haulmap.operators.idw import DRAFT_PRECISION, Samples, Weighting, interpolate
from haulmap.operators.kriging import empirical_variogram
from haulmap.operators.point_tree import UNBOUNDED_AREA, Ellipse
from haulmap.plans import surfaces
from haulmap.plans.chain import SupplyChain
from haulmap.plans.edge_costs import apply_edge_updates
from haulmap.plans.sites import get_submission_points
from haulmap.plans.surfaces import FINE_CELL_M
from haulmap.runtime.scratch import spill
from haulmap.sources.rasters import pack_tiles
from haulmap.sources.tables import Inputs, Outputs


def surface_grid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raster grid over the farm cost samples and report the sample count for each cell."""
    samples = _load_cost_samples(spark, data_dir)
    return surfaces.aggregate_samples_by_cell(samples, Grid(samples.extent))


def idw_neighbourhood_surface(
    spark: SparkSession,
    data_dir: str,
    power: float = 2.0,
    smoothing: float = 50.0,
    radius1: float = 1200.0,
    radius2: float = 600.0,
    angle: float = 30.0,
    max_points: int = 16,
    min_points: int = 3,
    nodata: float = 0.0,
) -> DataFrame:
    """Interpolate the raster by IDW with a rotated search ellipse per cell. Zero radii or limits mean unbounded."""
    search_area = (
        Ellipse(radius1, radius2, angle) if radius1 or radius2 else UNBOUNDED_AREA
    )
    weighting = Weighting(power, smoothing, search_area, max_points, min_points, nodata)
    samples = _load_cost_samples(spark, data_dir)
    return interpolate(samples, Grid(samples.extent), weighting).withColumn(
        "n_used", col("n_used").cast("int")
    )


def idw_radius_surface(
    spark: SparkSession,
    data_dir: str,
    radius1: float = 1200.0,
    radius2: float = 600.0,
    angle: float = 0.0,
) -> DataFrame:
    """Interpolate the raster by IDW from all samples in each cell's search ellipse; cells with no samples get 0."""
    samples = _load_cost_samples(spark, data_dir)
    return interpolate(
        samples, Grid(samples.extent), Weighting(area=Ellipse(radius1, radius2, angle))
    )


def cost_surface_approx(
    spark: SparkSession, data_dir: str, size: int = 512
) -> DataFrame:
    """Interpolate a finer raster from all farms by approximate IDW, trading an error well under 1% for speed."""
    samples = _load_cost_samples(spark, data_dir)
    return interpolate(
        samples, Grid(samples.extent, size, size), precision=DRAFT_PRECISION
    ).drop("n_used")


def surface_values_at_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of each submitted site by sampling the raster instead of computing a route."""
    samples = _load_cost_samples(spark, data_dir)
    grid = Grid(samples.extent)
    points = get_submission_points(Inputs(spark, data_dir).feed("site_submissions"))
    return grid.sample(interpolate(samples, grid), points, "estimated_cost").drop(
        "x", "y"
    )


def kriged_cost_surface(
    spark: SparkSession,
    data_dir: str,
    n_neighbours: int = 16,
    lag_m: float = 100.0,
    n_lags: int = 10,
) -> DataFrame:
    """Fit a variogram and krige farm costs; return estimates clamped to the sample range, with standard errors."""
    samples = _load_cost_samples(spark, data_dir)
    cells, _ = surfaces.krige_costs(
        samples.rows, Grid(samples.extent).cells(spark), n_neighbours, lag_m, n_lags
    )
    return cells.withColumn("value", samples.clamp("value"))


def fine_cost_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate 100 metre cells from nearby farms, so the resolution is independent of the region's size."""
    return _build_fine_surface(spark, data_dir).drop("x", "y")


def surface_tile_pyramid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, top_level: int = 4
) -> DataFrame:
    """Write the fine raster and its overviews as a tile pyramid for map viewers; return one summary row per tile."""
    cell_m = F.pow(lit(2), "level") * FINE_CELL_M
    tiles = pack_tiles(
        surfaces.build_overviews(_build_fine_surface(spark, data_dir), top_level),
        cell_m,
        cell_m,
    )
    written_tiles = Outputs(spark, out_dir).replace("surface_tiles", tiles, ["level"])
    return written_tiles.withColumn("values", array_compact("values")).selectExpr(
        "level",
        "tile_i",
        "tile_j",
        "cell_width AS cell_m",
        "origin_x",
        "origin_y",
        "size(values) AS n_cells",
        "array_min(values) AS min_value",
        "aggregate(values, 0D, (total, value) -> total + value) / size(values) AS mean_value",
        "array_max(values) AS max_value",
    )


def cost_surface_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shipping cost surfaces before and after applying all edge cost updates."""
    chain = SupplyChain.read(spark, data_dir)
    updated_edges = apply_edge_updates(
        chain.edges, Inputs(spark, data_dir).feed("edge_cost_updates")
    )
    routes = spill(chain.routes_by_scenario(chain.edges, updated_edges))
    scenarios = (
        chain.with_routes(routes.where(col("scenario") == scenario_id))
        for scenario_id in (0, 1)
    )
    return surfaces.compare_surfaces(
        *(surfaces.interpolate_fine_surface(s.farm_costs) for s in scenarios)
    )


def surface_contours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, interval: int = 100
) -> DataFrame:
    """Write the fine raster's cost contours; return the segment count and total length per level."""
    # Round to six decimals so floating-point noise does not create spurious contours in flat areas.
    raster = _build_fine_surface(spark, data_dir).withColumn(
        "value", F.round("value", 6)
    )
    segments = Outputs(spark, out_dir).replace(
        "contours", with_srid(contour_segments(raster, FINE_CELL_M, interval))
    )
    return segments.groupBy("level").agg(
        count("*").alias("n_segments"), expr("sum(hypot(x2 - x1, y2 - y1)) AS length_m")
    )


def cost_band_polygons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: int = 100,
    tile_cells: int = 128,
) -> DataFrame:
    """Write the smoothed fine raster as filled contour polygons, one layer per cost band, split into map tiles."""
    bands = filled_bands(
        surfaces.smooth_raster(_build_fine_surface(spark, data_dir)),
        FINE_CELL_M,
        interval,
        tile_cells,
    )
    bounds = {
        "cost_from": col("band") * float(interval),
        "cost_to": (col("band") + 1) * float(interval),
    }
    geom_cols = {
        "n_parts": F.size("geom"),
        "area_m2": area(),
        "wkt": multipolygon_to_wkt(),
    }
    layers = with_srid(bands.withColumns(bounds | geom_cols)).select(
        "band", *bounds, "tile_i", "tile_j", *geom_cols, "srid"
    )
    return Outputs(spark, out_dir).replace("cost_bands", layers, ["band"])


def high_cost_zones(
    spark: SparkSession, data_dir: str, factor: float = 1.1
) -> DataFrame:
    """Find connected regions where the shipping cost exceeds ``factor`` times the average."""
    chain = SupplyChain.read(spark, data_dir)
    return surfaces.find_high_cost_zones(
        surfaces.interpolate_fine_surface(chain.farm_costs), chain.farms, factor
    )


def idw_power_selection(
    spark: SparkSession, data_dir: str, powers: Sequence[int] = (1, 2, 3, 4)
) -> DataFrame:
    """Select the IDW power by cross-validation, predicting each farm's total cost from its neighbours."""
    return surfaces.cross_validate_powers(
        SupplyChain.read(spark, data_dir).farm_costs, powers
    )


def cost_variogram(
    spark: SparkSession, data_dir: str, lag_m: float = 200.0, n_lags: int = 10
) -> DataFrame:
    """Compute the empirical variogram of total cost at the farm nodes, to help choose a search radius."""
    vertices = Inputs(spark, data_dir)["road_vertices"].where(has_finite_coordinates())
    costs = (
        SupplyChain.read(spark, data_dir)
        .find_routes()
        .selectExpr("farm_node AS vertex_id", "total_cost AS value")
    )
    return empirical_variogram(costs.join(vertices, "vertex_id"), lag_m, n_lags)


def _load_cost_samples(spark: SparkSession, data_dir: str) -> Samples:
    return surfaces.build_cost_samples(SupplyChain.read(spark, data_dir).farm_costs)


def _build_fine_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    return surfaces.interpolate_fine_surface(
        SupplyChain.read(spark, data_dir).farm_costs
    )
