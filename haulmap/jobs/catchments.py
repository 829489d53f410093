"""Jobs that analyse hub catchments, the areas covered by each hub's farms."""

from pyspark.sql import DataFrame, SparkSession

from haulmap.functions.polygons import area, vertex_count
from haulmap.functions.wkt import multipolygon_to_wkt
from haulmap.operators.thinning import simplify_geometry
from haulmap.plans import catchments
from haulmap.plans.chain import SupplyChain
from haulmap.plans.sites import get_submission_points
from haulmap.plans.surfaces import interpolate_fine_surface
from haulmap.sources.tables import Inputs


def catchment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hubs that serve farms and whether each has enough non-collinear points to form a polygon."""
    return catchments.outline_status(SupplyChain.read(spark, data_dir).assignments)


def catchment_fixed_alpha(
    spark: SparkSession, data_dir: str, alpha_m2: float = 60_000.0
) -> DataFrame:
    """Build all catchments with the same alpha so they are comparable; they may have holes and multiple parts."""
    polygons = catchments.outline_hubs(
        SupplyChain.read(spark, data_dir).assignments, alpha_m2
    )
    metrics = catchments.with_area_and_perimeter(
        polygons.where("geom IS NOT NULL")
    ).withColumn("wkt", multipolygon_to_wkt())
    return metrics.selectExpr(
        "hub_node",
        "n_triangles",
        "bigint(size(geom)) AS n_parts",
        "n_outside",
        "area_m2",
        "perimeter_m",
        "wkt",
    )


def catchment_convex_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each hub's maximum extent as the convex hull of all its farms' plots."""
    return catchments.plot_hulls(SupplyChain.read(spark, data_dir).assignments)


def catchment_overlaps(
    spark: SparkSession, data_dir: str, min_overlap_m2: float = 1.0
) -> DataFrame:
    """Find pairs of hubs with overlapping catchments and the area of each overlap."""
    return catchments.overlapping_catchments(
        _build_catchment_polygons(SupplyChain.read(spark, data_dir)), min_overlap_m2
    )


def sites_in_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of existing catchments covering each submitted farm and their lowest hub node id."""
    farms = get_submission_points(
        Inputs(spark, data_dir).feed("site_submissions").where("stage = 'farm'")
    )
    return catchments.covering_catchments(
        _build_catchment_polygons(SupplyChain.read(spark, data_dir)),
        farms,
        "submission_id",
    )


def mill_supply_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each mill's supply area by merging the catchments of the hubs that ship to it."""
    chain = SupplyChain.read(spark, data_dir)
    return (
        catchments.supply_areas(_build_catchment_polygons(chain), chain.routes)
        .withColumn("wkt", multipolygon_to_wkt())
        .drop("geom")
    )


def catchment_zonal_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zonal statistics of the high-resolution cost surface for each hub's catchment."""
    chain = SupplyChain.read(spark, data_dir)
    return catchments.zonal_costs(
        _build_catchment_polygons(chain), interpolate_fine_surface(chain.farm_costs)
    )


def catchment_simplified(
    spark: SparkSession, data_dir: str, tolerance_m: float = 50.0
) -> DataFrame:
    """Simplify catchment polygons for map display, staying within ``tolerance_m`` of the original boundary."""
    polygons = _build_catchment_polygons(SupplyChain.read(spark, data_dir))
    simplified = polygons.select(
        "hub_node",
        area().alias("exact_area_m2"),
        simplify_geometry("geom", tolerance_m).alias("geom"),
    )
    return simplified.withColumns(
        {"n_corners": vertex_count(), "wkt": multipolygon_to_wkt()}
    ).drop("geom")


def _build_catchment_polygons(chain: SupplyChain) -> DataFrame:
    return catchments.valid_outlines(chain.assignments)
