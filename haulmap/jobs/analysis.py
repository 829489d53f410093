"""Jobs that run the full analysis, write its individual outputs, or run it on other sources."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, regexp_count

from haulmap.analysis import (
    ASSIGNMENTS,
    CATCHMENTS,
    FARM_COSTS,
    OUTPUTS,
    POINT_EXPORT,
    SURFACE,
    AnalysisRun,
)
from haulmap.functions.geometry import DEFAULT_SRID, point_count, with_position
from haulmap.functions.wkt import parse_first_wkt_point, multipolygon_to_wkt
from haulmap.intake import import_features, register_submissions
from haulmap.plans.chain import SupplyChain
from haulmap.plans.sites import VertexSnapper, split_layers
from haulmap.runtime.threads import run_concurrently
from haulmap.sources.tables import Inputs, Outputs


def supply_chain_analysis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cost: str = "haul_cost",
    run_id: str | None = None,
    srid: int = DEFAULT_SRID,
    farm_store: str | None = None,
) -> DataFrame:
    """Route every farm to an exporter, write all five outputs, and return one route per farm node.

    Pass the ``run_id`` of an interrupted run to resume it. When analysing the same farms repeatedly, set
    ``farm_store``: the first run buckets the farms there so that later runs avoid shuffling them.
    """
    chain = SupplyChain.read(spark, data_dir, cost=cost, farm_store=farm_store)
    return AnalysisRun(chain, out_dir, run_id, srid=srid).write().routes


def farm_cost_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cost: str = "haul_cost",
    srid: int = DEFAULT_SRID,
) -> DataFrame:
    """Overwrite the table of routed farms with all attributes and total costs; return its main columns."""
    stored = _write_single_output(
        spark, data_dir, out_dir, cost, srid, FARM_COSTS
    ).withColumn("n_points", point_count())
    return stored.select(
        "farm_id",
        "node",
        "farm_name",
        "district",
        "harvest_kg",
        "n_points",
        "total_cost",
    )


def farm_hub_assignments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cost: str = "haul_cost",
    srid: int = DEFAULT_SRID,
) -> DataFrame:
    """Overwrite the farm-to-hub assignment table, including farm geometry; return it with coordinates."""
    stored = with_position(
        _write_single_output(spark, data_dir, out_dir, cost, srid, ASSIGNMENTS)
    )
    return stored.select("farm_id", "farm_node", "hub_node", "x", "y", "srid")


def catchment_polygons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cost: str = "haul_cost",
    srid: int = DEFAULT_SRID,
) -> DataFrame:
    """Append the tightest connected alpha shape of each hub's farms to the catchment table and return the table."""
    stored = _write_single_output(
        spark, data_dir, out_dir, cost, srid, CATCHMENTS
    ).withColumn("wkt", multipolygon_to_wkt())
    return stored.select(
        "hub_node", "n_points", "alpha", "area_m2", "perimeter_m", "srid", "wkt"
    )


def cost_points_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cost: str = "haul_cost",
    srid: int = DEFAULT_SRID,
) -> DataFrame:
    """Export farm costs as CSV with WKT geometry for GIS tools; return the rows read back from the export."""
    stored = _write_single_output(spark, data_dir, out_dir, cost, srid, POINT_EXPORT)
    first_point = parse_first_wkt_point("wkt")
    n_points = regexp_count("wkt", lit(r"\d\)")).alias("n_points")
    position = first_point.x.alias("x"), first_point.y.alias("y")
    return stored.select(
        "farm_id", "farm_name", "notes", "wkt", n_points, *position, "total_cost"
    )


def cost_surface(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cost: str = "haul_cost",
    srid: int = DEFAULT_SRID,
) -> DataFrame:
    """Overwrite the 256x256 inverse distance weighted (IDW) raster of all farms' total costs; return its cells."""
    cells = _write_single_output(spark, data_dir, out_dir, cost, srid, SURFACE)
    return cells.selectExpr("int(i) AS i", "int(j) AS j", "x", "y", "value")


def analysis_rerun_by_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cost: str = "travel_min",
) -> DataFrame:
    """Run the analysis by haulage cost, then by ``cost`` into the same outputs; return a per-hub output summary.

    The second run overwrites the farm tables, the export and the raster, but appends to the catchments. Both runs
    join against one bucketed copy of the farms in the output directory. The second computes its routes concurrently
    with the first, but waits for it to finish before writing any output.
    """
    outputs = Outputs(spark, out_dir)
    by_haulage = SupplyChain.read(
        spark, data_dir, farm_store=outputs.path("farms_by_node")
    )
    by_time = by_haulage.with_cost(cost)
    first_run = AnalysisRun(by_haulage, outputs.folder)
    rerun = AnalysisRun(by_time, outputs.folder)
    run_concurrently(spark, first_run.write, lambda: rerun.routes)
    rerun.write()
    farms = (
        rerun.read(ASSIGNMENTS)
        .join(rerun.read(FARM_COSTS), "farm_id")
        .groupBy("hub_node")
    )
    farms = farms.agg(
        count("*").alias("n_farms"), F.sum("total_cost").alias("total_minutes")
    )
    outline_counts = (
        rerun.read(CATCHMENTS)
        .groupBy("hub_node")
        .agg(count("*").cast("int").alias("n_outlines"))
    )
    return farms.join(outline_counts, "hub_node", "full").fillna(0)


def analysis_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stop an analysis before the raster and resume it; return each output's row count, key count and cost sum."""
    partial_run = AnalysisRun(SupplyChain.read(spark, data_dir), out_dir).write(
        OUTPUTS[: OUTPUTS.index(SURFACE)]
    )
    run = AnalysisRun(
        SupplyChain.read(spark, data_dir),
        partial_run.outputs.folder,
        partial_run.run_id,
    ).write()
    keys_and_costs = {
        POINT_EXPORT: ("farm_id", "total_cost"),
        FARM_COSTS: ("farm_id", "total_cost"),
        ASSIGNMENTS: ("farm_id", "double(NULL)"),
        CATCHMENTS: ("hub_node", "double(NULL)"),
        SURFACE: ("i, j", "value"),
    }
    audits = (
        run.read(name).selectExpr(
            f"'{name}' AS output_name",
            "count(*) AS n_rows",
            f"count(DISTINCT {key}) AS n_keys",
            f"sum({cost}) AS cost_sum",
        )
        for name, (key, cost) in keys_and_costs.items()
    )
    return reduce(DataFrame.union, audits)


def analysis_after_registration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register submitted sites and route the updated layers; return each farm node's new and old total cost."""
    base_chain = SupplyChain.read(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    layers, _ = register_submissions(Inputs(spark, data_dir), outputs)
    new_chain = base_chain.with_sites(*split_layers(layers))
    routes = AnalysisRun(new_chain, outputs.folder).write([FARM_COSTS]).routes
    old_costs = base_chain.routes.selectExpr(
        "farm_node", "total_cost AS old_total_cost"
    )
    new_costs = new_chain.with_routes(routes).counted_routes.select(
        "farm_node", "n_farms", "hub_node", "total_cost"
    )
    return new_costs.join(old_costs, "farm_node", "left")


def analysis_from_raw_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse third-party WKT layers, snap them to the network, and compute each farm's total cost."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    snapper = VertexSnapper(inputs["road_vertices"])
    accepted, _ = import_features(inputs, outputs)
    sites = outputs.replace(
        "attached_features",
        snapper.snap(with_position(accepted)).drop("x", "y"),
        ["stage"],
    )
    chain = SupplyChain(
        inputs["road_edges"],
        *split_layers(sites, "feature_id"),
        inputs["road_vertices"],
    )
    routes = AnalysisRun(chain, outputs.folder).write([FARM_COSTS]).routes
    farms = chain.with_routes(routes).routed_farms()
    return farms.selectExpr(
        "farm_id AS feature_id", "farm_node", "hub_node", "exporter_node", "total_cost"
    )


def _write_single_output(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    cost: str,
    srid: int,
    name: str,
) -> DataFrame:
    return (
        AnalysisRun(SupplyChain.read(spark, data_dir, cost=cost), out_dir, srid=srid)
        .write([name])
        .read(name)
    )
