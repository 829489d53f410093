"""Jobs that ingest sites, snap them to the network and maintain data quality in the site tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulmap.functions.geometry import DEFAULT_SRID, with_position, with_srid
from haulmap.functions.projection import UtmZone
from haulmap.intake import (
    REJECTED_FEATURES,
    import_binary_sites,
    import_features,
    register_submissions,
)
from haulmap.plans import quality, sites
from haulmap.plans.reprojection import feature_points, reproject_features
from haulmap.plans.sites import VertexSnapper
from haulmap.sources.tables import Inputs, Outputs


def snap_to_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest vertex and its distance for every submitted point, with no distance limit."""
    inputs = Inputs(spark, data_dir)
    points = sites.get_submission_points(inputs.feed("site_submissions"))
    return (
        VertexSnapper(inputs["road_vertices"])
        .snap(points)
        .select("submission_id", "node", "distance_m")
    )


def nearest_vertex(
    spark: SparkSession, data_dir: str, x: float = 231234.5, y: float = 1252345.5
) -> DataFrame:
    """Return the vertex nearest to a coordinate."""
    return sites.nearest_vertex(Inputs(spark, data_dir)["road_vertices"], x, y)


def snap_truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List submissions that snap to a different vertex because registration truncates coordinates to whole metres."""
    inputs = Inputs(spark, data_dir)
    points = sites.get_submission_points(inputs.feed("site_submissions"))
    return sites.find_truncation_mismatches(
        points, VertexSnapper(inputs["road_vertices"])
    )


def register_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_id: str | None = None,
) -> DataFrame:
    """Append every valid submission to its stage's layer, including duplicates; return the appended rows.

    Passing a ``delivery_id`` makes retries and replays idempotent.
    """
    _, appended = register_submissions(
        Inputs(spark, data_dir), Outputs(spark, out_dir), delivery_id
    )
    return with_position(appended).select(
        "submission_id", "stage", "site_id", "node", "x", "y", "srid"
    )


def merge_site_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each site's latest submitted position into one site table; return the table with outcomes."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    snapper = VertexSnapper(inputs["road_vertices"])
    latest, rejected = sites.get_latest_site_changes(inputs.feed("site_submissions"))
    outputs.replace("unusable_changes", rejected)
    changes = sites.as_sites(latest, snapper, truncate=False)
    initial = sites.site_layers(inputs["farms"], inputs["facilities"]).withColumn(
        "outcome", lit("kept")
    )
    stored = outputs.rewrite(
        "current_sites", lambda current: sites.upsert_sites(current, changes), initial
    )
    return with_position(stored).select("stage", "site_id", "node", "x", "y", "outcome")


def resnap_sites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Snap every site to its nearest vertex and write both site tables; return the corrections."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    keys = {"farms": "farm_id", "facilities": "facility_id"}
    farms, facilities = (
        inputs[table].selectExpr(
            f"'{table}' AS table_name", f"{key} AS site_id", "node", "geom"
        )
        for table, key in keys.items()
    )
    corrections = sites.node_corrections(
        farms.union(facilities), VertexSnapper(inputs["road_vertices"])
    )
    corrections = outputs.replace("node_corrections", corrections)
    for table, key in keys.items():
        corrected = sites.with_corrected_nodes(
            inputs[table], key, corrections.where(col("table_name") == table)
        )
        outputs.replace(f"{table}.parquet", corrected)
    return corrections


def import_point_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse WKT point layers and write the valid features partitioned by stage; return each row's status."""
    outputs = Outputs(spark, out_dir)
    accepted, rejected = import_features(Inputs(spark, data_dir), outputs)
    stored = outputs.replace("features", accepted, ["stage"]).withColumn(
        "status", lit("ok")
    )
    rejected_statuses = rejected.select("feature_id", "stage", "status")
    return sites.describe_features(stored).unionByName(
        rejected_statuses, allowMissingColumns=True
    )


def reproject_point_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    srid: int = DEFAULT_SRID,
) -> DataFrame:
    """Reproject layers in degrees or metres to the UTM zone ``srid`` and write them; return points in both units."""
    outputs = Outputs(spark, out_dir)
    accepted, rejected = reproject_features(
        Inputs(spark, data_dir).feed("layer_features"), UtmZone(srid)
    )
    outputs.replace(REJECTED_FEATURES, rejected)
    return feature_points(
        outputs.replace("projected_features", with_srid(accepted, srid), ["stage"])
    )


def import_geometry_dump(
    spark: SparkSession,
    dump_path: str,
    geom_col: str = "geom",
    srid: int = DEFAULT_SRID,
    out_dir: str | None = None,
) -> DataFrame:
    """Decode a point layer dumped from a spatial database, write the valid rows, and return each row's status."""
    return import_binary_sites(
        spark.read.parquet(dump_path), Outputs(spark, out_dir), geom_col, srid
    )


def duplicate_farm_groups(
    spark: SparkSession, data_dir: str, radius_m: float = 5.0
) -> DataFrame:
    """Group likely duplicate farms within ``radius_m`` of one another, since registration does not deduplicate."""
    return sites.find_duplicate_farms(Inputs(spark, data_dir)["farms"], radius_m)


def input_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ids of network and site rows that fail data quality checks; return the failure count per check."""
    inputs = Inputs(spark, data_dir)
    tables = {name: inputs[name] for name in quality.CHECKS}
    failures = Outputs(spark, out_dir).replace(
        "failing_rows", quality.failing_rows(**tables)
    )
    return quality.quality_report(failures, **tables)
