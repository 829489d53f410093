"""Reprojection of point layers between WGS 84 (degrees) and UTM (metres)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, forall, lit, transform, when

from haulmap.functions.projection import WGS84_SRID, UtmZone
from haulmap.plans.sites import decode_features
from haulmap.runtime.scratch import materialize


def reproject_features(
    features: DataFrame, zone: UtmZone
) -> tuple[DataFrame, DataFrame]:
    """Parse and reproject WKT features in WGS 84 or the given UTM zone. A null SRID defaults to the zone's.

    Returns:
        The accepted and rejected rows. Accepted rows have ``feature_id, stage, source_srid``, UTM points in
        ``geom`` and WGS 84 points in ``degrees``; the source coordinates are preserved exactly. Rejected rows have
        a ``reason``: their decode status, or ``outside_zone`` if the projection would distort any point too much.
    """
    source = features.selectExpr(
        "feature_id",
        "stage",
        "wkt",
        "srid AS given",
        f"nullif(srid, {WGS84_SRID}) AS srid",
    )
    is_wgs84 = col("given").eqNullSafe(WGS84_SRID)
    is_in_zone = when(is_wgs84, forall("geom", zone.covers_degrees))
    is_in_zone = is_in_zone.otherwise(forall("geom", zone.covers_metres))
    reason = when(col("status") != "ok", col("status")).when(
        ~is_in_zone, "outside_zone"
    )
    validated = materialize(
        decode_features(source, zone.srid).withColumn("reason", reason)
    )
    accepted = validated.where("reason IS NULL").select(
        "feature_id",
        "stage",
        coalesce("given", lit(zone.srid)).alias("source_srid"),
        when(is_wgs84, transform("geom", zone.to_metres))
        .otherwise(col("geom"))
        .alias("geom"),
        when(is_wgs84, col("geom"))
        .otherwise(transform("geom", zone.to_degrees))
        .alias("degrees"),
    )
    rejected = validated.where("reason IS NOT NULL")
    return accepted, rejected.selectExpr(
        "feature_id", "stage", "wkt", "given AS srid", "reason"
    )


def feature_points(features: DataFrame) -> DataFrame:
    """Explode reprojected features into one row per point.

    Returns ``feature_id, stage, member, source_srid, x, y, lon, lat``, where ``member`` is a 1-based index.
    """
    exploded = features.selectExpr(
        "*", "posexplode(arrays_zip(geom, degrees)) AS (place, point)"
    )
    coordinate_exprs = (
        "point.geom.*",
        "point.degrees.x AS lon",
        "point.degrees.y AS lat",
    )
    return exploded.selectExpr(
        "feature_id", "stage", "place + 1 AS member", "source_srid", *coordinate_exprs
    )
