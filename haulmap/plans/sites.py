"""Site ingestion: validation, snapping to the road network, upserts and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    forall,
    isnan,
    isnull,
    lit,
    size,
    struct,
    when,
)

from haulmap.functions.geometry import (
    DEFAULT_SRID,
    distance,
    has_finite_coordinates,
    finite_points,
    make_point,
    single_point_geometry,
    squared_distance,
    truncate_coordinate,
    with_position,
    with_srid,
)
from haulmap.functions.values import first_failed_check, normalize_text
from haulmap.functions.wkb import from_hexadecimal, parse_wkb_points
from haulmap.functions.wkt import is_empty_point_wkt, parse_wkt_points
from haulmap.operators.lookup import salted_lookup
from haulmap.operators.nearest import NeighbourIndex
from haulmap.operators.proximity import proximity_groups
from haulmap.plans.routing import STAGES
from haulmap.runtime.scratch import materialize


class VertexSnapper:
    """Snaps points to the nearest vertex with no distance limit, breaking ties by lowest ``vertex_id``.

    Raises:
        ValueError: if no vertex has valid coordinates.
    """

    def __init__(self, vertices: DataFrame):
        self._index = NeighbourIndex(
            vertices.select("vertex_id", "x", "y"), ["vertex_id"]
        )
        if not self._index.n_points:
            raise ValueError("no road vertex has a position to attach sites to")

    def snap(self, points: DataFrame, truncate: bool = False) -> DataFrame:
        """Add ``node`` and ``distance_m`` to rows with finite ``x, y``.

        With ``truncate``, the search uses coordinates truncated to whole metres; ``x, y`` are left unchanged.
        """
        query_coords = (
            (truncate_coordinate("x"), truncate_coordinate("y"))
            if truncate
            else ("x", "y")
        )
        return self._index.join(points, *query_coords).selectExpr(
            "* EXCEPT (neighbours)",
            "neighbours[0].vertex_id AS node",
            "sqrt(neighbours[0].distance2) AS distance_m",
        )


def nearest_vertex(vertices: DataFrame, x: float, y: float) -> DataFrame:
    """Return ``vertex_id, x, y, distance_m`` for the nearest vertex, or no rows if none has valid coordinates."""
    vertex = make_point()
    point = make_point(lit(float(x)), lit(float(y)))
    closest = (
        vertices.where(has_finite_coordinates())
        .orderBy(squared_distance(vertex, point), "vertex_id")
        .limit(1)
    )
    return closest.select(
        "vertex_id", "x", "y", distance(vertex, point).alias("distance_m")
    )


def is_valid_stage() -> Column:
    """Return whether ``stage`` exactly matches one of ``STAGES``; false for null."""
    return col("stage").isNotNull() & col("stage").isin(*STAGES)


def get_submission_points(submissions: DataFrame) -> DataFrame:
    """Return ``submission_id, x, y`` for submissions with finite coordinates, deduplicating repeated deliveries."""
    return (
        submissions.where(has_finite_coordinates())
        .select("submission_id", "x", "y")
        .distinct()
    )


def split_rejects(
    rows: DataFrame, **failure_conditions: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into valid and rejected rows, with the name of the first failed check as ``reason``."""
    validated = rows.withColumn("reason", first_failed_check(**failure_conditions))
    return validated.where("reason IS NULL").drop("reason"), validated.where(
        "reason IS NOT NULL"
    )


def validate_submissions(
    submissions: DataFrame, **extra_conditions: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the submissions that are valid for registration, and the rejected ones with a ``reason``."""
    return split_rejects(
        submissions,
        unknown_stage=~is_valid_stage(),
        no_position=~has_finite_coordinates(),
        **extra_conditions,
    )


def site_layers(farms: DataFrame, facilities: DataFrame) -> DataFrame:
    """Union farms and facilities into one table keyed by ``stage, site_id``, keeping all columns."""
    farm_sites = farms.withColumnRenamed("farm_id", "site_id").withColumn(
        "stage", lit(STAGES[0])
    )
    facility_sites = facilities.withColumnRenamed("facility_id", "site_id").where(
        col("stage").isin(*STAGES[1:])
    )
    provenance = {
        "submission_id": lit(None).cast("bigint"),
        "submitted_at": lit(None).cast("timestamp"),
    }
    return with_srid(
        farm_sites.unionByName(facility_sites, allowMissingColumns=True)
    ).withColumns(provenance)


def split_layers(sites: DataFrame, key: str = "site_id") -> tuple[DataFrame, DataFrame]:
    """Split a combined sites table into farms and facilities."""
    farms = (
        sites.where(col("stage") == STAGES[0])
        .drop("stage", "srid")
        .withColumnRenamed(key, "farm_id")
    )
    return farms, sites.where(col("stage") != STAGES[0]).withColumnRenamed(
        key, "facility_id"
    )


def as_sites(
    accepted: DataFrame, snapper: VertexSnapper, truncate: bool = True
) -> DataFrame:
    """Convert accepted submissions to ``site_layers`` rows with a snapped node and a single-point geometry."""
    submissions = accepted.select(
        "submission_id", "submitted_at", "stage", "site_id", "x", "y"
    )
    snapped = snapper.snap(submissions, truncate).withColumn(
        "geom", single_point_geometry()
    )
    return with_srid(snapped.drop("x", "y", "distance_m"))


def find_truncation_mismatches(points: DataFrame, snapper: VertexSnapper) -> DataFrame:
    """Find points that snap to a different vertex when truncated to whole metres.

    Returns ``submission_id, nearest_node, registered_node``.
    """
    exact_snaps = snapper.snap(points).selectExpr(
        "submission_id", "x", "y", "node AS nearest_node"
    )
    mismatches = snapper.snap(exact_snaps, truncate=True).where("node != nearest_node")
    return mismatches.selectExpr(
        "submission_id", "nearest_node", "node AS registered_node"
    )


def get_latest_site_changes(submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest valid submission per site, and the rejected submissions with a ``reason``.

    Ties are broken by highest ``submission_id``.
    """
    failure_conditions = {
        "no_site_id": isnull("site_id"),
        "no_time": isnull("submitted_at"),
    }
    accepted, rejected = validate_submissions(submissions, **failure_conditions)
    latest = accepted.groupBy("stage", "site_id").agg(
        expr("max((submitted_at, submission_id, x, y)) AS latest")
    )
    return latest.select("stage", "site_id", "latest.*"), rejected


def upsert_sites(sites: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert one change per site, setting the ``outcome`` of affected sites to inserted or updated.

    Columns absent from ``changes`` are preserved. Changes older than a site's last applied change are ignored.
    """
    join_keys = ["stage", "site_id"]
    update_columns = changes.drop(*join_keys).columns
    merged = sites.join(
        changes.select(*join_keys, struct(*update_columns).alias("_new")),
        join_keys,
        "full",
    )
    should_apply = expr(
        "_new IS NOT NULL AND (_new.submitted_at, _new.submission_id) >= (submitted_at, submission_id)"
    )
    outcome = (
        when(isnull("srid"), "inserted")
        .when(should_apply, "updated")
        .otherwise(col("outcome"))
    )
    updates = {
        name: when(should_apply, col("_new")[name]).otherwise(col(name))
        for name in update_columns
    }
    return merged.withColumns({**updates, "outcome": outcome}).drop("_new")


def node_corrections(sites: DataFrame, snapper: VertexSnapper) -> DataFrame:
    """Return the sites whose ``node`` is not their nearest vertex, with ``old_node, new_node, distance_m``."""
    points = (
        with_position(sites)
        .where("x IS NOT NULL")
        .drop("geom")
        .withColumnRenamed("node", "old_node")
    )
    mismatches = snapper.snap(points).where("NOT old_node <=> node")
    return mismatches.withColumnRenamed("node", "new_node").drop("x", "y")


def with_corrected_nodes(
    sites: DataFrame, key: str, corrections: DataFrame
) -> DataFrame:
    """Replace ``node`` with ``new_node`` for each site whose ``key`` matches a correction's ``site_id``."""
    joined = sites.join(
        corrections.selectExpr(f"site_id AS {key}", "new_node AS _node"), key, "left"
    )
    return joined.withColumn("node", coalesce("_node", "node")).select(
        *(f"`{name}`" for name in sites.columns)
    )


def decode_features(features: DataFrame, srid: int = DEFAULT_SRID) -> DataFrame:
    """Parse ``wkt``, adding ``status`` and ``geom`` (null unless ``ok``). A missing SRID defaults to ``srid``."""
    decoded = features.withColumn("geom", parse_wkt_points("wkt"))
    status = (
        when(~is_valid_stage(), "bad_stage")
        .when(col("srid") != srid, "bad_srid")
        .when(col("geom").isNotNull(), "ok")
        .when(is_empty_point_wkt("wkt"), "empty")
        .otherwise("bad_geometry")
    )
    return decoded.withColumn("status", status).withColumn(
        "geom", expr("if(status = 'ok', geom, NULL)")
    )


def decode_binary_sites(
    sites: DataFrame, wkb_column: str, srid: int = DEFAULT_SRID
) -> DataFrame:
    """Parse the binary or hex-encoded ``wkb_column``, adding ``status`` and ``geom`` (null unless ``ok``).

    The status is the first match among ``missing``, ``bad_geometry``, ``bad_srid``, ``empty`` and ``ok``. A
    missing SRID defaults to ``srid``. Empty points (encoded as two NaNs) are dropped; any other
    non-finite coordinate makes the geometry invalid.
    """
    wkb = col(f"`{wkb_column}`")
    is_hex = (wkb_column, "string") in sites.dtypes
    parsed = explode(array(parse_wkb_points(from_hexadecimal(wkb) if is_hex else wkb)))
    points = col("_found.points")
    is_valid = forall(
        points,
        lambda pt: has_finite_coordinates(pt.x, pt.y) | (isnan(pt.x) & isnan(pt.y)),
    )
    failed_check = first_failed_check(
        missing=wkb.isNull(),
        bad_geometry=points.isNull() | ~is_valid,
        bad_srid=col("_found.srid") != srid,
        empty=size(finite_points(points)) == 0,
    )
    validated = sites.withColumn("_found", parsed).withColumn(
        "status", coalesce(failed_check, lit("ok"))
    )
    return validated.withColumn(
        "geom", when(col("status") == "ok", finite_points(points))
    ).drop("_found")


def describe_points(layer: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` with the point count, first point and centroid of ``geom``."""
    summary = with_position(layer).withColumn("n_points", array_size("geom"))
    for axis in "xy":
        total = aggregate(f"geom.{axis}", lit(0.0), lambda acc, value: acc + value)
        summary = summary.withColumn(f"mean_{axis}", total / col("n_points"))
    return summary.select(*columns, "n_points", "x", "y", "mean_x", "mean_y")


def describe_features(features: DataFrame) -> DataFrame:
    """Return ``feature_id, stage, status``, the point count, first point and centroid of ``geom``, and ``srid``."""
    return describe_points(
        features, "feature_id", "stage", "status", "srid"
    ).selectExpr("* EXCEPT (srid)", "srid")


def find_duplicate_farms(farms: DataFrame, radius: float) -> DataFrame:
    """Find likely duplicates by transitively grouping farms that are at most ``radius`` apart.

    Returns ``farm_id, group_id, n_farms, n_names`` for each farm in a group of two or more.
    """
    points = (
        with_position(farms)
        .where("x IS NOT NULL")
        .select("farm_id", "x", "y", normalize_text("farm_name").alias("name"))
    )
    grouped = proximity_groups(points, "farm_id", radius)
    members = materialize(grouped.selectExpr("farm_id", "group AS group_id", "name"))
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("n_farms"), count_distinct("name").alias("n_names")
    )
    duplicates = salted_lookup(
        members, group_stats.where("n_farms > 1"), "group_id", spread_by="farm_id"
    )
    return duplicates.select("farm_id", "group_id", "n_farms", "n_names")
