"""Ingest new sites from submitted coordinates and from text or binary geometry layers."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from haulmap.functions.geometry import DEFAULT_SRID, with_srid
from haulmap.plans.sites import (
    VertexSnapper,
    as_sites,
    decode_binary_sites,
    decode_features,
    describe_points,
    site_layers,
    validate_submissions,
)
from haulmap.runtime.scratch import materialize
from haulmap.runtime.threads import run_concurrently
from haulmap.sources.deliveries import Delivery
from haulmap.sources.schemas import rename_conflicting_column
from haulmap.sources.tables import Inputs, Outputs

SITE_LAYERS = "site_layers"
DELIVERIES = "deliveries"
REJECTED_SUBMISSIONS = "rejected_submissions"
REJECTED_FEATURES = "rejected_features"
IMPORTED_SITES = "imported_sites"
REJECTED_SITES = "rejected_sites"


def register_submissions(
    inputs: Inputs, outputs: Outputs, delivery_id: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Append valid submissions to the site layers and quarantine the rest with a rejection reason.

    The layers are partitioned by stage and seeded with the farms and facilities. Rows are never overwritten or
    deduplicated. All stages are appended in a single write, and each new site is tagged with a ``registration`` id.
    Passing that id as ``delivery_id`` makes retries and replays idempotent. Returns the full layers and this
    delivery's rows, both read back from storage.

    Raises:
        ValueError: if ``delivery_id`` was already used for different rows.
    """
    snapper = VertexSnapper(inputs["road_vertices"])
    submissions = inputs.feed("site_submissions")
    if delivery_id:
        submissions = Delivery.of(delivery_id, submissions).recorded_in(
            outputs.path(DELIVERIES)
        )
    registration = lit(delivery_id or uuid.uuid4().hex)
    is_current_delivery = col("registration") == registration

    def append_if_absent(table: str, df: DataFrame, *partition_by: str) -> DataFrame:
        if delivery_id and outputs.is_complete(table):
            stored = outputs.spark.read.schema(df.schema).parquet(outputs.path(table))
            if not stored.where(is_current_delivery).isEmpty():
                return stored
        return outputs.append(table, df, partition_by)

    existing = site_layers(inputs["farms"], inputs["facilities"]).selectExpr(
        "*", "string(NULL) AS registration"
    )
    if not outputs.is_complete(SITE_LAYERS):
        outputs.append(SITE_LAYERS, existing, ["stage"])
    accepted, rejected = validate_submissions(submissions)
    append_if_absent(
        REJECTED_SUBMISSIONS,
        rejected.withColumn("registration", lit(delivery_id).cast("string")),
    )
    new_sites = existing.limit(0).unionByName(
        as_sites(accepted, snapper), allowMissingColumns=True
    )
    layers = append_if_absent(
        SITE_LAYERS, new_sites.withColumn("registration", registration), "stage"
    )
    return layers, layers.where(is_current_delivery)


def import_features(inputs: Inputs, outputs: Outputs) -> tuple[DataFrame, DataFrame]:
    """Parse the WKT layers once and quarantine rejected rows with their status and original text.

    Returns the accepted features as ``feature_id, stage, geom, srid`` and the stored rejected rows.
    """
    decoded = materialize(decode_features(inputs.feed("layer_features")))
    rejected = outputs.replace(
        REJECTED_FEATURES, decoded.where("status != 'ok'").drop("geom")
    )
    return (
        with_srid(decoded.where("status = 'ok'").select("feature_id", "stage", "geom")),
        rejected,
    )


def import_binary_sites(
    df: DataFrame, outputs: Outputs, geom_col: str, srid: int = DEFAULT_SRID
) -> DataFrame:
    """Decode the binary geometry in ``geom_col`` once and write accepted and rejected rows to separate tables.

    In accepted rows, ``geom`` and ``srid`` replace that column; rejected rows keep it and get a ``status``. Returns
    every row with its status and, if accepted, its point count, first point and centroid. Input columns that
    conflict with an output column are renamed to ``input_<name>``.
    """
    geom_index = df.columns.index(geom_col)
    for name in ("status", "geom", "srid", "n_points", "x", "y", "mean_x", "mean_y"):
        df = rename_conflicting_column(df, name)
    decoded = materialize(decode_binary_sites(df, df.columns[geom_index], srid))
    accepted = with_srid(
        decoded.where("status = 'ok'").drop("status", df.columns[geom_index]), srid
    )
    run_concurrently(
        outputs.spark,
        lambda: outputs.replace(IMPORTED_SITES, accepted),
        lambda: outputs.replace(
            REJECTED_SITES, decoded.where("status != 'ok'").drop("geom")
        ),
    )
    return describe_points(decoded, *(f"`{name}`" for name in df.columns), "status")
