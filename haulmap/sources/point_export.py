"""Lossless CSV export of point layers, with a well-known text (WKT) column for GIS tools."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, to_json, unhex
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from haulmap.functions.geometry import DEFAULT_SRID, finite_points
from haulmap.functions.wkt import multipoint_to_wkt
from haulmap.sources import files
from haulmap.sources.schemas import rename_conflicting_column

LAYER_RECORD = "_layer.json"
# Strings may contain line breaks, so the files are not splittable and must stay small.
ROWS_PER_FILE = 500_000

_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# RFC 4180 quoting. Null is written as an empty field and an empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **_TIME_FORMATS,
}
_NESTED_TYPES = (ArrayType, MapType, StructType)


def write_points(layer: DataFrame, path: str, srid: int = DEFAULT_SRID) -> None:
    """Overwrite ``path`` with ``layer`` as CSV, converting the finite points in ``geom`` to a ``wkt`` column.

    Nested columns are serialized as JSON and binary columns as hex. The schema and SRID are written to
    the ``LAYER_RECORD`` sidecar file. An existing ``wkt`` column is renamed to avoid a conflict.
    """
    layer = rename_conflicting_column(layer, "wkt").withColumn(
        "geom", multipoint_to_wkt(finite_points())
    )
    layer = layer.withColumnRenamed("geom", "wkt")
    encoded_cols = {}
    for field in layer.schema:
        if isinstance(field.dataType, _NESTED_TYPES):
            encoded_cols[field.name] = to_json(f"`{field.name}`", _TIME_FORMATS)
        elif isinstance(field.dataType, BinaryType):
            encoded_cols[field.name] = F.hex(f"`{field.name}`")
    layer.withColumns(encoded_cols).write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)
    metadata = {
        "srid": srid,
        "geometry_column": "wkt",
        "schema": layer.schema.jsonValue(),
    }
    files.write_record(layer.sparkSession, f"{path}/{LAYER_RECORD}", metadata)


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by ``write_points``, restoring the column types from its saved schema."""
    metadata = files.read_record(spark, f"{path}/{LAYER_RECORD}")
    if metadata is None:
        raise FileNotFoundError(f"{path} is not a complete point export")
    fields, decoded_cols = [], {}
    for field in StructType.fromJson(metadata["schema"]):
        if isinstance(field.dataType, _NESTED_TYPES):
            decoded_cols[field.name] = from_json(
                f"`{field.name}`", field.dataType, _TIME_FORMATS
            )
        elif isinstance(field.dataType, BinaryType):
            decoded_cols[field.name] = unhex(f"`{field.name}`")
        fields.append(
            StructField(
                field.name,
                StringType() if field.name in decoded_cols else field.dataType,
            )
        )
    # Spark reads even a quoted string as null if it equals nullValue, so use a sentinel that is not in the data.
    options = {"multiLine": True, "mode": "FAILFAST", "nullValue": uuid.uuid4().hex}
    return (
        spark.read.schema(StructType(fields))
        .options(**_CSV_OPTIONS, **options)
        .csv(path)
        .withColumns(decoded_cols)
    )
