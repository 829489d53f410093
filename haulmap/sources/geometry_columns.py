"""Encode and decode geometry columns stored in databases and files."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
)

from haulmap.functions import wkb, wkt

# Spark types of encoded geometry columns. A PostGIS ``geometry`` is read as a hex string.
COLUMN_TYPES = ("string", "binary")
SRID_PREFIX = r"(?i)\A\s*+SRID=(\d{1,9});"


class GeometryForm(StrEnum):
    """A geometry encoding: WKT, binary EWKB or hex-encoded EWKB."""

    TEXT = "text"
    BINARY = "binary"
    HEXADECIMAL = "hexadecimal"

    def fitting(self, column_type: str) -> "GeometryForm":
        """Return this encoding, or the closest one compatible with ``column_type``."""
        if column_type == "binary":
            return GeometryForm.BINARY
        return GeometryForm.HEXADECIMAL if self is GeometryForm.BINARY else self

    def of_points(self, points: Column, srid: int | None) -> Column:
        """Encode a multipoint, including ``srid`` if given. Nulls are preserved."""
        if self is not GeometryForm.TEXT:
            return self._of_binary(wkb.multipoint_to_wkb(points, srid))
        return when(
            points.isNotNull(), _with_srid_prefix(wkt.multipoint_to_wkt(points), srid)
        )

    def of_outline(self, polygons: Column, srid: int | None) -> Column:
        """Encode a multipolygon, including ``srid`` if given. Nulls are preserved."""
        if self is not GeometryForm.TEXT:
            return self._of_binary(wkb.multipolygon_to_wkb(polygons, srid))
        return when(
            polygons.isNotNull(),
            _with_srid_prefix(wkt.multipolygon_to_wkt(polygons), srid),
        )

    def _of_binary(self, binary: Column) -> Column:
        return binary if self is GeometryForm.BINARY else F.hex(binary)


def decode_points(value: Column, column_type: str) -> Column:
    """Decode a point or multipoint to a ``srid, points`` struct, or null if the value is null or malformed.

    The encoding is detected per value, so a column may mix WKT and hex-encoded EWKB in either byte order.
    """
    if column_type == "binary":
        return wkb.parse_wkb_points(value)
    srid = regexp_extract(value, SRID_PREFIX, 1).try_cast("int").alias("srid")
    points = array_compact(
        array(
            wkt.parse_wkt_points(regexp_replace(value, SRID_PREFIX, ""), strict=False)
        )
    )
    from_wkt = get(
        transform(points, lambda parsed: struct(srid, parsed.alias("points"))), 0
    )
    return coalesce(wkb.parse_wkb_points(wkb.from_hexadecimal(value)), from_wkt)


def with_decoded_points(
    rows: DataFrame, column: str | None, table_name: str, key: str | None = None
) -> DataFrame:
    """Return ``rows`` with ``column`` decoded if it is a binary or string column. A malformed value fails the job."""
    if (column_type := dict(rows.dtypes).get(column)) not in COLUMN_TYPES:
        return rows
    parse_error = raise_error(
        concat_ws(
            " ", lit(f"unreadable geometry in {table_name}"), *([key] if key else [])
        )
    )
    decoded = coalesce(decode_points(rows[column], column_type)["points"], parse_error)
    return rows.withColumn(column, when(rows[column].isNotNull(), decoded))


def _with_srid_prefix(text: Column, srid: int | None) -> Column:
    return text if srid is None else concat(lit(f"SRID={srid};"), text)
