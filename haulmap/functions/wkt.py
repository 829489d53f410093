"""Well-known text (WKT) conversion for point layers and multipolygons."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    forall,
    get,
    greatest,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    repeat,
    rpad,
    size,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from haulmap.functions.geometry import has_finite_coordinates, make_point
from haulmap.functions.values import as_column, is_finite, let

_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_PAIR = rf"\s*+{_NUMBER}\s++{_NUMBER}\s*+"
_MEMBER = rf"\A(?:{_PAIR}|\s*+\({_PAIR}\)\s*+)\z"
_BODY = rf"(?is)\A\s*+(?:MULTIPOINT\s*+\(|POINT\s*+\((?={_PAIR}\)))(.*)\)\s*+\z"
_EMPTY = r"(?i)\A\s*+(?:MULTI)?POINT\s++EMPTY\s*+\z"
_EMPTY_MEMBER = r"(?i)\A\s*+EMPTY\s*+\z"


def format_decimal(number: Column) -> Column:
    """Format a double as a string that round-trips exactly, without scientific notation."""
    text = number.cast("string")
    exponent = substring_index(text, "E", -1).cast("int")
    digits = translate(substring_index(text, "E", 1), "-.", "")
    small_decimal = concat(lit("0."), repeat(lit("0"), -exponent - 1), digits)
    padded = rpad(digits, greatest(length(digits), exponent + 2), "0")
    large_decimal = overlay(padded, lit("."), exponent + 2, 0)
    sign = when(number < 0, "-").otherwise("")
    expanded = concat(sign, when(exponent < 0, small_decimal).otherwise(large_decimal))
    # Spark uses scientific notation if and only if a nonzero number is outside this range.
    return when(
        (number == 0) | ((F.abs(number) >= 1e-3) & (F.abs(number) < 1e7)), text
    ).otherwise(expanded)


def multipoint_to_wkt(points: Column | str) -> Column:
    """Return ``MULTIPOINT`` WKT, using ``EMPTY`` for members without finite coordinates and for empty geometries."""

    def format_member(point: Column) -> Column:
        point_text = concat(lit("("), _format_coordinates(point), lit(")"))
        return when(has_finite_coordinates(point.x, point.y), point_text).otherwise(
            "EMPTY"
        )

    return _format_geometry("MULTIPOINT", points, _format_list(points, format_member))


def multipolygon_to_wkt(parts: Column | str = "geom") -> Column:
    """``MULTIPOLYGON`` text; ``MULTIPOLYGON EMPTY`` for no parts or null."""
    body = _format_list(
        parts,
        lambda part: _format_list(
            part, lambda ring: _format_list(ring, _format_coordinates)
        ),
    )
    return _format_geometry("MULTIPOLYGON", parts, body)


def is_empty_point_wkt(text: Column | str) -> Column:
    """Whether the text is ``POINT EMPTY`` or ``MULTIPOINT EMPTY``."""
    return as_column(text).rlike(_EMPTY)


def parse_wkt_points(text: Column | str, strict: bool = True) -> Column:
    """Parse a 2D ``POINT`` or ``MULTIPOINT`` into an array of points; null for any other input.

    If ``strict`` is false, an ``EMPTY`` member becomes a point with null coordinates and an empty
    geometry becomes an empty array, making this the inverse of ``multipoint_to_wkt``.
    Members are matched individually so that large geometries cannot overflow the regex engine's stack.
    """

    def parse_member(member: Column) -> Column:
        numbers = regexp_extract_all(member, lit(_NUMBER), 0)
        coords = when(member.rlike(_MEMBER), numbers.cast("array<double>"))
        return coords if strict else coords.when(member.rlike(_EMPTY_MEMBER), array())

    def to_points(coord_pairs: Column) -> Column:
        is_valid = forall(
            coord_pairs, lambda coords: coords.isNotNull() & forall(coords, is_finite)
        )
        return when(
            is_valid,
            transform(
                coord_pairs, lambda coords: make_point(get(coords, 0), get(coords, 1))
            ),
        )

    points = let(
        transform(split(regexp_extract(text, _BODY, 1), ","), parse_member), to_points
    )
    return (
        points if strict else when(is_empty_point_wkt(text), array()).otherwise(points)
    )


def parse_first_wkt_point(text: Column | str) -> Column:
    """Parse only the first point of ``multipoint_to_wkt`` output. Assumes the points have finite coordinates."""
    coords = split(regexp_extract(text, r"\(\(([^)]*)", 1), " ").try_cast(
        "array<double>"
    )
    return make_point(get(coords, 0), get(coords, 1))


def _format_coordinates(point: Column) -> Column:
    return concat_ws(" ", format_decimal(point.x), format_decimal(point.y))


def _format_list(
    items: Column | str, format_item: Callable[[Column], Column]
) -> Column:
    return concat(lit("("), array_join(transform(items, format_item), ", "), lit(")"))


def _format_geometry(geom_type: str, items: Column | str, body: Column) -> Column:
    return concat(lit(f"{geom_type} "), when(size(items) > 0, body).otherwise("EMPTY"))
