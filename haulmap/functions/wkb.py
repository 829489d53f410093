"""Extended well-known binary, as spatial databases keep it, for point layers and outlines.

A geometry starts with a byte that tells its byte order and a 32-bit number that tells its shape. A flag in that
number announces an SRID. The members of a collection are geometries again, each with a byte order of its own.
Everything here is a built-in expression: doubles are taken apart and put together by exact arithmetic.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    concat,
    conv,
    encode,
    forall,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log2,
    lpad,
    octet_length,
    reverse,
    rint,
    shiftleft,
    shiftright,
    struct,
    substring,
    substring_index,
    transform,
    unhex,
    when,
)

from haulmap.functions.geometry import has_finite_coordinates, make_point
from haulmap.functions.values import as_column, let

# The numbers of the shapes, and the flag for an SRID.
POINT = 1
POLYGON = 3
MULTIPOINT = 4
MULTIPOLYGON = 6
SRID_FLAG = 0x20000000

HEADER_BYTES, COUNT_BYTES, POINT_BYTES = 5, 4, 16
MEMBER_BYTES = HEADER_BYTES + POINT_BYTES

# The layout of an IEEE 754 double.
FRACTION_BITS = 52
LOWEST_EXPONENT = -1022
NOT_FINITE = 0x7FF
NAN_BITS = 0x7FF8000000000000


def is_hexadecimal(text: Column | str) -> Column:
    """Whether the text is whole bytes in hexadecimal, of either case. It may start with ``\\x``, as dumps do."""
    return as_column(text).rlike(r"\A(?:\\x)?+\p{XDigit}++\z") & (
        octet_length(text) % 2 == 0
    )


def from_hexadecimal(text: Column | str) -> Column:
    """The bytes of a text that ``is_hexadecimal``, and null for any other."""
    return when(is_hexadecimal(text), unhex(substring_index(text, "x", -1)))


def parse_wkb_points(binary: Column | str) -> Column:
    """The struct ``srid, points`` of exactly one whole two-dimensional point or multipoint; null for all else.

    ``srid`` is null if the value has none. Coordinates keep every bit but those within a NaN. An empty point
    is stored as two NaNs, and keeps its place as such.
    """

    def decode(data: Column, head: Column) -> Column:
        start = head["start"]
        little = head["little"]
        first = head["start"] + COUNT_BYTES
        is_point = (head["shape"] == POINT) & (length(data) + 1 == start + POINT_BYTES)
        n_members = _read_integer(data, start, little)
        is_multipoint = (head["shape"] == MULTIPOINT) & (
            length(data) + 1 == first + MEMBER_BYTES * n_members
        )

        def member(at: Column) -> Column:
            return when(
                _has_header(data, at, POINT),
                _read_point(data, at + HEADER_BYTES, _is_little_endian(data, at)),
            )

        points = when(is_point, array(_read_point(data, start, little)))
        points = points.when(
            is_multipoint,
            transform(_item_offsets(first, n_members, MEMBER_BYTES), member),
        )

        def labelled(points: Column) -> Column:
            return when(
                forall(points, isnotnull),
                struct(head["srid"].alias("srid"), points.alias("points")),
            )

        return let(points, labelled)

    return let(
        as_column(binary),
        lambda data: let(_parse_outer_header(data), lambda head: decode(data, head)),
    )


def parse_wkb_multipolygon(binary: Column | str) -> Column:
    """The struct ``srid, parts`` of exactly one whole two-dimensional multipolygon; null for all else."""
    ring_places = "array<struct<at: bigint, n: bigint, little: boolean>>"

    def walk(
        data: Column,
        at: Column,
        little: Column,
        item_type: str,
        step: Callable[[Column], Column],
    ) -> Column:
        """Pass a count and so many items, of which ``step`` tells each one's ``end`` and ``value``."""

        def advance(before: Column, _: Column) -> Column:
            item = step(before["end"])
            earlier = before["value"]
            return let(
                item,
                lambda own: _make_parse_result(
                    own["end"], array_append(earlier, own["value"])
                ),
            )

        n_items = _read_integer(data, at, little)
        turns = array_repeat(
            lit(0), when(n_items * COUNT_BYTES < length(data), n_items).cast("int")
        )
        return aggregate(
            turns,
            _make_parse_result(at + COUNT_BYTES, array().cast(item_type)),
            advance,
        )

    def decode(data: Column, head: Column) -> Column:
        def ring(at: Column, little: Column) -> Column:
            first = at + COUNT_BYTES
            n_points = _read_integer(data, at, little)
            place = struct(
                first.alias("at"), n_points.alias("n"), little.alias("little")
            )
            return _make_parse_result(
                least(first + POINT_BYTES * n_points, length(data) + 2), place
            )

        def polygon(at: Column) -> Column:
            little = _is_little_endian(data, at)
            rings = walk(
                data,
                at + HEADER_BYTES,
                little,
                ring_places,
                lambda start: ring(start, little),
            )
            return when(_has_header(data, at, POLYGON), rings)

        def corners(place: Column) -> Column:
            starts = _item_offsets(place["at"], place["n"], POINT_BYTES)
            return transform(starts, lambda at: _read_point(data, at, place["little"]))

        def labelled(layout: Column) -> Column:
            parts = transform(
                layout["value"], lambda rings: transform(rings, corners)
            ).alias("parts")
            return when(
                layout["end"] == length(data) + 1,
                struct(head["srid"].alias("srid"), parts),
            )

        polygons = walk(
            data, head["start"], head["little"], f"array<{ring_places}>", polygon
        )
        return when(head["shape"] == MULTIPOLYGON, let(polygons, labelled))

    return let(
        as_column(binary),
        lambda data: let(_parse_outer_header(data), lambda head: decode(data, head)),
    )


def point_to_wkb(
    point: Column, srid: Column | int | None, little: Column | bool = True
) -> Column:
    """A point in ``little``-endian or big-endian bytes, with the ``srid`` unless that is null. Null stays null."""
    return when(
        point.isNotNull(),
        unhex(concat(_header_hex(POINT, srid, little), _point_hex(point, little))),
    )


def multipoint_to_wkb(
    points: Column | str, srid: Column | int | None, little: Column | bool = True
) -> Column:
    """The same for a multipoint. A member without a position keeps its place, as two NaNs."""
    members = _list_hex(
        points,
        little,
        lambda at: concat(_header_hex(POINT, None, little), _point_hex(at, little)),
    )
    return unhex(concat(_header_hex(MULTIPOINT, srid, little), members))


def multipolygon_to_wkb(
    parts: Column | str, srid: Column | int | None, little: Column | bool = True
) -> Column:
    """The same for a multipolygon."""

    def ring(points: Column) -> Column:
        return _list_hex(points, little, lambda point: _point_hex(point, little))

    def polygon(rings: Column) -> Column:
        return concat(
            _header_hex(POLYGON, None, little), _list_hex(rings, little, ring)
        )

    return unhex(
        concat(
            _header_hex(MULTIPOLYGON, srid, little), _list_hex(parts, little, polygon)
        )
    )


def _parse_outer_header(data: Column) -> Column:
    """``little, shape, srid``, and where the rest has its ``start``; null if the first byte is no byte order."""
    little = _is_little_endian(data, lit(1))

    def fields(kind: Column) -> Column:
        has_srid = kind.bitwiseAND(SRID_FLAG) > 0
        signed = (
            _read_integer(data, lit(1 + HEADER_BYTES), little) + 2**31
        ) % 2**32 - 2**31
        return struct(
            little.alias("little"),
            kind.bitwiseAND(~SRID_FLAG).alias("shape"),
            when(has_srid, signed).cast("int").alias("srid"),
            (1 + HEADER_BYTES + COUNT_BYTES * has_srid.cast("bigint")).alias("start"),
        )

    return when(
        _slice_bytes(data, lit(1), 1).isin(b"\0", b"\1"),
        let(_read_integer(data, lit(2), little), fields),
    )


def _has_header(data: Column, at: Column, shape: int) -> Column:
    return _slice_bytes(data, at, HEADER_BYTES).isin(
        b"\0" + shape.to_bytes(4, "big"), b"\1" + shape.to_bytes(4, "little")
    )


def _is_little_endian(data: Column, at: Column) -> Column:
    return _slice_bytes(data, at, 1) == lit(b"\1")


def _slice_bytes(data: Column, at: Column, size: int) -> Column:
    return substring(data, at.cast("int"), size)


def _make_parse_result(end: Column, value: Column) -> Column:
    return struct(end.alias("end"), value.alias("value"))


def _item_offsets(first: Column, n_items: Column, item_bytes: int) -> Column:
    return transform(
        array_repeat(first, n_items.cast("int")),
        lambda start, k: start + item_bytes * k,
    )


def _convert_byte_order(data: Column, little: Column | bool) -> Column:
    """Big-endian bytes as ``little``-endian ones, or back. In Latin-1 every byte is one character."""
    return when(
        lit(little), encode(reverse(F.decode(data, "ISO-8859-1")), "ISO-8859-1")
    ).otherwise(data)


def _read_integer(
    data: Column, at: Column, little: Column, size: int = COUNT_BYTES
) -> Column:
    """Four bytes as an unsigned number, or eight as a signed one."""
    return conv(
        F.hex(_convert_byte_order(_slice_bytes(data, at, size), little)), 16, -10
    ).cast("bigint")


def _read_point(data: Column, at: Column, little: Column) -> Column:
    bits = transform(
        array(at, at + 8), lambda start: _read_integer(data, start, little, 8)
    )
    return let(
        transform(bits, _bits_to_double), lambda pair: make_point(pair[0], pair[1])
    )


def _bits_to_double(bits: Column) -> Column:
    exponent = shiftright(bits, FRACTION_BITS).bitwiseAND(NOT_FINITE)
    fraction = bits.bitwiseAND(2**FRACTION_BITS - 1)
    significand = fraction + shiftleft(least(exponent, lit(1)), FRACTION_BITS)
    finite = significand * F.pow(
        2.0, greatest(exponent - 1, lit(0)) + (LOWEST_EXPONENT - FRACTION_BITS)
    )
    size = (
        when(exponent < NOT_FINITE, finite)
        .when(fraction == 0, math.inf)
        .otherwise(math.nan)
    )
    return when(bits < 0, -1.0).otherwise(1.0) * size


def _double_to_bits(number: Column) -> Column:
    """The bits of a finite number. The logarithm may be one off beside a power of two, so it is rounded and tried."""
    size = F.abs(number)
    normal = greatest(size, lit(2.0**LOWEST_EXPONENT))
    exponent = let(
        rint(log2(normal)), lambda near: near - (F.pow(2.0, near) > normal).cast("int")
    )

    def unsigned(exponent: Column) -> Column:
        significand = (size / F.pow(2.0, exponent) * 2.0**FRACTION_BITS).cast("bigint")
        return (
            shiftleft((exponent - LOWEST_EXPONENT).cast("bigint"), FRACTION_BITS)
            + significand
        )

    is_negative = (number < 0) | ((number == 0) & (F.pow(number, -1.0) < 0))
    return let(exponent, unsigned) + when(is_negative, -(2**63)).otherwise(0)


def _number_hex(
    number: Column, little: Column | bool, size: int = COUNT_BYTES
) -> Column:
    return F.hex(_convert_byte_order(unhex(lpad(F.hex(number), 2 * size, "0")), little))


def _header_hex(shape: int, srid: Column | int | None, little: Column | bool) -> Column:
    srid = lit(srid).cast("int")
    order = when(lit(little), "01").otherwise("00")
    labelled = concat(
        _number_hex(lit(shape | SRID_FLAG), little), _number_hex(srid, little)
    )
    return concat(order, coalesce(labelled, _number_hex(lit(shape), little)))


def _point_hex(point: Column, little: Column | bool) -> Column:
    bits = when(
        has_finite_coordinates(point.x, point.y),
        transform(array(point.x, point.y), _double_to_bits),
    )
    return array_join(
        transform(
            bits.otherwise(lit([NAN_BITS] * 2)), lambda own: _number_hex(own, little, 8)
        ),
        "",
    )


def _list_hex(
    items: Column | str, little: Column | bool, render: Callable[[Column], Column]
) -> Column:
    return concat(
        _number_hex(array_size(items), little), array_join(transform(items, render), "")
    )
