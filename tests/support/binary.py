"""Minimal extended well-known binary (EWKB) encoders. ``order`` is ``<`` for little-endian and ``>`` for big-endian."""

from struct import pack


def header(geometry_type: int, srid: int | None = None, order: str = "<") -> bytes:
    if srid is None:
        return pack(f"{order}BI", order == "<", geometry_type)
    return pack(f"{order}BIi", order == "<", geometry_type | 0x20000000, srid)


def point(coords, srid: int | None = None, order: str = "<") -> bytes:
    return header(1, srid, order) + pack(f"{order}dd", *coords)


def multipoint(points, srid: int | None = None, order: str = "<") -> bytes:
    return header(4, srid, order) + pack_with_count(
        [point(coords, None, order) for coords in points], order
    )


def multipolygon(parts, srid: int | None = None, order: str = "<") -> bytes:
    def pack_ring(vertices) -> bytes:
        return pack_with_count(
            [pack(f"{order}dd", *vertex) for vertex in vertices], order
        )

    polygons = [
        header(3, None, order) + pack_with_count(list(map(pack_ring, rings)), order)
        for rings in parts
    ]
    return header(6, srid, order) + pack_with_count(polygons, order)


def pack_with_count(items: list[bytes], order: str = "<") -> bytes:
    return pack(f"{order}I", len(items)) + b"".join(items)
