"""Tests for WKB encoding and decoding against hand-packed bytes. The malformed values are synthetic."""

import math
import random
import struct

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, get

from haulmap.functions import wkb
from haulmap.functions.geometry import MULTIPOLYGON, POINTS
from haulmap.intake import IMPORTED_SITES, REJECTED_SITES
from haulmap.jobs.sites import import_geometry_dump
from haulmap.sources.geometry_columns import decode_points
from haulmap.sources.tables import Inputs
from tests.support.binary import (
    pack_with_count,
    header,
    multipoint,
    multipolygon,
    point,
)
from tests.support.compare import rows
from tests.support.inputs import INF, NAN, create_df

SQUARE = [(0.0, 0.0), (9.0, 0.0), (9.0, 9.0), (0.0, 9.0), (0.0, 0.0)]
HOLE = [(1.0, 1.0), (1.0, 2.5), (2.0, 1.0), (1.0, 1.0)]


@pytest.mark.parametrize("order", "<>")
def test_finite_doubles_encode_and_decode_bit_for_bit(spark, order):
    powers = [2.0**exponent for exponent in range(-1074, 1024)]
    numbers = [
        0.0,
        -0.0,
        1.7976931348623157e308,
        *powers,
        *(math.nextafter(x, to) for x in powers for to in (0, INF)),
    ]
    numbers += filter(
        math.isfinite, struct.unpack("20000d", random.Random(3).randbytes(160_000))
    )
    points = [(number, -number) for number in numbers]
    df = create_df(
        spark,
        [(points, multipoint(points, 32615, order))],
        f"geom {POINTS}, packed binary",
    )
    result = df.select(
        wkb.multipoint_to_wkb("geom", 32615, order == "<"),
        wkb.parse_wkb_points("packed"),
    ).first()
    assert (
        result[0]
        == multipoint(points, 32615, order)
        == multipoint(result[1].points, result[1].srid, order)
    )


def test_parse_wkb_points_accepts_only_well_formed_2d_points_and_multipoints(spark):
    single = point((1, 2))
    multi = multipoint([(1, 2), (3, 4)], 4326, ">")
    mixed_endian = header(4, 0) + pack_with_count(
        [point((1, 2), None, ">"), point((3, 4))]
    )
    valid = {
        single: (None, [(1, 2)]),
        point((1, 2), -1, ">"): (-1, [(1, 2)]),
        multi: (4326, [(1, 2), (3, 4)]),
        mixed_endian: (0, [(1, 2), (3, 4)]),
        multipoint([], 7): (7, []),
        point((INF, -INF)): (None, [(INF, -INF)]),
    }
    invalid = [
        None,
        single + b"\0",
        multi + single,
        b"\2" + single[1:],
        *(multi[:n] for n in range(len(multi))),
        single[:-1],
    ]
    invalid += [
        header(type_code) + struct.pack("<3d", 1, 2, 3)
        for type_code in (0x80000001, 0x40000001, 1001)
    ]
    invalid += [
        header(2) + pack_with_count([bytes(16)]),
        multipolygon([[SQUARE]]),
        header(4) + b"\xff" * 4 + single,
    ]
    invalid += [
        header(4) + pack_with_count([member])
        for member in (header(2) + bytes(16), point((1, 2), 4326), multi)
    ]
    df = create_df(spark, [(value,) for value in (*valid, *invalid)], "packed binary")
    assert dict(
        df.select("packed", wkb.parse_wkb_points("packed")).collect()
    ) == valid | dict.fromkeys(invalid)


def test_invalid_members_encode_as_nan_pairs_and_null_stays_null(spark):
    df = create_df(
        spark,
        [([None, (None, 1.0), (INF, 1.0), (1.0, 2.0)],), ([],), (None,)],
        f"geom {POINTS}",
    )
    result = df.select(
        wkb.multipoint_to_wkb("geom", None), wkb.point_to_wkb(get("geom", 3), 5, False)
    ).collect()
    assert list(map(tuple, result)) == [
        (multipoint([(NAN, NAN)] * 3 + [(1, 2)]), point((1, 2), 5, ">")),
        (multipoint([]), None),
        (None, None),
    ]


@pytest.mark.parametrize("order", "<>")
def test_multipolygons_round_trip_and_malformed_wkb_parses_to_null(spark, order):
    shapes = [[[SQUARE, HOLE], [HOLE]], []]
    packed = [multipolygon(shape, 9, order) for shape in shapes]
    df = create_df(spark, zip(shapes, packed), f"geom {MULTIPOLYGON}, own binary")
    result = df.select(
        wkb.multipolygon_to_wkb("geom", 9, order == "<"),
        wkb.parse_wkb_multipolygon("own"),
    )
    assert list(map(tuple, result.collect())) == [
        (multipolygon(shape, 9, order), (9, shape)) for shape in shapes
    ]

    valid_wkb = multipolygon(shapes[0], None, order)
    max_uint32 = b"\xff" * 4
    invalid = [
        None,
        valid_wkb + b"\0",
        point((1, 2)),
        *(valid_wkb[:n] for n in range(len(valid_wkb))),
    ]
    invalid += [
        valid_wkb[:offset] + max_uint32 + valid_wkb[offset + 4 :]
        for offset in (5, 10, 14, 18)
    ]
    df = create_df(spark, [(value,) for value in invalid], "own binary")
    assert set(rows(df.select(wkb.parse_wkb_multipolygon("own")))) == {(None,)}


def test_string_column_can_mix_hex_wkb_and_wkt(spark):
    expected = {
        point((1, 2), 32615).hex().upper(): (32615, [(1, 2)]),
        "\\x" + multipoint([(1, 2)], None, ">").hex(): (None, [(1, 2)]),
        "SRID=4326;MULTIPOINT (EMPTY, (1 2))": (4326, [(None, None), (1, 2)]),
        "MULTIPOINT EMPTY": (None, []),
        **dict.fromkeys(
            [
                None,
                "",
                point((1, 2)).hex()[1:],
                "MULTIPOINT (1 2, 3)",
                "POINT (1e999 2)",
                "no geometry",
            ]
        ),
    }
    df = create_df(spark, [(text,) for text in expected], "geom string")
    assert (
        dict(df.select("geom", decode_points(col("geom"), "string")).collect())
        == expected
    )


def test_inputs_decode_wkb_and_raise_on_malformed_geometry(spark, tmp_path):
    farms = [
        (1, 7, multipoint([(1, 2), (3, 4)], None, ">")),
        (2, 7, None),
        (3, 7, point((1, 2))[:-1]),
    ]
    create_df(spark, farms, "farm_id bigint, node bigint, geom binary").write.parquet(
        f"{tmp_path}/farms.parquet"
    )
    decoded = Inputs(spark, tmp_path)["farms"]
    assert rows(decoded.where("farm_id < 3")) == [
        (1, 7, [(1, 2), (3, 4)]),
        (2, 7, None),
    ]
    with pytest.raises(PySparkException, match="unreadable geometry in farms 3"):
        decoded.collect()


@pytest.mark.parametrize("kind", ["binary", "string"])
def test_dump_import_accepts_valid_rows_and_keeps_raw_values_of_rejects(
    spark, tmp_path, kind
):
    cases = [
        (multipoint([(NAN, NAN), (1, 2), (4, 8)], 32615, ">"), "ok"),
        (point((0.1, 0.2)), "ok"),
        (None, "missing"),
        (point((1, 2), 4326)[:-1], "bad_geometry"),
        (point((1, NAN)), "bad_geometry"),
        (multipoint([], 4326), "bad_srid"),
        (multipoint([]), "empty"),
        (point((NAN, NAN)), "empty"),
    ]
    raw_rows = [
        (n, value.hex() if value and kind == "string" else value, "own")
        for n, (value, _) in enumerate(cases)
    ]
    create_df(spark, raw_rows, f"id int, geom {kind}, Status string").write.parquet(
        f"{tmp_path}/dump"
    )
    report = import_geometry_dump(spark, f"{tmp_path}/dump", out_dir=tmp_path)
    assert rows(report, "id", "status") == [
        (n, status) for n, (_, status) in enumerate(cases)
    ]
    summaries = rows(report.dropna(), "n_points", "x", "y", "mean_x", "mean_y")
    assert summaries == [(1, 0.1, 0.2, 0.1, 0.2), (2, 1, 2, 2.5, 5)]
    accepted, rejected = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in (IMPORTED_SITES, REJECTED_SITES)
    )
    assert rows(accepted) == [
        (0, "own", [(1, 2), (4, 8)], 32615),
        (1, "own", [(0.1, 0.2)], 32615),
    ]
    assert rows(rejected) == [
        (*row, status) for row, (_, status) in zip(raw_rows[2:], cases[2:])
    ]
