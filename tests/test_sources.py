"""Round-trip tests for text formats, raster tiles and keyed tables."""

import math
import random
import struct
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from haulmap.functions.geometry import POINTS
from haulmap.functions.wkt import multipoint_to_wkt, format_decimal, parse_wkt_points
from haulmap.sources.keyed_table import KeyedTable
from haulmap.sources.point_export import read_points, write_points
from haulmap.sources.rasters import pack_tiles, unpack_tiles
from haulmap.sources.tables import Outputs
from tests.support.compare import rows
from tests.support.inputs import create_df

KEYED_SCHEMA = "key bigint, value bigint"


def test_format_decimal_round_trips_doubles_without_scientific_notation(spark):
    rng = random.Random(22)
    numbers = [
        0.0,
        -0.5,
        1e7,
        1e-3,
        -9.99e-4,
        12345678.9,
        1e22,
        5e-324,
        1.7976931348623157e308,
    ]
    numbers += filter(math.isfinite, struct.unpack("500d", rng.randbytes(4000)))
    numbers += [rng.uniform(-1, 1) * 10.0 ** rng.randrange(-8, 20) for _ in range(500)]
    df = create_df(spark, [(number,) for number in numbers], "number double")
    for number, text in df.select("number", format_decimal(col("number"))).collect():
        assert float(text) == number and set(text) <= set("-.0123456789")


def test_parse_wkt_points_accepts_only_well_formed_2d_points_and_multipoints(spark):
    # The malformed WKT strings are synthetic.
    expected = {
        "POINT(1 2)": [(1, 2)],
        "\t multiPOINT\n( (1.5e2  -2 ) ,+.5\t3.) \r\n": [(150, -2), (0.5, 3)],
        **dict.fromkeys(
            [
                "",
                " ",
                "POINT EMPTY",
                "POINT()",
                "POINT((1 2))",
                "POINT(1 2, 3 4)",
                "POINT(1 2),(3 4))",
            ]
        ),
        **dict.fromkeys(
            [
                "POINT(1 2 3)",
                "POINT Z (1 2 3)",
                "POINT(1,5 2,5)",
                "POINT(nan 1)",
                "POINT(1e999 1)",
            ]
        ),
        **dict.fromkeys(
            [
                "POINT(1 2) ok",
                "POINT(1 2",
                "POINT(1-2)",
                "POINT(1d 2f)",
                "POINT(1\xa02)",
                "POINT(1 2)\u2028",
            ]
        ),
        **dict.fromkeys(
            [
                "MULTIPOINT(1 2,)",
                "MULTIPOINT((1 2)",
                "MULTIPOINT((1 2, 3 4))",
                "LINESTRING(1 2, 3 4)",
                None,
            ]
        ),
    }
    df = create_df(spark, [(text,) for text in expected], "wkt string")
    assert dict(df.select("wkt", parse_wkt_points("wkt")).collect()) == expected


def test_large_multipoint_round_trips_through_wkt(spark):
    points = [(n / 7, -n * 1e5) for n in range(20_000)]
    layer = create_df(spark, [(points,)], f"geom {POINTS}")
    assert (
        layer.select(parse_wkt_points(multipoint_to_wkt("geom"))).first()[0] == points
    )


def test_point_export_preserves_strings_and_data_types(spark, tmp_path):
    # Synthetic edge cases that text formats tend to corrupt.
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "#x",
        "\\N",
        "null",
        "a\0b",
    ]
    texts += [" \xe9\u0301 \U0001f331\t", "\ufeffx", "x" * 100_000]
    timestamp = datetime(2024, 3, 1, 2, 3, 4, 567891, UTC)
    extra_values = (
        0.1 + 0.2,
        2**62,
        timestamp,
        date(1999, 12, 31),
        Decimal("1.50"),
        [1, None],
        b"\x00\xff",
    )
    extra_fields = "a double, b bigint, c timestamp, d date, e decimal(5,2), f array<int>, g binary"
    schema = f"text string, geom {POINTS}, {extra_fields}"
    layer = create_df(
        spark,
        [(text, [(1.0, 2.0)], *extra_values) for text in texts] + [("nulls",)],
        schema,
    )
    write_points(layer, str(tmp_path))
    assert rows(read_points(spark, str(tmp_path)).drop("wkt")) == rows(
        layer.drop("geom")
    )


def test_tiles_preserve_all_cells_in_row_major_order(spark):
    cells = [
        (-257, 3, 1.0),
        (-1, -1, 2.0),
        (0, 0, 0.0),
        (2, 1, 4.0),
        (255, 255, 5.0),
        (256, 0, 6.0),
    ]
    tiles = pack_tiles(
        create_df(spark, cells, "i bigint, j bigint, value double"),
        10,
        20,
        origin=(1000, 2000),
    )
    assert rows(unpack_tiles(tiles)) == [
        (i, j, 1005 + 10 * i, 2010 + 20 * j, value) for i, j, value in cells
    ]
    values = tiles.where("tile_i = 0 AND tile_j = 0").first()["values"]
    assert {
        index: value for index, value in enumerate(values) if value is not None
    } == {0: 0, 258: 4, 65535: 5}


def upsert(stored, changes):
    return stored.join(changes, "key", "left_anti").union(changes.dropna())


def test_keyed_table_writes_only_changed_rows_and_compacts_segments(spark, tmp_path):
    expected = {n: n for n in range(20)}
    table = KeyedTable(
        Outputs(spark, tmp_path),
        "table",
        ["key"],
        create_df(spark, expected.items(), KEYED_SCHEMA),
    )

    def merge(changes: dict) -> int:
        """Merge the changes, verify the table contents and return the number of rows written."""
        old_files = set(tmp_path.glob("table/*/*.parquet"))
        table.merge(create_df(spark, changes.items(), KEYED_SCHEMA), upsert)
        expected.update(changes)
        assert rows(table.read()) == sorted(
            (key, value) for key, value in expected.items() if value is not None
        )
        return sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.glob("table/*/*.parquet")) - old_files
        )

    assert merge({3: 33, 4: None, 5: 55, 40: 40}) == 4
    assert merge({3: None}) == 1
    assert merge({4: 44}) == 1 + 2
    assert merge({key: None for key in expected if key != 5}) == 19 + 1


def test_merge_interrupted_before_manifest_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return KeyedTable(
            Outputs(spark, tmp_path),
            "table",
            ["key"],
            create_df(spark, [(1, 1)], KEYED_SCHEMA),
        )

    table = open_table()
    with monkeypatch.context() as patch:
        patch.setattr(
            KeyedTable,
            "_publish",
            lambda *_: (tmp_path / "table/_manifest-1.json").write_text('{"vers'),
        )
        table.merge(create_df(spark, [(1, 7), (2, 7)], KEYED_SCHEMA), upsert)
    assert rows(open_table().read()) == [(1, 1)]
    open_table().merge(create_df(spark, [(2, 2)], KEYED_SCHEMA), upsert)
    assert rows(table.read()) == [(1, 1), (2, 2)]
