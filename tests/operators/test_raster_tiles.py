"""Test tile-local neighbourhood operations on a synthetic slope raster that spans several tiles."""

import pytest

from haulmap.functions.polygons import area
from haulmap.operators.contours import contour_segments, filled_bands
from haulmap.plans.surfaces import smooth_raster
from tests.support.compare import rows


@pytest.fixture
def slope(spark, task_rows):
    task_rows(2000)
    return spark.range(140 * 140).selectExpr(
        "id % 140 - 70 AS i", "id DIV 140 - 70 AS j", "i + 0.5D AS value"
    )


def test_smoothing_scales_partitions_with_cell_count_without_tile_seams(slope):
    smoothed = smooth_raster(slope)
    edge_offsets = {-70: 1 / 3, 69: -1 / 3}
    assert smoothed.rdd.getNumPartitions() >= 10
    assert rows(smoothed) == [
        (i, j, pytest.approx(value + edge_offsets.get(i, 0)))
        for i, j, value in rows(slope)
    ]


def test_contours_and_bands_cross_tile_boundaries(slope):
    segments = contour_segments(slope, 1, 64)
    assert segments.rdd.getNumPartitions() >= 10
    assert rows(segments.groupBy("level").count()) == [(-64, 139), (0, 139), (64, 139)]
    bands = (
        filled_bands(slope, 1, 64, 16)
        .select("band", area().alias("area"))
        .groupBy("band")
        .sum("area")
    )
    assert rows(bands) == [
        (-2, 5.5 * 139),
        (-1, 64 * 139),
        (0, 64 * 139),
        (1, 5.5 * 139),
    ]
