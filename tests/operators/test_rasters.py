import math
from itertools import combinations

import numpy as np
import pytest

from haulmap.operators.contours import contour_segments, filled_bands
from haulmap.operators.grid import Extent, Grid
from haulmap.operators.idw import DRAFT_PRECISION, Samples, Weighting, interpolate
from haulmap.operators.kriging import ExponentialVariogram, empirical_variogram, krige
from haulmap.operators.point_tree import Ellipse
from tests.support import shapes
from tests.support.compare import rows
from tests.support.inputs import create_df

CORNERS = [(0.0, 0.0, 10.0), (4.0, 0.0, 20.0), (0.0, 4.0, 30.0), (4.0, 4.0, 40.0)]
RASTER_SCHEMA = "i bigint, j bigint, value double"


def make_samples(spark, points) -> Samples:
    indexed_points = [(n, *point) for n, point in enumerate(points)]
    return Samples.of(
        create_df(spark, indexed_points, "id bigint, x double, y double, value double"),
        ["id"],
    )


def make_clustered_points(n: int, height: float = 1000.0) -> np.ndarray:
    rng = np.random.default_rng(12)
    points = rng.random((n, 3)) * (3000, height, 100)
    points[: n // 3] = points[: n // 3] * (0.01, 0.01, 1) + (700, 0, 900)
    points[: n // 10, :2] = points[0, :2]
    return points + (250_000, 1_250_000, 0)


def reference_idw(
    points: np.ndarray, x: float, y: float, weighting: Weighting
) -> tuple[int, float]:
    offset = (points[:, 0] - x) + 1j * (points[:, 1] - y)
    rotated = offset * np.exp(-1j * math.radians(weighting.area.angle))
    dist_sq = offset.real**2 + offset.imag**2
    inside = np.flatnonzero(
        (rotated.real / weighting.area.radius1) ** 2
        + (rotated.imag / weighting.area.radius2) ** 2
        <= 1
    )
    used = (
        inside[np.argsort(dist_sq[inside], kind="stable")[: weighting.max_points]]
        if weighting.max_points
        else inside
    )
    if len(used) < max(1, weighting.min_points):
        return len(used), weighting.nodata
    return len(used), np.average(
        points[used, 2],
        weights=(dist_sq[used] + weighting.smoothing**2) ** (-weighting.power / 2),
    )


@pytest.mark.parametrize(
    ("points", "weighting", "expected"),
    [
        (CORNERS, Weighting(), [16.176471, 27.941176, 22.058824, 33.823529]),
        (CORNERS, Weighting(area=Ellipse.circle(2)), [10, 30, 20, 40]),
        (CORNERS, Weighting(area=Ellipse.circle(1), nodata=-1), [-1] * 4),
        (CORNERS, Weighting(min_points=5), [0] * 4),
    ],
)
def test_idw_matches_hand_computed_values(spark, points, weighting, expected):
    samples = make_samples(spark, points)
    actual = rows(
        interpolate(samples, Grid(samples.extent, 2, 2), weighting), "i", "j", "value"
    )
    assert [value for *_, value in actual] == pytest.approx(expected)


@pytest.mark.parametrize(
    "weighting",
    [Weighting(), Weighting(max_points=3), Weighting(area=Ellipse.circle(9))],
)
def test_idw_uses_unweighted_mean_of_samples_at_cell_centre(spark, weighting):
    samples = make_samples(spark, [*CORNERS, (1.0, 1.0, 99.0), (1.0, 1.0 + 1e-7, 1.0)])
    assert rows(
        interpolate(samples, Grid(samples.extent, 2, 2), weighting), "i", "j", "value"
    )[0] == (0, 0, 50)


@pytest.mark.parametrize(
    ("weighting", "height"),
    [
        (Weighting(), 3000),
        (Weighting(), 0.5),
        (Weighting(power=3, smoothing=20), 1000),
        (
            Weighting(power=1, area=Ellipse(300, 80, 120), min_points=60, nodata=-5),
            1000,
        ),
        (
            Weighting(
                smoothing=50, area=Ellipse(60, 30, 30), max_points=6, min_points=3
            ),
            1000,
        ),
        (Weighting(power=4, max_points=5), 1000),
    ],
)
def test_idw_matches_brute_force_for_every_cell(spark, task_rows, weighting, height):
    task_rows(2500)
    points = make_clustered_points(4000, height)
    samples = make_samples(spark, points.tolist())
    actual = interpolate(samples, Grid(samples.extent, 130, 40), weighting).toPandas()
    expected = [
        reference_idw(points, x, y, weighting) for x, y in zip(actual.x, actual.y)
    ]
    assert len(set(zip(actual.i, actual.j))) == len(actual) == 130 * 40
    np.testing.assert_allclose(actual[["n_used", "value"]], expected, rtol=1e-10)


def test_draft_precision_is_within_tolerance_with_samples_outside_grid(spark):
    points = make_clustered_points(4000)
    grid = Grid(Extent(250_500, 1_250_000, 251_500, 1_250_700), 90, 60)
    actual = interpolate(
        make_samples(spark, points.tolist()), grid, precision=DRAFT_PRECISION
    ).toPandas()
    expected = [
        reference_idw(points, x, y, Weighting())[1] for x, y in zip(actual.x, actual.y)
    ]
    np.testing.assert_allclose(actual.value, expected, rtol=1e-3)


def test_rejects_empty_samples_and_zero_area_extent(spark):
    with pytest.raises(ValueError, match="no samples"):
        make_samples(spark, [])
    with pytest.raises(ValueError, match="with area"):
        Grid(make_samples(spark, CORNERS[:2]).extent)


def test_bilinear_sampling_clamps_at_edges_and_returns_null_outside_extent(spark):
    raster = create_df(
        spark, [(0, 0, 10.0), (1, 0, 20.0), (0, 1, 30.0), (1, 1, 60.0)], RASTER_SCHEMA
    )
    expected = [
        (-0.1, 1.0, None),
        (0.0, 0.0, 10.0),
        (2.0, 2.0, 30.0),
        (3.0, 1.0, 20.0),
        (4.0, 2.0, 40.0),
        (4.0, 4.0, 60.0),
    ]
    points = create_df(spark, expected, "x double, y double")
    assert (
        rows(Grid(Extent(0, 0, 4, 4), 2, 2).sample(raster, points, "estimate"))
        == expected
    )


@pytest.mark.parametrize(
    ("high", "expected"),
    [
        (130.0, [(100, 7.5, 15.0, 5.0, 12.5), (100, 12.5, 5.0, 15.0, 7.5)]),
        (102.5, [(100, 7.0, 5.0, 5.0, 7.0), (100, 13.0, 15.0, 15.0, 13.0)]),
        (100.0, [(100, 5.0, 5.0, 5.0, 5.0), (100, 15.0, 15.0, 15.0, 15.0)]),
    ],
)
def test_contour_saddle_is_resolved_by_corner_mean(spark, high, expected):
    raster = create_df(
        spark,
        [(0, 0, high), (1, 0, 90.0), (0, 1, 90.0), (1, 1, high), (2, 1, 900.0)],
        RASTER_SCHEMA,
    )
    assert rows(contour_segments(raster, 10, 100)) == expected


def test_filled_bands_are_valid_cover_each_square_once_and_match_cell_values(spark):
    rng = np.random.default_rng(13)
    cells = {
        (i, j): float(rng.choice([50, 100, 100, 130, 275, 420]))
        for i in range(-5, 6)
        for j in range(-4, 5)
    }
    del cells[1, 1], cells[-3, 0]
    bands = filled_bands(
        create_df(
            spark, [(*cell, value) for cell, value in cells.items()], RASTER_SCHEMA
        ),
        10,
        100,
        4,
    ).collect()
    n_squares = sum(
        {(i + 1, j), (i, j + 1), (i + 1, j + 1)} <= cells.keys() for i, j in cells
    )
    assert sum(
        shapes.signed_area(shapes.multipolygon_sides(row.geom)) for row in bands
    ) == pytest.approx(100 * n_squares)
    for row in bands:
        shapes.assert_valid(row.geom)
        sides = shapes.multipolygon_sides(row.geom)
        covered_values = [
            value
            for (i, j), value in cells.items()
            if shapes.covers(sides, (10 * i + 5, 10 * j + 5))
        ]
        assert all(
            100 * row.band <= value <= 100 * (row.band + 1) for value in covered_values
        )


def test_variogram_counts_each_pair_within_max_lag_once(spark, monkeypatch):
    monkeypatch.setattr("haulmap.operators.kriging.CHUNK_POSITIONS", 10)
    points = make_clustered_points(300).tolist()
    bins = {}
    for p, q in combinations(points, 2):
        if (distance := math.dist(p[:2], q[:2])) < 400:
            bins.setdefault(int(distance // 100), []).append(
                (distance, (p[2] - q[2]) ** 2 / 2)
            )
    expected = [
        (lag, len(pairs), *np.mean(pairs, axis=0))
        for lag, pairs in sorted(bins.items())
    ]
    np.testing.assert_allclose(
        rows(empirical_variogram(make_samples(spark, points).rows, 100, 4)),
        expected,
        rtol=1e-9,
    )


def test_kriging_predicts_held_out_points_with_calibrated_std_error(spark):
    rng = np.random.default_rng(14)
    coords = rng.random(900) * 1000 + 1000j * rng.random(900)
    values = np.linalg.cholesky(
        25 * np.exp(-np.abs(coords[:, None] - coords) / 150)
    ) @ rng.standard_normal(900)
    points = np.column_stack([coords.real, coords.imag, values]).tolist()
    train_df = create_df(spark, points[:600], "x double, y double, value double")
    model = ExponentialVariogram.fit(empirical_variogram(train_df, 20, 10))
    predictions = krige(
        train_df,
        create_df(spark, points[600:], "x double, y double, truth double"),
        model,
        16,
    ).toPandas()
    error = predictions.value - predictions.truth
    assert error.std() < 0.5 * predictions.truth.std()
    assert 0.8 < (error / predictions.std_error).std() < 1.25
