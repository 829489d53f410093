"""Tests for the UTM projection against a reference computed by numerical integration on the ellipsoid."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import size, struct

from haulmap.functions.geometry import make_point
from haulmap.functions.projection import UtmZone
from haulmap.jobs.sites import reproject_point_layers
from tests.support.compare import rows
from tests.support.inputs import create_df, write_inputs


def reference_projection(
    longitude_offset: float, latitude: float
) -> tuple[float, float]:
    """Compute UTM coordinates as the meridian arc length, analytically continued to a complex isometric latitude."""
    e2 = (2 - 1 / 298.257223563) / 298.257223563

    def isometric_latitude(phi):
        return np.arctanh(np.sin(phi)) - math.sqrt(e2) * np.arctanh(
            math.sqrt(e2) * np.sin(phi)
        )

    phi = complex(math.radians(latitude))
    target = isometric_latitude(phi) + 1j * math.radians(longitude_offset)
    for _ in range(20):
        phi -= (
            (isometric_latitude(phi) - target)
            * (1 - e2 * np.sin(phi) ** 2)
            * np.cos(phi)
            / (1 - e2)
        )
    nodes, weights = np.polynomial.legendre.leggauss(30)
    radii = 6_378_137 * (1 - e2) * (1 - e2 * np.sin(phi * (nodes + 1) / 2) ** 2) ** -1.5
    arc = 0.9996 * phi / 2 * (weights @ radii)
    return 500_000 + arc.imag, arc.real


@pytest.mark.parametrize(
    ("srid", "meridian", "pole", "false_northing"),
    [(32615, -93, 84, 0), (32760, 177, -80, 1e7)],
)
def test_forward_and_inverse_projections_match_reference(
    spark, srid, meridian, pole, false_northing
):
    rng = random.Random(1)
    zone = UtmZone(srid)
    cases = []
    coords = [(rng.uniform(-6, 6), rng.uniform(0, pole)) for _ in range(200)]
    for offset, latitude in [(0, 0), (-6, 0), (6, pole), *coords]:
        x, y = reference_projection(offset, latitude)
        cases.append(
            (
                (meridian + offset + 180) % 360 - 180.0,
                float(latitude),
                x,
                y + false_northing,
            )
        )
    lon_lat = make_point("lon", "lat")
    converted = struct(
        zone.to_degrees(make_point()),
        zone.to_metres(lon_lat),
        zone.covers_degrees(lon_lat),
    )
    result = (
        create_df(spark, cases, "lon double, lat double, x double, y double")
        .select(converted)
        .collect()
    )
    for ((in_degrees, in_metres, is_covered),), expected in zip(
        result, cases, strict=True
    ):
        assert tuple(in_degrees) == pytest.approx(expected[:2], abs=1e-9) and is_covered
        assert tuple(in_metres) == pytest.approx(expected[2:], abs=1e-5)


def test_reprojection_keeps_all_points_of_a_feature_or_rejects_it(spark, tmp_path):
    features = [
        *[(1, "farm", "MULTIPOINT (-93 0, -99 84)", 4326)] * 2,
        (None, "hub", "POINT (500000 0)", None),
        (3, "farm", "MULTIPOINT (-93 0, -86.9 10)", 4326),
        (4, "farm", "POINT (-93 15)", 32615),
        (5, "farm", "POINT (1 1)", 0),
        (6, "farm", "POINT EMPTY", 4326),
    ]
    result = reproject_point_layers(
        spark, write_inputs(tmp_path / "in", layer_features=features), tmp_path
    )
    x, y = (pytest.approx(value, abs=1e-5) for value in reference_projection(-6, 84))
    expected = [(1, "farm", 1, 4326, 500_000, 0, -93, 0)] * 2 + [
        (1, "farm", 2, 4326, x, y, -99, 84)
    ] * 2
    assert rows(result) == [(None, "hub", 1, 32615, 500_000, 0, -93, 0), *expected]
    accepted, rejected = (
        spark.read.parquet(f"{tmp_path}/{kind}_features")
        for kind in ("projected", "rejected")
    )
    assert rows(accepted, size("geom"), "srid") == [(n, 32615) for n in (1, 2, 2)]
    reasons = ["outside_zone", "outside_zone", "bad_srid", "empty"]
    assert rows(rejected) == [
        (*row, reason) for row, reason in zip(features[3:], reasons)
    ]
    with pytest.raises(ValueError, match="UTM zone"):
        UtmZone(26915)
