"""Convert between WGS 84 degrees and UTM metres using the Krueger series (Karney, 2011).

The fourth-order series are accurate to well under a millimetre within 3,000 km of the central meridian.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    atanh,
    cos,
    cosh,
    hypot,
    radians,
    rint,
    sin,
    sinh,
)

from haulmap.functions.geometry import make_point
from haulmap.functions.values import let

WGS84_SRID = 4326

# WGS 84 ellipsoid parameters, followed by the UTM central meridian scale factor and false origin.
EQUATORIAL_RADIUS = 6_378_137.0
FLATTENING = 1 / 298.257223563
SCALE = 0.9996
FALSE_EASTING = 500_000.0
SOUTHERN_FALSE_NORTHING = 10_000_000.0

# Series coefficients. Each row is a polynomial in the third flattening n, with powers from n to n ** 4.
FORWARD_COEFFICIENTS = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
INVERSE_COEFFICIENTS = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360),
    (0, 1 / 48, 1 / 15, -437 / 1440),
    (0, 0, 17 / 480, -37 / 840),
    (0, 0, 0, 4397 / 161280),
)
LATITUDE_COEFFICIENTS = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)

_N = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
_METRES_PER_RADIAN = SCALE * EQUATORIAL_RADIUS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)


@dataclass(frozen=True)
class UtmZone:
    """A UTM zone identified by ``srid``. Geographic points store longitude in ``x`` and latitude in ``y``.

    Raises:
        ValueError: unless the SRID is 32601 to 32660 (northern hemisphere) or 32701 to 32760 (southern).
    """

    srid: int

    def __post_init__(self):
        if self.srid // 100 not in (326, 327) or not 1 <= self.srid % 100 <= 60:
            raise ValueError(f"{self.srid} is not the SRID of a WGS 84 UTM zone")

    def covers_degrees(self, point: Column) -> Column:
        """Return whether the point is in the hemisphere's UTM latitude range, within 6 degrees of the central meridian."""
        min_lat, max_lat = (-80, 0) if self._false_northing else (0, 84)
        return (
            point.x.between(-180, 180)
            & (F.abs(self._from_meridian(point)) <= 6)
            & point.y.between(min_lat, max_lat)
        )

    def covers_metres(self, point: Column) -> Column:
        """Return whether the point is within the zone's projected bounds.

        These extend 500 km from the central meridian and 9,000 km from the equator in the zone's hemisphere.
        """
        min_northing = max(0, self._false_northing - 9_000_000)
        return point.x.between(0, 2 * FALSE_EASTING) & point.y.between(
            min_northing, min_northing + 9_000_000
        )

    def to_metres(self, point: Column) -> Column:
        """Project a point in degrees to easting and northing."""
        sin_lat = sin(radians(point.y))
        longitude = radians(self._from_meridian(point))

        def project_spherical(tan_conformal: Column) -> Column:
            return make_point(
                atanh(sin(longitude) / hypot(tan_conformal, 1.0)),
                atan2(tan_conformal, cos(longitude)),
            )

        def scale_and_offset(coords: Column) -> Column:
            easting = _METRES_PER_RADIAN * coords.x
            northing = _METRES_PER_RADIAN * coords.y
            return make_point(FALSE_EASTING + easting, self._false_northing + northing)

        spherical = let(
            sinh(atanh(sin_lat) - _ECCENTRICITY * atanh(_ECCENTRICITY * sin_lat)),
            project_spherical,
        )
        return let(
            let(
                spherical,
                lambda coords: _apply_series_correction(
                    coords, _evaluate_coefficients(FORWARD_COEFFICIENTS)
                ),
            ),
            scale_and_offset,
        )

    def to_degrees(self, point: Column) -> Column:
        """Convert a point in metres to longitude and latitude."""

        def geodetic_latitude(conformal_lat: Column) -> Column:
            return conformal_lat + sum(
                coeff * sin(2 * k * conformal_lat)
                for k, coeff in enumerate(
                    _evaluate_coefficients(LATITUDE_COEFFICIENTS), 1
                )
            )

        def to_geographic(coords: Column) -> Column:
            longitude = _wrap_longitude(
                self._meridian + F.degrees(atan2(sinh(coords.x), cos(coords.y)))
            )
            return make_point(
                longitude,
                F.degrees(let(asin(sin(coords.y) / cosh(coords.x)), geodetic_latitude)),
            )

        easting = point.x - FALSE_EASTING
        northing = point.y - self._false_northing
        normalized = make_point(
            easting / _METRES_PER_RADIAN, northing / _METRES_PER_RADIAN
        )
        return let(
            let(
                normalized,
                lambda coords: _apply_series_correction(
                    coords,
                    [-coeff for coeff in _evaluate_coefficients(INVERSE_COEFFICIENTS)],
                ),
            ),
            to_geographic,
        )

    @property
    def _meridian(self) -> float:
        return 6.0 * (self.srid % 100) - 183

    @property
    def _false_northing(self) -> float:
        return SOUTHERN_FALSE_NORTHING * (self.srid // 100 == 327)

    def _from_meridian(self, point: Column) -> Column:
        return _wrap_longitude(point.x - self._meridian)


def _evaluate_coefficients(series: Sequence[Sequence[float]]) -> list[float]:
    return [
        sum(coeff * _N**power for power, coeff in enumerate(polynomial, 1))
        for polynomial in series
    ]


def _apply_series_correction(point: Column, coefficients: Sequence[float]) -> Column:
    """Return z + sum(c_k * sin(2kz)) as a point, where z = y + ix and c_k is the k-th coefficient."""
    dx = sum(
        coeff * cos(2 * k * point.y) * sinh(2 * k * point.x)
        for k, coeff in enumerate(coefficients, 1)
    )
    dy = sum(
        coeff * sin(2 * k * point.y) * cosh(2 * k * point.x)
        for k, coeff in enumerate(coefficients, 1)
    )
    return make_point(point.x + dx, point.y + dy)


def _wrap_longitude(longitude: Column) -> Column:
    return let(longitude, lambda degrees: degrees - 360 * rint(degrees / 360))
