import math
import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulmap.functions.geometry import MULTIPOLYGON
from haulmap.operators.alpha_shapes import alpha_shapes
from haulmap.operators.delaunay import triangulate
from haulmap.operators.hulls import convex_hulls
from haulmap.operators.overlay import PolygonIndex
from haulmap.operators.predicates import orientation
from haulmap.operators.thinning import simplify_geometry
from tests.support import shapes
from tests.support.compare import rows
from tests.support.inputs import create_df

POINT_GROUP_SCHEMA = "group bigint, x double, y double"


def make_point_groups() -> dict:
    rng = random.Random(9)

    def make_cluster(n, x=0.0, stddev=100.0):
        return [
            (
                round(250_000 + rng.gauss(x, stddev), 2),
                round(1_250_000 + rng.gauss(0, stddev), 2),
            )
            for _ in range(n)
        ]

    return {
        1: make_cluster(160),
        2: make_cluster(30, -400, 30)
        + make_cluster(30, 400, 30)
        + make_cluster(3, 0, 2),
        3: [
            (10.0 * x, 10.0 * y)
            for x in range(12)
            for y in range(12)
            if rng.random() < 0.7
        ],
        4: [(0.0, 0.0), (10.0, 0.0), (5.0, 8.0), (5.0, 1.0)] * 2,
        5: [(0.0, 0.0), (0.0, -0.0), (1.0, 1.0)],
        6: [(float(n), 2.0 * n) for n in range(40)],
        7: [(1000.0 * n, 1000.0 * n * n) for n in range(25)],
    }


def point_groups_to_df(spark, groups: dict):
    return create_df(
        spark,
        [(group, *point) for group, points in groups.items() for point in points],
        POINT_GROUP_SCHEMA,
    )


def test_orientation_is_exact_for_nearly_collinear_points():
    a = 0.5 + np.arange(-20, 21) * 2.0**-53 + 0.5j
    expected = [
        np.sign(shapes.turn(shapes.exact((p.real, p.imag)), (12, 12), (24, 24)))
        for p in a
    ]
    assert (
        orientation(a, np.full(41, 12 + 12j), np.full(41, 24 + 24j)).tolist()
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.sets(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=30),
    st.sampled_from([1, 0.1]),
)
def test_triangles_have_empty_circumcircles_and_cover_convex_hull(
    lattice_points, scale
):
    points = sorted((x * scale, y * scale) for x, y in lattice_points)
    simplices, _ = triangulate(
        np.array([complex(*point) for point in points]), np.zeros(len(points))
    )
    triangles = [
        [shapes.exact(points[vertex]) for vertex in triangle] for triangle in simplices
    ]
    assert shapes.boundary_sides(triangles) == shapes.boundary_sides(
        shapes.delaunay(points)
    )
    for triangle in triangles:
        x, y, radius_sq = shapes.circumcircle(*triangle)
        assert shapes.turn(*triangle) > 0
        assert all(
            (px - x) ** 2 + (py - y) ** 2 >= radius_sq
            for px, py in map(shapes.exact, points)
        )


@pytest.mark.parametrize("n_rows", [None, 20], ids=["whole", "in blocks"])
@pytest.mark.parametrize("alpha", [None, 50.0, 400.0])
def test_alpha_shapes_match_exact_geometry(spark, task_rows, n_rows, alpha):
    task_rows(n_rows)
    groups = make_point_groups()
    actual = {
        row.group: row
        for row in alpha_shapes(point_groups_to_df(spark, groups), alpha).collect()
    }
    assert actual.keys() == groups.keys()
    for group, points in groups.items():
        row, expected = actual[group], shapes.alpha_shape(points, alpha)
        assert row.n_points == len(set(points))
        if expected is None:
            assert (row.geom, row.alpha, row.n_triangles, row.n_outside) == (
                None,
                None,
                0,
                row.n_points,
            )
            continue
        expected_alpha, expected_triangles = expected
        shapes.assert_valid(row.geom)
        assert row.alpha == pytest.approx(expected_alpha, rel=1e-9)
        assert set(shapes.multipolygon_sides(row.geom)) == shapes.boundary_sides(
            expected_triangles
        )
        assert (row.n_triangles, len(row.geom)) == (
            len(expected_triangles),
            shapes.count_parts(expected_triangles),
        )
        assert row.n_outside == row.n_points - len(
            {vertex for triangle in expected_triangles for vertex in triangle}
        )


def test_convex_hulls_of_groups_spanning_multiple_batches(spark, task_rows):
    task_rows(20)
    groups = make_point_groups()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        actual = convex_hulls(point_groups_to_df(spark, groups)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(row.group for row in actual) == sorted(groups)
    for group, n_points, hull in actual:
        expected = shapes.boundary_sides(shapes.delaunay(groups[group]))
        assert (n_points, len(hull) > 3) == (len(set(groups[group])), bool(expected))
        assert shapes.signed_area(
            shapes.multipolygon_sides([[hull]])
        ) == shapes.signed_area(expected)


def box(x1, y1, x2, y2):
    return [
        (float(x), float(y))
        for x, y in ((x1, y1), (x2, y1), (x2, y2), (x1, y2), (x1, y1))
    ]


@pytest.fixture(scope="module")
def layer(spark):
    """Build polygons that cross, nest, touch and share edges, plus irregular lattice shapes combining these cases."""
    fixed_geoms = [
        [[box(0, 0, 10, 10), box(2, 2, 8, 8)[::-1]]],
        [[box(4, 4, 6, 6)], [box(10, 3, 14, 7)]],
        [[box(0, 0, 10, 10), box(2, 2, 8, 8)[::-1]]],
        [[box(14, 7, 16, 9)]],
        [[[(-3.0, -1.0), (9.0, 0.5), (1.0, 6.0), (-3.0, -1.0)]]],
        [[box(-900, -900, 900, 0)]],
    ]
    rng = random.Random(10)
    point_groups = {
        n: [
            (float(rng.randrange(n, n + 11)), float(rng.randrange(11)))
            for _ in range(40)
        ]
        for n in range(5)
    }
    random_geoms = [
        [[list(map(tuple, ring)) for ring in part] for part in row.geom]
        for row in alpha_shapes(point_groups_to_df(spark, point_groups), 2.5).collect()
    ]
    polygons = [
        (n, int(n >= len(fixed_geoms)), geom)
        for n, geom in enumerate(fixed_geoms + random_geoms)
    ]
    return polygons, create_df(
        spark, polygons, f"id bigint, group bigint, geom {MULTIPOLYGON}"
    )


def test_covering_includes_boundaries_and_excludes_holes(spark, layer):
    polygons, df = layer
    points = [(x / 2, y / 2) for x in range(-2, 34) for y in range(-2, 22)] + [
        (1e300, -1e300)
    ]
    boundaries = {n: shapes.multipolygon_sides(geom) for n, _, geom in polygons}
    expected = [
        (*point, n)
        for point in points
        for n, sides in boundaries.items()
        if shapes.covers(sides, point)
    ]
    assert (
        rows(
            PolygonIndex(df.drop("group")).covering(
                create_df(spark, points, "x double, y double")
            )
        )
        == expected
    )


def test_overlap_areas(layer):
    polygons, df = layer
    actual = {
        (a, b): area
        for a, b, area in PolygonIndex(df.drop("group")).overlaps().collect()
    }
    for (a, _, geom_a), (b, _, geom_b) in combinations(polygons, 2):
        assert actual.get((a, b), 0) == pytest.approx(
            shapes.area_covered(shapes.multipolygon_sides(geom_a + geom_b), 2), abs=1e-8
        )


def test_unions_are_valid_and_count_overlaps_once(layer):
    polygons, df = layer
    unions = dict(PolygonIndex(df).unions().collect())
    assert unions.keys() == {0, 1}
    for group, union in unions.items():
        sides = [
            side
            for _, geom_group, geom in polygons
            if geom_group == group
            for side in shapes.multipolygon_sides(geom)
        ]
        shapes.assert_valid(union)
        assert shapes.signed_area(shapes.multipolygon_sides(union)) == pytest.approx(
            shapes.area_covered(sides, 1), rel=1e-12
        )


def test_simplification_stays_within_tolerance_with_near_minimal_vertex_count(spark):
    rng = random.Random(11)

    def make_ring(n, radius, noise):
        polar_coords = [
            (radius + rng.uniform(-noise, noise), 2 * math.pi * step / n)
            for step in range(n)
        ]
        vertices = [
            (length * math.cos(angle), length * math.sin(angle))
            for length, angle in polar_coords
        ]
        return vertices + vertices[:1]

    geoms = [
        [[make_ring(60, 900, 70), make_ring(12, 20, 5)[::-1]], [make_ring(3, 500, 0)]],
        [],
        [[box(0, 0, 900, 1)]],
        [[make_ring(40, 150, 60)]],
    ]
    df = create_df(spark, [(geom,) for geom in geoms], f"geom {MULTIPOLYGON}")
    for before, after in df.select("geom", simplify_geometry("geom", 50.0)).collect():
        assert [len(part) for part in after] == [len(part) for part in before]
        for ring, simplified in zip(sum(before, []), sum(after, [])):
            indices = [ring.index(vertex) for vertex in simplified[:-1]] + [
                len(ring) - 1
            ]
            assert (
                indices == sorted(set(indices))
                and simplified[0] == simplified[-1] == ring[0]
            )
            assert all(
                shapes.distance_to_side(p, ring[a], ring[b]) <= 50
                for a, b in pairwise(indices)
                for p in ring[a:b]
            )
            assert (
                3 <= len(simplified) - 1 <= shapes.min_simplified_vertices(ring, 50) + 1
            )
