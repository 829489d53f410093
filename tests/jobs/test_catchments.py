"""Test the catchment jobs against exact reference geometry, using synthetic farms with known hubs."""

import random
from itertools import combinations, pairwise

import pytest

from haulmap.jobs import analysis, catchments
from tests.support import shapes
from tests.support.compare import rows, run_reference_sql
from tests.support.inputs import NAN, write_inputs

MILL_BY_HUB = {1: 100, 2: 100, 3: 100, 4: 200, 5: 200, 6: 200, 7: 200}


def make_farm_plots() -> dict:
    """Generate farm geometries, keyed by hub."""
    rng = random.Random(19)

    def make_cluster(x, y, n):
        return [
            [
                (round(rng.gauss(x, 300), 1), round(rng.gauss(y, 300), 1))
                for _ in range(2)
            ]
            for _ in range(n)
        ]

    return {
        1: make_cluster(0, 0, 40) + [None, [], [(NAN, 0.0), (900.0, 900.0)]],
        2: make_cluster(500, 0, 25),
        3: [[(round(x, -2), round(y, -2))] for (x, y), _ in make_cluster(200, 400, 40)],
        4: make_cluster(300, -300, 20),
        5: [[(0.0, 0.0)], [(0.0, 0.0)], [(5.0, 5.0), (9.0, 0.0)]],
        6: [[(10.0 * n, 20.0 * n)] for n in range(5)],
        7: [None],
    }


PLOTS = make_farm_plots()
POSITIONS = {
    hub: [geom[0] for geom in farms if geom and geom[0][0] is not NAN]
    for hub, farms in PLOTS.items()
}
SUBMITTED_POINTS = [
    (100.0 * x, 100.0 * y) for x in range(-6, 11) for y in range(-6, 11)
] + POSITIONS[2]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    roads = [(-hub, hub) for hub in MILL_BY_HUB] + [
        *MILL_BY_HUB.items(),
        (100, 300),
        (200, 300),
        (300, 400),
    ]
    nodes_by_stage = {
        "hub": MILL_BY_HUB,
        "mill": [100, 200],
        "roaster": [300],
        "exporter": [400],
    }
    farms = [(-hub, geom) for hub, geoms in PLOTS.items() for geom in geoms]
    submissions = [
        (n, "farm", None, *point) for n, point in enumerate(SUBMITTED_POINTS)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("catchments"),
        road_edges=[(n, *road, 1.0) for n, road in enumerate(roads)],
        farms=[(n, *farm) for n, farm in enumerate(farms)],
        facilities=[
            (node, stage, node)
            for stage, nodes in nodes_by_stage.items()
            for node in nodes
        ],
        site_submissions=submissions
        + submissions[:9]
        + [(-1, "hub", None, 0.0, 0.0), (-2, "farm", None, NAN, 0.0)],
    )


@pytest.fixture(scope="module")
def borders():
    return {
        hub: list(shapes.boundary_sides(shapes.alpha_shape(POSITIONS[hub])[1]))
        for hub in (1, 2, 3, 4)
    }


def test_status_reports_reason_for_missing_polygon(spark, folder):
    actual = rows(catchments.catchment_status(spark, folder))
    assert actual[0] == (1, 43, 40, "ok")
    assert actual[4:] == [
        (5, 3, 2, "too_few_points"),
        (6, 5, 5, "collinear"),
        (7, 1, 0, "too_few_points"),
    ]


def test_writes_polygons_and_reports_skipped_hubs(spark, folder, borders, tmp_path):
    actual = analysis.catchment_polygons(spark, folder, tmp_path).collect()
    assert sorted(row.hub_node for row in actual) == sorted(borders)
    for row in actual:
        border = borders[row.hub_node]
        assert set(
            shapes.multipolygon_sides(shapes.parse_multipolygon(row.wkt))
        ) == set(border)
        assert (row.area_m2, row.perimeter_m) == pytest.approx(
            (shapes.signed_area(border), shapes.perimeter(border))
        )
    skipped_hubs = spark.read.parquet(f"{tmp_path}/runs/*/unoutlined_hubs")
    assert rows(skipped_hubs) == [
        (5, 2, "too_few_points"),
        (6, 5, "collinear"),
        (7, 0, "too_few_points"),
    ]


def test_fixed_alpha_allows_multipart_or_empty_polygons(spark, folder):
    actual = catchments.catchment_fixed_alpha(spark, folder, 5000.0).collect()
    assert len(actual) == 4 and max(row.n_parts for row in actual) > 1
    for row in actual:
        _, triangles = shapes.alpha_shape(POSITIONS[row.hub_node], 5000.0)
        assert (row.n_triangles, row.n_parts) == (
            len(triangles),
            shapes.count_parts(triangles),
        )
        assert set(
            shapes.multipolygon_sides(shapes.parse_multipolygon(row.wkt))
        ) == shapes.boundary_sides(triangles)


def test_convex_hulls_include_all_plots(spark, folder):
    actual = rows(catchments.catchment_convex_hulls(spark, folder))
    assert [hub for hub, *_ in actual] == [1, 2, 3, 4, 5]
    for hub, *metrics in actual:
        plots = {
            point for geom in PLOTS[hub] for point in geom or () if point[0] is not NAN
        }
        triangles = shapes.delaunay(plots)
        border = shapes.boundary_sides(triangles)
        area = shapes.signed_area(border)
        centroid = [
            float(sum(shapes.turn(*t) * sum(p[axis] for p in t) for t in triangles))
            / 6
            / area
            for axis in (0, 1)
        ]
        assert metrics == pytest.approx(
            [len(plots), area, shapes.perimeter(border), *centroid]
        )


def test_overlaps_match_pairwise_intersection_areas(spark, folder, borders):
    overlap_areas = {
        (a, b): shapes.area_covered(borders[a] + borders[b], 2)
        for a, b in combinations(borders, 2)
    }
    actual = {
        (a, b): metrics
        for a, b, *metrics in catchments.catchment_overlaps(spark, folder).collect()
    }
    assert actual.keys() == {pair for pair, area in overlap_areas.items() if area > 1}
    for pair, metrics in actual.items():
        assert metrics == pytest.approx(
            [
                overlap_areas[pair],
                *(
                    overlap_areas[pair] / shapes.signed_area(borders[hub])
                    for hub in pair
                ),
            ]
        )


def test_matches_submitted_farms_to_covering_catchments(spark, folder, borders):
    covering = [
        [hub for hub, border in borders.items() if shapes.covers(border, point)]
        for point in SUBMITTED_POINTS
    ]
    expected = [
        (n, len(hubs), min(hubs, default=None)) for n, hubs in enumerate(covering)
    ]
    assert rows(catchments.sites_in_catchments(spark, folder)) == expected


def test_mill_supply_areas_are_unions_of_catchments(spark, folder, borders):
    actual = rows(catchments.mill_supply_areas(spark, folder))
    assert [row[:2] for row in actual] == [(100, 3), (200, 1)]
    for mill, _, summed_area, union_area, wkt in actual:
        sides = [
            side
            for hub, border in borders.items()
            if MILL_BY_HUB[hub] == mill
            for side in border
        ]
        union = shapes.parse_multipolygon(wkt)
        shapes.assert_valid(union)
        assert (summed_area, union_area) == pytest.approx(
            (shapes.signed_area(sides), shapes.area_covered(sides, 1))
        )
        assert shapes.signed_area(shapes.multipolygon_sides(union)) == pytest.approx(
            union_area
        )


def test_zonal_costs_aggregate_cells_within_each_catchment(spark, folder, borders):
    cells = run_reference_sql("fine_cost_surface", folder).to_pylist()
    actual = rows(catchments.catchment_zonal_costs(spark, folder))
    assert len(actual) == len(borders)
    for hub, *stats in actual:
        values = [
            cell["value"]
            for cell in cells
            if shapes.covers(borders[hub], (100 * cell["i"] + 50, 100 * cell["j"] + 50))
        ]
        assert stats == pytest.approx(
            [len(values), min(values), sum(values) / len(values), max(values)]
        )


def test_simplification_reduces_vertices_within_tolerance(spark, folder, borders):
    actual = rows(catchments.catchment_simplified(spark, folder))
    assert len(actual) == len(borders)
    for hub, exact_area, n_vertices, wkt in actual:
        sides = [
            side
            for part in shapes.parse_multipolygon(wkt)
            for ring in part
            for side in pairwise(ring)
        ]
        assert exact_area == pytest.approx(shapes.signed_area(borders[hub]))
        assert n_vertices == len(sides) < len(borders[hub])
        assert all(
            min(shapes.distance_to_side(vertex, *side) for side in sides) <= 50
            for vertex, _ in borders[hub]
        )
