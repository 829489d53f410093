import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulmap.operators.nearest import NeighbourIndex
from haulmap.operators.point_tree import UNBOUNDED_AREA, Ellipse, PointTree
from haulmap.operators.proximity import proximity_groups
from tests.support import graphs
from tests.support.compare import rows
from tests.support.inputs import INF, NAN, create_df

spots = st.lists(
    st.tuples(st.integers(-6, 6), st.integers(-6, 6)), min_size=1, max_size=80
)


@settings(deadline=None, database=None)
@given(spots, spots, st.integers(1, 6), st.sampled_from([math.inf, 5, 1]))
def test_tree_ranks_by_distance_then_index(points, queries, k, radius):
    tree = PointTree(*np.array(points, dtype=float).T, leaf_size=3)
    counts, indices, _ = tree.nearest(
        *np.array(queries, dtype=float).T, k, Ellipse.circle(radius)
    )
    for (x, y), nearest in zip(queries, np.split(indices, np.cumsum(counts))):
        ranked = sorted(
            ((px - x) ** 2 + (py - y) ** 2, n) for n, (px, py) in enumerate(points)
        )
        assert nearest.tolist() == [
            n for distance_sq, n in ranked[:k] if distance_sq <= radius**2
        ]


def in_area(area: Ellipse, dx: float, dy: float) -> bool:
    if area.radius1 == area.radius2:
        return dx * dx + dy * dy <= area.radius1**2
    rotated = complex(dx, dy) * np.exp(-1j * math.radians(area.angle))
    return math.hypot(rotated.real / area.radius1, rotated.imag / area.radius2) <= 1


@pytest.mark.parametrize("n_rows", [None, 25], ids=["broadcast", "blocks"])
@pytest.mark.parametrize(
    ("k", "area", "owner"),
    [
        (1, UNBOUNDED_AREA, None),
        (5, Ellipse.circle(10), "farm"),
        (4, Ellipse(14, 5, 30), None),
    ],
)
def test_knn_join_is_exact_with_coincident_points_ties_and_outliers(
    spark, task_rows, n_rows, k, area, owner
):
    task_rows(n_rows)
    rng = random.Random(6)

    def generate_coords(n):
        coincident = [(20.0, 20.0)] * (n // 3)
        return coincident + [
            (float(rng.randrange(50)), float(rng.randrange(50))) for _ in range(n)
        ]

    points = [(n, n // 7, x, y) for n, (x, y) in enumerate(generate_coords(200))]
    queries = [
        (n, n % 9, x, y)
        for n, (x, y) in enumerate(
            [*generate_coords(120), (-1e6, 3.0), (1e200, -1e200), (24.5, 24.5)]
        )
    ]
    schema = "id bigint, farm bigint, x double, y double"
    invalid_points = [(-1, 0, NAN, 1.0), (-2, 0, None, 1.0), (-3, 0, 1.0, INF)]
    index = NeighbourIndex(
        create_df(spark, invalid_points + points[::-1], schema), ["id"], k, area, owner
    )

    expected = []
    for query_id, farm, x, y in queries + queries[:1]:
        offsets = [
            (n, px - x, py - y)
            for n, point_farm, px, py in points
            if not owner or point_farm != farm
        ]
        ranked = sorted(
            (dx * dx + dy * dy, n) for n, dx, dy in offsets if in_area(area, dx, dy)
        )
        expected.append((query_id, [n for _, n in ranked[:k]]))
    assert rows(
        index.join(create_df(spark, queries + queries[:1], schema)),
        "id",
        "neighbours.id",
    ) == sorted(expected)


def test_empty_index_returns_no_neighbours(spark):
    index = NeighbourIndex(
        create_df(spark, [], "id bigint, x double, y double"), ["id"]
    )
    assert rows(index.join(create_df(spark, [(1.0, 2.0)], "x double, y double"))) == [
        (1.0, 2.0, [])
    ]


def test_proximity_groups_are_transitive_with_inclusive_radius(spark, task_rows):
    task_rows(100)
    rng = random.Random(7)
    coords = [(rng.uniform(-60, 60), rng.uniform(-60, 60)) for _ in range(400)] + [
        (0.0, -0.0)
    ] * 30
    coords += [(200.0 + 3 * n, 4.0 * n) for n in range(20)] + [
        (300.0, 0.0),
        (305.000001, 0.0),
    ]
    edges = [
        (0, a, b, 0.0)
        for a, p in enumerate(coords)
        for b, q in enumerate(coords[:a])
        if math.dist(p, q) <= 5
    ]
    graph = graphs.neighbours(edges)
    points = create_df(
        spark,
        [(n, *coord) for n, coord in enumerate(coords)],
        "id bigint, x double, y double",
    )
    expected = [
        (n, min(graphs.shortest_path_costs(graph, n))) for n in range(len(coords))
    ]
    assert rows(proximity_groups(points, "id", 5.0), "id", "group") == expected


def test_groups_dense_clusters_without_pairwise_comparison(spark):
    clusters = spark.range(150_000).selectExpr(
        "id",
        "id % 3 * 14.5D + id % 3 DIV 2 * 0.6D + 10 * rand(1) AS x",
        "10 * rand(2) AS y",
    )
    assert rows(proximity_groups(clusters, "id", 5.0).groupBy("group").count()) == [
        (0, 100_000),
        (2, 50_000),
    ]


def test_cells_can_be_linked_by_non_extreme_points(spark):
    coords = [(1.0, -1.7), (0.99, 0.0), (1.0, 1.7), (0.0, 0.0), (5.98, 0.0)]
    points = create_df(
        spark,
        [(n, *coord) for n, coord in enumerate(coords)],
        "id bigint, x double, y double",
    )
    assert rows(proximity_groups(points, "id", 5.0).select("group").distinct()) == [
        (0,)
    ]
