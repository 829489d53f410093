"""Tests comparing distributed cycle ranking and border tracing with single-process traversal."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from haulmap.operators import borders
from haulmap.operators.borders import (
    assemble_multipolygons,
    order_ring_vertices,
    regions_within,
)
from haulmap.operators.cycles import rank_cycles
from haulmap.operators.rings import build_multipolygons, polygonize
from tests.support.compare import rows
from tests.support.graphs import shortest_path_costs
from tests.support.inputs import create_df


@pytest.mark.parametrize("areas_help", [True, False])
def test_cycle_positions_follow_successor_order(spark, task_rows, areas_help):
    task_rows(150)
    rng = random.Random(1)
    ids = iter(rng.sample(range(-(10**12), 10**12), 1_000))
    cycles = [[next(ids) for _ in range(length)] for length in (1, 2, 3, 94, 900)]
    items = [
        (
            item,
            cycle[(k + 1) % len(cycle)],
            k // 40 if areas_help else rng.randrange(99),
        )
        for cycle in cycles
        for k, item in enumerate(cycle)
    ]
    ranked = rows(
        rank_cycles(create_df(spark, items, "item bigint, next bigint, area int")),
        "cycle",
        "position",
        "item",
    )
    cycle_ids = {cycle_id for cycle_id, _, _ in ranked}
    starts = [
        (cycle, k)
        for cycle in cycles
        for k, item in enumerate(cycle)
        if item in cycle_ids
    ]
    assert len(starts) == len(cycles)
    assert ranked == sorted(
        (cycle[k], *ranked_item)
        for cycle, k in starts
        for ranked_item in enumerate(cycle[k:] + cycle[:k])
    )


def test_border_with_touching_parts_holes_and_islands_matches_local_tracing(
    spark, task_rows
):
    task_rows(200)
    rng = random.Random(2)
    cells = {complex(x, y) for x in range(30) for y in range(30) if rng.random() < 0.68}
    steps = (-1j, 1, 1j, -1)
    corners = (0, 1, 1 + 1j, 1j, 0)
    cell_ids = {cell: int(30 * cell.real + cell.imag) for cell in cells}
    graph = {
        cell_ids[cell]: {
            cell_ids[cell + step]: 0 for step in steps if cell + step in cells
        }
        for cell in cells
    }
    component_ids = {}
    for cell in graph:
        component_ids |= (
            {}
            if cell in component_ids
            else dict.fromkeys(shortest_path_costs(graph, cell), cell)
        )
    edges = [
        (component_ids[cell_ids[cell]], cell + corners[k], cell + corners[k + 1])
        for cell in cells
        for k, step in enumerate(steps)
        if cell + step not in cells
    ]
    _, start, end = map(np.array, zip(*edges))
    (expected,) = build_multipolygons(start, end, [slice(None)]).to_pylist()
    assert len(expected) > 5 and len(expected[0]) > 20

    edge_table = [
        (group, part, a.real, a.imag, b.real, b.imag)
        for part, a, b in edges
        for group in (1, 2)
    ]
    edge_table = create_df(
        spark,
        edge_table,
        "group bigint, part bigint, x1 double, y1 double, x2 double, y2 double",
    )
    multipolygons_df = assemble_multipolygons(
        order_ring_vertices(edge_table, expr("int(x1 / 10) * 3 + int(y1 / 10)"))
    )
    assert multipolygons_df.toArrow()["geom"].to_pylist() == [expected, expected]


def ring_sides(*vertices: complex) -> list[tuple[complex, complex]]:
    return list(zip(vertices, vertices[1:] + vertices[:1]))


def square(
    lower_left: complex, size: float, orientation: int = 1
) -> list[tuple[complex, complex]]:
    return ring_sides(
        *[lower_left + size * corner for corner in (0, 1, 1 + 1j, 1j)][::orientation]
    )


def random_border(seed: int, width: int) -> list[tuple[complex, complex]]:
    """Return the boundary edges of randomly sampled grid triangles, offset to realistic map coordinates."""
    rng, edges = random.Random(seed), set()
    for lower_left in (
        complex(250_000 + x, 1_250_000 + y) for x in range(width) for y in range(width)
    ):
        for triangle in rng.choice(
            [((0, 1, 1j), (1, 1 + 1j, 1j)), ((0, 1, 1 + 1j), (0, 1 + 1j, 1j))]
        ):
            if rng.random() < 0.82:
                edges.update(ring_sides(*(lower_left + corner for corner in triangle)))
    return [(a, b) for a, b in edges if (b, a) not in edges]


def test_only_short_or_unclosed_borders_use_single_task_and_geometry_is_preserved(
    spark, task_rows, monkeypatch
):
    task_rows(24)
    monkeypatch.setattr(
        "haulmap.operators.cycles.task_count", lambda _, n_items: 1 + n_items // 300
    )
    nested_rings = (
        square(0j, 30)
        + square(2 + 2j, 20, -1)
        + square(4 + 4j, 12)
        + square(6 + 6j, 2, -1)
    )
    aligned_holes = (
        square(10 + 6j, 1, -1) + square(24 + 6j, 1, -1) + square(26 + 6j, 3, -1)
    )
    regions = {
        1: random_border(3, 22),
        2: random_border(4, 12),
        3: nested_rings
        + aligned_holes
        + square(30 + 30j, 5)
        + ring_sides(2 + 2j, 3.5 + 3j, 3 + 3.5j),
        4: square(0j, 1),
        5: [edge for k in range(8) for edge in square(20.0 * k + 0j, 1 + k)][1:]
        + [(0j, 1 + 1e-12j)],
    }
    single_task_groups = []

    def polygonize_spy(edges_df, keys):
        single_task_groups.extend(rows(edges_df.select(keys).distinct()))
        return polygonize(edges_df, keys)

    monkeypatch.setattr(borders, "polygonize", polygonize_spy)
    edge_rows = [
        (group, a.real, a.imag, b.real, b.imag)
        for group, edges in regions.items()
        for a, b in edges
    ]
    actual = regions_within(
        create_df(
            spark, edge_rows, "group bigint, x1 double, y1 double, x2 double, y2 double"
        )
    ).toArrow()
    assert single_task_groups == [(4,), (5,)] and sorted(
        actual["group"].to_pylist()
    ) == list(regions)
    for region in actual.to_pylist():
        (expected,) = build_multipolygons(
            *np.array(regions[region["group"]]).T, [slice(None)]
        ).to_pylist()
        assert region["geom"] == expected


def test_empty_input_returns_no_regions(spark):
    assert (
        rows(
            regions_within(
                create_df(
                    spark,
                    [],
                    "group bigint, x1 double, y1 double, x2 double, y2 double",
                )
            )
        )
        == []
    )
