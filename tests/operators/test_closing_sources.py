"""Tests for closing sources in stored shortest-path trees."""

import random

import pytest

from haulmap.operators.network import all_roads
from haulmap.operators.path_trees import PathTrees
from haulmap.plans.chain import SupplyChain
from haulmap.plans.live_routes import LiveRoutes
from haulmap.sources import files
from tests.operators.test_path_trees import SOURCE_SCHEMA, reference_labels
from tests.support.compare import rows
from tests.support.inputs import create_df, make_lattice


def test_closing_hubs_skips_invalidation_only_passes(spark, task_rows, monkeypatch):
    task_rows(50)
    vertices, edges = make_lattice(10, seed=3, costs=(0, 1, 2, 3), density=1)
    nodes = [vertex[0] for vertex in vertices]
    hubs = random.Random(3).sample(nodes, 9)
    tables = {
        "road_edges": edges,
        "farms": list(enumerate([*nodes, -7, -8])),
        "facilities": [(node, "hub", node) for node in hubs],
        "road_vertices": vertices,
    }
    chain = SupplyChain(
        *(create_df(spark, records, name) for name, records in tables.items()),
        stages=("farm", "hub"),
    )
    live_routes = LiveRoutes.grow(chain, n_choices=2)
    original_visit = PathTrees._visit
    propagation_flags = []

    def visit_spy(trees, blocks, may_spread, **changes):
        propagation_flags.append(may_spread)
        return original_visit(trees, blocks, may_spread, **changes)

    monkeypatch.setattr(PathTrees, "_visit", visit_spy)
    for n_remaining in (5, 2, 0):
        closures_df, hubs = (
            create_df(spark, [(node,) for node in hubs[n_remaining:]], "node bigint"),
            hubs[:n_remaining],
        )
        assert live_routes.change_facilities("hub", closures_df, is_open=False)
        assert rows(live_routes.trees.labels) == reference_labels(
            edges, [(0, node) for node in hubs], 3
        )
    assert not live_routes.change_facilities("hub", closures_df, is_open=False)
    assert propagation_flags and all(propagation_flags)


@pytest.fixture
def trees(spark):
    roads = all_roads(create_df(spark, [(0, 1, 2, 1.0), (1, 2, 3, 2.0)], "road_edges"))
    sources_df, targets_df = (
        create_df(spark, records, SOURCE_SCHEMA)
        for records in ([(0, 1), (0, 3), (1, 1)], [(0, 2), (1, 2)])
    )
    return PathTrees.grow(roads, sources_df, targets_df, n_searches=2, keep=1)


def test_source_closure_is_scoped_to_its_search_and_reversible(spark, trees):
    assert trees.close(create_df(spark, [(0, 1)], SOURCE_SCHEMA))
    assert rows(trees.labels) == [(0, 2, [(2.0, 3)]), (1, 2, [(1.0, 1)])]
    assert trees.update(
        sources=create_df(spark, [(0, 1, True)], f"{SOURCE_SCHEMA}, is_open boolean")
    )
    assert rows(trees.labels) == [(0, 2, [(1.0, 1)]), (1, 2, [(1.0, 1)])]


def test_load_returns_none_for_incompatible_layout(spark, trees, tmp_path):
    trees.save(path := str(tmp_path))
    assert PathTrees.load(spark, path) is not None
    files.write_manifest(
        spark, path, **files.read_manifest(spark, path) | {"version": 1, "layout": None}
    )
    assert PathTrees.load(spark, path) is None
