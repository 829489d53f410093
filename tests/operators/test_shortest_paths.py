import random

import pytest

from haulmap.operators import shortest_paths
from haulmap.operators.network import Network, open_roads
from haulmap.operators.shortest_paths import cheapest_sources, cost_matrix
from haulmap.runtime.scratch import measured
from tests.support import graphs
from tests.support.compare import rows
from tests.support.inputs import create_df, make_lattice

VERTICES, EDGES = make_lattice(12, seed=1)
GRAPH = graphs.neighbours(EDGES)
SOURCES = random.Random(1).sample(sorted(GRAPH), 7)


def build(spark, *edge_lists, vertices=VERTICES):
    positions = (
        None if vertices is None else create_df(spark, vertices, "road_vertices")
    )
    return Network.build(
        *(open_roads(create_df(spark, edges, "road_edges")) for edges in edge_lists),
        positions=positions
    )


def expected_labels(graph, initial_costs: dict, max_labels: int) -> dict:
    path_costs = {
        source: graphs.shortest_path_costs(graph, source)
        for source in initial_costs
        if source in graph
    }
    labels = {
        node: sorted(
            (costs[node] + initial_costs[source], source)
            for source, costs in path_costs.items()
            if node in costs
        )
        for node in graph
    }
    return {
        node: node_labels[:max_labels]
        for node, node_labels in labels.items()
        if node_labels
    }


def group_labels_by_node(label_rows) -> dict:
    labels = {row.node: [tuple(label) for label in row.labels] for row in label_rows}
    assert len(labels) == len(label_rows)
    return labels


@pytest.mark.parametrize(
    ("n_rows", "n_blocks", "keep"), [(None, 1, 1), (60, 4, 2), (30, 8, 3)]
)
def test_searches_with_initial_costs_match_dijkstra(
    spark, task_rows, monkeypatch, n_rows, n_blocks, keep
):
    monkeypatch.setattr("haulmap.runtime.block_table.MANY_BLOCKS", 4)
    task_rows(n_rows)
    searches = {
        1: dict.fromkeys(SOURCES, 0.0),
        2: {SOURCES[0]: 4.0, SOURCES[1]: 0.5, 42: 0.0},
    }
    sources = [
        (search, *source)
        for search, initial_costs in searches.items()
        for source in initial_costs.items()
    ]
    network = build(spark, EDGES)
    actual = cheapest_sources(
        network, create_df(spark, sources, "search int, node bigint, cost double"), keep
    ).collect()
    assert network.n_blocks == n_blocks
    for search, initial_costs in searches.items():
        assert group_labels_by_node(
            [row for row in actual if row.search == search]
        ) == expected_labels(GRAPH, initial_costs, keep)


@pytest.mark.parametrize(
    "vertices", [None, VERTICES[::5]], ids=["no positions", "few positions"]
)
def test_missing_positions_do_not_affect_results(spark, task_rows, vertices):
    task_rows(120)
    sources = create_df(
        spark, [(0, node) for node in SOURCES], "search int, node bigint"
    )
    actual = cheapest_sources(
        build(spark, EDGES, vertices=vertices), sources, keep=2
    ).collect()
    assert group_labels_by_node(actual) == expected_labels(
        GRAPH, dict.fromkeys(SOURCES, 0.0), 2
    )


def test_scenarios_share_sources_but_use_separate_edges(spark, task_rows):
    task_rows(60)
    scenario_edges = [EDGES, EDGES[::2], []]
    sources = create_df(
        spark, [(0, node) for node in SOURCES], "search int, node bigint"
    )
    actual = cheapest_sources(build(spark, *scenario_edges), sources).collect()
    for scenario, edges in enumerate(scenario_edges):
        expected = expected_labels(
            graphs.neighbours(edges), dict.fromkeys(SOURCES, 0.0), 1
        )
        assert (
            group_labels_by_node([row for row in actual if row.scenario == scenario])
            == expected
        )


def test_traced_paths_break_cost_ties_by_hop_count_then_node_id(spark, task_rows):
    task_rows(60)
    source = create_df(spark, [(0, SOURCES[0])], "search int, node bigint")
    actual = group_labels_by_node(
        cheapest_sources(build(spark, EDGES), source, trace=True).collect()
    )
    assert len(actual) > 100
    for node, [(cost, _, hops, via)] in actual.items():
        expected_cost, path = graphs.find_best_paths(GRAPH, node)[SOURCES[0]]
        assert (cost, hops, via) == (expected_cost, len(path) - 1, path[:2][-1])


def test_cost_matrix_returns_all_pairs_within_budget(spark, task_rows):
    task_rows(60)
    origins = sorted(GRAPH)[::3] + [42]
    endpoint_dfs = (
        create_df(spark, [(node,) for node in nodes], "node bigint")
        for nodes in (origins, SOURCES)
    )
    expected = [
        (origin, source, cost)
        for source in SOURCES
        for origin, cost in graphs.shortest_path_costs(GRAPH, source).items()
        if origin in origins and origin != source and cost <= 7
    ]
    assert rows(cost_matrix(build(spark, EDGES), *endpoint_dfs, budget=7)) == sorted(
        expected
    )


def test_high_degree_node_is_split_across_blocks(spark, task_rows):
    task_rows(50)
    edges = EDGES + [
        (1000 + n, SOURCES[0], vertex[0], 6.0) for n, vertex in enumerate(VERTICES)
    ]
    network = build(spark, edges)
    assert network.links.groupBy("block").count().where("count > 60").isEmpty()
    actual = cheapest_sources(
        network, create_df(spark, [(0, SOURCES[1])], "search int, node bigint")
    ).collect()
    assert group_labels_by_node(actual) == expected_labels(
        graphs.neighbours(edges), {SOURCES[1]: 0.0}, 1
    )


def test_batching_searches_does_not_affect_results(spark, task_rows):
    task_rows(120)
    sources = create_df(
        spark, [(node, node) for node in (*SOURCES, 42)], "search bigint, node bigint"
    )
    actual = cheapest_sources(build(spark, EDGES), sources, batch_size=3).collect()
    for source in SOURCES:
        assert group_labels_by_node(
            [row for row in actual if row.search == source]
        ) == expected_labels(GRAPH, {source: 0.0}, 1)


@pytest.fixture
def passes(monkeypatch):
    """Record the number of blocks whose state is written in each search pass."""
    blocks_written = []

    def measured_spy(df, *args, **aggregates):
        stored, metrics = measured(
            df, *args, written="size(collect_set(nullif(home, -1)))", **aggregates
        )
        blocks_written.append(metrics["written"])
        return stored, metrics

    monkeypatch.setattr(shortest_paths, "measured", measured_spy)
    return blocks_written


def test_each_pass_writes_only_frontier_blocks(spark, task_rows, passes):
    task_rows(10)
    network = build(
        spark,
        [(n, n, n + 1, 1.0) for n in range(80)],
        vertices=[(n, n, 0.0) for n in range(81)],
    )
    assert (
        cheapest_sources(network, create_df(spark, [(0,)], "node bigint")).count() == 81
    )
    assert passes == [1] * 8


def test_partitioning_without_positions_at_most_doubles_boundary_size_and_passes(
    spark, task_rows, passes
):
    task_rows(1600)
    (vertices, edges), metrics = make_lattice(60, seed=7), []
    for positions in (vertices, None):
        network = build(spark, edges, vertices=positions)
        cheapest_sources(
            network,
            create_df(spark, [vertex[:1] for vertex in vertices[::97]], "node bigint"),
        )
        metrics.append((network.gates.rows.count(), len(passes)))
        passes.clear()
    assert all(
        without_positions <= 2 * with_positions
        for with_positions, without_positions in zip(*metrics)
    )
