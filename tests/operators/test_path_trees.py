"""Compare incrementally repaired shortest-path trees with a full recomputation by a reference search."""

import math
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulmap.operators import tree_repair
from haulmap.operators.network import all_roads
from haulmap.operators.path_trees import RepairWorklist, PathTrees
from haulmap.plans.chain import SupplyChain
from haulmap.plans.live_routes import LiveRoutes
from haulmap.sources import files
from tests.support.compare import rows
from tests.support.graphs import shortest_path_costs, neighbours
from tests.support.inputs import create_df, make_lattice, make_random_sites

SOURCE_SCHEMA = "search bigint, node bigint"


def reference_labels(edges, sources, keep: int) -> list[tuple]:
    graph = neighbours(edges)
    candidates = defaultdict(list)
    for search, source in sources:
        for node, cost in shortest_path_costs(graph, source).items():
            candidates[search, node].append((cost, source))
    return sorted((*key, sorted(labels)[:keep]) for key, labels in candidates.items())


class InProcessPathTrees:
    """Run the ``PathTrees`` passes over given blocks without Spark, so tests can apply thousands of updates."""

    def __init__(self, edges, block_by_edge, sources, keep: int):
        self.keep = keep
        self.blocks = {}
        self.block_of = block_by_edge
        self.schema = to_arrow_schema(
            StructType.fromDDL(tree_repair.STORED_BLOCK_SCHEMA)
        )
        self.homes = defaultdict(set)
        for edge_id, *endpoints, _ in edges:
            for node in endpoints:
                self.homes[node].add(block_by_edge[edge_id])

        def init_block(block: int):
            nodes = [
                node for node, node_blocks in self.homes.items() if block in node_blocks
            ]
            tables = (
                table(
                    [edge for edge in edges if block_by_edge[edge[0]] == block],
                    "edge_id a b cost",
                ),
                table(
                    [
                        (node, other)
                        for node in nodes
                        for other in self.homes[node] - {block}
                    ],
                    "node sharer",
                ),
                table(
                    [source for source in sources if source[1] in nodes], "search node"
                ),
                table(
                    [(search, node) for node in nodes for search in (0, 1)],
                    "search node",
                ),
            )
            return tree_repair.plant(keep, 2, block, *tables)

        self.settle(map(init_block, set(block_by_edge.values())))

    def update(self, costs, sources) -> None:
        def update_block(block: int):
            block_costs = table(
                [row for row in costs if self.block_of[row[0]] == block], "edge_id cost"
            )
            block_sources = table(
                [row for row in sources if block in self.homes[row[1]]],
                "search node is_open",
            )
            return self.visit(block, True, costs=block_costs, sources=block_sources)

        affected_blocks = {self.block_of[edge_id] for edge_id, _ in costs}.union(
            *(self.homes[row[1]] for row in sources)
        )
        self.settle(map(update_block, affected_blocks))

    def visit(self, block: int, may_spread: bool, **changes):
        offers = pa.concat_tables(
            pa.Table.from_struct_array(row["offers"][0].values)
            for row in self.blocks.values()
        )
        offers = offers.filter(pa.compute.field("block") == block).drop_columns("block")
        return tree_repair.visit(
            self.keep, may_spread, False, block, self.blocks[block], offers, **changes
        )

    def settle(self, results) -> None:
        worklist = RepairWorklist()
        for _ in range(200):
            changed = [
                pa.table(row).select(self.schema.names).cast(self.schema)
                for result in results
                for row in result
            ]
            self.blocks |= {row["block"][0].as_py(): row for row in changed}
            blocks, may_spread = worklist.next_pass(
                {row["block"][0].as_py(): row["news"][0].as_py() for row in changed}
            )
            if not blocks:
                return
            results = [self.visit(block, may_spread) for block in blocks]
        pytest.fail("outdated labels keep feeding each other")

    def labels(self) -> list[tuple]:
        records = (
            row for block in self.blocks.values() for row in block["found"][0].as_py()
        )
        distinct = {
            (
                row["search"],
                row["node"],
                tuple(tuple(label.values()) for label in row["labels"]),
            )
            for row in records
        }
        return sorted((search, node, list(labels)) for search, node, labels in distinct)


def table(values, names: str) -> pa.Table:
    column_types = {"cost": pa.float64(), "is_open": pa.bool_()}
    schema = pa.schema(
        {name: column_types.get(name, pa.int64()) for name in names.split()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in values], schema
    )


@pytest.mark.parametrize("seed", range(6))
def test_incremental_updates_match_full_recomputation(seed):
    rng, keep = random.Random(seed), 1 + seed % 3
    cost_choices = [0.0, 0.0, 1.0, 1.0, 2.0, 7.0, math.inf, math.inf]
    endpoints = [
        (n, n + step)
        for n in range(36)
        for step in (1, 6)
        if n + step < 36 and (step == 6 or (n + 1) % 6)
    ]
    edges = {
        n: (n, a, b, rng.choice(cost_choices))
        for n, (a, b) in enumerate(endpoints + rng.sample(endpoints, 5))
    }
    block_by_edge = {
        n: rng.randrange(5) if seed % 2 else a // 12 * 2 + a % 6 // 3
        for n, a, _, _ in edges.values()
    }
    sources = {(search, rng.randrange(36)) for search in (0, 0, 0, 0, 1)}
    trees = InProcessPathTrees(list(edges.values()), block_by_edge, sources, keep)
    for _ in range(25):
        assert trees.labels() == reference_labels(list(edges.values()), sources, keep)
        costs = [
            (n, rng.choice(cost_choices))
            for n in rng.sample(list(edges), rng.choice([1, 1, 3, 20]))
        ]
        toggled = {
            rng.choice([*sorted(sources), *[(rng.randrange(2), rng.randrange(36))] * 4])
        }
        toggled = toggled if rng.random() < 0.4 else set()
        edges |= {n: (*edges[n][:3], cost) for n, cost in costs}
        trees.update(costs, [(*source, source not in sources) for source in toggled])
        sources ^= toggled


def test_label_selected_due_to_rounding_is_invalidated_when_its_path_closes():
    edges = [(0, 1, 3, 0.1 + 0.2), (1, 2, 3, 5.0), (2, 3, 4, 100.0)]
    trees = InProcessPathTrees(edges, {0: 0, 1: 0, 2: 1}, [(0, 1), (0, 2)], keep=1)
    trees.update([(1, 0.3)], [])
    trees.update([(0, math.inf)], [])
    assert trees.labels()[-1] == (0, 4, [(100.3, 2)])


def test_update_writes_only_affected_blocks(spark, task_rows, tmp_path, monkeypatch):
    task_rows(40)
    vertices, edges = make_lattice(16, seed=4, costs=(1, 2, 3), density=1)
    edges, path = {edge[0]: edge for edge in edges}, str(tmp_path)
    sources = [
        (0, vertices[16 * row + column][0])
        for row in range(1, 16, 3)
        for column in range(1, 16, 3)
    ]
    roads = all_roads(create_df(spark, edges.values(), "road_edges"))
    extra_targets = [(0, -7), (0, -8)]
    targets = create_df(
        spark, extra_targets + [(0, node) for node, _, _ in vertices], SOURCE_SCHEMA
    )
    PathTrees.grow(
        roads,
        create_df(spark, sources, SOURCE_SCHEMA),
        targets,
        1,
        2,
        create_df(spark, vertices, "road_vertices"),
    ).save(path)

    def apply_costs(costs: dict) -> tuple[bool, set]:
        """Reload, update and save the trees. Return whether any label changed and which blocks were written."""
        trees = PathTrees.load(spark, path)
        existing_files = set(tmp_path.glob("*/*/*.parquet"))
        labels_changed = trees.update(
            costs=create_df(spark, costs.items(), "edge_id bigint, cost double")
        )
        trees.save(path)
        return labels_changed, {
            file.parent.name
            for file in set(tmp_path.glob("*/*/*.parquet")) - existing_files
        }

    def assert_up_to_date(costs: dict) -> None:
        edges.update(
            {edge_id: (*edges[edge_id][:3], cost) for edge_id, cost in costs.items()}
        )
        assert rows(PathTrees.load(spark, path).labels) == reference_labels(
            list(edges.values()), sources, 2
        )

    assert len(list(tmp_path.glob("*/block=*"))) == 16
    assert apply_costs({0: edges[0][3], 9_999: 1.0}) == (False, set())
    closures = {
        edge_id: None
        for edge_id, *endpoints, _ in edges.values()
        if sources[0][1] in endpoints
    }
    labels_changed, written_blocks = apply_costs(closures)
    assert labels_changed and 0 < len(written_blocks) <= 6
    assert_up_to_date(closures)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        # Simulate a failure after the blocks are written but before the manifest is committed.
        patch.setattr(files, "write_manifest", lambda *_, **__: 1 / 0)
        apply_costs(dict.fromkeys(closures, 0.0))
    assert_up_to_date({})
    bulk_update = {edge_id: float(edge_id % 4) for edge_id in list(edges)[:480:2]}
    assert len(apply_costs(bulk_update)[1]) == 16
    assert_up_to_date(bulk_update)
    assert PathTrees.load(spark, path, made_from="other roads") is None


@pytest.mark.parametrize(("n_task_rows", "same_node_legs"), [(35, False), (None, True)])
def test_live_routes_match_rebuilt_supply_chain(
    spark, task_rows, monkeypatch, n_task_rows, same_node_legs
):
    monkeypatch.setattr("haulmap.runtime.block_table.MANY_BLOCKS", 2)
    vertices, edges = make_lattice(8, seed=6, costs=(1, 2, 3), density=0.9)
    farms, facilities = make_random_sites(vertices, seed=6)
    updated_edges = [
        (*edge[:3], cost) for edge, cost in zip(edges[10:40:8], (-1.0, 0.0, 9.0, None))
    ]
    closed_hub = facilities[0][2]

    def build_chain(edges, facilities) -> SupplyChain:
        tables = {
            "road_edges": edges,
            "farms": farms,
            "facilities": facilities,
            "road_vertices": vertices,
        }
        return SupplyChain(
            *(create_df(spark, data, name) for name, data in tables.items()),
            same_node_legs=same_node_legs,
        )

    remaining = [site for site in facilities if site[1:] != ("hub", closed_hub)]
    expected = rows(
        build_chain(
            {edge[0]: edge for edge in edges + updated_edges}.values(), remaining
        ).routes
    )
    task_rows(n_task_rows)
    live = LiveRoutes.grow(
        build_chain(edges, remaining if same_node_legs else facilities)
    )
    assert live.change_roads(create_df(spark, updated_edges, "road_edges"))
    assert (
        live.change_facilities(
            "hub", create_df(spark, [(closed_hub,)], "node bigint"), is_open=False
        )
        != same_node_legs
    )
    assert rows(live.find_routes()) == expected != []
