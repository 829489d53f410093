"""Streaming tests with duplicate and late messages. By default, each batch fails once after its writes."""

from datetime import UTC, date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from haulmap.jobs import streams
from haulmap.plans.chain import SupplyChain
from haulmap.sources.schemas import get_schema_ddl
from haulmap.sources.tables import Outputs
from haulmap.streaming.feeds import follow
from haulmap.streaming.road_costs import CurrentEdges, CurrentFarmCosts
from haulmap.streaming.submissions import DailyCounts, FarmQuotes, SiteRegistry
from tests.support.compare import rows
from tests.support.inputs import NAN, arrow_table, create_df, write_inputs

VERTICES = [(1, 0.0, 0.0), (9, 1.0, 0.0)]
EDGES = [(n, n, n + 1, 1.0) for n in range(1, 5)] + [(9, 9, 2, -1.0)]
FACILITIES = [
    (node, stage, node)
    for node, stage in enumerate(["hub", "mill", "roaster", "exporter"], 2)
]


def at(day: int, hour: int = 23) -> datetime:
    return datetime(2024, 1, day, hour, tzinfo=UTC)


FIRST_SUBMISSION = (1, "farm", 7, 0.9, 0.0, at(1), at(2))
SUBMISSIONS = [
    [FIRST_SUBMISSION, FIRST_SUBMISSION, (2, "Farm", 7, 0.0, 0.0, at(1), at(1))],
    [
        FIRST_SUBMISSION,
        (3, "farm", 7, 0.0, 0.0, at(1), at(30)),
        (4, "hub", None, NAN, 0.0, at(2, 0), at(2)),
        (5, "mill", 1, 3.0, 0.0, None, at(9)),
    ],
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes an input file, fails its batch after the handler runs, and restarts the stream."""

    def run(feed: str, messages: list, handler_factory, fail: bool = True):
        inbox = tmp_path / "inbox"
        checkpoint = str(tmp_path / "checkpoint")
        outputs = Outputs(spark, tmp_path)
        inbox.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table(messages, get_schema_ddl(feed)),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )

        def handle_and_fail(batch_df, batch_id):
            handler_factory(outputs)(batch_df, batch_id)
            raise ConnectionError("made-up failure before the commit")

        if fail:
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                follow(
                    spark, feed, str(inbox), handle_and_fail, checkpoint
                ).awaitTermination()
        handler = handler_factory(outputs)
        follow(spark, feed, str(inbox), handler, checkpoint).awaitTermination()
        return handler

    return run


def test_each_submission_is_registered_once(spark, deliver):
    for messages in SUBMISSIONS:
        registry = deliver(
            "site_submissions",
            messages,
            lambda out: SiteRegistry(out, create_df(spark, VERTICES, "road_vertices")),
        )
    assert rows(registry.sites.read(), "submission_id", "stage", "node") == [
        (1, "farm", 1),
        (3, "farm", 1),
        (5, "mill", 9),
    ]
    assert rows(registry.rejected.read(), "submission_id", "reason") == [
        (2, "unknown_stage"),
        (4, "no_position"),
    ]


def test_each_farm_is_quoted_once(spark, deliver, tmp_path):
    edges = create_df(spark, EDGES, "road_edges")
    facilities = create_df(spark, FACILITIES, "facilities")
    handler = FarmQuotes(
        Outputs(spark, tmp_path),
        edges,
        facilities,
        create_df(spark, VERTICES, "road_vertices"),
    )
    for messages in [SUBMISSIONS[0][2:], *SUBMISSIONS]:
        deliver("site_submissions", messages, lambda _: handler)
    assert rows(handler.quotes.read().drop("batch")) == [
        (1, 9, None, None),
        (3, 1, 2, 4.0),
    ]


def test_daily_counts_include_late_rows_and_ignore_duplicates(deliver):
    for messages in SUBMISSIONS:
        counts = deliver("site_submissions", messages, DailyCounts)
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
    assert rows(counts.read()) == [
        (day1, "farm", 2, 0, 1),
        (day1, "invalid", 1, 0, 0),
        (day2, "hub", 1, 1, 0),
    ]


def test_out_of_order_update_does_not_overwrite_newer_value(spark, deliver):
    batches = [
        [
            (5, 1, 7.0, at(5), at(5)),
            (6, 2, None, at(5), at(5)),
            (7, 77, 1.0, at(5), at(5)),
        ],
        [
            (9, 1, 8.0, at(4), at(9)),
            (4, 2, 3.0, at(5), at(9)),
            (8, 3, 2.0, None, at(9)),
            (3, None, 2.0, at(9), at(9)),
        ],
    ]
    for messages in batches:
        edges = deliver(
            "edge_cost_updates",
            messages,
            lambda out: CurrentEdges(out, create_df(spark, EDGES, "road_edges")),
        )
    expected = [
        (1, 7.0, 5),
        (2, None, 6),
        (3, 1.0, None),
        (4, 1.0, None),
        (9, None, None),
    ]
    assert rows(edges.table.read(), "edge_id", "haul_cost", "update_id") == expected
    assert rows(edges.rejected.read(), "update_id", "reason") == [
        (3, "no_edge"),
        (7, "unknown_edge"),
        (8, "no_time"),
    ]


def test_farm_costs_are_inserted_updated_and_deleted_as_roads_open_and_close(
    spark, deliver
):
    farms = create_df(spark, [(100, 1), (900, 9)], "farms")
    chain = SupplyChain(
        create_df(spark, EDGES, "road_edges"),
        farms,
        create_df(spark, FACILITIES, "facilities"),
    )
    steps = [
        ([(1, 4, 2.0, at(1), at(1))], [(100, 5.0)]),
        (
            [(2, 9, 3.0, at(2), at(2)), (3, 4, 1.0, at(2), at(2))],
            [(100, 4.0), (900, 6.0)],
        ),
        ([(4, 1, -1.0, at(3), at(3))], [(900, 6.0)]),
    ]
    for batch_id, (messages, expected) in enumerate(steps):
        costs = deliver(
            "edge_cost_updates",
            messages,
            lambda out: CurrentFarmCosts(out, chain),
            fail=batch_id == 1,
        )
        assert rows(costs.table.read(), "farm_id", "total_cost") == expected

    updated_chain = SupplyChain(
        chain.edges, create_df(spark, [(901, 9)], "farms"), chain.facilities
    )
    costs = deliver(
        "edge_cost_updates",
        messages,
        lambda out: CurrentFarmCosts(out, updated_chain),
        fail=False,
    )
    assert rows(costs.table.read(), "farm_id", "total_cost") == [(901, 6.0)]


@pytest.mark.parametrize(
    ("job", "result", "rejects", "rejected_ids"),
    [
        (
            streams.stream_register_sites,
            [(1, 0), (3, 0), (5, 0)],
            "rejected_registrations",
            [2, 4],
        ),
        (
            streams.stream_refresh_farm_costs,
            [(100, 10), (900, 6)],
            "rejected_updates",
            [2, 3],
        ),
    ],
    ids=["sites", "farm costs"],
)
def test_job_is_idempotent_across_interruption_and_rerun(
    spark, tmp_path, monkeypatch, job, result, rejects, rejected_ids
):
    updates = [(1, 1, 7.0, at(1), at(1)), (2, 77, 1.0, at(1), at(2))]
    updates += [(3, 1, 2.0, None, at(8)), (4, 9, 3.0, at(9), at(9))]
    network = {
        "road_vertices": VERTICES,
        "road_edges": EDGES,
        "facilities": FACILITIES,
        "farms": [(100, 1), (900, 9)],
    }
    feeds = {
        "site_submissions": SUBMISSIONS[0] + SUBMISSIONS[1],
        "edge_cost_updates": updates * 2,
    }
    run_job = partial(
        job,
        spark,
        write_inputs(tmp_path / "in", **network, **feeds),
        tmp_path,
        n_deliveries=2,
    )
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        follow_once = iter([follow])
        patch.setattr(
            "haulmap.streaming.feeds.follow", lambda *args: next(follow_once)(*args)
        )
        run_job()
    for _ in range(2):
        assert [(row[0], row[-1]) for row in rows(run_job())] == result
        assert [
            row[0] for row in rows(spark.read.parquet(f"{tmp_path}/{rejects}"))
        ] == rejected_ids


def test_batch_rewrites_only_affected_route_trees_and_matches_full_recompute(
    spark, deliver, task_rows, tmp_path
):
    task_rows(10)
    edges = [(n, n, n + 1, 1.0) for n in range(40)]
    sites = [(n, n) for n in range(41)]
    facilities = [
        (n + node, stage, n + node)
        for n in range(0, 40, 5)
        for node, stage, _ in FACILITIES
    ]
    tables = {
        "farms": sites,
        "facilities": facilities,
        "road_vertices": [(n, n, 0) for n in range(41)],
    }

    def build_chain(roads: list) -> SupplyChain:
        return SupplyChain(
            *(
                create_df(spark, data, name)
                for name, data in ({"road_edges": roads} | tables).items()
            )
        )

    def deliver_and_get_written_blocks(*messages) -> set[str]:
        old_files = set(tmp_path.glob("route_trees/*/*/*.parquet"))
        deliver("edge_cost_updates", messages, lambda _: costs, fail=False)
        return {
            file.parent.name
            for file in set(tmp_path.glob("route_trees/*/*/*.parquet")) - old_files
        }

    costs = CurrentFarmCosts(Outputs(spark, tmp_path), build_chain(edges))
    assert len(deliver_and_get_written_blocks((1, 20, 2.0, at(1), at(1)))) == 4
    assert (
        deliver_and_get_written_blocks(
            (2, 20, 2.0, at(2), at(2)), (3, 77, 5.0, at(2), at(2))
        )
        == set()
    )
    assert deliver_and_get_written_blocks((4, 0, 9.0, at(3), at(3))) == {"block=0"}
    edges[0], edges[20] = (0, 0, 1, 9.0), (20, 20, 21, 2.0)
    task_rows(1_000)
    assert rows(costs.table.read()) == rows(
        build_chain(edges).routed_farms(), *costs.table.read().columns
    )
