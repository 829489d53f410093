"""Job tests against hand-computed results for a synthetic valley network. Haulage costs are shown above the edges:

       4       1       3       4       1       1       1                 1
    1 ---- 2 ---- 3 ---- 4 ---- 5 ---- 6 ---- 7 ---- 8              9 ---- 10
                 hub           hub    mill  roaster exporter          island

The downstream cost is 10 from hub 3 and 3 from hub 5. The total cost is therefore 15 for each of the two farms at
node 1, 13 for the farm at node 4, and 10 for the farm at node 3, which cannot use the hub on its own node.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from haulmap.cli import discover_jobs
from haulmap.plans.surfaces import build_overviews
from tests.support.compare import rows
from tests.support.inputs import create_df, write_inputs

JOBS = discover_jobs()
FEBRUARY, MAY, JULY = (datetime(2024, month, 1, tzinfo=UTC) for month in (2, 5, 7))
STAGE_NODES = [("hub", 3), ("hub", 5), ("mill", 6), ("roaster", 7), ("exporter", 8)]
VALLEY_INPUTS = {
    "road_vertices": [
        *((n, 100 * n, 0) for n in range(1, 9)),
        (9, 400, 300),
        (10, 400, 400),
        (11, None, 0),
    ],
    "road_edges": [
        (1, 1, 2, 4, 1, 150, "dirt"),
        (2, 2, 3, 1, 1, 100, "ferry"),
        (3, 3, 4, 3, 1, 100, "dirt"),
        (4, 4, 5, 4, 5, 200),
        *((n, n, n + 1, 1, 1, 100) for n in (5, 6, 7)),
        (8, 9, 10, 1, 1, 100),
        (9, 2, 1, 5, 9, 500),
        (10, 1, 8, -1),
    ],
    "farms": [
        (101, 1, [(50, 50)], 1000, None, " North"),
        (102, 1, [(350, 450)], -9999, None, "NORTH"),
        (103, 4, [(5050, 50)], 3000, None, "north"),
        (104, 3, [None, (50, 550)], 500),
        (105, 9, [(60, 60)], 100, None, "isle"),
        (106, None, None, 100, None, ""),
    ],
    "facilities": [
        *((node, stage, node, [(0, 0)]) for stage, node in STAGE_NODES),
        (99, "hub", 99),
    ],
    "site_submissions": [
        (1, "hub", 1, 200, 0),
        (2, "hub", 2, 400, 9),
        (3, "farm", 7, 400, 150.9),
        (4, "hub", 3, 300, 0),
    ],
    "layer_features": [
        *[(1, "farm", "POINT(110 0)")] * 2,
        *(
            (node, stage, f"MULTIPOINT({100 * node} 1, 0 0)", 32615)
            for stage, node in STAGE_NODES[1:]
        ),
        (11, "farm", "POINT(1 2"),
        (12, "Farm", "POINT(1 2)"),
        (13, "farm", "POINT(1 2)", 4326),
    ],
    "edge_cost_updates": [
        (1, 3, 5, FEBRUARY),
        (2, 3, 5, MAY),
        (4, 2, -1, JULY),
        (3, 2, 9, JULY),
        (5, 4, 0, None),
    ],
    "road_tracks": [
        (1, [(400.5, 300), (500, 0.5)], 2),
        (2, [(100, 0), (300, 90), (500, 0)], 4.5),
        (3, [(300, 0)], 0),
    ],
}
LINKS = [
    (1, 2, 4, 1, 2),
    (2, 3, 1, 2, 1),
    (3, 4, 3, 3, 1),
    (4, 5, 4, 4, 1),
    (9, 10, 1, 8, 1),
]
LINKS += [(n, n + 1, 1, n, 1) for n in (5, 6, 7)]
# Farm 101 is 500 m from both its neighbours. Farm 102 is 500 m from one and 500 / sqrt(2.5) m from the other.
POWER_ERRORS = [(power, 2.5, 5 / (1 + 2.5 ** (-power / 2))) for power in (1, 2, 3, 4)]
QUARTERS = [date(2024, 4, 1), date(2024, 7, 1), date(2024, 10, 1), date(2025, 1, 1)]

EXPECTED = {
    "analysis_after_registration": [
        (1, 2, 2, 15, 15),
        (3, 1, 2, 12, 10),
        (4, 2, 3, 13, 13),
    ],
    "analysis_from_raw_layers": [(1, 1, 5, 8, 15)] * 2,
    "analysis_rerun_by_time": [(3, 3, 11 + 11 + 10, 2), (5, 1, 9, 0)],
    "busiest_hub_farms": [
        (101, 1, 3, 50, 50, 5),
        (102, 1, 3, 350, 450, 5),
        (103, 4, 3, 5050, 50, 3),
    ],
    "candidate_hub_savings": [(2, 3, 1 + 1 + 6), (4, 1, 4)],
    "cost_surface_change": [
        (0, -10, 15, None, None),
        (0, 0, 15, 12, 0.8),
        (50, -10, 13, 7, 7 / 13),
        (50, 0, 13, 7, 7 / 13),
    ],
    "costliest_farms_per_hub": [
        (3, 1, 101, 15, 43 / 3),
        (3, 2, 102, 15, 43 / 3),
        (5, 1, 104, 10, 10),
    ],
    "detour_ratios": [
        (1, 3, 250, 200, 1.25),
        (3, 5, 300, 200, 1.5),
        (4, 3, 100, 100, 1),
    ],
    "district_cost_summary": [
        ("(none)", 2, 1, 10, 10, 10),
        ("isle", 1, 0, None, None, None),
        ("north", 3, 3, 43 / 3, 15, 13.5),
    ],
    "edge_cost_history": [
        (2, 1, 1, None, JULY),
        (2, 2, None, JULY, None),
        (3, 1, 3, None, FEBRUARY),
        (3, 2, 5, FEBRUARY, None),
        (4, 1, 4, None, None),
        (10, 1, None, None, None),
    ],
    "facility_throughput": [
        ("exporter", 8, 4, 4500, 1, 4.5),
        ("hub", 3, 3, 4000, 2, 5 + 9),
        ("hub", 5, 1, 500, 1, 3.5),
        ("hub", 99, 0, 0, 0, 0),
        ("mill", 6, 4, 4500, 2, 32 + 0.5),
        ("roaster", 7, 4, 4500, 1, 4.5),
    ],
    "greedy_chain_gap": [(1, 3, 15, 15, 0), (3, 5, 10, 10, 0), (4, 5, 7, 13, 6)],
    "hub_closure_impact": [(3, 3, 0, 1, -6), (5, 1, 1, 0, 0)],
    "hub_service_areas": [
        (1, 3, 5),
        (2, 3, 1),
        (3, 3, 0),
        (4, 3, 3),
        *((n, 5, n - 5) for n in range(5, 9)),
        (99, 99, 0),
    ],
    "idw_power_selection": [
        (p, 2, (a + b) / 2, math.hypot(a, b) / math.sqrt(2), p == 1)
        for p, a, b in POWER_ERRORS
    ],
    "input_quality_report": [
        ("facilities", "no_position", 6, 1),
        ("facilities", "unknown_node", 6, 1),
        ("farms", "no_position", 6, 2),
        ("farms", "null_node", 6, 1),
        ("road_edges", "closed", 10, 1),
        ("road_vertices", "no_position", 11, 1),
    ],
    "island_links": [(9, 1, 9, 4, 300)],
    "nearest_vertex": [(2, 200, 0, 50)],
    "new_hub_selection": [(1, 2, 3, 8, 8)],
    "new_track_savings": [
        (1, 15, 7.5, 5, 7.5),
        (3, 10, 10, 5, 0),
        (4, 13, 13, 3, 0),
        (9, None, 5, 5, None),
    ],
    "quarterly_farm_costs": sorted(
        [(day, 1, 3, 8, 17) for day in QUARTERS[:2]]
        + [
            (day, node, 5, 8, total)
            for day in QUARTERS
            for node, total in ((3, 12), (4, 7))
        ]
    ),
    "road_loads": [
        (1, 2, 1000, 4),
        (2, 2, 1000, 1),
        (3, 5, 7500, 22.5),
        (4, 4, 4500, 18),
        *((n, 4, 4500, 4.5) for n in (5, 6, 7)),
    ],
    "road_upgrade_savings": [
        (1, 2, 0, 4),
        (2, 2, 0, 1),
        (3, 4, 0, 7.5),
        (4, 4, 0, 14),
        *((n, 4, 0, 2) for n in (5, 6, 7)),
        (8, 0, 0, 0),
        (9, 2, 0, 3),
    ],
    "snap_truncation_audit": [(3, 9, 4)],
    "supply_cost_curve": [
        (101, 15, 3, 4500, 1),
        (102, 15, 4, 4500, 1),
        (103, 13, 2, 3500, 7 / 9),
        (104, 10, 1, 500, 1 / 9),
    ],
    "terminal_nodes": sorted(
        [
            (*site, 1, True)
            for site in (*STAGE_NODES, ("farm", 3), ("farm", 4), ("farm", 9))
        ]
        + [("farm", 1, 2, True), ("hub", 99, 1, False)]
    ),
    "three_cheapest_hubs": [
        (1, 1, 3, 5, 0),
        (1, 2, 5, 12, 7),
        (3, 1, 5, 7, 0),
        (4, 1, 3, 3, 0),
        (4, 2, 5, 4, 1),
    ],
    "undirected_arcs": sorted(LINKS + [(b, a, *rest) for a, b, *rest in LINKS]),
    "wet_season_impact": [
        (1, 3, None, 15, None, "lost"),
        (3, 5, 5, 10, 13, "same_chain"),
        (4, 3, 5, 13, 7, "rerouted"),
    ],
}
OPTIONS = {
    "costliest_farms_per_hub": {"n_farms": 2},
    "nearest_vertex": {"x": 250, "y": 0},
}
# For large outputs, expected values cover only the rows matching these filters.
RESULT_FILTERS = {
    "cost_surface_change": "i IN (0, 50) AND j IN (-11, -10, 0)",
    "edge_cost_history": "edge_id IN (2, 3, 4, 10)",
    "input_quality_report": "n_bad > 0",
}
JOBS_WITH_SIDE_OUTPUTS = ("analysis_from_raw_layers", "input_quality_report")


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("valley")


@pytest.fixture(scope="module")
def results(spark, out_dir):
    """Yield a result getter per job. Jobs run concurrently because Spark overhead dominates on such small inputs."""
    input_dir = write_inputs(out_dir / "in", **VALLEY_INPUTS)

    def run_job(name: str) -> list[tuple]:
        options = (
            {"out_dir": str(out_dir)}
            if name in JOBS_WITH_SIDE_OUTPUTS
            else OPTIONS.get(name, {})
        )
        actual = rows(
            JOBS[name](spark, input_dir, **options).where(
                RESULT_FILTERS.get(name, "true")
            )
        )
        return [
            tuple(
                value.astimezone(UTC) if isinstance(value, datetime) else value
                for value in row
            )
            for row in actual
        ]

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name).result for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    def to_approx(row: tuple) -> tuple:
        return tuple(
            pytest.approx(value) if isinstance(value, int | float) else value
            for value in row
        )

    assert results[name]() == list(map(to_approx, EXPECTED[name]))


def test_spend_on_all_roads_equals_tonnes_times_total_cost(results):
    assert (
        sum(spend for *_, spend in results["road_loads"]())
        == 1 * 15 + 3 * 13 + 0.5 * 10
    )


def test_raw_layer_analysis_writes_attached_and_rejected_features(
    spark, results, out_dir
):
    results["analysis_from_raw_layers"]()
    attached_df, rejected_df = (
        spark.read.parquet(f"{out_dir}/{kind}_features")
        for kind in ("attached", "rejected")
    )
    assert rows(attached_df, "node", "stage") == [(1, "farm")] * 2 + [
        site[::-1] for site in STAGE_NODES[1:]
    ]
    assert len(list(out_dir.glob("attached_features/stage=*"))) == 5
    assert rows(rejected_df, "feature_id", "status", "wkt") == [
        (11, "bad_geometry", "POINT(1 2"),
        (12, "bad_stage", "POINT(1 2)"),
        (13, "bad_srid", "POINT(1 2)"),
    ]


def test_quality_report_writes_failing_row_ids(spark, results, out_dir):
    results["input_quality_report"]()
    assert rows(
        spark.read.parquet(f"{out_dir}/failing_rows"), "row_id", "check_name"
    ) == [
        (10, "closed"),
        (11, "no_position"),
        (99, "no_position"),
        (99, "unknown_node"),
        (104, "no_position"),
        (106, "no_position"),
        (106, "null_node"),
    ]


def test_cost_matrix_is_written_sorted_by_origin_and_cost(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        **VALLEY_INPUTS
        | {"facilities": [(1, "exporter", 8), (2, "exporter", 2), (3, "hub", 7)]},
    )
    JOBS["cost_matrix"](spark, input_dir, tmp_path)
    stored = [
        row
        for file in sorted(tmp_path.glob("cost_matrix/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert [(row["origin"], row["destination"], row["cost"]) for row in stored] == [
        (1, 2, 4),
        (1, 8, 15),
        (2, 8, 11),
        (3, 2, 1),
        (3, 8, 10),
        (4, 2, 4),
        (4, 8, 7),
        (7, 8, 1),
        (7, 2, 10),
        (8, 2, 11),
    ]


def write_two_farm_inputs(input_dir, distance_m: int) -> str:
    """Write inputs with an unrouted farm and two routed ones: cost 15 at the centre of cell (0, 0), 10 to its east."""
    farms = [
        VALLEY_INPUTS["farms"][0],
        (104, 3, [(50 + distance_m, 50)]),
        VALLEY_INPUTS["farms"][4],
    ]
    return write_inputs(input_dir, **VALLEY_INPUTS | {"farms": farms})


def test_high_cost_zone_is_317_cell_disc_around_costlier_farm(spark, tmp_path):
    assert rows(
        JOBS["high_cost_zones"](spark, write_two_farm_inputs(tmp_path, 5000))
    ) == [(0, -10, 317, 15, 15, 2)]


def test_stored_contour_passes_between_two_farms(spark, tmp_path):
    [(level, n_segments, length)] = rows(
        JOBS["surface_contours"](
            spark, write_two_farm_inputs(tmp_path, 500), tmp_path, 12
        )
    )
    read_contours = partial(rows, spark.read.parquet(f"{tmp_path}/contours"))
    assert read_contours("level", "srid") == [(12, 32615)] * n_segments and level == 12
    assert sum(
        math.dist(coords[:2], coords[2:])
        for coords in read_contours("x1", "y1", "x2", "y2")
    ) == pytest.approx(length)
    # The cells 200 and 300 metres from the first farm have values 175 / 13 and 150 / 13.
    assert [x for x, y in read_contours("x1", "y1") if y == 50 and 50 < x < 550] == [
        pytest.approx(326)
    ]


def test_main_component_is_largest_with_ties_broken_by_lowest_id(spark, tmp_path):
    edges = [(1, 7, 8, 1), (2, 4, 3, 0), (3, 3, 7, -1)]
    input_dir = write_inputs(tmp_path, road_edges=edges, road_vertices=[(1, 0, 0)])
    assert rows(JOBS["network_components"](spark, input_dir)) == [
        (1, 1, 1, False),
        (3, 3, 2, True),
        (4, 3, 2, True),
        (7, 7, 2, False),
        (8, 7, 2, False),
    ]


def test_duplicate_farm_name_comparison_ignores_case_and_surrounding_spaces(
    spark, tmp_path
):
    farms = [
        (n, 1, [(4 * n, 0)], 0, name)
        for n, name in enumerate([" El Sol", "EL SOL ", "El Sól", None])
    ]
    input_dir = write_inputs(tmp_path, farms=[*farms, (9, 1, [(99, 0)], 0, "El Sol")])
    assert rows(JOBS["duplicate_farm_groups"](spark, input_dir)) == [
        (n, 0, 4, 2) for n in range(4)
    ]


def test_counts_mill_nodes_within_budget_per_hub(spark, tmp_path):
    mills = [(20, "mill", 2), (21, "mill", 4), (22, "mill", 4)]
    input_dir = write_inputs(
        tmp_path, **VALLEY_INPUTS | {"facilities": VALLEY_INPUTS["facilities"] + mills}
    )
    assert rows(JOBS["hub_mill_costs_in_budget"](spark, input_dir, 3)) == [
        (3, 2, 1, 2),
        (3, 4, 3, 2),
        (5, 6, 1, 1),
    ]


def test_feature_centroid_includes_duplicate_points(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, layer_features=[(1, "hub", "MULTIPOINT (9 0, 0 3, 0 3)")]
    )
    assert rows(JOBS["import_point_layers"](spark, input_dir)) == [
        (1, "hub", "ok", 3, 9, 0, 3, 2, 32615)
    ]


def test_overviews_average_base_cells_rather_than_previous_level(spark):
    raster_df = create_df(
        spark,
        [(0, 0, 1), (1, 1, 2), (3, 0, 9), (-1, 0, 5)],
        "i bigint, j bigint, value double",
    )
    assert rows(build_overviews(raster_df, 2).where("level > 0")) == [
        (1, -1, 0, 5),
        (1, 0, 0, 1.5),
        (1, 1, 0, 9),
        (2, -1, 0, 5),
        (2, 0, 0, 4),
    ]


def test_outages_are_evaluated_independently(spark, tmp_path):
    """A ferry outage disconnects node 1. A dirt outage disconnects hub 3 from the mill and reroutes node 4 to hub 5."""
    assert rows(
        JOBS["road_class_outages"](
            spark, write_inputs(tmp_path, **VALLEY_INPUTS), ["dirt", "ferry", "rail"]
        )
    ) == [
        ("dirt", 1, 2, 3, 15, None, None),
        ("dirt", 3, 1, 5, 10, None, None),
        ("dirt", 4, 1, 3, 13, 5, 7),
        ("ferry", 1, 2, 3, 15, None, None),
    ]


def test_export_options_exclude_exporter_on_same_node(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        **VALLEY_INPUTS | {"facilities": [(1, "exporter", 1), (2, "exporter", 8)]},
    )
    options_df = JOBS["vertex_export_options"](spark, input_dir).where(
        "node IN (1, 3, 4, 9)"
    )
    assert rows(options_df) == [
        (1, 8, 15, None, None),
        (3, 1, 5, 8, 10),
        (4, 8, 7, 1, 8),
    ]
