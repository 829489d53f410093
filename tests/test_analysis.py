"""End-to-end tests for analysis runs: validation, restarts and sources."""

import json
from dataclasses import replace

import pytest

from haulmap import cli
from haulmap.analysis import (
    CATCHMENTS,
    FARM_COSTS,
    OUTPUTS,
    POINT_EXPORT,
    SURFACE,
    AnalysisRun,
)
from haulmap.jobs import analysis
from haulmap.plans.chain import SupplyChain
from tests.support.compare import rows
from tests.support.inputs import NAN, write_inputs

LARGE_ID = 2**62
EDGES = [(n, LARGE_ID + n, LARGE_ID + n + 1, 1.0) for n in range(5)] + [
    (9, LARGE_ID, LARGE_ID + 5, NAN)
]
FACILITIES = [
    (n, stage, LARGE_ID + n)
    for n, stage in enumerate(["hub", "mill", "roaster", "exporter"], 2)
]
FARMS = [
    (LARGE_ID + 1, LARGE_ID, [(0.0, 0.0)], 1, ' a, "b"\\ ', None, "two\nlines"),
    (LARGE_ID + 2, LARGE_ID, [(8.0, 0.0), (8.0, 0.0)], 1, "", None, None),
    (LARGE_ID + 3, LARGE_ID + 1, [(0.0, 6.0)]),
    (LARGE_ID + 4, LARGE_ID + 1, [(None, None), (1e-5, 2.0)]),
    (LARGE_ID + 5, LARGE_ID + 1, None),
    (LARGE_ID + 6, None, [(99.0, 99.0)]),
]


@pytest.fixture
def folder(tmp_path):
    vertices = [(LARGE_ID + n, 10.0 * n, 0.0) for n in range(6)]
    return write_inputs(
        tmp_path / "in",
        road_vertices=vertices,
        road_edges=EDGES,
        farms=FARMS,
        facilities=FACILITIES,
    )


def get_file_mtimes(folder) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_failed_run_resumes_without_recomputing_or_duplicating_outputs(
    spark, folder, tmp_path, monkeypatch
):
    def create_run(**options):
        return AnalysisRun(
            SupplyChain.read(spark, folder, **options),
            tmp_path / "out",
            "spring",
            raster_size=(4, 3),
        )

    def fail(*_, **__):
        raise ConnectionError("made-up loss of the cluster")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("haulmap.analysis.unoutlined_hubs", fail)
        create_run().write()
    assert list((tmp_path / "out" / CATCHMENTS).rglob("*.parquet"))
    with pytest.raises(FileNotFoundError):
        create_run().read(CATCHMENTS)
    with pytest.raises(ValueError, match="other settings"):
        create_run(cost="2 * haul_cost").write()

    farm_cost_mtimes = get_file_mtimes(tmp_path / "out" / FARM_COSTS)
    monkeypatch.setattr(SupplyChain, "find_routes", fail)
    run = create_run().write()
    assert [run.read(name).count() for name in OUTPUTS] == [5, 5, 5, 1, 12]
    assert get_file_mtimes(tmp_path / "out" / FARM_COSTS) == farm_cost_mtimes
    tiles = spark.read.parquet(f"{tmp_path}/out/{SURFACE}")
    georeference = rows(
        tiles, "origin_x", "origin_y", "cell_width", "cell_height", "srid", "nodata"
    )
    assert georeference == [(0, 0, 2, 2, 32615, 0)]

    output_mtimes = get_file_mtimes(tmp_path / "out")
    create_run().write()
    assert get_file_mtimes(tmp_path / "out") == output_mtimes


def test_invalid_schema_or_cost_expression_fails_before_writing(
    spark, folder, tmp_path
):
    with pytest.raises(ValueError, match="cost"):
        analysis.analysis_rerun_by_time(spark, folder, tmp_path / "out", cost="minutes")
    chain = SupplyChain.read(spark, folder)
    with pytest.raises(
        ValueError, match="farms: node is string instead of bigint; geom is missing"
    ):
        replace(chain, farms=chain.farms.selectExpr("farm_id", "string(node) AS node"))
    assert not (tmp_path / "out").exists()


def test_extra_farm_columns_pass_through_even_if_named_like_route_columns(
    spark, folder
):
    chain = SupplyChain.read(spark, folder)
    farms = chain.farms.selectExpr("'x' AS hub_node", "*", "1 AS `yield.2024`")
    output_df = (
        AnalysisRun(replace(chain, farms=farms)).write([FARM_COSTS]).read(FARM_COSTS)
    )
    assert output_df.columns == [*farms.columns, "total_cost", "srid"]
    assert rows(output_df.drop("total_cost", "srid")) == rows(
        farms.where("node IS NOT NULL")
    )


def test_point_export_round_trips_finite_points(spark, folder):
    assert rows(analysis.cost_points_export(spark, folder)) == [
        (
            LARGE_ID + 1,
            ' a, "b"\\ ',
            "two\nlines",
            "MULTIPOINT ((0.0 0.0))",
            1,
            0,
            0,
            5,
        ),
        (LARGE_ID + 2, "", None, "MULTIPOINT ((8.0 0.0), (8.0 0.0))", 2, 8, 0, 5),
        (LARGE_ID + 3, None, None, "MULTIPOINT ((0.0 6.0))", 1, 0, 6, 4),
        (LARGE_ID + 4, None, None, "MULTIPOINT ((0.000010 2.0))", 1, 1e-5, 2, 4),
        (LARGE_ID + 5, None, None, "MULTIPOINT EMPTY", 0, None, None, 4),
    ]


def test_farm_columns_colliding_with_output_columns_keep_their_values(spark, folder):
    chain = SupplyChain.read(spark, folder)
    farms = chain.farms.selectExpr(
        "*",
        "4326 AS srid",
        "'own' AS WKT",
        "-1 AS total_cost",
        "-2 AS input_total_cost",
    )
    run = AnalysisRun(replace(chain, farms=farms.limit(1)), srid=7).write(
        [FARM_COSTS, POINT_EXPORT]
    )
    cost_cols = ("total_cost", "input_input_total_cost", "input_total_cost")
    assert rows(run.read(FARM_COSTS), *cost_cols, "srid", "input_srid", "wkt") == [
        (5, -1, -2, 7, 4326, "own")
    ]
    assert rows(run.read(POINT_EXPORT), *cost_cols, "srid", "input_wkt") == [
        (5, -1, -2, 4326, "own")
    ]
    with pytest.raises(ValueError, match="other input tables"):
        AnalysisRun(
            replace(chain, farms=farms), run.outputs.folder, run.run_id, srid=7
        ).write()


def test_cli_passes_options_to_job(spark, folder, tmp_path):
    cli.main(
        [
            "routes_for_custom_stages",
            folder,
            "--stages",
            "hub",
            "roaster",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/result"), "to_stage", "cost") == [
        ("roaster", 2)
    ]
