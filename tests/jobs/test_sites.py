"""Tests for the stored outputs and rerun behaviour of the site jobs."""

from datetime import UTC, datetime

import pytest

from haulmap.jobs import network, sites
from tests.support.compare import rows
from tests.support.inputs import INF, NAN, write_inputs

VERTICES = [(1, 0.0, 0.0), (2, 1.0, 0.0), (3, NAN, 0.0)]
FARMS = [(7, 1, [(5.0, 0.0), (6.0, 6.0)], 300, "Alta"), (8, 99, None, 400, "Baja")]
FACILITIES = [(7, "hub", None, [(0.0, 0.0)]), (9, "farm", 2, None)]


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month, tzinfo=UTC)


def write_site_inputs(input_dir, submissions) -> str:
    return write_inputs(
        input_dir,
        road_vertices=VERTICES,
        farms=FARMS,
        facilities=FACILITIES,
        site_submissions=submissions,
    )


def test_registration_snaps_truncated_coordinates_appends_and_quarantines_rejects(
    spark, tmp_path
):
    accepted = [
        (1, "farm", 7, 0.9, 0.0),
        (1, "farm", 7, 0.9, 0.0),
        (2, "mill", None, 641043.0, 1e30),
    ]
    rejected = [
        (3, "Farm", 1, 0.0, 0.0),
        (4, None, 1, NAN, 0.0),
        (5, "hub", 1, 0.0, INF),
    ]
    input_dir = write_site_inputs(tmp_path / "in", accepted + rejected)
    for run in (1, 2):
        appended = rows(
            sites.register_sites(spark, input_dir, tmp_path),
            "submission_id",
            "node",
            "x",
        )
        assert appended == [(1, 1, 0.9), (1, 1, 0.9), (2, 1, 641043.0)]
        layers_df = spark.read.parquet(f"{tmp_path}/site_layers")
        assert rows(layers_df.groupBy("stage").count()) == [
            ("farm", 2 + 2 * run),
            ("hub", 1),
            ("mill", run),
        ]
    original_farms_df = layers_df.where("submission_id IS NULL AND stage = 'farm'")
    assert (
        rows(original_farms_df, "site_id", "node", "geom", "harvest_kg", "farm_name")
        == FARMS
    )
    reasons = rows(
        spark.read.parquet(f"{tmp_path}/rejected_submissions").distinct(),
        "submission_id",
        "reason",
    )
    assert reasons == [(3, "unknown_stage"), (4, "unknown_stage"), (5, "no_position")]


def test_registration_requires_vertex_with_valid_coordinates(spark, tmp_path):
    with pytest.raises(ValueError, match="no road vertex"):
        sites.register_sites(
            spark,
            write_inputs(tmp_path / "in", road_vertices=VERTICES[2:]),
            tmp_path / "out",
        )
    assert not (tmp_path / "out").exists()


def test_merge_preserves_attributes_and_ignores_late_arriving_stale_changes(
    spark, tmp_path
):
    changes = [
        (1, "farm", 7, 0.9, 0.0, day(2)),
        (2, "farm", 7, 0.1, 0.0, day(1)),
        (3, "mill", 7, 0.5, 0.0, day(1)),
    ]
    merged_df = sites.merge_site_changes(
        spark,
        write_site_inputs(tmp_path / "first", [*changes, (4, "farm", 8, 1.0, 1.0)]),
        tmp_path,
    )
    expected = [
        ("farm", 7, 2, 0.9, 0.0, "updated"),
        ("farm", 8, 99, None, None, "kept"),
        ("hub", 7, None, 0.0, 0.0, "kept"),
        ("mill", 7, 1, 0.5, 0.0, "inserted"),
    ]
    assert rows(merged_df) == expected
    assert rows(
        spark.read.parquet(f"{tmp_path}/unusable_changes"), "submission_id", "reason"
    ) == [(4, "no_time")]

    rerun_df = sites.merge_site_changes(
        spark, write_site_inputs(tmp_path / "second", changes[1:]), tmp_path
    )
    assert rows(rerun_df.drop("outcome")) == [row[:-1] for row in expected]
    stored_df = spark.read.parquet(f"{tmp_path}/current_sites")
    assert rows(stored_df.where("stage = 'farm'"), "farm_name") == [
        ("Alta",),
        ("Baja",),
    ]


def test_resnapping_is_idempotent(spark, tmp_path):
    corrected_dir = write_inputs(tmp_path / "out", road_vertices=VERTICES)
    corrections_df = sites.resnap_sites(
        spark, write_site_inputs(tmp_path / "in", []), corrected_dir
    )
    assert rows(corrections_df) == [
        ("facilities", 7, None, 1, 0.0),
        ("farms", 7, 1, 2, 4.0),
    ]
    stored = rows(spark.read.parquet(f"{corrected_dir}/farms.parquet"))
    assert [row[:5] for row in stored] == [(7, 2, *FARMS[0][2:]), FARMS[1]]
    assert sites.resnap_sites(spark, corrected_dir).isEmpty()


def test_track_topology_builds_edges_and_assigns_unused_vertex_ids(spark, tmp_path):
    tracks = [
        (1, [(0.0, 0.75), (0.0, 30.0), (40.0, 30.0)], 5.0),
        (2, [(40.75, 30.0), (41.5, 30.0)], None),
        (3, [(0.0, 0.0)], 1.0),
        (4, [(0.0, 0.0), (NAN, 1.0), (2.0, 2.0)], 1.0),
        (5, None, 1.0),
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        road_vertices=VERTICES,
        road_edges=[(1, 1, 50)],
        road_tracks=tracks,
    )
    network.build_track_topology(spark, input_dir, tmp_path)
    assert rows(spark.read.parquet(f"{tmp_path}/track_vertices")) == [(51, 40.0, 30.0)]
    assert rows(spark.read.parquet(f"{tmp_path}/track_edges")) == [
        (1, 1, 51, 5.0, 69.25),
        (2, 51, 51, None, 0.75),
    ]
    rejected = rows(
        spark.read.parquet(f"{tmp_path}/rejected_tracks"), "track_id", "reason"
    )
    assert rejected == [
        (3, "too_few_points"),
        (4, "invalid_point"),
        (5, "too_few_points"),
    ]
