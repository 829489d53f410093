"""Tests for table fingerprints, bucketed copies, the streaming key index and idempotent deliveries."""

import os
import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from haulmap.analysis import SURFACE, AnalysisRun
from haulmap.jobs.sites import register_sites
from haulmap.plans.chain import SupplyChain
from haulmap.sources import files
from haulmap.sources.identity import fingerprint_tables
from haulmap.sources.tables import Outputs
from haulmap.streaming.feeds import BatchLog
from tests.support.compare import rows
from tests.support.inputs import (
    arrow_table,
    create_df,
    make_lattice,
    make_random_sites,
    write_inputs,
)

VERTICES, EDGES = make_lattice(8, seed=2, density=0.95)
FARMS, FACILITIES = make_random_sites(VERTICES, seed=2, n_farms=3_000)


@pytest.fixture
def folder(tmp_path):
    return write_inputs(
        tmp_path / "in",
        road_vertices=VERTICES,
        road_edges=EDGES,
        farms=FARMS,
        facilities=FACILITIES,
    )


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_fingerprint_depends_on_query_and_input_files(spark, tmp_path):
    table_dir = tmp_path / "odd name%"
    table_dir.mkdir()

    def write_file(name: str, n_rows: int) -> None:
        pq.write_table(
            arrow_table([(n,) for n in range(n_rows)], "id bigint"), table_dir / name
        )
        os.utime(table_dir / name, (1, 1))

    def fingerprint(query=lambda df: df) -> str:
        return fingerprint_tables(
            query(spark.newSession().read.parquet(str(table_dir)))
        )

    def widen(offset: int):
        return lambda df: df.selectExpr(
            *(f"id + {k} AS c{k}" for k in range(40)), f"id + {offset} AS last"
        )

    write_file("a+[1].parquet", 3)
    seen = [
        fingerprint(),
        fingerprint(widen(1)),
        fingerprint(widen(2)),
        fingerprint(lambda df: df.where("id > 0")),
    ]
    assert seen[:2] == [fingerprint(), fingerprint(widen(1))]
    write_file("a+[1].parquet", 300)
    seen.append(fingerprint())
    os.utime(table_dir / "a+[1].parquet", (2, 2))
    seen.append(fingerprint())
    write_file("b.parquet", 3)
    assert len({*seen, fingerprint()}) == 7


def test_run_fingerprints_inputs_without_reading_columns_and_rejects_changed_files(
    spark, folder, tmp_path
):
    def create_run(**settings) -> AnalysisRun:
        chain = SupplyChain.read(spark, folder)
        farms = chain.farms.withColumn(
            "notes", raise_error("the notes were read").cast("string")
        )
        return AnalysisRun(
            chain.with_sites(farms, chain.facilities),
            tmp_path / "out",
            raster_size=(4, 4),
            **settings,
        )

    assert create_run(run_id="spring").write([SURFACE]).read(SURFACE).count() == 16
    create_run(run_id="summer", inputs_version="snapshot 7").write([])
    os.utime(f"{folder}/facilities.parquet", (1, 1))
    create_run(run_id="summer", inputs_version="snapshot 7").write([])
    for settings in (
        {"run_id": "spring"},
        {"run_id": "summer", "inputs_version": "snapshot 8"},
    ):
        with pytest.raises(ValueError, match="other input tables"):
            create_run(**settings).write([SURFACE])


def test_second_analysis_joins_bucketed_farms_without_shuffling_them(
    spark, folder, tmp_path, without_broadcasts
):
    store = tmp_path / "team's store"

    def get_store_mtimes() -> dict:
        return {path: path.stat().st_mtime_ns for path in store.rglob("*.parquet")}

    assert SupplyChain.read(spark, folder, farm_store=str(store)).terminals.count()
    initial_mtimes = get_store_mtimes()
    unbucketed = SupplyChain.read(spark, folder, cost="2 * haul_cost")
    bucketed = SupplyChain.read(
        spark, folder, cost="2 * haul_cost", farm_store=str(store)
    )
    assert repr(rows(bucketed.farm_costs)) == repr(rows(unbucketed.farm_costs)) != "[]"
    assert rows(bucketed.farms_with_totals()) == rows(unbucketed.farms_with_totals())
    assert get_store_mtimes() == initial_mtimes and not spark.catalog.listTables()

    plan = bucketed.farm_costs._jdf.queryExecution().executedPlan().toString()
    plan_parts = re.split(r"FileScan .* Bucketed: true", plan)
    assert (
        len(plan_parts) == 2
        and "SortMergeJoin" in plan_parts[0]
        and "Exchange" not in plan_parts[0]
    )
    hot_key = FARMS[0][1]
    counts = [
        pq.read_table(bucket)["node"].to_pylist().count(hot_key)
        for bucket in store.glob("*/rows/*.parquet")
    ]
    assert sum(counts) > 1_000 > 1.5 * max(counts)

    write_inputs(
        Path(folder), road_edges=EDGES, farms=FARMS[-50:], facilities=FACILITIES
    )
    assert (
        SupplyChain.read(spark, folder, farm_store=str(store))
        .farms_with_totals()
        .count()
        == 50
    )


def test_late_duplicates_are_dropped_without_scanning_earlier_batches(
    spark, tmp_path, task_rows, monkeypatch
):
    task_rows(2)
    rng, sent_keys = random.Random(5), []

    def process_batch(batch_id: int, keys: list) -> list[Path]:
        log = BatchLog(
            Outputs(spark, tmp_path), "log", "id bigint, kind string", ["kind"]
        )
        unseen_df = log.unseen(
            create_df(spark, [(key, "a") for key in keys], "id bigint, kind string"),
            "id",
            batch_id,
        )
        log.append(unseen_df.coalesce(1), batch_id)
        return [
            Path(urlparse(file).path).relative_to(tmp_path)
            for file in unseen_df.inputFiles()
        ]

    for batch_id in range(10):
        keys = (
            []
            if batch_id == 3
            else [
                *range(100 * batch_id, 100 * batch_id + 64),
                *rng.sample(sent_keys, batch_id),
            ]
        )
        if batch_id == 4:
            # Simulate a failure after the new index run is written but before the manifest is committed.
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(files, "write_manifest", lambda *_, **__: 1 / 0)
                process_batch(batch_id, keys)
        sent_keys += keys + [2**63 - 1, -(2**63)] * (batch_id == 0)
        process_batch(batch_id, sent_keys if batch_id == 0 else keys)

    for _ in range(2):
        scanned_files = process_batch(10, [5, 5, 70, 2**63 - 1, -(2**63), 5_000])
    key_counts = Counter(
        key for (key,) in rows(spark.read.parquet(f"{tmp_path}/log"), "id")
    )
    assert key_counts == Counter({*sent_keys, 70, 5_000})
    runs = files.read_manifest(spark, f"{tmp_path}/log_keys")["runs"]
    assert len(runs) <= 2 and sum(len(run["files"]) for run in runs) > 15
    assert {path.parts[0] for path in scanned_files} == {"log_keys"} and len(
        scanned_files
    ) <= 3
    with pytest.raises(ValueError, match="already past batch 0"):
        process_batch(0, [1])


def test_random_keys_use_broadcast_semi_join_unless_batch_exceeds_max_task_rows(
    spark, tmp_path, task_rows
):
    keys = random.Random(6).sample(range(-(2**61), 2**61), 300)
    log = BatchLog(Outputs(spark, tmp_path), "log", "id bigint")
    for batch_id in range(2):
        log.append(create_df(spark, zip(keys[batch_id:200:2]), "id bigint"), batch_id)
    for rows_per_task, expect_semi_join in ((150, True), (149, False)):
        task_rows(rows_per_task)
        unseen_df = log.unseen(
            create_df(spark, zip(keys[150:] * 2), "id bigint"), "id", 2
        )
        assert rows(unseen_df) == sorted(zip(keys[200:]))
        plan = unseen_df._jdf.queryExecution().sparkPlan().toString()
        assert bool(re.search("BroadcastHashJoin.*LeftSemi", plan)) == expect_semi_join


def test_file_delivery_is_idempotent_across_failure_retry_and_replay(
    spark, tmp_path, monkeypatch
):
    def register(*submissions):
        folder = write_inputs(
            tmp_path / "in", road_vertices=[(5, 0, 0)], site_submissions=submissions
        )
        return register_sites(spark, folder, tmp_path, delivery_id="2024/07")

    delivery = [
        (1, "farm", 7, 1, 1),
        (1, "farm", 7, 1, 1),
        (2, "mill", 8, 1, 1),
        (3, "port", 9, 1, 1),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        # Simulate a failure after the rejected rows are written.
        patch.setattr("haulmap.intake.as_sites", lambda *_: 1 / 0)
        register(*delivery)
    for _ in range(2):
        assert rows(register(*delivery), "submission_id", "node") == [
            (1, 5),
            (1, 5),
            (2, 5),
        ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/rejected_submissions"), "submission_id"
    ) == [(3,)]
    with pytest.raises(ValueError, match="registered with other rows"):
        register(*delivery[1:])
