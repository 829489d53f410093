"""Tests for scratch storage and concurrent execution."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from haulmap.runtime.scratch import (
    release,
    remove_scratch,
    scratch_scope,
    get_shared_folder,
    spill,
)
from haulmap.runtime.threads import run_concurrently


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_removes_only_its_own_tables(spark):
    def all_exist(files: list[str]) -> bool:
        return all(Path(urlparse(file).path).exists() for file in files)

    outer_files = spill(spark.range(3)).inputFiles()
    with scratch_scope(spark):
        [scoped_files] = run_concurrently(
            spark, lambda: spill(spark.range(3)).inputFiles()
        )
        assert all_exist(scoped_files)
    assert all_exist(outer_files) and not all_exist(scoped_files)


def test_only_spilled_tables_can_be_released(spark, tmp_path):
    spark.range(3).write.parquet(external_path := str(tmp_path / "foreign"))
    spilled_df = spill(spark.range(3))
    [file, *_] = spilled_df.inputFiles()
    release(spilled_df, spark.read.parquet(external_path))
    remove_scratch(spark, external_path)
    assert Path(external_path).exists() and not Path(urlparse(file).path).exists()


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
