"""Shared fixtures for the Spark session, sample data directory and task sizing."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from haulmap.runtime.session import RECOMMENDED_SETTINGS
from haulmap.runtime.tasks import TASK_ROWS_SETTING

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def task_rows(spark):
    """Yield a function that lowers the per-task row limit, so small inputs exercise the large-input code paths."""
    coalesce_setting = "spark.sql.adaptive.coalescePartitions.enabled"

    def set_max_task_rows(n_rows: int | None) -> None:
        if n_rows:
            spark.conf.set(TASK_ROWS_SETTING, n_rows)
            spark.conf.set(coalesce_setting, False)

    yield set_max_task_rows
    spark.conf.unset(TASK_ROWS_SETTING)
    spark.conf.unset(coalesce_setting)
