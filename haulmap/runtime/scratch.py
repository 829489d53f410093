"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]

_scope_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)
_spill_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_pending_cleanup_paths: set[str] = set()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="haulmap-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read them back.

    This has more startup overhead than ``materialize``, but later scans prune columns and row groups, and
    the planner gets accurate size statistics. Use it to prepare the small side of a join on a skewed key:
    Spark then broadcasts it if it fits, and otherwise splits the skewed partitions of the other side,
    which it cannot do when joining directly to an aggregate.
    """
    with scratch_table(rows.sparkSession) as path:
        rows.write.parquet(path)
    spilled = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _spill_paths[spilled] = path
    return spilled


def release(*tables: DataFrame) -> None:
    """Delete the files of any ``tables`` returned by ``spill``. Those tables must not be read afterwards."""
    for table in tables:
        if path := _spill_paths.pop(table, None):
            remove_scratch(table.sparkSession, path)


@contextmanager
def scratch_table(spark: SparkSession) -> Iterator[str]:
    """Yield a new path to write to, deleted when the current ``scratch_scope`` ends or else on application exit."""
    path = new_scratch_path(spark, "table")
    _pending_cleanup_paths.add(path)
    if (scope_paths := _scope_paths.get()) is not None:
        scope_paths.append(path)
    yield path
    if scope_paths is None:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete ``path`` if ``scratch_table`` created it in this process. Other paths are ignored."""
    if path in _pending_cleanup_paths:
        _pending_cleanup_paths.remove(path)
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created within this context when it exits.

    Spark cleans up checkpoints itself if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is enabled.
    """
    scope_paths: list[str] = []
    token = _scope_paths.set(scope_paths)
    try:
        yield
    finally:
        _scope_paths.reset(token)
        for path in scope_paths:
            remove_scratch(spark, path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files on completion instead of waiting for garbage collection.

    Use this for a sequence of steps that each materialize their result and so never reuse an earlier shuffle.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def measured(
    rows: DataFrame, store: Store = materialize, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` with ``store`` and evaluate SQL ``aggregates`` over them in the same job."""
    observation = Observation()
    metrics = [expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]
    materialized = store(rows.observe(observation, *metrics))
    return materialized, observation.get


def materialize_and_count(
    rows: DataFrame, store: Store = materialize
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` with ``store`` and count them in the same job."""
    materialized, metrics = measured(rows, store, n_rows="count(*)")
    return materialized, metrics["n_rows"]
