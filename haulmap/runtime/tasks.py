"""Task sizing and helpers for processing bounded batches of rows with NumPy."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulmap.runtime.columns import Columns, to_numpy_arrays, mark_run_starts

TASK_ROWS_SETTING = "spark.haulmap.maxRowsPerTask"
DEFAULT_TASK_ROWS = 250_000
# Below this many rows, the overhead of another task outweighs the extra parallelism.
MIN_TASK_ROWS = 12_500


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the soft limit on the number of rows that operators hold in memory per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions for joins and aggregations."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that respects ``get_max_task_rows`` and uses idle cores when worthwhile."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(n_rows / MIN_TASK_ROWS)
    )
    return max(1, parallelism, ceil(n_rows / get_max_task_rows(spark)))


def repartition_across_cores(rows: DataFrame, n_rows: int) -> DataFrame:
    """Repartition a mid-sized table across cores before expensive per-row work. Large tables have enough partitions."""
    n_tasks = task_count(rows.sparkSession, n_rows)
    return (
        rows.repartition(n_tasks)
        if 1 < n_tasks <= rows.sparkSession.sparkContext.defaultParallelism
        else rows
    )


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``work`` with ``mapInArrow``, selecting and casting the columns it yields to match ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield from pa.table(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema).to_batches()

    return rows.mapInArrow(process_batches, schema)


def apply_per_block(
    work: Callable[..., Columns | Iterator[Columns]],
    schema: StructType | str,
    n_tasks: int,
    **tables: DataFrame,
) -> DataFrame:
    """Cogroup ``tables`` by their integer ``block`` column in one shuffle and apply ``work`` to each block.

    ``work`` receives the block ID and one Arrow table per keyword, and may yield its result in chunks.
    Callers size their blocks using ``get_max_task_rows``. Blocks are assigned to tasks round-robin, because
    hash partitioning would leave some tasks idle and give others several blocks.
    """
    table_names = list(tables)

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_index, block in enumerate(batch["block"].to_pylist()):
                result = work(
                    block,
                    **{
                        name: pa.Table.from_struct_array(batch[name][row_index].values)
                        for name in table_names
                    },
                )
                yield from result if isinstance(result, Iterator) else [result]

    tagged = (
        table.selectExpr("block", f"struct(* EXCEPT (block)) AS {name}")
        for name, table in tables.items()
    )
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
    blocks = unioned.repartitionById(n_tasks, "block").groupBy("block")
    return map_batches(
        blocks.agg(*(expr(f"collect_list({name}) AS {name}") for name in table_names)),
        process_blocks,
        schema,
    )


def map_whole_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table], Columns],
    schema: StructType | str,
    order: Sequence[str] = (),
    n_tasks: int | None = None,
) -> DataFrame:
    """Apply ``work`` to batches sorted by ``keys`` and ``order``, without splitting a group across batches.

    Unlike a grouped map, this lets ``work`` vectorize over thousands of small groups at once.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered_batches = []
        for batch in batches:
            last_group_start = np.flatnonzero(
                mark_run_starts(*to_numpy_arrays(batch, *keys))
            )[-1]
            if last_group_start:
                yield work(
                    pa.Table.from_batches(
                        [*buffered_batches, batch.slice(0, last_group_start)]
                    )
                )
                buffered_batches = []
            buffered_batches.append(batch.slice(last_group_start))
        if buffered_batches:
            yield work(pa.Table.from_batches(buffered_batches))

    partitioned = (
        rows.repartition(n_tasks, *keys) if n_tasks else rows.repartition(*keys)
    )
    return map_batches(
        partitioned.sortWithinPartitions(*keys, *order), process_groups, schema
    )
