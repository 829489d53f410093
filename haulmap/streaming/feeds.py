"""Streaming ingestion of Parquet file feeds, with exactly-once writes of the results."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from haulmap.runtime.scratch import materialize_and_count, scratch_scope
from haulmap.runtime.tasks import get_max_task_rows
from haulmap.sources import files
from haulmap.sources.key_index import KeyIndex
from haulmap.sources.schemas import get_schema_ddl
from haulmap.sources.tables import Inputs, Outputs, empty_table

# Takes a micro-batch and its batch ID. Spark retries a batch that was interrupted by a failure.
BatchHandler = Callable[[DataFrame, int], None]
# Keys are added to the index once this many stored batches are unindexed.
BATCHES_PER_INDEXING = 2


def follow(
    spark: SparkSession,
    feed: str,
    inbox: str,
    handle: BatchHandler,
    checkpoint: str,
    every: str | None = None,
    max_files_per_batch: int = 1_000,
) -> StreamingQuery:
    """Start streaming the ``feed`` files in ``inbox`` to ``handle``, resuming from ``checkpoint``.

    ``every`` is the trigger interval. If it is omitted, the query processes all available files and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handle(batch_df, batch_id)

    reader = spark.readStream.schema(get_schema_ddl(feed))
    reader = reader.options(
        maxFilesPerTrigger=max_files_per_batch, recursiveFileLookup=True
    )
    writer = (
        reader.parquet(inbox)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def replay_feed(
    inputs: Inputs, feed: str, handle: BatchHandler, outputs: Outputs, n_deliveries: int
) -> None:
    """Replay a recorded feed in arrival order, restarting the stream for each delivery.

    The time boundaries between deliveries are persisted and each delivery has its own directory, so a
    restarted replay writes only the missing deliveries.
    """
    spark = outputs.spark
    feed_df = inputs.feed(feed)
    arrival_time = unix_micros("received_at")
    inbox = outputs.path(f"{feed}_inbox")
    checkpoint = outputs.path(f"{feed}_checkpoint")
    if not (plan := files.read_record(spark, f"{inbox}/_deliveries.json")):
        quantiles = [i / n_deliveries for i in range(1, n_deliveries + 1)]
        plan = {
            "borders": (
                feed_df.agg(percentile_approx(arrival_time, quantiles, 100)).first()[0]
                or []
            )[:-1]
        }
        files.write_record(spark, f"{inbox}/_deliveries.json", plan)
    for i, (start, end) in enumerate(pairwise([-(2**63), *plan["borders"], 2**63 - 1])):
        if not outputs.is_complete(delivery_dir := f"{feed}_inbox/delivery-{i}"):
            outputs.append(
                delivery_dir,
                feed_df.where((arrival_time > start) & (arrival_time <= end)),
            )
        follow(spark, feed, inbox, handle, checkpoint).awaitTermination()


class BatchLog:
    """An append-only table partitioned by micro-batch, so a retried batch overwrites its own partition."""

    def __init__(
        self, outputs: Outputs, name: str, schema: str, partition_by: Sequence[str] = ()
    ):
        self._outputs = outputs
        self._name = name
        self._partition_by = partition_by
        self._schema = StructType.fromDDL(schema)
        self._index = KeyIndex(outputs, f"{name}_keys")

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` to the batch's partition and return the stored rows."""
        partition = f"{self._name}/batch={batch_id}"
        return self._outputs.replace(
            partition, df.select(self._schema.names), self._partition_by
        )

    def read(self) -> DataFrame:
        """Read all stored rows, including the ``batch`` partition column."""
        spark = self._outputs.spark
        path = self._outputs.path(self._name)
        schema = StructType([*self._schema]).add("batch", "long")
        if not files.exists(spark, path):
            return empty_table(spark, schema)
        return spark.read.schema(schema).parquet(path).select(schema.names)

    def unseen(self, messages: DataFrame, key: str, batch_id: int) -> DataFrame:
        """Deduplicate ``messages``, dropping identical rows and those whose integer ``key`` is in an earlier batch.

        Checking against stored keys catches arbitrarily late duplicates without accumulating streaming state. Only
        the latest batch and the candidate index files are read. Unordered keys defeat file pruning, so the keys of a
        batch that fits in one task are broadcast to filter the scan down to the duplicates.

        Raises:
            ValueError: if later batches are already stored, e.g. when a stream is started with a new checkpoint.
        """
        first_unindexed_batch = self._index.next_batch
        if batch_id < first_unindexed_batch:
            raise ValueError(
                f"{self._name} is already past batch {batch_id}; keep the stream's checkpoint with it"
            )
        # Spark starts a batch only after committing the previous one, so earlier batches are immutable.
        unindexed_keys = self._keys(key, range(first_unindexed_batch, batch_id))
        if batch_id - first_unindexed_batch >= BATCHES_PER_INDEXING:
            self._index.add(unindexed_keys, unindexed_keys.count(), batch_id)
            unindexed_keys = unindexed_keys.limit(0)
        messages, n_messages = materialize_and_count(messages.distinct())
        if not n_messages:
            return messages
        seen_keys = unindexed_keys.union(self._index.candidates(messages, col(key)))
        if n_messages <= get_max_task_rows(messages.sparkSession):
            seen_keys = seen_keys.join(
                broadcast(messages.select(key)), key, "left_semi"
            )
        return messages.join(seen_keys, key, "left_anti")

    def _keys(self, key: str, batch_ids: range) -> DataFrame:
        spark = self._outputs.spark
        path = self._outputs.path(self._name)
        schema = StructType([self._schema[key]])
        batch_dirs = (f"{path}/batch={batch_id}" for batch_id in batch_ids)
        if not (
            existing_dirs := [
                batch_dir for batch_dir in batch_dirs if files.exists(spark, batch_dir)
            ]
        ):
            return empty_table(spark, schema)
        return (
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*existing_dirs)
            .select(key)
        )
