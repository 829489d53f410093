"""Materialized tables partitioned by block, so reads scan only the requested blocks."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulmap.runtime.scratch import (
    resolve_hadoop_path,
    materialize,
    remove_scratch,
    scratch_table,
)

# Up to this many blocks, filtering a single checkpoint is faster than using one partition directory per block.
MANY_BLOCKS = 32


@dataclass(frozen=True, eq=False)
class BlockTable:
    """``rows`` split by the integer column ``key``. With many blocks, ``present`` lists the partitions under ``path``."""

    rows: DataFrame
    key: str
    path: str | None = None
    present: frozenset[int] = frozenset()

    @classmethod
    def of(
        cls, rows: DataFrame, n_blocks: int, key: str = "block", grouped: bool = False
    ) -> "BlockTable":
        """Materialize ``rows``. Set ``grouped`` to skip the shuffle if each task already holds only a few blocks."""
        if n_blocks <= MANY_BLOCKS:
            return cls(materialize(rows), key)
        spark = rows.sparkSession
        with scratch_table(spark) as path:
            (rows if grouped else rows.repartition(key)).write.partitionBy(key).parquet(
                path
            )
        file_system, pattern = resolve_hadoop_path(spark, f"{path}/{key}=*")
        partition_values = (
            status.getPath().getName().partition("=")[2]
            for status in file_system.globStatus(pattern)
        )
        return cls(
            spark.read.schema(rows.schema).parquet(path),
            key,
            path,
            frozenset(map(int, partition_values)),
        )

    def only(self, blocks: Collection[int]) -> DataFrame:
        """Return the rows in the given blocks."""
        if self.path is None:
            return self.rows.where(col(self.key).isin(*blocks))
        if not (
            partition_paths := [
                f"{self.path}/{self.key}={block}"
                for block in self.present.intersection(blocks)
            ]
        ):
            return self.rows.limit(0)
        return (
            self.rows.sparkSession.read.schema(self.rows.schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )

    def release(self) -> None:
        """Delete the scratch files, if any. Checkpoints are cleaned up automatically once unreferenced."""
        if self.path:
            remove_scratch(self.rows.sparkSession, self.path)
