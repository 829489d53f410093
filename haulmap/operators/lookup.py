"""A many-to-one join that salts skewed keys to spread them across tasks."""

from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from haulmap.runtime.tasks import get_shuffle_partitions, get_max_task_rows

# A key with fewer rows than this is never worth salting.
MIN_SKEW_THRESHOLD = 250


@dataclass(frozen=True)
class Salting:
    """A salting plan for a table's skewed join ``keys``. Null is treated as a regular key value.

    ``crowded`` holds the skewed keys and their salt counts (``_copies``), or is ``None`` if there is no skew.
    """

    keys: tuple[str, ...]
    crowded: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> "Salting":
        """Build a salting plan by counting ``rows`` per key to detect skew."""
        return cls.from_counts(
            rows.groupBy(*keys).agg(count("*").alias("_count")), *keys
        )

    @classmethod
    def from_counts(cls, counts: DataFrame, *keys: str) -> "Salting":
        """Build a salting plan from a table of ``keys`` followed by a row count column.

        The top ``2 * n_partitions`` keys include every key with more than half the rows of an average shuffle
        partition. No other key can skew a join, and this limit bounds the size of the broadcast table.
        """
        spark = counts.sparkSession
        metrics = Observation()
        n_partitions = get_shuffle_partitions(spark)
        counts = counts.toDF(*keys, "_count")
        frequent = counts.observe(metrics, F.sum("_count").alias("n_rows")).where(
            col("_count") > skew_threshold(spark, 0)
        )
        top_keys = frequent.orderBy(desc("_count")).limit(2 * n_partitions).toArrow()
        threshold = skew_threshold(spark, metrics.get["n_rows"]) if len(top_keys) else 0
        if not len(skewed_keys := top_keys.filter(pc.field("_count") > threshold)):
            return cls(keys)
        n_salts = least(ceil(2 * col("_count") / threshold), lit(2 * n_partitions))
        return cls(
            keys,
            spark.createDataFrame(skewed_keys, counts.schema).select(
                *keys, n_salts.alias("_copies")
            ),
        )

    def on(self, *keys: str) -> "Salting":
        """Return the same salting plan for a table with different key column names."""
        return Salting(keys, self.crowded)

    def deal(self, rows: DataFrame, spread_by: Column | str) -> DataFrame:
        """Add a ``_salt`` column to ``rows`` by hashing ``spread_by``."""
        return (
            self._with_copies(rows)
            .withColumn("_salt", pmod(xxhash64(spread_by), "_copies"))
            .drop("_copies")
        )

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each ``lookup`` row once per ``_salt`` value of its key."""
        salts = explode(sequence(lit(0), col("_copies") - 1))
        return self._with_copies(lookup).withColumn("_salt", salts).drop("_copies")

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        spread_by: Column | str,
        how: str = "inner",
        n_tasks: int = 0,
    ) -> DataFrame:
        """Run a salted ``rows.join(lookup, keys, how)``. ``how`` must be ``inner``, ``left``, ``semi`` or ``anti``.

        Unless ``n_tasks`` is given, Spark sizes the partitions by compressed bytes.
        """
        keys = list(self.keys)
        if self.crowded is not None:
            rows = self.deal(rows, spread_by)
            lookup = self.repeat(lookup)
            keys = [*keys, "_salt"]
        if n_tasks:
            rows = rows.repartition(n_tasks, *keys)
            lookup = lookup.repartition(n_tasks, *keys)
        joined = rows.join(lookup, keys, how)
        return joined if self.crowded is None else joined.drop("_salt")

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        if self.crowded is None:
            return rows.withColumn("_copies", lit(1).cast("bigint"))
        aliases = [f"_crowded_{key}" for key in self.keys]
        join_condition = [
            col(key).eqNullSafe(col(alias)) for key, alias in zip(self.keys, aliases)
        ]
        joined = rows.join(
            broadcast(self.crowded.toDF(*aliases, "_copies")), join_condition, "left"
        ).drop(*aliases)
        return joined.withColumn("_copies", coalesce("_copies", lit(1)))


def skew_threshold(spark: SparkSession, n_rows: int) -> int:
    """Return the row count above which a key is considered skewed in a table of ``n_rows`` rows."""
    return min(
        get_max_task_rows(spark),
        max(MIN_SKEW_THRESHOLD, n_rows // get_shuffle_partitions(spark)),
    )


def salted_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    *keys: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has few rows per key, salting any skewed keys.

    ``rows`` is scanned twice: once to count its keys and once for the join.
    """
    return Salting.of(rows, *keys).join(rows, lookup, spread_by, how)
