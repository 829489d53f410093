"""Persist a copy of a large table bucketed by its join key, so later joins don't need to shuffle it."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from haulmap.operators.lookup import Salting
from haulmap.runtime.scratch import measured
from haulmap.runtime.tasks import get_shuffle_partitions
from haulmap.sources import files
from haulmap.sources.identity import fingerprint_tables
from haulmap.sources.tables import Outputs


@dataclass(frozen=True)
class BucketedTable:
    """``rows`` bucketed by ``key`` and ``_salt``. Salting distributes the rows of a skewed key across buckets.

    Attributes:
        counts: the row count (``n_rows``) per key, including the null key.
        salting: the skewed keys recorded at write time, regardless of the current session's settings.
    """

    rows: DataFrame
    key: str
    counts: DataFrame
    n_rows: int
    salting: Salting

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        base_dir: str,
        key: str,
        spread_by: str,
        n_buckets: int | None = None,
    ) -> "BucketedTable":
        """Load the bucketed snapshot of ``rows`` from ``base_dir``, writing it first if none matches their fingerprint.

        Each snapshot has its own subdirectory, so jobs still reading an older one are unaffected.
        ``n_buckets`` defaults to the session's shuffle partition count.
        """
        spark = rows.sparkSession
        snapshot = Outputs(
            rows.sparkSession, f"{base_dir}/{key}-{fingerprint_tables(rows)[:16]}"
        )
        if not (manifest := files.read_manifest(spark, snapshot.folder)):
            manifest = _write(
                rows,
                snapshot,
                key,
                spread_by,
                n_buckets or get_shuffle_partitions(spark),
            )
        key_ddl = rows.select(key).schema.toDDL()
        counts = spark.read.schema(f"{key_ddl}, n_rows bigint").parquet(
            snapshot.path("counts")
        )
        skewed_keys = None
        if manifest["has_crowds"]:
            skewed_keys = spark.read.schema(f"{key_ddl}, _copies bigint").parquet(
                snapshot.path("crowded")
            )
        # Spark only reads bucketing metadata from the catalog. The entry can be dropped once the table is resolved.
        with _temporary_table_name(spark) as table_name:
            location = snapshot.path("rows").replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE {table_name} ({rows.schema.toNullable().toDDL()}, _salt bigint) USING parquet "
                f"CLUSTERED BY (`{key}`, _salt) INTO {manifest['n_buckets']} BUCKETS LOCATION '{location}'"
            )
            return cls(
                spark.table(table_name),
                key,
                counts,
                manifest["n_rows"],
                Salting((key,), skewed_keys),
            )

    def join(
        self, lookup: DataFrame, columns: Sequence[Column | str], how: str = "inner"
    ) -> DataFrame:
        """Select ``columns``, which must include the join key, and join to ``lookup`` without shuffling this table."""
        salted_lookup = self.salting.repeat(lookup)
        return (
            self.rows.select(*columns, "_salt")
            .join(salted_lookup, [self.key, "_salt"], how)
            .drop("_salt")
        )


def _write(
    rows: DataFrame, snapshot: Outputs, key: str, spread_by: str, n_buckets: int
) -> dict:
    counts = rows.groupBy(key).agg(count("*").alias("n_rows"))
    counts, metrics = measured(
        counts,
        lambda df: snapshot.replace("counts", df),
        n_rows="coalesce(sum(n_rows), 0)",
    )
    salting = Salting.from_counts(counts, key)
    if salting.crowded is not None:
        snapshot.replace("crowded", salting.crowded.coalesce(1))
    # Repartition with the same hash as the bucketing to write one file per bucket.
    salted_rows = salting.deal(rows, spread_by).repartition(n_buckets, key, "_salt")
    with _temporary_table_name(snapshot.spark) as table_name:
        salted_rows.write.bucketBy(n_buckets, key, "_salt").saveAsTable(
            table_name, "parquet", "overwrite", path=snapshot.path("rows")
        )
    manifest = {
        "n_buckets": n_buckets,
        "n_rows": metrics["n_rows"],
        "has_crowds": salting.crowded is not None,
    }
    files.write_manifest(snapshot.spark, snapshot.folder, 0, **manifest)
    return manifest


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place."""
    table_name = f"haulmap_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
