"""A merge-on-read Parquet table whose write cost scales with the number of upserts and deletes."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from haulmap.runtime.scratch import materialize_and_count, release, spill
from haulmap.sources import files
from haulmap.sources.tables import Outputs

# A segment is compacted into the previous segment unless that segment is at least this many times larger.
GROWTH_FACTOR = 2


class KeyedTable:
    """Single-writer table with one row per non-null ``key``.

    Each merge appends a segment of upserts and tombstones, and later segments override earlier ones.
    Segments of similar size are compacted, which keeps the segment count and write amplification low.
    A manifest lists the active segments. It is written last, alternating between two files, so an
    interrupted write leaves the table unchanged.
    """

    def __init__(
        self, outputs: Outputs, name: str, key: Sequence[str], initial: DataFrame
    ):
        """Open the table, or create it from ``initial``."""
        self._spark = outputs.spark
        self._outputs = outputs
        self._name = name
        self._key = list(key)
        self._columns = [f"`{column}`" for column in initial.columns]
        self._schema = StructType([*initial.schema.toNullable()]).add(
            "_deleted", "boolean"
        )
        self._written: set[int] = set()
        if not self._manifest():
            self._publish(
                0, [self._write(initial.withColumn("_deleted", lit(False)), [])]
            )

    def read(self) -> DataFrame:
        """Return the current snapshot, which is valid until the next merge."""
        return (
            self._overlaid(self._manifest()["segments"])
            .where("NOT _deleted")
            .select(self._columns)
        )

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Replace rows matching a key in ``changes`` with ``merge_fn(matched_df, changes)`` and return the new rows.

        ``merge_fn`` must be idempotent if the caller may retry the merge after a failure.
        """
        changes, n_changes = materialize_and_count(changes, spill)
        if not n_changes:
            return self.read().limit(0)
        matched_df = spill(self.read().join(changes, self._key, "left_semi"))
        new_df = merge_fn(matched_df, changes).withColumn("_kept", lit(True))
        stored_df = self.upsert(
            matched_df.select(self._key).join(new_df, self._key, "full"),
            deleted=isnull("_kept"),
        )
        release(changes, matched_df)
        return stored_df

    def upsert(self, df: DataFrame, deleted: Column) -> DataFrame:
        """Upsert ``df`` without looking up existing rows, deleting the keys for which ``deleted`` is true.

        Returns the upserted rows. As with ``read``, the result is valid until the next write.
        """
        manifest = self._manifest()
        delta = self._write(
            df.select(*self._columns, deleted.alias("_deleted")), manifest["segments"]
        )
        if delta["rows"]:
            self._add(delta, manifest)
        return self._overlaid([delta]).where("NOT _deleted").select(self._columns)

    def _add(self, delta: dict, manifest: dict) -> None:
        segments = [segment for segment in manifest["segments"] if segment["rows"]] + [
            delta
        ]
        start = len(segments) - 1
        while start and segments[start - 1]["rows"] < GROWTH_FACTOR * sum(
            newer["rows"] for newer in segments[start:]
        ):
            start -= 1
        if start < len(segments) - 1:
            compacted_df = self._overlaid(segments[start:])
            active_segments = manifest["segments"] + segments
            segments[start:] = [
                self._write(
                    compacted_df if start else compacted_df.where("NOT _deleted"),
                    active_segments,
                )
            ]
        self._publish(manifest["version"] + 1, segments)

    def _overlaid(self, segments: list[dict]) -> DataFrame:
        paths = (
            self._outputs.path(f"{self._name}/segment-{segment['number']}")
            for segment in segments
        )
        base_df, *delta_dfs = (
            self._spark.read.schema(self._schema).parquet(path) for path in paths
        )
        if not delta_dfs:
            return base_df
        versioned_df = reduce(
            DataFrame.union,
            (df.withColumn("_age", lit(-i)) for i, df in enumerate(delta_dfs)),
        )
        is_latest = col("_age") == F.min("_age").over(Window.partitionBy(self._key))
        latest_df = (
            versioned_df.withColumn("_newest", is_latest)
            .where("_newest")
            .drop("_age", "_newest")
        )
        return latest_df.unionByName(base_df.join(versioned_df, self._key, "left_anti"))

    def _write(self, df: DataFrame, active_segments: list[dict]) -> dict:
        """Write a segment to a new directory, or reuse that of a superseded segment created by this writer."""
        existing_paths = files.glob_paths(
            self._spark, self._outputs.path(f"{self._name}/segment-*")
        )
        next_id = (
            max((int(path.rpartition("-")[2]) for path in existing_paths), default=-1)
            + 1
        )
        segment_id = min(
            self._written - {segment["number"] for segment in active_segments},
            default=next_id,
        )
        self._written.add(segment_id)
        segment_dir = f"{self._name}/segment-{segment_id}"
        _, n_rows = materialize_and_count(
            df, lambda observed_df: self._outputs.replace(segment_dir, observed_df)
        )
        return {"number": segment_id, "rows": n_rows}

    def _manifest(self) -> dict | None:
        return files.read_manifest(self._spark, self._outputs.path(self._name))

    def _publish(self, version: int, segments: list[dict]) -> None:
        files.write_manifest(
            self._spark, self._outputs.path(self._name), version, segments=segments
        )
