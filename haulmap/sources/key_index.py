"""An append-only index of integer keys in sorted Parquet files, with min/max file pruning on lookup."""

from bisect import bisect_left, bisect_right
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from haulmap.functions.values import count_up_to
from haulmap.runtime.tasks import get_max_task_rows
from haulmap.sources import files
from haulmap.sources.tables import Outputs, empty_table

# A run is compacted into the previous run unless that run is at least this many times larger.
GROWTH_FACTOR = 2
# Keys are narrow, so the target row count per file is this multiple of the per-task row limit.
TASKS_PER_FILE = 16


class KeyIndex:
    """Single-writer index of the keys from all batches before ``next_batch``.

    Keys are stored in sorted runs. Each run is split into files, and the manifest records each file's min and max key.
    Runs of similar size are compacted, so both the run count and the rewrites per key grow logarithmically. The
    manifest is written last, so an interrupted write leaves the index unchanged.
    """

    def __init__(self, outputs: Outputs, name: str):
        self._spark = outputs.spark
        self._folder = Outputs(outputs.spark, outputs.path(name))
        self._written: set[str] = set()

    @property
    def next_batch(self) -> int:
        """The ID of the first batch that has not been indexed."""
        return self._manifest()["next_batch"]

    def add(self, keys: DataFrame, n_keys: int, next_batch: int) -> None:
        """Add the ``n_keys`` rows of ``keys`` and mark all batches before ``next_batch`` as indexed."""
        manifest = self._manifest()
        runs = list(manifest["runs"])
        key_dfs = [keys.toDF("key")]
        while runs and runs[-1]["n_keys"] < GROWTH_FACTOR * n_keys:
            n_keys += runs[-1]["n_keys"]
            key_dfs.append(self._read([file for file, _, _ in runs.pop()["files"]]))
        if n_keys:
            reusable_names = self._written - {run["name"] for run in manifest["runs"]}
            run_name = min(reusable_names, default=f"run-{manifest['version'] + 1}")
            runs.append(self._write(run_name, reduce(DataFrame.union, key_dfs), n_keys))
        state = {"next_batch": next_batch, "runs": runs}
        files.write_manifest(
            self._spark, self._folder.folder, manifest["version"] + 1, **state
        )

    def candidates(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the indexed keys from only the files whose min/max range contains a ``key`` value of ``df``.

        A very late duplicate among new keys therefore opens one extra file per run, not every file in between.
        """
        file_ranges = [
            file for run in self._manifest()["runs"] for file in run["files"]
        ]
        if not file_ranges:
            return self._read([])
        # Split the key space into intervals at the file bounds and collect only the intervals containing a lookup key.
        bounds = sorted(
            {
                bound
                for _, low, high in file_ranges
                for bound in (low, min(high + 1, 2**63 - 1))
            }
        )
        hits = sorted(
            bounds[n - 1]
            for n in df.agg(collect_set(count_up_to(bounds, key))).first()[0]
            if n
        )
        return self._read(
            [
                file
                for file, low, high in file_ranges
                if bisect_left(hits, low) < bisect_right(hits, high)
            ]
        )

    def _write(self, name: str, keys: DataFrame, n_keys: int) -> dict:
        self._written.add(name)
        n_files = ceil(n_keys / (TASKS_PER_FILE * get_max_task_rows(self._spark)))
        sorted_keys = (
            keys.dropna().repartitionByRange(n_files, "key").sortWithinPartitions("key")
        )
        stored_df = self._folder.replace(name, sorted_keys)
        ranges = (
            stored_df.groupBy("_metadata.file_name")
            .agg(F.min("key"), F.max("key"))
            .collect()
        )
        return {
            "name": name,
            "n_keys": n_keys,
            "files": [(f"{name}/{file}", low, high) for file, low, high in ranges],
        }

    def _read(self, file_names: list[str]) -> DataFrame:
        if not file_names:
            return empty_table(self._spark, "key bigint")
        return self._spark.read.schema("key bigint").parquet(
            *map(self._folder.path, file_names)
        )

    def _manifest(self) -> dict:
        return files.read_manifest(self._spark, self._folder.folder) or {
            "version": -1,
            "next_batch": 0,
            "runs": [],
        }
