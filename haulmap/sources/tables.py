"""Access to the Parquet tables in a job's input and output directories."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulmap.runtime.scratch import new_scratch_path
from haulmap.sources import files
from haulmap.sources.geometry_columns import with_decoded_points
from haulmap.sources.schemas import COLUMNS, conform_to_schema, get_schema_ddl

SITE_KEYS = {"farms": "farm_id", "facilities": "facility_id"}


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so using it launches no tasks."""
    return spark.createDataFrame([], schema).limit(0)


class Inputs:
    """The input tables, stored as ``<folder>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        """Read all columns of the table, decoding any encoded site geometry and validating the required columns."""
        if table not in self._opened:
            df = self.spark.read.parquet(self.path(table))
            if (key := SITE_KEYS.get(table)) in df.columns:
                df = with_decoded_points(df, "geom", table, key)
            self._opened[table] = conform_to_schema(df, table)
        return self._opened[table]

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self.path(table))

    def get(self, table: str) -> DataFrame | None:
        """Return the table, or ``None`` if it does not exist."""
        return self[table] if self.has(table) else None

    def feed(self, table: str) -> DataFrame:
        """Read an external feed with exactly its declared schema."""
        return (
            self.spark.read.schema(get_schema_ddl(table))
            .parquet(self.path(table))
            .select(*COLUMNS[table])
        )


class Outputs:
    """The output tables, stored as ``<folder>/<table>``. ``folder`` defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "outputs")
        )

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return f"{self.folder}/{table}"

    def is_complete(self, table: str) -> bool:
        """Return whether a write of ``table`` has been committed."""
        return files.exists(self.spark, f"{self.path(table)}/_SUCCESS")

    def read(self, table: str) -> DataFrame:
        """Read the stored table."""
        return self.spark.read.parquet(self.path(table))

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table."""
        return self._write(table, df, "overwrite", partition_by)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` to the table and return the full stored table."""
        return self._write(table, df, "append", partition_by)

    def rewrite(
        self,
        table: str,
        transform: Callable[[DataFrame], DataFrame],
        initial: DataFrame,
    ) -> DataFrame:
        """Apply ``transform`` to the table (``initial`` on the first run), overwrite it and return the stored result.

        The new rows are committed to a staging table before the old ones are overwritten. If a run fails in between,
        the next run recovers from the staging table.
        """
        staging = f"{table}_staging"
        if not self.is_complete(table):
            return self.replace(
                table,
                transform(self.read(staging) if self.is_complete(staging) else initial),
            )
        return self.replace(table, self.replace(staging, transform(self.read(table))))

    def _write(
        self, table: str, df: DataFrame, mode: str, partition_by: Sequence[str]
    ) -> DataFrame:
        writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(
            self.path(table)
        )
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(table))
        return (
            stored_df.select(*(f"`{name}`" for name in df.columns))
            if partition_by
            else stored_df
        )
