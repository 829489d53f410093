"""Bloom filter that separates the few large rows a join could affect from the rest, without shuffling them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    floor,
    getbit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

# Keys are hashed into this many Spark bitmaps of 32,768 bits each: 4 MB regardless of the number of keys.
N_BITMAPS, BITMAP_BITS = 1024, 32_768


@dataclass(frozen=True)
class Sieve:
    """Single-hash Bloom filter on the column ``key``. The false positive rate grows with the number of keys."""

    key: str
    bitmaps: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame, key: str) -> "Sieve":
        """Build a filter from the non-null values of ``key`` in ``keys_df``."""
        bitmap_id, bit = _place(key)
        grouped = keys_df.where(col(key).isNotNull()).groupBy(bitmap_id)
        return cls(key, grouped.agg(bitmap_construct_agg(bit).alias("bits")))

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key matches the filter, including false positives."""
        return self._with_marks(df, "inner").where("marked").select(df.columns)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter: the complement of ``caught``."""
        return (
            self._with_marks(df, "left").where("marked IS NOT TRUE").select(df.columns)
        )

    def _with_marks(self, df: DataFrame, how: str) -> DataFrame:
        bitmap_id, bit = _place(self.key)
        byte = conv(F.hex(substring("bits", shiftright(bit, 3) + 1, 1)), 16, 10).cast(
            "int"
        )
        joined = df.select("*", bitmap_id).join(broadcast(self.bitmaps), "bitmap", how)
        return joined.withColumn("marked", getbit(byte, bit % 8) == 1)


def _place(key: str) -> tuple[Column, Column]:
    slot = pmod(xxhash64(key), N_BITMAPS * BITMAP_BITS)
    return floor(slot / BITMAP_BITS).alias("bitmap"), (slot % BITMAP_BITS).cast("int")
