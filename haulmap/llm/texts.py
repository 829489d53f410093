"""Helpers for processing a text column with NumPy in size-bounded slices and adding the results to a DataFrame."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from haulmap.functions.values import as_column
from haulmap.runtime.columns import Columns

# This slice size keeps the intermediate arrays within tens of megabytes.
SLICE_BYTES = 2 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at two slices, unless a size is already configured.

    Spark's default batches hold 10,000 texts, and each task keeps several copies of them off-heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Return ``text`` as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(as_column(text), lit("")))


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices whose ``sizes``, excluding each slice's last row, sum to under ``limit``."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``limit`` bytes each. An individual text is never split.

    Python workers are reused across tasks, and each allocator would otherwise retain its peak memory. Arrow is
    therefore switched to the system allocator that NumPy uses, and unused memory is released after the last slice.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    yield from slice_by_size(pc.binary_length(texts).to_numpy(), limit)
    pa.system_memory_pool().release_unused()


def apply_text_udf(
    work: Callable[[pa.Array], Columns],
    schema: str,
    text: Column | str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``work`` to one slice of texts at a time in an Arrow UDF, returning a ``schema`` struct per text."""
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = (
            to_struct_array(work(texts[chunk]), arrow_type)
            for chunk in iter_text_slices(texts, limit)
        )
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    return arrow_udf(process_batch, spark_type)(sanitize_text(text))


def to_struct_array(columns: Columns, dtype: pa.StructType) -> pa.StructArray:
    """Convert ``columns`` to an Arrow struct array of type ``dtype``."""
    return pa.StructArray.from_arrays(
        [pa.array(columns[field.name], field.type) for field in dtype],
        fields=list(dtype),
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``rows`` as a column, replacing any column of the same name.

    The struct is expanded with a generator (``inline``). Otherwise the optimiser would copy its expression into
    every downstream filter and projection, and re-evaluate it in each.
    """
    fields = inline(array(struct_col))
    return rows.select(*columns_except(rows, *rows.select(fields).columns), fields)


def columns_except(rows: DataFrame, *names: str) -> list[Column]:
    """Return all columns of ``rows`` except ``names``, matched case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in rows.columns
        if name.lower() not in excluded
    ]


def pack_rows(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Nest the existing columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return rows.select(
        struct("*").alias("row"),
        *(as_column(value).alias(name) for name, value in columns.items())
    )


def unpack_rows(rows: DataFrame, **updates: Column) -> DataFrame:
    """Restore the DataFrame nested by ``pack_rows``, applying ``updates`` to its columns."""
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return rows.select(inline(array(row)))
