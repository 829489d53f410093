"""Serialize large arrays that are only read inside tasks, so Spark copies bytes instead of converting each element."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from haulmap.runtime.columns import Columns
from haulmap.runtime.tasks import map_batches


def pack(values: pa.Array) -> bytes:
    """Serialize ``values`` to a compressed Arrow IPC stream."""
    batch = pa.record_batch({"values": values})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(packed: pa.BinaryScalar) -> pa.Array:
    """Deserialize an array serialized by ``pack``."""
    return pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()[0]


def explode_packed(
    rows: DataFrame, key: str, packed_col: str, element_type: str
) -> DataFrame:
    """Explode the serialized arrays in ``packed_col`` into one row per element, keeping the ``key`` column."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for key_value, values in zip(batch[key], map(unpack, batch[packed_col])):
                yield {key: pa.repeat(key_value, len(values)), packed_col: values}

    schema = (
        f"{key} {rows.schema[key].dataType.simpleString()}, {packed_col} {element_type}"
    )
    return map_batches(rows.select(key, packed_col), explode_batches, schema)
