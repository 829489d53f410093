"""Shuffle compressed arrays as messages between numbered blocks. One Spark row per value would be ten times larger."""

import marshal
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from haulmap.runtime.columns import Columns, build_list_array
from haulmap.runtime.scratch import measured, spill
from haulmap.runtime.tasks import map_batches

WHOLE = "*"
MESSAGE_SCHEMA = "block bigint, kind string, sender bigint, data binary, amount double"


class Message(NamedTuple):
    """Serialized arrays or a scalar ``amount`` sent to one block. ``tags`` holds values the arrays reference by index."""

    block: int
    kind: str
    sender: int = 0
    data: bytes = b""
    amount: float = 0.0
    tags: pa.Array | None = None


# A block's messages grouped by kind, with each list sorted by sender.
Inbox = dict[str, list[Message]]


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize float or non-negative integer arrays, delta-encoding sorted integers and compressing per byte plane."""
    compress = zstandard.ZstdCompressor(level=1).compress
    packed = []
    for values in arrays:
        is_integer = values.dtype.kind in "iu"
        is_delta_encoded = bool(is_integer and (values[1:] >= values[:-1]).all())
        encoded = (
            np.diff(values, prepend=values.dtype.type(0))
            if is_delta_encoded
            else values
        )
        encoded = np.ascontiguousarray(
            encoded, np.min_scalar_type(encoded.max(initial=0)) if is_integer else None
        )
        planes = [
            compress(plane.tobytes())
            for plane in encoded.view(np.uint8).reshape(-1, encoded.itemsize).T
        ]
        packed.append((values.dtype.str, encoded.dtype.str, is_delta_encoded, planes))
    return marshal.dumps(packed)


def unpack(parcel: Message) -> list[np.ndarray]:
    """Deserialize the arrays in a message's payload."""
    decompress = zstandard.ZstdDecompressor().decompress
    arrays = []
    for dtype, encoded_dtype, is_delta_encoded, planes in marshal.loads(parcel.data):
        encoded = np.stack(
            [np.frombuffer(decompress(plane), np.uint8) for plane in planes], axis=1
        )
        values = encoded.view(encoded_dtype).ravel().astype(dtype)
        arrays.append(np.cumsum(values) if is_delta_encoded else values)
    return arrays


def messages_to_columns(messages: Iterable[Message]) -> Columns:
    """Convert messages to ``MESSAGE_SCHEMA`` columns, plus ``tags`` if present."""
    messages = list(messages)
    columns = {
        name: [getattr(message, name) for message in messages]
        for name in Message._fields
    }
    if messages and messages[0].tags is not None:
        columns["tags"] = build_list_array(
            list(map(len, columns["tags"])), pa.concat_arrays(columns["tags"])
        )
    return columns


def process_messages_by_block(
    messages: DataFrame,
    work: Callable[[int, Inbox, Iterator[Message]], Iterator[Columns]],
    n_tasks: int,
    schema: StructType | str = MESSAGE_SCHEMA,
    streamed: str = "",
) -> DataFrame:
    """Group messages by block and call ``work`` on each group.

    Messages of kind ``streamed`` are read lazily after the inbox is buffered, so a block can receive any number of them.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block, block_messages in groupby(
            read_messages(batches), key=lambda parcel: parcel.block
        ):
            inbox, stream = defaultdict(list), iter(())
            for message in block_messages:
                if message.kind == streamed:
                    stream = chain([message], block_messages)
                    break
                inbox[message.kind].append(message)
            yield from work(block, inbox, stream)

    partitioned = messages.repartitionById(
        n_tasks, (col("block") % n_tasks).cast("int")
    )
    return map_batches(
        partitioned.sortWithinPartitions("block", col("kind") == streamed, "sender"),
        process_partition,
        schema,
    )


def read_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[Message]:
    """Yield each row of ``batches`` as a ``Message``."""
    for batch in batches:
        columns = [batch[name] for name in Message._fields[:-1]]
        for row_index in range(len(batch)):
            tags = (
                batch["tags"][row_index].values
                if "tags" in batch.schema.names
                else None
            )
            yield Message(*(column[row_index].as_py() for column in columns), tags)


def store(
    messages: DataFrame, *kinds: str
) -> tuple[dict[str, DataFrame], dict[str, float]]:
    """Materialize ``messages`` to shared storage and return the messages and total ``amount`` for each of ``kinds``.

    Each kind's payload is stored in its own column, so column pruning skips the others on read. The ``WHOLE`` entry
    is the full materialized table; release it once none of the per-kind DataFrames are needed.
    """
    payload_cols = (
        when(col("kind") == kind, col("data")).alias(kind) for kind in kinds
    )
    sum_exprs = {
        kind: f"coalesce(sum(if(kind = '{kind}', amount, 0)), 0)" for kind in kinds
    }
    materialized, totals = measured(
        messages.select("block", "kind", "sender", "amount", *payload_cols),
        spill,
        **sum_exprs,
    )
    tables = {
        kind: materialized.where(col("kind") == kind).select(
            "block", "kind", "sender", col(kind).alias("data"), "amount"
        )
        for kind in kinds
    }
    return tables | {WHOLE: materialized}, totals
