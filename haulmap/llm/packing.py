"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Only a histogram of piece lengths is collected to the driver. The resulting packing plan is broadcast as a table
of slots, and each piece is assigned a slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
)

from haulmap.llm.packing_plan import Pattern, plan_packing
from haulmap.llm.texts import pack_rows, unpack_rows
from haulmap.operators.lookup import Salting
from haulmap.runtime.scratch import spill

SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def with_sequences(
    pieces: DataFrame, capacity: int, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Pieces are contiguous from offset 0.

    ``pieces`` must have a ``length`` column. ``keys`` determines slot assignment among pieces of equal length; pieces
    with duplicate or null keys still get distinct slots. The pieces are materialized once and shuffled once.

    Raises:
        ValueError: if a length is null, or not between 1 and ``capacity``.
    """
    length = col("length").cast("bigint")
    row_id = monotonically_increasing_id()
    materialized = spill(
        pack_rows(pieces, length=length, key=struct(*keys), serial=row_id)
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    # Each pattern either exhausts a length or splits another pattern, so the capacity bounds the pattern count.
    slots = np.array(
        list(_iter_slots(plan_packing(counts, capacity))), np.int64
    ).reshape(-1, len(SLOT_COLUMNS))
    slots = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(SLOT_COLUMNS, slots.T)))
    )
    relative_rank = "(rank - first_rank)"
    assigned_pieces = (
        _rank_within_length(materialized)
        .join(broadcast(slots), "length")
        .where(f"{relative_rank} BETWEEN 0 AND n_pieces - 1")
    )
    return unpack_rows(
        assigned_pieces,
        sequence_id=expr(f"first_sequence + {relative_rank} div per_sequence"),
        offset=expr(f"first_offset + {relative_rank} % per_sequence * length"),
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids`` and ``lengths``, in offset order."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = assigned_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    ids = aggregate("parts", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.length").alias("lengths")
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` among pieces of the same length. Skewed lengths are ranked in salted buckets."""
    salted = _salt_skewed_lengths(pieces)
    # One row per length, or roughly one per task for skewed lengths.
    bucket_counts = salted.groupBy("length", "_salt").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("_salt")
    ) - col("count")
    salted = salted.join(
        broadcast(
            bucket_counts.select("length", "_salt", bucket_offset.alias("before"))
        ),
        ["length", "_salt"],
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "_salt").orderBy("key")
    )
    return salted.withColumn("rank", col("before") + rank_in_bucket - 1)


def _salt_skewed_lengths(pieces: DataFrame) -> DataFrame:
    """Salt skewed lengths by ``key``, and further salt hot keys by the materialized row ID (``serial``)."""
    length_salting = Salting.of(pieces, "length")
    if length_salting.crowded is None:
        return length_salting.deal(pieces, "key")
    key_salted = (
        Salting.of(pieces, "length", "key")
        .deal(pieces, "serial")
        .withColumnRenamed("_salt", "copy")
    )
    return length_salting.deal(key_salted, struct("key", "copy"))


def _iter_slots(patterns: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``SLOT_COLUMNS`` row per pattern and length, mapping a rank range to its first sequence and offset."""
    next_rank, next_sequence_id = Counter(), 0
    for pieces, n_sequences in patterns:
        offset = 0
        for length, per_sequence in sorted(pieces.items(), reverse=True):
            yield length, next_rank[
                length
            ], per_sequence * n_sequences, per_sequence, next_sequence_id, offset
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        next_sequence_id += n_sequences
