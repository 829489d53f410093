"""Packing documents into training sequences in the order of their ids, cut where that does the least harm.

The corpus is shuffled once, into consecutive ranges of ids with equal amounts of text. A task streams through
its range, and solves the dynamic programme of ``window_cuts`` exactly for one stretch of whole documents after
another. The end of a stretch also ends a sequence, which adds under one window of padding to thousands.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    repeat,
    try_subtract,
    unhex,
    when,
    xxhash64,
)

from haulmap.functions.values import count_up_to
from haulmap.llm.byte_tokens import SentenceMarks, create_encoder
from haulmap.llm.packing import assemble_sequences
from haulmap.llm.texts import iter_text_slices, sanitize_text
from haulmap.llm.tokens import ID_BYTES
from haulmap.llm.window_cuts import CutRules, find_optimal_cuts
from haulmap.operators.ordered import OrderedGroups
from haulmap.runtime.columns import Columns
from haulmap.runtime.scratch import measured, release, spill
from haulmap.runtime.tasks import map_batches, get_shuffle_partitions

STRETCH_TOKENS = 1 << 22
# Every range ends in a partly filled sequence, so none is made smaller than this.
MIN_RANGE_BYTES = 2 << 20
# A sequence's id is the number of its range, followed by this many bits that count within the range.
SEQUENCE_BITS = 32
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_in_order(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    rules: CutRules,
    doc_id: str = "doc_id",
    text: str = "text",
    max_ranges: int | None = None,
    stretch_tokens: int = STRETCH_TOKENS,
) -> DataFrame:
    """One row of ``PIECES`` for each part of a document that lies in one sequence; other columns are not read.

    A document is its tokens, without special ones added, and then ``end_id``; a null or empty text is just that.
    A piece has ``length`` of its document's ``doc_tokens``, from ``start`` on, as little-endian unsigned 32-bit
    ``ids``. Read by ``sequence_id``, which has gaps, and by ``offset``, which has none, the pieces give every row
    once and whole, by ascending integer ``doc_id``. Null ids come first, and equal ones in the order of a hash.

    ``tokenizer_path`` is a file of the ``tokenizers`` library. The same rows, settings and ``max_ranges``, by
    default the session's shuffle partitions, always give the same sequences.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    place = coalesce(col(doc_id).cast("bigint"), lit(-(2**63))).alias("place")
    texts = docs.select(
        col(doc_id).cast("bigint").alias("doc_id"),
        place,
        sanitize_text(text).alias("text"),
    )
    borders = _compute_range_boundaries(
        texts, max_ranges or get_shuffle_partitions(docs.sparkSession)
    )
    # The rows of an id that holds whole ranges by itself are dealt out over them.
    lowest, highest = (
        count_up_to(borders, try_subtract("place", lit(less))) for less in (1, 0)
    )
    own_range = when(
        highest - lowest > 1, lowest + pmod(F.hash("text"), highest - lowest)
    ).otherwise(lowest)
    dealt = texts.withColumn("range", own_range).repartitionById(
        len(borders) + 1, "range"
    )
    in_order = dealt.sortWithinPartitions("doc_id", xxhash64("text")).drop("place")
    packer = _Packer(
        definition, SentenceMarks.of(definition), end_id, rules, stretch_tokens
    )
    return map_batches(in_order, packer.pack, PIECE_SCHEMA)


def pad_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """``sequence_id, ids, lengths, padding``: sequences filled up to ``capacity`` with ``pad_id``.

    One whose length is a power of two is left as it is, as a trainer can batch those by length.
    """
    n_tokens = (octet_length("ids") / ID_BYTES).cast("int")
    sized = assemble_sequences(pieces).withColumn(
        "padding", when(bit_count(n_tokens) > 1, capacity - n_tokens)
    )
    filler = unhex(
        repeat(lit(pad_id.to_bytes(ID_BYTES, "little").hex()), col("padding"))
    )
    return sized.fillna(0, ["padding"]).withColumn("ids", F.concat("ids", filler))


def _compute_range_boundaries(texts: DataFrame, max_ranges: int) -> list[int]:
    """The last ``place`` of each range but the last, from exact running sums of the texts' sizes."""
    sizes = texts.groupBy("place").agg(F.sum(octet_length("text") + 1).alias("size"))
    sizes, found = measured(sizes, spill, total="coalesce(sum(size), 0)")
    borders = []
    if (n_ranges := min(max_ranges, found["total"] // MIN_RANGE_BYTES)) > 1:
        each = math.ceil((found["total"] + 1) / n_ranges)
        summed = (
            OrderedGroups.of(sizes, [], ["place"]).with_totals(size=col("size")).rows
        )
        n_crossed = f"int(running_size div {each} - (running_size - size) div {each})"
        crossings = summed.selectExpr(f"explode(array_repeat(place, {n_crossed}))")
        borders = sorted(place for (place,) in crossings.collect())
    release(sizes)
    return borders


class _Stretch(NamedTuple):
    """Consecutive documents: their ``doc_ids`` and ``sizes``, and per token its id and whether it ends a sentence."""

    doc_ids: pa.Array
    sizes: np.ndarray
    ids: np.ndarray
    ends_sentence: np.ndarray

    @staticmethod
    def concat(parts: list["_Stretch"]) -> "_Stretch":
        doc_ids, *others = zip(*parts)
        return _Stretch(pa.concat_arrays(doc_ids), *map(np.concatenate, others))

    def split(self, n_docs: int) -> tuple["_Stretch", "_Stretch"]:
        borders = (n_docs, n_docs, *[self.sizes[:n_docs].sum()] * 2)
        return tuple(
            map(
                _Stretch._make,
                zip(*((own[:at], own[at:]) for own, at in zip(self, borders))),
            )
        )


@dataclass(frozen=True)
class _Packer:
    """What a task does with its range of documents."""

    definition: str
    marks: SentenceMarks
    end_id: int
    rules: CutRules
    stretch_tokens: int

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first := next(batches, None)) is None:
            return
        next_sequence = first["range"][0].as_py() << SEQUENCE_BITS
        for stretch in self._stretches(self._encoded(chain([first], batches))):
            pieces = self._pieces(stretch, next_sequence)
            next_sequence = pieces["sequence_id"][-1] + 1
            yield pieces

    def _encoded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_Stretch]:
        encoder = create_encoder(self.definition)
        for docs in (
            batch[part] for batch in batches for part in iter_text_slices(batch["text"])
        ):
            ids, counts = encoder.encode(docs["text"])
            ends = np.cumsum(counts)
            ending = self.marks.ends(ids)
            # The end of a document stays with its last sentence.
            ending[ends[counts > 0] - 1] = False
            yield _Stretch(
                docs["doc_id"],
                counts + 1,
                np.insert(ids, ends, self.end_id),
                np.insert(ending, ends, True),
            )

    def _stretches(self, parts: Iterator[_Stretch]) -> Iterator[_Stretch]:
        """Regroup ``parts``, so that each ends with the document that brings it to ``stretch_tokens``."""
        held, missing = [], self.stretch_tokens
        for rest in parts:
            while len(rest.ids) >= missing:
                head, rest = rest.split(
                    np.searchsorted(np.cumsum(rest.sizes), missing) + 1
                )
                stretch = _Stretch.concat([*held, head])
                held = []
                missing = self.stretch_tokens
                yield stretch
            held.append(rest)
            missing -= len(rest.ids)
        if missing < self.stretch_tokens:
            yield _Stretch.concat(held)

    def _pieces(self, stretch: _Stretch, first_sequence: int) -> Columns:
        document_ends = np.cumsum(stretch.sizes)
        cuts = find_optimal_cuts(
            *self.rules.boundaries(document_ends, stretch.ends_sentence),
            self.rules.capacity,
        )
        borders = np.append(0, np.union1d(document_ends, cuts))
        document, window = (
            np.searchsorted(ends, borders[:-1], "right")
            for ends in (document_ends, cuts)
        )
        parts = [
            None,
            pa.py_buffer((ID_BYTES * borders).astype(np.int64)),
            pa.py_buffer(stretch.ids),
        ]
        return {
            "doc_id": stretch.doc_ids.take(document),
            "start": borders[:-1] - (document_ends - stretch.sizes)[document],
            "length": np.diff(borders),
            "doc_tokens": stretch.sizes[document],
            "sequence_id": first_sequence + window,
            "offset": borders[:-1] - np.append(0, cuts)[window],
            "ids": pa.Array.from_buffers(pa.large_binary(), len(document), parts),
        }
