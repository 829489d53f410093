"""Column expressions for text spans: arrays of ``start`` and exclusive ``end``, as zero-based code point offsets.

All expressions are row-local, so no text is shuffled, and their cost is roughly linear in the number of spans.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from haulmap.functions.values import let


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Return the cumulative sums (or maxima) of an array of non-negative integers, with a 0 prepended.

    Appending to an array copies it, so the scan runs in blocks, with a second scan over the block totals.
    """

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, value: array_append(acc, combine(element_at(acc, -1), value)),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: combine(a, b))
        )
        starts = F.slice(scan(totals, lit(0)), 1, size(blocks))
        scanned = zip_with(
            blocks,
            starts,
            lambda block, start: F.slice(scan(block, start), 2, size(block)),
        )
        return array_prepend(flatten(scanned), 0)

    def split_and_scan(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1
        starts = sequence(lit(1), size(values) + 1, block_size)
        return let(
            transform(starts, lambda start: F.slice(values, start, block_size)),
            scan_blocks,
        )

    return let(numbers, split_and_scan)


def match_spans(text: Column, pattern: str) -> Column:
    """Return ``start, end, value`` for each leftmost non-overlapping match. Empty matches are not supported."""

    def to_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        ends = when(size(values) > 0, F.slice(ends, 2, size(values))).otherwise(array())
        return zip_with(
            values,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), to_spans)


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each group of adjacent or overlapping ``spans`` with one ``marker``. Spans must be sorted by start."""

    def splice(encoded: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(BOM_UTF32_BE), encoded.substr(4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def get_preceding_text(span: Column, i: Column) -> Column:
            start = get(max_ends, i)
            return when(
                (i == 0) | (span["start"] > start), substring(start, span["start"])
            )

        suffix = substring(element_at(max_ends, -1), length(text))
        return array_join(
            array_append(transform(spans, get_preceding_text), suffix), marker
        )

    # UTF-32 is fixed-width, so a substring can be extracted without scanning from the start of the text.
    replaced = let(
        encode(text, "UTF-32"),
        lambda encoded: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: splice(encoded, max_ends),
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
