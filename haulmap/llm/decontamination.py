"""Detect and remove benchmark contamination in training documents.

Benchmark items are sent to every task as a suffix automaton and documents stream through it, so no text is shuffled.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from haulmap.llm.automaton import SuffixAutomaton
from haulmap.llm.spans import replace_spans
from haulmap.llm.texts import (
    pack_rows,
    iter_text_slices,
    unpack_rows,
    sanitize_text,
    with_struct_fields,
)
from haulmap.llm.words import LOWERCASE_NO_PUNCTUATION_TABLE, Words
from haulmap.operators.lookup import salted_lookup
from haulmap.operators.ordered import OrderedGroups
from haulmap.runtime.scratch import release, spill

# Matches the same words as LOWERCASE_NO_PUNCTUATION_TABLE; used to find their offsets in the original text.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
# An automaton built from this much benchmark text uses about 150 MB per task.
BLOCK_BYTES = 2_000_000
OVERLAP_SCHEMA = "n_words bigint, n_hit bigint, longest_match int, item_ids array<string>, spans array<struct<start: int, end: int>>"
EMPTY_OVERLAP = {"n_hit": 0, "longest_match": 0, "item_ids": [], "spans": []}


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    min_words: int = 10,
    min_coverage: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word sequence shared
    with an item counts as a match if it has at least ``min_words`` words or covers ``min_coverage`` of that item.

    The new columns are ``n_words``; ``n_hit``, the number of matched words; ``longest_match``, the longest match
    in words; ``item_ids``, the distinct matched item ids as sorted strings; and ``spans``, the ``start`` and
    ``end`` code point offsets of each run of matched words. Null text has no words. An item without words
    matches nothing, and a null ``item_id`` is reported as an empty string.

    A benchmark larger than ``block_bytes`` is split into blocks, with one pass over the documents per block and
    an identical result. Each intermediate pass stores only its hits, and the final pass merges them.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    matchers = (
        _Matcher.of(items, min_words, min_coverage)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    clean_text = sanitize_text(text)
    null_overlap = lit(None).cast(f"struct<{OVERLAP_SCHEMA}>")
    matcher = next(matchers)
    hit_dfs = []
    digest = unhex(sha2(clean_text, 256))
    for next_matcher in matchers:
        overlap_df = docs.select(
            digest.alias("digest"),
            inline(array(matcher.overlap(clean_text, null_overlap))),
        )
        hit_dfs.append(spill(overlap_df.where("n_hit > 0").distinct()))
        matcher = next_matcher
    if not hit_dfs:
        return with_struct_fields(docs, matcher.overlap(clean_text, null_overlap))
    max_aggs = (
        F.max(name).alias(name) for name in ("n_words", "n_hit", "longest_match")
    )
    list_aggs = (
        flatten(collect_list(name)).alias(name) for name in ("item_ids", "spans")
    )
    prior_df = spill(
        reduce(DataFrame.union, hit_dfs)
        .groupBy("digest")
        .agg(struct(*max_aggs, *list_aggs).alias("known"))
    )
    release(*hit_dfs)
    joined_df = salted_lookup(
        pack_rows(docs, digest=digest),
        prior_df,
        "digest",
        spread_by=expr("string(row)"),
        how="left",
    )
    temp_col = f"known_{uuid.uuid4().hex}"
    joined_df = joined_df.select("row.*", col("known").alias(temp_col))
    return with_struct_fields(
        joined_df, matcher.overlap(clean_text, col(temp_col))
    ).drop(temp_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    max_hit_share: float = 0.5,
    marker: str = "[REMOVED]",
    **overlap_options,
) -> DataFrame:
    """Replace each span that ``with_benchmark_overlap`` finds in ``docs`` with ``marker``.

    Documents whose fraction of matched words exceeds ``max_hit_share`` are dropped. Documents without matches,
    including null and empty ones, are unchanged. A marker containing a word prevents the text on either side from
    forming a new match.
    """
    overlap_df = with_benchmark_overlap(
        pack_rows(docs, text=make_valid_utf8(text)), benchmark, **overlap_options
    )
    filtered_df = overlap_df.where(col("n_hit") <= max_hit_share * col("n_words"))
    return unpack_rows(
        filtered_df, **{text: replace_spans(col("text"), col("spans"), marker)}
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark items as Arrow tables of at most ``block_bytes``, not counting each table's first item."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), sanitize_text("text").alias("text")
    )
    size = octet_length("text") + octet_length("item_id") + 1
    if (items.agg(F.sum(size)).first()[0] or 0) <= block_bytes:
        yield items.toArrow()
        return
    cumulative_df = (
        OrderedGroups.of(items, [], ["item_id", "text"]).with_totals(size=size).rows
    )
    items = spill(
        cumulative_df.selectExpr(
            "item_id", "text", f"running_size div {block_bytes} AS block"
        )
    )
    for (block,) in sorted(items.select("block").distinct().collect()):
        yield items.where(col("block") == block).toArrow()


@dataclass(frozen=True)
class _Matcher:
    """A suffix automaton over word ids, with the vocabulary indexed by those ids."""

    automaton: SuffixAutomaton
    vocabulary: pa.StringArray

    @classmethod
    def of(cls, items: pa.Table, min_words: int, min_coverage: float) -> "_Matcher":
        words = Words.of(items["text"].combine_chunks(), LOWERCASE_NO_PUNCTUATION_TABLE)
        encoded_items = (
            codes.tolist() for codes in np.split(words.codes, words.offsets[1:-1])
        )
        automaton = SuffixAutomaton(
            zip(items["item_id"].to_pylist(), encoded_items), min_words, min_coverage
        )
        return cls(automaton, words.distinct)

    def overlap(self, text: Column, prior: Column) -> Column:
        """Compute the overlap of ``text`` with these items, merged with the ``prior`` overlap from earlier blocks."""
        schema = StructType.fromDDL(OVERLAP_SCHEMA)
        arrow_type = to_arrow_type(schema)

        def compute_overlap(texts: pa.Array, priors: pa.Array) -> pa.Array:
            rows = (
                row
                for part in iter_text_slices(texts)
                for row in self._scan(texts[part], priors[part].to_pylist())
            )
            return pa.array(list(rows), arrow_type)

        return arrow_udf(compute_overlap, schema)(text, prior)

    def _scan(self, texts: pa.Array, priors: list[dict | None]) -> Iterator[dict]:
        words = Words.of(texts, LOWERCASE_NO_PUNCTUATION_TABLE)
        matches = self._long_matches(words)
        for text_idx, n_words in enumerate(words.counts.tolist()):
            overlap = priors[text_idx] or EMPTY_OVERLAP
            if text_idx in matches or priors[text_idx]:
                overlap = self._merged(
                    overlap, texts[text_idx].as_py(), matches.get(text_idx, [])
                )
            yield overlap | {"n_words": n_words}

    def _long_matches(self, words: Words) -> dict[int, list[tuple[int, int, int]]]:
        """Return, per text, the last word index, state and length of each match long enough to contain a window.

        An out-of-vocabulary word resets the automaton, so the runs between such words are scanned independently,
        and runs shorter than the shortest window are skipped.
        """
        codes = pc.index_in(words.flat, self.vocabulary).fill_null(-1).to_numpy()
        codes = np.insert(codes, words.offsets, -1)
        text_starts = words.offsets + np.arange(len(words.offsets)) + 1
        breaks = np.flatnonzero(codes < 0)
        min_length = self.automaton.shortest_window
        matches = {}
        long_runs = np.flatnonzero(np.diff(breaks) > min_length)
        starts = breaks[long_runs] + 1
        ends = breaks[long_runs + 1]
        text_indices = np.searchsorted(text_starts, starts, side="right") - 1
        for text_idx, start, end, offset in np.stack(
            [text_indices, starts, ends, starts - text_starts[text_indices]], 1
        ).tolist():
            for word_idx, (state, length) in enumerate(
                self.automaton.matches(codes[start:end].tolist()), offset
            ):
                if length >= min_length:
                    matches.setdefault(text_idx, []).append((word_idx, state, length))
        return matches

    def _merged(
        self, prior: dict, text: str, matches: list[tuple[int, int, int]]
    ) -> dict:
        item_ids = set(prior["item_ids"])
        longest_match = prior["longest_match"]
        max_window_sizes = {}
        hits = []
        for word_idx, state, length in matches:
            if (state, length) not in max_window_sizes:
                windows = list(self.automaton.windows(state, length))
                max_window_sizes[state, length] = max(
                    (size for size, _ in windows), default=0
                )
                item_ids.update(*(names for _, names in windows))
            if size := max_window_sizes[state, length]:
                hits.append(slice(word_idx + 1 - size, word_idx + 1))
                longest_match = max(longest_match, length)
        if not hits and not prior["spans"]:
            return prior
        starts, ends = np.array([word.span() for word in WORD.finditer(text)]).T
        is_hit = np.zeros(len(starts), dtype=np.int8)
        for run in (
            *hits,
            *(
                slice(*np.searchsorted(starts, [span["start"], span["end"]]))
                for span in prior["spans"]
            ),
        ):
            is_hit[run] = 1
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_hit, prepend=0, append=0)).reshape(-1, 2).T
        )
        spans = [
            {"start": start, "end": end}
            for start, end in zip(starts[run_starts], ends[run_ends - 1])
        ]
        return {
            "n_hit": is_hit.sum(),
            "longest_match": longest_match,
            "item_ids": sorted(item_ids),
            "spans": spans,
        }
