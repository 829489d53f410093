"""Importance resampling of a corpus toward a target distribution (Xie et al., NeurIPS 2023).

Both corpora are modelled by their hashed word n-gram frequencies. The per-bucket log ratios form the ``gains``
array, and a document's weight is the mean log ratio of its n-grams. Adding Gumbel noise to the weights and
taking the top k samples documents without replacement, in proportion to exp(weight).

Gains, weights and scores are fixed-point integers in thousandths of a nat, so sums are order-independent.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    when,
)

from haulmap.llm.quickselect import kth_key
from haulmap.llm.texts import (
    pack_rows,
    apply_text_udf,
    iter_text_slices,
    sanitize_text,
    with_struct_fields,
)
from haulmap.llm.words import LOWERCASE_NO_PUNCTUATION_TABLE, Words
from haulmap.operators.ordered import OrderedGroups
from haulmap.runtime.columns import Columns, to_numpy_arrays
from haulmap.runtime.scratch import measured, spill
from haulmap.runtime.tasks import map_batches

UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class HashedNGrams:
    """Feature hasher that maps n-grams of 1 to ``max_words`` words, including repeats, to ``n_buckets`` buckets.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. An n-gram's
    bucket is the CRC-32 of its words, joined by spaces, modulo ``n_buckets``.
    """

    max_words: int = 2
    n_buckets: int = 10_000

    def buckets(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram order, yield the concatenated bucket ids of all texts and the n-gram count per text."""
        vocab = words.distinct.cast(pa.binary())
        codes = words.codes
        sizes = pc.binary_length(vocab).to_numpy()
        word_crcs = np.fromiter(
            map(zlib.crc32, vocab.to_numpy(zero_copy_only=False)), np.uint32, len(vocab)
        )
        space_prefixed_crcs = (
            _shift_crc32(np.full(len(word_crcs), zlib.crc32(b" "), np.uint32), sizes)
            ^ word_crcs
        )
        checksums = word_crcs[codes]
        for offset in range(self.max_words):
            if offset:
                checksums = (
                    _shift_crc32(checksums[:-1], sizes + 1, codes[offset:])
                    ^ space_prefixed_crcs[codes[offset:]]
                )
            within_text = words.owners[offset:] == words.owners[: len(checksums)]
            yield checksums[within_text] % self.n_buckets, np.maximum(
                words.counts - offset, 0
            )

    def count(self, docs: DataFrame, text: str = "text") -> np.ndarray:
        """Count the n-grams per bucket across ``docs``. Each task pre-aggregates to one row per non-empty bucket."""

        def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            counts = np.zeros(self.n_buckets, np.int64)
            for texts in (
                batch["text"][part]
                for batch in batches
                for part in iter_text_slices(batch["text"])
            ):
                for buckets, _ in self.buckets(
                    Words.of(texts, LOWERCASE_NO_PUNCTUATION_TABLE)
                ):
                    counts += np.bincount(buckets, minlength=self.n_buckets)
            yield {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

        partial_counts = map_batches(
            docs.select(sanitize_text(text).alias("text")),
            count_partition,
            "bucket int, n bigint",
        )
        bucket, n = to_numpy_arrays(
            partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow(),
            "bucket",
            "n",
        )
        counts = np.zeros(self.n_buckets, np.int64)
        counts[bucket] = n
        return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Target-to-raw log-likelihood ratios (``gains``) for each hash bucket of ``features``."""

    features: HashedNGrams
    gains: np.ndarray

    def with_weights(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight`` (floored mean log ratio). All are 0 if there are no words."""
        return with_struct_fields(
            docs,
            apply_text_udf(
                self._weigh, "n_words bigint, n_features bigint, weight bigint", text
            ),
        )

    def _weigh(self, texts: pa.Array) -> Columns:
        words = Words.of(texts, LOWERCASE_NO_PUNCTUATION_TABLE)
        total = 0
        n_features = 0
        for buckets, counts in self.features.buckets(words):
            total += np.diff(
                np.append(0, np.cumsum(self.gains[buckets]))[np.cumsum(counts)],
                prepend=0,
            )
            n_features += counts
        return {
            "n_words": words.counts,
            "n_features": n_features,
            "weight": total // np.maximum(n_features, 1),
        }


def fit_importance(
    raw: DataFrame,
    target: DataFrame,
    features: HashedNGrams = HashedNGrams(),
    text: str = "text",
) -> ImportanceModel:
    """Fit an importance model on the n-gram counts of all rows in ``raw`` and ``target``, including duplicates.

    Counts use add-one (Laplace) smoothing, so an empty table yields the uniform distribution.
    """
    raw_counts, target_counts = (
        (features.count(docs, text) + 1).astype(float) for docs in (raw, target)
    )
    ratios = target_counts * raw_counts.sum() / (raw_counts * target_counts.sum())
    return ImportanceModel(
        features,
        np.array([math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]),
    )


def gumbel_noise(doc_id: Column | str, seed: int) -> Column:
    """Return a deterministic standard Gumbel variate in fixed-point units, rounded down.

    The value is derived from the SHA-256 of ``<seed>:<doc_id>``. A null id is omitted from the hash input.
    """
    hash_prefix = substring(sha2(concat_ws(":", lit(seed), doc_id), 256), 1, 8)
    uniform = (conv(hash_prefix, 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-UNITS_PER_NAT * ln(-ln(uniform)))


def with_sample_ranks(
    weighted: DataFrame,
    share: float,
    eligible: Column | None = None,
    seed: int = 0,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add ``score`` (``weight`` plus Gumbel noise) and, for sampled rows, a 1-based ``rank``.

    Samples the top-scoring fraction ``share`` of the ``eligible`` rows (all by default), rounding the sample size
    down. Ties are broken by ascending id, nulls first; rows with the same score and id are taken until the sample
    is full. Rows with a null weight have a null score and are ineligible. The input is materialized once, and
    only the sampled rows are shuffled.

    Raises:
        ValueError: if ``share`` is not between 0 and 1.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the share to draw must be between 0 and 1, not {share}")
    score = col("weight") + gumbel_noise(doc_id, seed)
    is_eligible = (
        score.isNotNull() if eligible is None else score.isNotNull() & eligible
    )
    key = struct(
        (-score).alias("deficit"),
        col(doc_id).alias("id"),
        monotonically_increasing_id().alias("copy"),
    )
    keyed = pack_rows(weighted, score=score, key=when(is_eligible, key))
    stored, metrics = measured(keyed, spill, n_eligible="count(key)")

    key = col("key")
    n_eligible = metrics["n_eligible"]
    ranked = stored.selectExpr("*", "bigint(NULL) AS rank")
    if sample_size := math.floor(Fraction(str(share)) * n_eligible):
        is_sampled = key.isNotNull() & (
            key <= kth_key(stored.where(key.isNotNull()), key, sample_size, n_eligible)
        )
        sampled = (
            OrderedGroups.of(stored.where(is_sampled), [], ["key"])
            .with_totals(draws=lit(1))
            .rows
        )
        ranked = ranked.where(~is_sampled).union(
            sampled.select(*stored.columns, "running_draws")
        )
    row = col("row").withField("score", col("score")).withField("rank", col("rank"))
    return ranked.select(row.alias("row")).select("row.*")


def resample(
    docs: DataFrame, target: DataFrame, share: float, min_words: int = 20, seed: int = 0
) -> DataFrame:
    """Sample and rank a fraction ``share`` of the documents with at least ``min_words`` words to match ``target``."""
    weighted = fit_importance(docs, target).with_weights(docs)
    return with_sample_ranks(
        weighted.where(col("n_words") >= min_words), share, seed=seed
    ).where("rank IS NOT NULL")


def _shift_crc32(
    checksums: np.ndarray, sizes: np.ndarray, indices: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Shift each CRC-32 in ``checksums`` to account for a suffix of ``sizes[indices]`` bytes.

    CRC-32 is linear, so the checksum of a concatenation is the shifted prefix checksum XOR the suffix checksum.
    """
    unique_sizes, table_indices = np.unique(sizes, return_inverse=True)
    tables = np.array(
        [_crc32_shift_table(size) for size in unique_sizes.tolist()], np.uint32
    ).reshape(-1, 4, 256)
    table_offsets = (256 * table_indices.astype(np.uint32))[indices]
    shifted = np.zeros_like(checksums)
    for byte in range(4):
        shifted ^= tables[:, byte].ravel()[
            table_offsets + (checksums >> 8 * byte & 255)
        ]
    return shifted


def _crc32_shift_table(size: int) -> np.ndarray:
    """Build the ``_shift_crc32`` lookup table, covering every value of each of a checksum's four bytes."""
    zeros = bytes(size)
    shifted_bits = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)], np.uint32
    ) ^ zlib.crc32(zeros)
    has_bit = (
        np.arange(256, dtype=np.uint32)[:, None] >> np.arange(8, dtype=np.uint32) & 1
    )
    return np.bitwise_xor.reduce(shifted_bits.reshape(4, 1, 8) * has_bit, axis=2)
