"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al. 2013).

Features are n-grams of lowercased words and of word shapes, so a few hundred labels are enough to detect
all-caps text, symbol noise and repetition, even in words that appear in no labelled document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from haulmap.llm.texts import (
    apply_text_udf,
    iter_text_slices,
    sanitize_text,
    with_struct_fields,
)
from haulmap.llm.words import (
    IDENTITY_TABLE,
    Words,
    buffers,
    hash_strings,
    combine_hashes,
    count_unique,
)
from haulmap.runtime.columns import Columns, to_numpy_arrays, runs
from haulmap.runtime.scratch import materialize_and_count, materialize
from haulmap.runtime.tasks import map_batches

BUCKET_BITS = 18
N_BUCKETS = 1 << BUCKET_BITS
BIAS_BUCKET = 0
EXAMPLES_PER_SHARD = 2_500
# One bit flag per character class: lowercase, uppercase, digit and other ASCII.
BYTE_CLASSES = np.array(
    [
        c.islower() + 2 * c.isupper() + 4 * c.isdigit() + 8 * (not c.isalnum())
        for c in map(chr, range(128))
    ]
    + [0] * 128,
    dtype=np.uint8,
)


class Ftrl(NamedTuple):
    """FTRL optimiser with per-coordinate learning rate ``alpha / (beta + sqrt(n))`` and L1 and L2 penalties."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.05

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        buckets: np.ndarray,
        values: np.ndarray,
        label: float,
    ) -> None:
        """Update ``z`` and ``n`` in place with one example."""
        old_n = n[buckets]
        weights = self.weights(z[buckets], old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[buckets] = new_n = old_n + gradient**2
        z[buckets] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with a weight for each of ``N_BUCKETS`` hash buckets of n-grams up to length ``order``."""

    weights: np.ndarray
    order: int

    def with_scores(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1. Null or empty text is scored using only the bias term."""
        return with_struct_fields(
            docs, apply_text_udf(self._score, "score double", text)
        )

    def _score(self, texts: pa.Array) -> Columns:
        text_idx, buckets, values = sparse_features(texts, self.order)
        return {
            "score": _sigmoid(np.bincount(text_idx, self.weights[buckets] * values))
        }


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    text: str = "text",
    order: int = 2,
    max_examples: int = 20_000,
    n_epochs: int = 3,
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    At most ``max_examples`` labelled ids are sampled by hash. They are partitioned into shards that each train
    online, and the shard states are averaged after every epoch. For duplicate ids, labels are averaged and the
    lexicographically smallest text is used. Null ids and other label values are ignored. With no training
    examples, every score is 0.5.
    """
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col(label).cast("double").isin(0, 1)
    )
    train_labels = valid_labels.groupBy("doc_id").agg(
        avg(col(label).cast("double")).alias("label")
    )
    train_labels, n_examples = materialize_and_count(
        train_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    n_shards = max(1, math.ceil(n_examples / EXAMPLES_PER_SHARD))
    texts = docs.select("doc_id", sanitize_text(text).alias("text")).join(
        broadcast(train_labels), "doc_id"
    )
    examples = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    shards = examples.repartitionById(n_shards, F.hash("doc_id")).sortWithinPartitions(
        xxhash64("doc_id")
    )
    shards = materialize(shards.drop("doc_id"))

    z, n = np.zeros((2, N_BUCKETS))
    for _ in range(n_epochs):
        deltas = map_batches(
            shards,
            partial(_train_epoch, ftrl, order, z, n),
            "bucket int, z double, n double",
        )
        total_deltas = deltas.groupBy("bucket").agg(
            F.sum("z").alias("z"), F.sum("n").alias("n")
        )
        buckets, z_delta, n_delta = to_numpy_arrays(
            total_deltas.toArrow(), "bucket", "z", "n"
        )
        z[buckets] += z_delta / n_shards
        n[buckets] += n_delta / n_shards
    return QualityModel(ftrl.weights(z, n), order)


def sparse_features(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each feature's text index, bucket and value, sorted. Values are sqrt(n-gram count / word count)."""
    words = Words.of(texts, IDENTITY_TABLE)
    text_idx = words.owners.astype(np.uint64)
    positions = np.arange(len(words.owners)) - words.offsets[words.owners]
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    shape_codes = 2 * _word_shapes(words.distinct)[words.codes] + (
        (word_hashes == np.roll(word_hashes, 1)) & (positions > 0)
    )
    keys = [np.arange(len(texts), dtype=np.uint64) << BUCKET_BITS | BIAS_BUCKET]
    for namespace, tokens in enumerate((word_hashes, shape_codes)):
        ngrams = np.full_like(tokens, namespace)
        for context_size in range(order):
            ngrams = combine_hashes(np.roll(ngrams, 1), tokens)
            keys.append(
                (text_idx << BUCKET_BITS | np.maximum(ngrams >> 64 - BUCKET_BITS, 1))[
                    positions >= context_size
                ]
            )
    keys, counts = count_unique(
        np.concatenate(keys).astype(np.min_scalar_type(len(texts) << BUCKET_BITS))
    )
    text_idx, buckets = np.divmod(keys.astype(np.int64), N_BUCKETS)
    return (
        text_idx,
        buckets,
        np.sqrt(counts / np.where(buckets == BIAS_BUCKET, 1, words.counts[text_idx])),
    )


def _word_shapes(words: pa.StringArray) -> np.ndarray:
    """Encode each word's character classes, log2 length and trailing punctuation as an integer."""
    offsets, data = buffers(words)
    data = np.frombuffer(data, np.uint8)
    char_classes = np.bitwise_or.reduceat(BYTE_CLASSES[data], offsets[:-1])
    last_byte = data[offsets[1:] - 1]
    log_length = np.log2(np.diff(offsets)).astype(np.uint64)
    return (log_length << 4 | char_classes) << 8 | np.where(
        BYTE_CLASSES[last_byte] == 8, last_byte, 0
    )


def _train_epoch(
    ftrl: Ftrl,
    order: int,
    z: np.ndarray,
    n: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Train for one epoch on a shard and yield the deltas of ``z`` and ``n``."""
    local_z, local_n = z.copy(), n.copy()
    for examples in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        text_idx, buckets, values = sparse_features(examples["text"], order)
        for features, label in zip(runs(text_idx), examples["label"].to_pylist()):
            ftrl.learn(local_z, local_n, buckets[features], values[features], label)
    changed = np.flatnonzero((local_n != n) | (local_z != z))
    yield {"bucket": changed, "z": (local_z - z)[changed], "n": (local_n - n)[changed]}


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
