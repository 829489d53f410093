"""Language identification for texts that may mix several languages.

A word's script narrows down its candidate languages, naive Bayes over character n-grams scores the candidates,
and Viterbi decoding groups the words into spans, with a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from haulmap.llm.scripts import N_SCRIPTS, ScriptWords
from haulmap.llm.texts import (
    apply_text_udf,
    iter_text_slices,
    sanitize_text,
    with_struct_fields,
)
from haulmap.llm.viterbi import decode_spans
from haulmap.runtime.columns import (
    Columns,
    to_numpy_arrays,
    build_list_array,
    mark_run_starts,
)
from haulmap.runtime.scratch import measured, spill
from haulmap.runtime.tasks import map_batches

UNDETERMINED = "und"
# The model is sent to every task, so cap the number of weights (64 MB).
MAX_WEIGHTS = 1 << 24
# Probability mass that each language spreads uniformly over all n-grams, to avoid zero probabilities.
SMOOTHING = 0.01
# Scores are quantized to multiples of this many nats, so ties and the best-path search are exact.
SCORE_UNIT = 1 / 64
# Code point arrays are many times larger than the source text, so use smaller slices than elsewhere.
CHAR_BATCH_SIZE = 1 << 20
PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    Attributes:
        languages: language names, by descending amount of training text. Ties resolve to the earlier language.
        weights: log-probabilities, with a row per n-gram bucket and a column per language.
        written_in: boolean mask of the languages that use each script.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    written_in: np.ndarray

    def with_languages(
        self, docs: DataFrame, text: str = "text", switch_penalty: float = 12.0
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``spans``. Each language switch costs ``switch_penalty`` nats.

        ``spans`` holds ``start, end, lang``, with code point offsets from a span's first letter to its last.
        ``lang_pred`` is the language with the highest letter count, weighting each span by the model's
        confidence, and ``score`` is that weighted count as a fraction of all letters. Letters in a script that no
        language uses count toward no language. Null texts and texts without letters get ``und``, score 0 and no
        spans, as do all texts if the model has no languages.
        """
        batch_size = CHAR_BATCH_SIZE * 8 // max(8, len(self.languages))
        return with_struct_fields(
            docs,
            apply_text_udf(
                partial(self._label, switch_penalty),
                PREDICTION_SCHEMA,
                text,
                batch_size,
            ),
        )

    def _word_scores(self, words: ScriptWords, penalty: float) -> np.ndarray:
        """Return the log-likelihood of each distinct word per language, relative to the best candidate.

        Candidate scores are clipped at ``-penalty``, so an isolated name cannot start a new span.
        Non-candidate languages are penalized by more than the cost of switching away and back.
        """
        ngrams = words.n_grams(len(self.weights))
        log_likelihood = np.add.reduceat(
            sum(self.weights.take(ngram, axis=0) for ngram in ngrams), words.offsets
        )
        is_candidate = self.written_in[words.scripts]
        best = log_likelihood.max(
            axis=1, where=is_candidate, initial=-np.inf, keepdims=True
        )
        scores = np.where(
            is_candidate,
            np.maximum((log_likelihood - best) / len(ngrams), -penalty),
            -2 * penalty - 1,
        )
        return np.rint(
            scores * is_candidate.any(axis=1, keepdims=True) / SCORE_UNIT
        ).astype(np.int32)

    def _label(self, penalty: float, texts: pa.Array) -> Columns:
        words = ScriptWords.of(texts)
        names = pa.array([*self.languages, UNDETERMINED])
        alpha_indices = np.flatnonzero(words.n_letters[words.codes])
        if not len(alpha_indices) or not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": [0.0] * len(texts),
                "spans": [[]] * len(texts),
            }
        codes = words.codes[alpha_indices]
        text_indices = words.owners[alpha_indices]
        scores = self._word_scores(words, penalty).take(codes, axis=0)
        span_starts, labels = decode_spans(
            scores, mark_run_starts(text_indices), round(penalty / SCORE_UNIT)
        )

        span_scores = np.add.reduceat(scores, span_starts, dtype=np.int64) * SCORE_UNIT
        odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(labels)), labels] / odds.sum(axis=1)
        known_letters = words.n_letters * self.written_in[words.scripts].any(axis=1)
        weighted_counts = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            weighted_counts,
            (text_indices[span_starts], labels),
            confidence * np.add.reduceat(known_letters[codes], span_starts),
        )
        n_letters = np.bincount(text_indices, words.n_letters[codes], len(texts))
        last_words = alpha_indices[np.append(span_starts[1:], len(codes)) - 1]
        spans = {
            "start": words.starts[alpha_indices[span_starts]],
            "end": words.ends[last_words],
            "lang": names.take(labels),
        }
        return {
            "lang_pred": names.take(
                np.where(
                    n_letters > 0, weighted_counts.argmax(axis=1), len(self.languages)
                )
            ),
            "score": np.minimum(
                weighted_counts.max(axis=1) / np.maximum(n_letters, 1), 1
            ),
            "spans": build_list_array(
                np.bincount(text_indices[span_starts], minlength=len(texts)), spans
            ),
        }


def fit_languages(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    n_buckets: int = 1 << 16,
    min_script_share: float = 0.01,
) -> LanguageModel:
    """Fit a language identifier on the n-gram and script counts of all texts with a non-null ``lang``.

    A language uses a script if at least ``min_script_share`` of its words are in that script. Languages with no
    words are omitted from the model.

    Raises:
        ValueError: if the number of languages times ``n_buckets`` exceeds ``MAX_WEIGHTS``.
    """
    labelled = docs.select(
        col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    count_fn = partial(_count_features, n_buckets)
    counts = map_batches(
        labelled.where("lang IS NOT NULL"),
        count_fn,
        "lang string, feature int, n bigint",
    )
    counts = counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    by_language = counts.groupBy("lang").agg(
        F.sum("n"), collect_list(struct("feature", "n"))
    )
    by_language, metrics = measured(
        by_language.toDF("lang", "n", "features"), spill, n_languages="count(*)"
    )
    if metrics["n_languages"] * n_buckets > MAX_WEIGHTS:
        raise ValueError(f"{metrics['n_languages']} languages need a smaller n_buckets")
    lang_stats = by_language.toArrow().sort_by(
        [("n", "descending"), ("lang", "ascending")]
    )
    count_matrix = np.zeros((n_buckets + N_SCRIPTS, len(lang_stats)), np.float32)
    for lang_index, features in enumerate(lang_stats["features"]):
        feature, n = to_numpy_arrays(
            pa.Table.from_struct_array(features.values), "feature", "n"
        )
        count_matrix[feature, lang_index] = n
    ngram_counts = count_matrix[:n_buckets]
    script_counts = count_matrix[n_buckets:]
    weights = np.log(
        (1 - SMOOTHING) * ngram_counts / ngram_counts.sum(axis=0)
        + SMOOTHING / n_buckets
    )
    return LanguageModel(
        tuple(lang_stats["lang"].to_pylist()),
        weights,
        script_counts >= min_script_share * script_counts.sum(axis=0),
    )


def _count_features(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield feature counts per batch and language: n-grams per bucket, followed by words per script."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = np.zeros(n_buckets + N_SCRIPTS)
            for part in iter_text_slices(texts, CHAR_BATCH_SIZE):
                words = ScriptWords.of(texts[part])
                freqs = np.bincount(words.codes, minlength=len(words.offsets))
                counts[n_buckets:] += np.bincount(words.scripts, freqs, N_SCRIPTS)
                freqs = np.repeat(
                    freqs, np.diff(words.offsets, append=len(words.points))
                )
                counts[:n_buckets] += sum(
                    np.bincount(ngram, freqs, n_buckets)
                    for ngram in words.n_grams(n_buckets)
                )
            feature_ids = np.flatnonzero(counts)
            yield {
                "lang": pa.repeat(lang, len(feature_ids)),
                "feature": feature_ids,
                "n": counts[feature_ids],
            }
