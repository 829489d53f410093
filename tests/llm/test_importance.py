"""Test importance resampling against a single-process reference implementation."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct

from haulmap.llm.importance import (
    HashedNGrams,
    fit_importance,
    resample,
    with_sample_ranks,
)
from haulmap.llm.jobs import read_table, resampled_documents
from haulmap.llm.quickselect import kth_key
from haulmap.llm.words import LOWERCASE_NO_PUNCTUATION_TABLE, Words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.inputs import create_df

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def reference_buckets(text, ngram_sizes=(1, 2), n_buckets=10_000):
    words = plain_words(text)
    ngrams = [
        " ".join(words[start : start + size])
        for size in ngram_sizes
        for start in range(len(words) - size + 1)
    ]
    return [zlib.crc32(ngram.encode()) % n_buckets for ngram in ngrams]


def reference_samples(docs, targets, percent=25, min_words=20):
    raw_counts = Counter(
        bucket for _, text in docs for bucket in reference_buckets(text)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in reference_buckets(text)
    )
    n_raw = raw_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    scored = []
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
            )
        )
        for b in raw_counts
    }
    for doc_id, text in docs:
        buckets = reference_buckets(text)
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(1, len(buckets))
        uniform = (
            int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        scored.append(
            [
                doc_id,
                len(buckets),
                weight,
                weight + math.floor(-1000 * math.log(-math.log(uniform))),
                None,
            ]
        )
    eligible = [
        row
        for row, (_, text) in zip(scored, docs)
        if len(plain_words(text)) >= min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, scored))


def test_job_matches_reference(spark, data_dir):
    docs = rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    targets = [
        text for (text,) in rows(read_table(spark, data_dir, "benchmark"), "text")
    ]
    result = resampled_documents(spark, data_dir)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert Counter(rows(result, *RESULT_COLUMNS)) == reference_samples(docs, targets)


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 400_000),
        *(random_text(seed, 15 + seed) for seed in range(30)),
        *[random_text(1, 50)] * 20,
    ]
    ids = [*range(len(texts) - 20), *[-3] * 20]
    targets = [None, "", random_text(1, 300), "ÉCOLE école"]
    docs = with_conflicting_columns(
        documents(spark, texts, ids).repartition(5),
        "weight",
        "Score",
        "rank",
        "key",
        "_slice",
    )
    weighted_df = fit_importance(docs, documents(spark, targets)).with_weights(docs)
    ranked_df = with_sample_ranks(weighted_df, 0.29, col("n_words") >= 20, seed=7)
    assert Counter(rows(ranked_df, *RESULT_COLUMNS)) == reference_samples(
        list(zip(ids, texts)), targets, percent=29
    )
    assert set(rows(ranked_df, "key", "_slice", "`odd.name`")) == {("kept",) * 3}


@pytest.mark.parametrize(
    "texts",
    [
        [text or "" for text in EDGE_CASE_TEXTS] + [random_text(3, 99)],
        [""],
        ["one"],
        ["a b", "c"],
    ],
)
def test_ngram_buckets_match_crc32_of_ngram_text(texts):
    words = Words.of(pa.array(texts), LOWERCASE_NO_PUNCTUATION_TABLE)
    for size, (buckets, counts) in enumerate(HashedNGrams(4, 977).buckets(words), 1):
        expected = [reference_buckets(text, [size], 977) for text in texts]
        assert (buckets.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def test_resampling_favors_target_distribution(spark):
    target_syllables = "bru xal fi gom zu wek"
    docs = documents(
        spark,
        [
            (
                random_text(seed, 200, target_syllables)
                if seed % 4 == 0
                else random_text(seed, 200)
            )
            for seed in range(200)
        ],
    )
    sampled_df = resample(
        docs, documents(spark, [random_text(999, 50_000, target_syllables)]), share=0.1
    )
    assert [rank for (rank,) in rows(sampled_df, "rank")] == list(range(1, 21))
    assert sampled_df.where("doc_id % 4 = 0 AND text IS NOT NULL").count() >= 15


def test_empty_tables_null_ids_and_null_weights(spark):
    empty_df = documents(spark, [])
    assert resample(empty_df, empty_df, 0.5).collect() == []
    weighted_df = create_df(
        spark,
        [(None, 10**6), (1, None), (2, 0), (3, -(10**6))],
        "doc_id bigint, weight bigint",
    )
    assert rows(with_sample_ranks(weighted_df, 1), "doc_id", "rank") == [
        (None, 1),
        (1, None),
        (2, 2),
        (3, 3),
    ]
    assert set(rows(with_sample_ranks(weighted_df, 0), "rank")) == {(None,)}
    with pytest.raises(ValueError, match="between 0 and 1"):
        with_sample_ranks(weighted_df, 25)


@pytest.mark.parametrize(
    "k, n_pivots", [(1, 24), (333, 2), (1_500, 24), (2_400, 8), (3_000, 24)]
)
def test_quickselect_matches_full_sort(spark, k, n_pivots):
    rng = random.Random(k)
    keys = [
        (rng.randint(0, 80), rng.choice([None, "a", "b", "é"])) for _ in range(2_000)
    ] + [(40, "a")] * 1_000
    df = create_df(spark, keys, "first int, second string").repartition(4)
    actual = df.select(
        kth_key(df, struct("first", "second"), k, len(keys), n_pivots)
    ).first()[0]
    assert tuple(actual) == sorted(keys, key=lambda key: (key[0], key[1] or ""))[k - 1]


def test_quickselect_rejects_out_of_range_k(spark):
    df = create_df(spark, [], "first int")
    for k, n_rows in ((0, 5), (6, 5), (1, 5)):
        with pytest.raises(ValueError):
            kth_key(df, struct("first"), k, n_rows)
