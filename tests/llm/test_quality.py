import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from haulmap.llm import jobs, quality
from haulmap.llm.quality import Ftrl, fit_quality, sparse_features
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    split_mix,
    with_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.inputs import create_df

LABEL_SCHEMA = "doc_id bigint, quality int"
SYMBOL_PATTERN = r"[^0-9A-Za-z\x80-\U0010ffff]"


def make_corrupted_text(seed: int, n_words: int = 60) -> str:
    """Generate low-quality text: uppercase, symbol-heavy, or a single repeated word."""
    words = random_text(seed, n_words).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:1] * n_words),
    ][seed % 3]


def reference_features(text: str | None) -> dict[int, float]:
    def encode_word_shape(word: str, prev_word: str) -> int:
        class_mask = sum(
            1 << k
            for k, pattern in enumerate(["[a-z]", "[A-Z]", "[0-9]", SYMBOL_PATTERN])
            if re.search(pattern, word)
        )
        trailing_symbol = ord(word[-1]) if re.match(SYMBOL_PATTERN, word[-1]) else 0
        return 2 * (
            (len(word.encode()).bit_length() - 1 << 4 | class_mask) << 8
            | trailing_symbol
        ) + (word.lower() == prev_word.lower())

    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    counts = Counter()
    word_hashes = [xxhash.xxh3_64_intdigest(word.lower().encode()) for word in words]
    for family, tokens in enumerate(
        (word_hashes, list(map(encode_word_shape, words, ["", *words])))
    ):
        unigrams = [split_mix(family, token) for token in tokens]
        counts.update(
            max(1, ngram >> 46)
            for ngram in [*unigrams, *map(split_mix, unigrams, tokens[1:])]
        )
    return {0: 1.0} | {
        bucket: math.sqrt(count / len(words)) for bucket, count in counts.items()
    }


def test_scores_match_reference_features_and_training(spark):
    texts = [
        make_corrupted_text(seed, 20) if seed % 2 else random_text(seed, 20)
        for seed in range(30)
    ] + [None, "", "École, école 42!"]
    z = Counter()
    n = Counter()
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(10, len(texts))]

    def get_weight(bucket: int) -> float:
        return -math.copysign(max(0, abs(z[bucket]) - 0.05), z[bucket]) / (
            (0.1 + math.sqrt(n[bucket])) / 0.5 + 0.05
        )

    def score(text: str | None) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(
                    get_weight(bucket) * value
                    for bucket, value in reference_features(text).items()
                )
            )
        )

    labels.sort(
        key=lambda row: xxhash.xxh64_intdigest(row[0].to_bytes(8, "little"), 42) ^ 2**63
    )
    for doc_id, label in 3 * labels:
        error = score(texts[doc_id]) - label
        for bucket, value in reference_features(texts[doc_id]).items():
            updated_n = n[bucket] + (error * value) ** 2
            z[bucket] += error * value - (
                math.sqrt(updated_n) - math.sqrt(n[bucket])
            ) / 0.5 * get_weight(bucket)
            n[bucket] = updated_n
    docs = documents(spark, texts)
    actual = rows(
        fit_quality(docs, create_df(spark, labels, LABEL_SCHEMA)).with_scores(docs),
        "doc_id",
        "score",
    )
    assert [doc_score for _, doc_score in actual] == pytest.approx(
        list(map(score, texts))
    )


def test_ftrl_update_matches_standard_formula():
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0.1, l2=0.2)
    z = np.array([0.05, -0.7, 9])
    n = np.array([1.0, 4, 9])
    weight = (0.7 - 0.1) / ((1 + 2) / 0.5 + 0.2)
    error = 1 / (1 + math.exp(-2 * weight)) - 1
    ftrl.learn(z, n, np.array([0, 1]), np.array([1.0, 2.0]), label=1)
    assert n == pytest.approx([1 + error**2, 4 + 4 * error**2, 9])
    assert z == pytest.approx(
        [0.05 + error, -0.7 + 2 * error - (math.sqrt(n[1]) - 2) / 0.5 * weight, 9]
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b b", "b", "", "B a!"]
    text_indices, buckets, values = sparse_features(pa.array(texts), 3)
    for index, text in enumerate(texts):
        unbatched = sparse_features(pa.array([text]), 3)
        assert np.array_equal(
            unbatched[1:],
            (buckets[text_indices == index], values[text_indices == index]),
        )


def test_sharded_model_classifies_unseen_texts_and_scores_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "EXAMPLES_PER_SHARD", 50)
    texts = [
        random_text(n, 60) if n % 2 else make_corrupted_text(n) for n in range(200)
    ] + EDGE_CASE_TEXTS
    labels = [(n, n % 2) for n in range(150)] * 2 + [
        (None, 1),
        (151, None),
        (153, 7),
        (200, 0),
        (999, 1),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "label", "score")
    model = fit_quality(
        docs.union(docs),
        with_conflicting_columns(create_df(spark, labels, LABEL_SCHEMA), "text"),
    )
    scores = [score for _, score in rows(model.with_scores(docs), "doc_id", "score")]
    assert [score > 0.5 for score in scores[150:200]] == [
        n % 2 == 1 for n in range(150, 200)
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[200] == scores[201]
    text_with_corrupted_suffix = (
        random_text(1, 5_000) + " " + make_corrupted_text(3, 400_000)
    )
    assert (
        model.with_scores(documents(spark, [text_with_corrupted_suffix])).first().score
        < 0.5
    )


def test_scores_are_one_half_without_training_data(spark):
    model = fit_quality(documents(spark, []), create_df(spark, [], LABEL_SCHEMA))
    assert rows(model.with_scores(documents(spark, ["word", None])), "score") == [
        (0.5,),
        (0.5,),
    ]
    assert model.with_scores(documents(spark, [])).collect() == []


def test_held_out_accuracy(spark, data_dir):
    predictions_df = jobs.document_quality(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        > 0.9
    )
