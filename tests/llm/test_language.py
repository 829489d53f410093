import math
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import size

from haulmap.llm import jobs
from haulmap.llm.language import fit_languages
from haulmap.llm.viterbi import decode_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    split_mix,
    with_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.inputs import create_df

# Synthetic languages, two of which share the Latin script.
SYLLABLES = {
    "aa": "ta ko mi ren sul",
    "bb": "zé wux qo fy jeç",
    "cc": "да не жу шко ля",
}


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (random_text(seed, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(3)
    ]
    training_rows += [(None, "aa"), ("unlabelled", None), ("123", "wordless")]
    return fit_languages(
        with_conflicting_columns(
            create_df(spark, training_rows, "text string, lang string"), "feature", "n"
        )
    )


@pytest.mark.parametrize("spread", [1, 4, 40])
def test_decoded_spans_match_reference_viterbi_score(spread):
    rng, penalty = np.random.default_rng(spread), 20
    scores = -rng.integers(0, spread + 1, (3000, 4), np.int32)
    is_first = rng.random(3000) < 0.003
    is_first[0], best_scores = True, np.zeros(4)
    for word_scores, is_first_word in zip(scores, is_first):
        best_scores = (
            np.maximum(
                best_scores, best_scores.max() - (0 if is_first_word else penalty)
            )
            + word_scores
        )

    starts, labels = decode_spans(scores, is_first, penalty)
    path = np.repeat(labels, np.diff(starts, append=3000))
    assert set(np.flatnonzero(is_first)) <= set(starts)
    assert (
        scores[np.arange(3000), path].sum() - penalty * (~is_first[starts]).sum()
        == best_scores.max()
    )


def reference_ngrams(word: str) -> list[int]:
    code_points = [ord(character) for character in f" {word.lower()} "]
    ngrams_by_position = (
        (b, b | a << 21, b | a << 21 | c << 42)
        for a, b, c in zip(code_points, code_points[1:], code_points[2:])
    )
    return [
        split_mix(ngram, 0) % 2**16 for ngrams in ngrams_by_position for ngram in ngrams
    ]


def test_labels_spans_and_scores_match_reference_model(spark):
    # Similar synthetic languages make some words ambiguous. They are listed in descending order of sample size.
    syllables = {"aa": "ta ko mi ren", "bb": "ta ko mi jeç", "cc": "да не жу"}
    samples = {
        lang: random_text(i, 400 - 100 * i, lang_syllables)
        for i, (lang, lang_syllables) in enumerate(syllables.items())
    }
    ngram_counts = [
        Counter(ngram for word in sample.split() for ngram in reference_ngrams(word))
        for sample in samples.values()
    ]

    def score_word(word: str) -> list[int]:
        candidates = [2] if re.match("[а-я]", word.lower()) else [0, 1]
        ngrams = reference_ngrams(word)
        log_probs = [
            sum(
                math.log(0.99 * counts[ngram] / counts.total() + 0.01 / 2**16)
                for ngram in ngrams
            )
            for counts in ngram_counts
        ]
        max_log_prob = max(log_probs[k] for k in candidates)
        return [
            round(
                64
                * (
                    max((log_probs[k] - max_log_prob) / 3, -12)
                    if k in candidates
                    else -25
                )
            )
            for k in range(3)
        ]

    def predict_language(text: str) -> tuple:
        words, states, lang_scores, spans = (
            list(re.finditer(r"(?i)[a-zç]+|[а-я]+", text)),
            [(0, [])] * 3,
            [0.0] * 3,
            [],
        )
        for word in words:
            best_score, best_path = max(states, key=lambda state: state[0])
            states = [
                (
                    state
                    if state[0] >= best_score - 12 * 64
                    else (best_score - 12 * 64, best_path)
                )
                for state in states
            ]
            states = [
                (state[0] + score, [*state[1], k])
                for k, (state, score) in enumerate(zip(states, score_word(word[0])))
            ]
        for k, span_words in groupby(
            zip(max(states, key=lambda state: state[0])[1], words),
            key=lambda pair: pair[0],
        ):
            span_words = [word for _, word in span_words]
            likelihoods = np.exp(
                np.sum([score_word(word[0]) for word in span_words], axis=0) / 64
            )
            lang_scores[k] += (
                likelihoods[k]
                / likelihoods.sum()
                * sum(len(word[0]) for word in span_words)
                / sum(len(word[0]) for word in words)
            )
            spans.append(
                (span_words[0].start(), span_words[-1].end(), list(samples)[k])
            )
        return (
            list(samples)[np.argmax(lang_scores)],
            pytest.approx(max(lang_scores)),
            spans,
        )

    sizes = [
        (seed * 7 % 5 * 9, 1 + seed * 3 % 4 * 14, seed % 3 // 2) for seed in range(30)
    ]
    texts = [
        ", 4".join(
            random_text(seed, *args).title()
            for args in zip(word_counts, syllables.values())
        )
        for seed, word_counts in enumerate(sizes)
    ]
    model = fit_languages(create_df(spark, samples.items(), "lang string, text string"))
    predictions_df = model.with_languages(documents(spark, texts))
    assert [
        row[1:] for row in rows(predictions_df, "doc_id", "lang_pred", "score", "spans")
    ] == list(map(predict_language, texts))


def test_splits_mixed_text_at_language_boundaries(spark, model):
    parts = [
        (lang, random_text(9, n_words, SYLLABLES[lang]))
        for lang, n_words in (("aa", 30), ("bb", 90), ("cc", 1), ("aa", 20))
    ]
    text = "😀 " + " - ".join(part for _, part in parts).upper()
    prediction = model.with_languages(documents(spark, [text])).first()
    assert [
        (span.lang, text[span.start : span.end].lower()) for span in prediction.spans
    ] == parts
    assert prediction.lang_pred == "bb"
    assert prediction.score == pytest.approx(
        sum(map(str.isalpha, parts[1][1])) / sum(map(str.isalpha, text))
    )


def test_single_foreign_word_in_same_script_does_not_start_span(spark, model):
    text = f"{random_text(1, 20, SYLLABLES['aa'])} wuxjeçzé {random_text(2, 20, SYLLABLES['aa'])}"
    assert len(model.with_languages(documents(spark, [text])).first().spans) == 1


def test_long_text_is_not_truncated(spark, model):
    text = (
        random_text(1, 200_000, SYLLABLES["aa"])
        + " "
        + random_text(2, 250_000, SYLLABLES["bb"])
    )
    assert rows(
        model.with_languages(documents(spark, [text])), "lang_pred", size("spans")
    ) == [("bb", 2)]


def test_preserves_edge_case_rows_and_marks_only_texts_without_letters_undetermined(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, "\u0301", "ελληνικά"] * 2
    predictions = model.with_languages(
        with_conflicting_columns(documents(spark, texts, [None] * len(texts)), "SCORE")
    ).collect()
    assert [row.lang_pred == "und" for row in predictions] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert all(0 <= row.score <= 1 and row["odd.name"] == "kept" for row in predictions)
    assert (predictions[-1].lang_pred, predictions[-1].score) == (model.languages[0], 0)
    assert sorted(model.languages) == sorted(SYLLABLES)


def test_empty_tables(spark, model):
    empty_df = create_df(spark, [], "text string, lang string")
    assert model.with_languages(empty_df).collect() == []
    assert rows(
        fit_languages(empty_df).with_languages(documents(spark, ["word"])),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert rows(
        model.with_languages(documents(spark, [None])), "lang_pred", "spans"
    ) == [("und", [])]


def test_held_out_accuracy(spark, data_dir):
    predictions_df = jobs.document_languages(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.95
    )
