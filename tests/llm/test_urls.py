"""Tests for URL filtering. All URLs and labels are synthetic."""

import re
from itertools import batched

import numpy as np
import pytest

from haulmap.llm.urls import UrlRule, fit_url_model
from tests.llm.samples import random_text, with_conflicting_columns
from tests.support.compare import rows
from tests.support.inputs import create_df

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def make_url(seed: int, blocked: bool) -> str:
    name, page = random_text(seed, 2).split()
    host, path = (f"{name}-jackpot", page) if seed % 2 else (name, f"{page}/free-spins")
    return (
        f"https://{host}.example.com/{path}"
        if blocked
        else f"https://{name}.example.com/{page}"
    )


TRAINING = [(make_url(seed, seed % 3 == 0), seed % 3 == 0) for seed in range(90)] + [
    (None, False),
    ("x", None),
] * 2


def spark_hash(*texts: str) -> int:
    """Compute Spark's chained MurmurHash3 over strings, mixing each tail byte as a separate 32-bit word."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value % 2**32 >> 32 - bits) % 2**32

    state = 42
    for data in map(str.encode, texts):
        for word in (
            chunk
            for block in batched(data, 4)
            for chunk in ([block] if len(block) == 4 else batched(block, 1))
        ):
            word = (
                rotate_left(
                    int.from_bytes(bytes(word), "little", signed=True) * 0xCC9E2D51, 15
                )
                * 0x1B873593
            )
            state = (rotate_left(state ^ word, 13) * 5 + 0xE6546B64) % 2**32
        state ^= len(data)
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            state = (state ^ state >> shift) * factor % 2**32
    return state


def reference_features(url: str | None) -> np.ndarray:
    host, path = re.search("://([^/?#]*)([^?#]*)", f"{url}#://").groups()
    counts = np.zeros(2**14)
    for name, part in (("host", f" {host.lower()} "), ("path", f" {path} ")):
        for size in (3, 4, 5):
            for start in range(max(1, len(part) - size + 1)):
                counts[spark_hash(name, *part[start : start + size]) % 2**14] += 1
    return np.append(counts / np.sqrt(counts.sum()), 1)


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        with_conflicting_columns(
            create_df(spark, TRAINING, LABELLED_URL_SCHEMA).coalesce(2), "host", "label"
        )
    )


def test_scores_match_reference_logistic_regression(spark, model):
    examples = [
        (reference_features(url), label) for url, label in TRAINING if label is not None
    ]
    features, labels = map(np.array, zip(*examples))
    # The optimal weights are a linear combination of the examples; solve for its coefficients with Newton's method.
    gram_matrix, dual_coefs = features @ features.T, np.zeros(len(labels))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-gram_matrix @ dual_coefs))
        penalty = 1e-4 * len(labels)
        jacobian = (probs * (1 - probs))[:, None] * gram_matrix + penalty * np.eye(
            len(labels)
        )
        dual_coefs -= np.linalg.solve(jacobian, probs - labels + penalty * dual_coefs)
    urls = [
        None,
        "http://A.b/é?x",
        *(make_url(seed, seed % 2 == 0) for seed in range(80, 120)),
    ]
    expected = {
        url: 1 / (1 + np.exp(-dual_coefs @ features @ reference_features(url)))
        for url in urls
    }
    predictions_df = model.with_verdicts(
        create_df(spark, [(url,) for url in urls], "url string")
    )
    assert dict(rows(predictions_df, "url", "block_score")) == pytest.approx(
        expected, abs=1e-4
    )


def test_classifies_held_out_urls_by_host_and_path(spark, model, capsys):
    held_out = [
        (make_url(seed, seed % 3 == 0), seed % 3 == 0) for seed in range(100, 190)
    ]
    predictions_df = model.with_verdicts(
        create_df(spark, held_out, LABELLED_URL_SCHEMA)
    )
    assert predictions_df.where("blocked != (verdict = 'block')").count() == 0
    predictions_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_longest_matching_rule_overrides_model(spark, model):
    rules = [
        UrlRule("allow", "org", "/"),
        UrlRule("block", "a.org", "/es/"),
        UrlRule("allow", "a.org", "/es/"),
    ]
    expected = {
        "HTTP://WWW.A.org/es/É?x=/1#y": ("www.a.org", "/es/É", "a.org/es/", "block"),
        "http://a.org/es": ("a.org", "/es", "org/", "allow"),
        "http://aa.org/es/free-spins": ("aa.org", "/es/free-spins", "org/", "allow"),
        "http://É.org?to=http://a.org/es/": ("É.org", "", None, "allow"),
        "http://a.org:80/es/\n": ("a.org:80", "/es/\n", None, "allow"),
        "://org/" + "é" * 100_000: ("org", "/" + "é" * 100_000, "org/", "allow"),
        "a.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls_df = with_conflicting_columns(
        create_df(spark, [(url,) for url in expected] * 2, "url string"),
        "host",
        "verdict",
    )
    actual = model.with_verdicts(urls_df, rules=rules).collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in actual] == [
        *expected.values()
    ] * 2


def test_handles_empty_scoring_and_training_data(spark, model):
    empty_df = create_df(spark, [], LABELLED_URL_SCHEMA)
    single_url_df = create_df(spark, [("http://a/",)], LABELLED_URL_SCHEMA)
    assert model.with_verdicts(empty_df).collect() == []
    assert rows(
        fit_url_model(empty_df).with_verdicts(single_url_df), "block_score", "verdict"
    ) == [(0.5, "allow")]
