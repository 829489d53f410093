"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from haulmap.llm import jobs
from haulmap.llm.secrets import (
    ALLOW_LIST,
    CLASSES,
    PLACEHOLDER_PATTERN,
    PATTERN_KINDS,
    peak_entropy,
    redact_secrets,
    with_secrets,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support.compare import rows

HEX = "9f3a61c07be2d845a1f6e03b"
BASE64 = "q7Zk2LxP9vTb4NwR8sYd1HgM5c"
ACCESS = "AKIA" + "Q" * 16
REFERENCE_PATTERNS = (
    (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("AKIA[A-Z0-9]+", 0, 20),
    ("[0-9a-f]+", 0, 24),
)


def plain_shapes(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), rank, match.end())
        for rank, (pattern, group, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(PATTERN_KINDS[rank], start, end) for start, rank, end in sorted(spans)]


def reference_max_entropy(run: str, window_size: int) -> float:
    windows = (
        Counter(run[start : start + window_size]).values()
        for start in range(len(run) - window_size + 1)
    )
    return max(
        -sum(count / window_size * math.log2(count / window_size) for count in counts)
        for counts in windows
    )


def plain_random_runs(text: str) -> list[tuple]:
    def mask_allowed(match: re.Match, patterns) -> str:
        return (
            " " * len(match[0])
            if any(re.fullmatch(pattern, match[0]) for pattern in patterns)
            else match[0]
        )

    text = re.sub(
        "[A-Za-z0-9+/_-]+", lambda match: mask_allowed(match, ALLOW_LIST), text
    )
    text = re.sub(
        "[A-Za-z0-9+_-]+",
        lambda match: mask_allowed(
            match, [".*"] if re.search(PLACEHOLDER_PATTERN, match[0]) else []
        ),
        text,
    )
    spans = [
        (run.start(), rank, run.end())
        for rank, (_, alphabet, window_size, min_bits) in enumerate(CLASSES)
        for run in re.finditer(f"[{re.escape(alphabet)}]{{{window_size},}}", text)
        if mask_allowed(run, ALLOW_LIST).strip()
        and reference_max_entropy(run[0], window_size) >= min_bits
    ]
    return [(CLASSES[rank].kind, start, end) for start, rank, end in sorted(spans)]


def test_pattern_detection_matches_reference_regexes(spark):
    rng = random.Random(5)
    parts = [
        "token",
        "API_Key",
        "paſſwd",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "abc",
        "😀é",
        "AKIA",
        ACCESS,
        HEX,
        HEX[:-1],
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)
    ]
    texts += ["token=token = abcdefgh", f"é secret: {HEX} " * 3_000]
    actual = rows(
        with_secrets(
            with_conflicting_columns(documents(spark, texts), "secrets"), classes=()
        ),
        "doc_id",
        "secrets",
    )
    assert [secrets for _, secrets in actual] == list(map(plain_shapes, texts))


@pytest.mark.parametrize("members", CLASSES, ids=lambda members: members.kind)
def test_incremental_entropy_matches_per_window_computation(spark, members):
    rng = random.Random(1)
    window_size = members.window
    runs = [
        "".join(rng.choices(members.alphabet[: 1 + 2 * n], k=window_size + n))
        for n in range(40)
    ]
    expected = [reference_max_entropy(run, window_size) for run in runs]
    actual = rows(documents(spark, runs), "doc_id", peak_entropy(col("text"), members))
    assert [bits for _, bits in actual] == pytest.approx(expected, abs=1e-8)


def test_detects_high_entropy_strings_unless_allowlisted(spark):
    non_secrets = [
        "3f2b8c1e-9a47-4d06-b5e3-7c19d2a8f640",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/2024/quickly-vexing_jumbo-fwd",
        f"sha256-{BASE64}",
        f"{BASE64}EXAMPLE",
        "31415926535897932384626",
        "ab-" * 30_000,
    ]
    docs = documents(
        spark, [f"😀 {'z' * 40}{BASE64} and z{HEX.upper()}.", *non_secrets]
    )
    actual = [secrets for _, secrets in rows(with_secrets(docs), "doc_id", "secrets")]
    assert (
        actual
        == [
            [
                ("entropy_base64", 2, 68),
                ("entropy_base64", 73, 98),
                ("entropy_hex", 74, 98),
            ]
        ]
        + [[]] * 7
    )
    assert with_secrets(docs, allow_list=()).where("size(secrets) > 0").count() > 4


def test_high_entropy_spans_match_reference_scan(spark):
    rng = random.Random(9)

    def make_fragment() -> str:
        alphabet = rng.choice(CLASSES).alphabet[-rng.randint(6, 66) :]
        key = "".join(rng.choices(alphabet, k=rng.randint(15, 40)))
        return rng.choice(
            [key, key, " ", "😀.", "/", "/docs/", "Example", "-2024-", "sha256-"]
        )

    texts = [
        f"https://a.test/examples/hook/{BASE64}",
        *("".join(make_fragment() for _ in range(12)) for _ in range(300)),
    ]
    spans = F.filter("secrets", lambda span: ~span["kind"].isin(*PATTERN_KINDS))
    actual = [
        doc_spans
        for _, doc_spans in rows(with_secrets(documents(spark, texts)), "doc_id", spans)
    ]
    assert actual == list(map(plain_random_runs, texts)) and actual[0] == [
        ("entropy_base64", 23, 55)
    ]


def test_random_key_recall_is_high_for_every_character_class(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(char_class.alphabet, k=32))
        for char_class in CLASSES
        for _ in range(400)
    ]
    by_class = with_secrets(documents(spark, keys)).groupBy(expr("doc_id div 400"))
    recall_df = by_class.agg(expr("avg(sign(size(secrets)))"))
    assert min(recall for _, recall in rows(recall_df)) > 0.93


def test_long_high_entropy_run_is_a_single_span(spark):
    blob = "".join(random.Random(3).choices(CLASSES[1].alphabet, k=1_000_000))
    assert ("entropy_base64", 2, 1_000_002) in with_secrets(
        documents(spark, [f"é,{blob}"])
    ).first().secrets


def test_redaction_merges_overlaps_and_preserves_other_content(spark):
    texts = [
        f"\ufeff😀 token = '{HEX}' é {ACCESS}{HEX}",
        f"{BASE64}\ufeff {BASE64}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "secrets")
    redacted_df = redact_secrets(docs, marker="#")
    assert redacted_df.columns == docs.columns
    expected = ["\ufeff😀 #' é #", "#\ufeff #", *texts[2:]]
    assert rows(redacted_df, "doc_id", "text", "secrets") == [
        (n, text, "kept") for n, text in enumerate(expected)
    ]
    assert redact_secrets(documents(spark, [])).collect() == []


def test_secret_report_matches_reference_without_python_udfs_or_shuffles(
    spark, data_dir, capsys
):
    report_df = jobs.secret_report(spark, data_dir)
    expected = []
    for doc_id, text in rows(
        jobs.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        spans = plain_shapes(text)
        counts, serialised = Counter(kind for kind, *_ in spans), ",".join(
            ":".join(map(str, span)) for span in spans
        )
        expected.append(
            (
                doc_id,
                *(counts[kind] for kind in PATTERN_KINDS),
                hashlib.sha256(serialised.encode()).hexdigest(),
            )
        )
    assert rows(report_df.drop("spans")) == expected
    report_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
