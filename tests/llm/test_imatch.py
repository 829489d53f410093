import math
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import avg

from haulmap.llm.imatch import (
    build_lexicon,
    is_blank,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    random_text,
    split_mix,
    with_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.inputs import create_df

TEXTS = (
    [random_text(seed, 120) for seed in range(100)]
    + EDGE_CASE_TEXTS * 2
    + [random_text(100, 400_000)]
)


def term_hash(term: str) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(term.encode()), signed=True)


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(
        with_conflicting_columns(documents(spark, TEXTS), "term"), max_idf=3.5
    )


def reference_signatures(terms: set[str]) -> list[str]:
    hashes = sorted(map(term_hash, terms))
    subsets = (
        [term for term in hashes if split_mix(term, k) < 2 ** (64 - k / 3)]
        for k in range(32)
    )
    return [
        (
            xxhash.xxh3_64_hexdigest(struct.pack(f"<{len(subset)}q", *subset))
            if subset
            else ""
        )
        for subset in subsets
    ]


def reference_similarity(left: list[str], right: list[str]) -> float:
    comparisons = [
        (2 ** (k / 3), a == b) for k, (a, b) in enumerate(zip(left, right)) if a or b
    ]
    return (
        sum(weight for weight, is_match in comparisons if is_match)
        / sum(weight for weight, _ in comparisons)
        if comparisons
        else 1
    )


def test_signatures_and_similarity_use_only_terms_in_idf_range(spark, lexicon):
    doc_freqs = Counter(term for text in TEXTS for term in set(plain_words(text)))
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if 2 <= math.log(len(TEXTS) / count) <= 3.5
    }
    assert rows(lexicon.terms) == sorted((term_hash(term),) for term in lexicon_terms)

    texts = [*TEXTS, f"ta {min(lexicon_terms)} unheard-of"]
    docs = with_conflicting_columns(documents(spark, texts), "fingerprint").selectExpr(
        "*", "substr(text, 5 * doc_id + 1) AS cut"
    )
    actual = with_fingerprints(docs, lexicon, {"fingerprint": "text", "other": "cut"})
    actual = rows(
        actual,
        "doc_id",
        "fingerprint",
        is_blank("fingerprint"),
        fingerprint_similarity("fingerprint", "other"),
    )
    for (doc_id, *results), text in zip(actual, texts, strict=True):
        full, truncated = (
            reference_signatures(lexicon_terms.intersection(plain_words(variant)))
            for variant in (text, (text or "")[5 * doc_id :])
        )
        assert results == [
            "-".join(full),
            not any(full),
            pytest.approx(reference_similarity(full, truncated)),
        ]


def test_similarity_is_null_for_null_fingerprint(spark):
    pairs = create_df(
        spark, [(None, "ab-"), ("-", None), (None, None)], "a string, b string"
    )
    assert set(rows(pairs.select(fingerprint_similarity("a", "b")))) == {(None,)}


def test_joined_and_broadcast_lexicons_produce_same_fingerprints(spark, lexicon):
    docs = with_conflicting_columns(documents(spark, TEXTS[80:], [None] * 43), "number")
    assert rows(with_fingerprints(docs, lexicon, max_sent_terms=0)) == rows(
        with_fingerprints(docs, lexicon)
    )


def test_similarity_decreases_with_edit_size(spark, lexicon):
    edits = []
    for text, other_text in zip(TEXTS[:99], TEXTS[1:]):
        same_terms = " ".join(reversed(text.upper().split())) + ", ta unheard-of"
        variants = [same_terms, text[:-30], text[:350] + other_text[:350], other_text]
        edits += [(size, text, variant) for size, variant in enumerate(variants)]
    pairs = create_df(
        spark, [*edits, (0, None, "")], "size int, text string, edited string"
    )
    fingerprinted_df = with_fingerprints(pairs, lexicon, {"a": "text", "b": "edited"})
    same, minor_edit, half_replaced, unrelated = (
        mean
        for _, mean in rows(
            fingerprinted_df.groupBy("size").agg(avg(fingerprint_similarity("a", "b")))
        )
    )
    assert same == 1 and minor_edit > 0.7 > half_replaced > 0.1 > unrelated


def test_empty_tables(spark):
    empty_lexicon = build_lexicon(documents(spark, []))
    assert with_fingerprints(documents(spark, []), empty_lexicon).collect() == []
    assert (
        rows(
            with_fingerprints(documents(spark, ["a", None]), empty_lexicon),
            "fingerprint",
        )
        == [("-" * 31,)] * 2
    )
