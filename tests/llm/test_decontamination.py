import hashlib
import math
import random

import pytest

from haulmap.llm import jobs
from haulmap.llm.decontamination import decontaminate, with_benchmark_overlap
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    random_text,
    list_scratch_corpora,
    with_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.inputs import create_df

ITEM_SCHEMA = "item_id bigint, text string"


def reference_overlaps(texts, items, min_words: int, min_coverage: float = 1.0):
    """Yield the word count, matched words and matching benchmark item IDs for each text."""
    ngram_index = {}
    for item_id, text in items:
        words = plain_words(text)
        size = min(min_words, math.ceil(min_coverage * len(words)))
        for i in range(len(words) - size + 1) if words else ():
            ngram_index.setdefault(tuple(words[i : i + size]), set()).add(
                "" if item_id is None else str(item_id)
            )
    for words in map(plain_words, texts):
        spans = (
            range(i, i + size)
            for size in set(map(len, ngram_index))
            for i in range(len(words) - size + 1)
        )
        matches = [
            (span, item_ids)
            for span in spans
            if (item_ids := ngram_index.get(tuple(words[span.start : span.stop])))
        ]
        matched_words = [
            words[i] for i in sorted({i for span, _ in matches for i in span})
        ]
        yield len(words), matched_words, sorted(
            {matched_id for _, item_ids in matches for matched_id in item_ids}
        )


@pytest.mark.parametrize(
    ("min_coverage", "block_bytes"), [(1.0, 10**6), (0.6, 10**6), (1.0, 250)]
)
def test_automaton_matches_brute_force_ngram_search(spark, min_coverage, block_bytes):
    rng = random.Random(block_bytes)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice("abcAé") + rng.choice([" ", ", ", "\n"]) for _ in range(n_words)
        )

    items = [(n % 25, generate_text(rng.randint(3, 12))) for n in range(30)] + [
        (None, "two-words"),
        (7, None),
        (8, "?"),
    ]
    texts = [
        generate_text(rng.randint(0, 40)) + "unknown " + generate_text(n)
        for n in range(150)
    ] + EDGE_CASE_TEXTS
    docs_df = with_conflicting_columns(documents(spark, texts), "n_hit")
    benchmark_df = with_conflicting_columns(
        create_df(spark, items, ITEM_SCHEMA), "block"
    )
    actual = (
        with_benchmark_overlap(
            docs_df, benchmark_df, "text", 6, min_coverage, block_bytes
        )
        .orderBy("doc_id")
        .collect()
    )
    for row, (n_words, matched_words, item_ids) in zip(
        actual, reference_overlaps(texts, items, 6, min_coverage), strict=True
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(matched_words),
            item_ids,
        )
        assert [
            word
            for start, end in row.spans
            for word in plain_words(row.text[start:end])
        ] == matched_words


def test_redacts_matches_and_drops_heavily_contaminated_documents(spark):
    item = " ".join(f"w{n}" for n in range(15))
    long_text = random_text(1, 400_000)
    texts = [
        f"😀 {long_text} {item.upper()}!",
        f"a few words {item}",
        item[:26],
        item[:26],
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "spans")
    benchmark_df = create_df(spark, [(1, item)] * 2, ITEM_SCHEMA)
    cleaned_df = decontaminate(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    assert rows(cleaned_df, "doc_id", "text") == [
        (0, f"😀 {long_text} [REMOVED]!"),
        *list(enumerate(texts))[2:],
    ]
    assert rows(with_benchmark_overlap(docs_df, benchmark_df), "longest_match")[
        -3:
    ] == [(0,), (15,), (15,)]


def test_multiple_benchmark_blocks_do_not_materialize_documents(spark, monkeypatch):
    monkeypatch.setattr("haulmap.llm.decontamination.release", lambda *_: None)
    items = [(n, f"item number {n}") for n in range(4)]
    before = list_scratch_corpora(spark)
    docs_df = documents(
        spark, ["item number 0 and item number 3", "item number 1", "clean"]
    )
    overlap_df = with_benchmark_overlap(
        docs_df, create_df(spark, items, ITEM_SCHEMA), block_bytes=15
    )
    assert rows(overlap_df, "doc_id", "n_hit") == [(0, 6), (1, 3), (2, 0)]
    assert list_scratch_corpora(spark) == before


def test_handles_empty_inputs(spark):
    assert rows(
        decontaminate(documents(spark, ["a", None]), create_df(spark, [], ITEM_SCHEMA))
    ) == [(0, "a"), (1, None)]
    assert (
        decontaminate(
            documents(spark, []), create_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_contamination_report_matches_brute_force_ngram_search(spark, data_dir):
    doc_ids, texts = zip(
        *rows(jobs.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    overlaps = reference_overlaps(
        texts, rows(jobs.read_table(spark, data_dir, "benchmark")), 10
    )
    expected = [
        (
            doc_id,
            n_words,
            len(matched_words),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(matched_words),
        )
        for doc_id, (n_words, matched_words, item_ids) in zip(doc_ids, overlaps)
    ]
    assert (
        rows(jobs.contamination_report(spark, data_dir).drop("longest_match"))
        == expected
    )
