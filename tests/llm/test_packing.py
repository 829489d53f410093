import os
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulmap.llm import jobs
from haulmap.llm.packing import _salt_skewed_lengths, assemble_sequences, with_sequences
from haulmap.llm.packing_plan import best_fit, plan_packing
from haulmap.llm.tokens import SIMPLE_LETTERS, CachingEncoder, tokenize_documents
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.inputs import create_df


def tokenizer_path(name: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def loads(patterns) -> list[int]:
    return sorted(
        sum(pieces.elements())
        for pieces, n_sequences in patterns
        for _ in range(n_sequences)
    )


def assert_contiguous(packed_df, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequences = [
        list(group)
        for _, group in groupby(
            rows(packed_df, "sequence_id", "offset", "length"), lambda row: row[0]
        )
    ]
    for pieces in sequences:
        ends = np.cumsum([length for *_, length in pieces])
        assert [offset for _, offset, _ in pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return len(sequences)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9)))
def test_plan_covers_all_pieces_and_best_fit_matches_reference(counts):
    plan = plan_packing(counts, 40)
    assert (
        Counter(length for pieces, n in plan for length in [*pieces.elements()] * n)
        == counts
    )
    assert max(loads(plan), default=0) <= 40

    bin_loads = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        if best_load := max(
            (load for load in bin_loads if load + length <= 40), default=0
        ):
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    assert loads(best_fit(counts, 40)) == sorted(bin_loads)


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert (
        loads(plan_packing(counts, 100)) == [100] * 9
        and len(loads(best_fit(counts, 100))) == 11
    )


def test_plan_size_is_bounded_for_large_counts():
    counts = {length: 10**13 // (200 + length) for length in range(30, 4097)}
    plan = plan_packing(counts, 4096)
    assert len(plan) < 3 * 4096
    assert (
        sum(n for _, n in plan)
        < 1.001 * sum(length * count for length, count in counts.items()) / 4096
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(jobs.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_caching_encoder_matches_tokenizer(name, by_word):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    rng = np.random.default_rng(3)
    fragments = [
        *"aIJsΣς.!'<|=1 \n\xa0…\u0301\u0307\u030c\u0338\u1100\u1161",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choice(fragments, 12)) for _ in range(3000)] + EDGE_CASE_TEXTS[
        1:
    ]
    texts += [f"{letter} a{letter}a{letter}?!" for letter in SIMPLE_LETTERS]
    encoder = CachingEncoder(tokenizer.to_str())
    ids, counts = encoder.encode(pa.array(texts))
    actual = [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])]
    assert encoder.by_word == by_word
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_documents_round_trip_through_packed_sequences(spark, task_rows):
    task_rows(20)
    texts = (
        EDGE_CASE_TEXTS
        + [random_text(seed, seed % 30) for seed in range(100)]
        + ["a " * 63, "a " * 64, random_text(1, 20_000)]
    )
    pieces = tokenize_documents(
        with_conflicting_columns(documents(spark, texts), "ids"),
        tokenizer_path(),
        1,
        64,
    )
    packed_df = with_sequences(with_conflicting_columns(pieces, "offset", "key"), 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = [[] for _ in texts]
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) == 64 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert restored == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert assert_contiguous(packed_df, 64) <= sum(map(len, restored)) // 64 + 2


def test_packs_duplicate_rows_and_null_ids(spark):
    pieces = tokenize_documents(
        documents(spark, ["a"] * 6, [None, None, None, 7, 7, 7]), tokenizer_path(), 1, 4
    )
    assert assert_contiguous(with_sequences(pieces, 4), 4) == 3


def test_salts_skewed_pieces_with_null_ids_for_ranking(spark):
    pieces = spark.range(3000).selectExpr(
        "if(id % 3 = 0, id, NULL) AS doc_id", "0 AS piece", "4L AS length", "id"
    )
    salt_counts = (
        _salt_skewed_lengths(
            pieces.selectExpr("length", "(doc_id, piece) AS key", "id AS serial")
        )
        .groupBy("_salt")
        .count()
    )
    assert max(rows(salt_counts, "count"))[0] < 1000
    assert rows(with_sequences(pieces, 8), "sequence_id", "offset") == [
        (n // 2, n % 2 * 4) for n in range(3000)
    ]


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        with_sequences(
            tokenize_documents(documents(spark, []), tokenizer_path(), 1, 4), 4
        ).collect()
        == []
    )
    assert rows(
        tokenize_documents(documents(spark, [None]), tokenizer_path(), 1, 4)
    ) == [(0, 0, 0, 1, b"\1\0\0\0")]
    with pytest.raises(ValueError, match="3 pieces"):
        with_sequences(
            create_df(spark, [(None,), (0,), (4,), (5,)], "length int"),
            4,
            keys=["length"],
        )


def test_job_sequence_count_is_near_lower_bound(spark, data_dir):
    tokenizer, expected = Tokenizer.from_file(tokenizer_path()), []
    for doc_id, text in rows(
        jobs.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = enumerate(np.split(ids, range(4096, len(ids), 4096)))
        expected += [
            (doc_id, index, 4096 * index, len(piece), zlib.crc32(piece))
            for index, piece in pieces
        ]
    packed_df = jobs.packed_pieces(spark, data_dir)
    assert (
        rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    assert (
        assert_contiguous(packed_df, 4096)
        <= sum(piece[3] for piece in expected) // 4096 + 2
    )
