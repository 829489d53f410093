"""Test ordered packing: tokenizer round trips are lossless and cut points are as good as a brute-force search."""

import os
import random
import zlib
from functools import cache
from itertools import accumulate, combinations, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulmap.llm import ordered_packing
from haulmap.llm.byte_tokens import ChunkEncoder, SentenceMarks, create_encoder
from haulmap.llm.jobs import (
    BYTE_TOKENIZER_FILE,
    TOKENIZER_FILE,
    pack_documents_in_order,
    read_table,
)
from haulmap.llm.ordered_packing import pack_in_order, pad_sequences
from haulmap.llm.window_cuts import CutRules, find_optimal_cuts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import rows

FRAGMENTS = ["a", "Zq", "s", "re", "'", "'ll", " ", "  ", "\n", "\t", "\r", ".", "7"]
FRAGMENTS += ["é", "àí", "ßŒ", "×", "ª", "Жλ", "漢", "́", "·", "\xa0", "\x1c", " "]


def vocabulary(name=BYTE_TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name=BYTE_TOKENIZER_FILE):
    return Tokenizer.from_file(vocabulary(name))


@cache
def chunk_encoder():
    return create_encoder(Path(vocabulary()).read_text())


def plain_ids(text, name=BYTE_TOKENIZER_FILE):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def random_sentences(seed, n_sentences):
    rng = random.Random(seed)
    return [
        f" {random_text(rng.random(), rng.randint(1, 8))}{rng.choice('.!?')}"
        for _ in range(n_sentences)
    ]


def unpack_documents(pieces, capacity):
    """Validate each piece's position and return the documents as ``(doc_id, ids)`` pairs in sequence order."""
    pieces = sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    docs = []
    for _, sequence_pieces in groupby(pieces, key=lambda piece: piece.sequence_id):
        offsets, lengths = zip(
            *((piece.offset, piece.length) for piece in sequence_pieces)
        )
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])]
            and min(lengths) > 0
            and sum(lengths) <= capacity
        )
    for piece in pieces:
        if piece.start == 0:
            docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.doc_tokens, piece.start) == (
            *docs[-1][:2],
            len(docs[-1][2]),
        )
        docs[-1][2].extend(np.frombuffer(piece.ids, "<u4", piece.length).tolist())
    assert all(n_tokens == len(ids) for _, n_tokens, ids in docs)
    return [(doc_id, ids) for doc_id, _, ids in docs]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_chunked_encoding_matches_full_text_encoding(texts):
    assert isinstance(chunk_encoder(), ChunkEncoder)
    ids, counts = chunk_encoder().encode(pa.array(texts))
    expected = list(map(plain_ids, texts))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_sentences_end_at_terminators_before_whitespace_and_at_newlines():
    ids = np.array(plain_ids('Pi is 3.14, see a.org. "Really?" Yes!\nA line\nends'))
    ends = (
        np.flatnonzero(SentenceMarks.of(Path(vocabulary()).read_text()).ends(ids)) + 1
    )
    sentences = [
        tokenizer().decode(sentence_ids.tolist())
        for sentence_ids in np.split(ids, ends)
    ]
    assert sentences == [
        "Pi is 3.14, see a.org.",
        ' "Really?"',
        " Yes!",
        "\n",
        "A line\n",
        "ends",
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=10)
)
def test_optimal_cuts_match_brute_force_cost(segments):
    penalties = dict(
        zip(
            accumulate(size for size, _ in segments),
            (penalty for _, penalty in segments),
        )
    )
    *candidate_cuts, end = penalties

    def compute_cost(cuts):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else np.inf
            for a, b in pairwise([0, *cuts])
        )

    actual = find_optimal_cuts(
        np.array(list(penalties)), np.array(list(penalties.values())), 10
    ).tolist()
    assert actual[-1] == end
    assert compute_cost(actual) == min(
        compute_cost([*cuts, end])
        for n in range(len(segments))
        for cuts in combinations(candidate_cuts, n)
    )


def test_packing_minimizes_cost_over_sentence_boundaries(spark):
    docs = [random_sentences(seed, 1 + seed % 9) for seed in range(80)]
    rules = CutRules(64, 5)
    penalties = {0: 0}
    n_tokens = 0
    for doc in docs:
        for position, sentence in enumerate(doc, 1):
            n_tokens += len(plain_ids(sentence)) + (position == len(doc))
            penalties[n_tokens] = 5 * (position < len(doc))
    min_costs = {0: 0}
    for end in list(penalties)[1:]:
        min_costs[end] = penalties[end] + min(
            cost + 64 - (end - start)
            for start, cost in min_costs.items()
            if end - start <= 64
        )
    pieces = pack_in_order(
        documents(spark, list(map("".join, docs))).repartition(4),
        vocabulary(),
        1,
        rules,
    )
    lengths = [
        length for _, length in rows(pieces.groupBy("sequence_id").sum("length"))
    ]
    assert (
        sum(64 - length for length in lengths)
        + sum(penalties[cut] for cut in accumulate(lengths))
        == min_costs[n_tokens]
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER_FILE, TOKENIZER_FILE])
def test_edge_case_documents_round_trip_in_order_across_ranges(
    spark, monkeypatch, name
):
    monkeypatch.setattr(ordered_packing, "MIN_RANGE_BYTES", 1_000)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 5_000),
        *("".join(random_sentences(seed, 20)) for seed in range(200)),
        "Twice.",
        "Twice.",
    ]
    doc_ids = [
        None,
        None,
        *random.Random(1).sample(range(-500, 500), len(texts) - 104),
        *[77] * 102,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_ids), "place", "range", "size", "ids", "offset"
    )
    options = dict(end_id=1, rules=CutRules(128), max_ranges=8, stretch_tokens=2_000)
    pieces = pack_in_order(docs.repartition(5), vocabulary(name), **options)
    actual = unpack_documents(pieces, 128)
    assert [doc_id for doc_id, _ in actual] == [None, None, *sorted(doc_ids[2:])]
    assert sorted(map(repr, actual)) == sorted(
        repr((doc_id, [*plain_ids(text, name), 1]))
        for doc_id, text in zip(doc_ids, texts)
    )
    assert (
        pieces.where("doc_id = 77").selectExpr("sequence_id >> 32").distinct().count()
        > 1
    )
    assert rows(pack_in_order(docs.coalesce(1), vocabulary(name), **options)) == rows(
        pieces
    )


def test_splits_long_text_without_sentence_boundaries_with_little_padding(spark):
    text = random_text(5, 400_000)
    pieces = pack_in_order(
        documents(spark, ["Short.", text]), vocabulary(), 1, CutRules(2048)
    )
    (_, short_tokens), (_, long_tokens) = unpack_documents(pieces, 2048)
    assert tokenizer().decode(long_tokens[:-1]) == text
    assert (
        pieces.select("sequence_id").distinct().count()
        <= len(short_tokens + long_tokens) // 2048 + 2
    )


def test_job_packs_every_token_once_with_little_padding(spark, data_dir):
    docs = rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    token_ids_by_doc = {
        doc_id: np.array([*plain_ids(text), 1], "<u4") for doc_id, text in docs
    }
    pieces = pack_documents_in_order(spark, data_dir).collect()
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
    n_tokens = sum(piece.length for piece in pieces)
    assert (
        n_tokens
        == sum(map(len, token_ids_by_doc.values()))
        > 0.98 * 2048 * len({piece.sequence_id for piece in pieces})
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    pieces = pack_in_order(
        documents(spark, ["a b c", "a b c d"]), vocabulary(), 1, CutRules(8)
    )
    padded = [
        (np.frombuffer(ids, "<u4")[3:].tolist(), n_padding)
        for _, ids, _, n_padding in rows(pad_sequences(pieces, 8, 258))
    ]
    assert padded == [([1], 0), ([*plain_ids(" d"), 1, 258, 258, 258], 3)]


def test_handles_empty_table_and_rejects_invalid_rules(spark):
    assert (
        pack_in_order(documents(spark, []), vocabulary(), 1, CutRules(8)).collect()
        == []
    )
    with pytest.raises(ValueError):
        CutRules(0)
