import math
import random
from collections import Counter, defaultdict
from functools import partial
from itertools import chain, pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from haulmap.llm import jobs, pitman_yor
from haulmap.llm.bigram_grid import Grid, count_shard
from haulmap.llm.parcels import (
    WHOLE,
    Message,
    messages_to_columns,
    pack,
    read_messages,
    unpack,
)
from haulmap.llm.pitman_yor import PitmanYor, score_documents
from haulmap.llm.seating import sample_table_counts, integrated_stirling, log_stirling
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    split_words,
    with_conflicting_columns,
)
from tests.support.compare import rows

LONG_CHAIN = PitmanYor(burn_in=20, n_samples=200)
ONE_SWEEP = PitmanYor(burn_in=0, n_samples=1)


def test_arrays_round_trip_through_pack_and_unpack():
    arrays = [
        np.array([3, 2**64 - 1], np.uint64),
        np.array([70_000, 0, 5]),
        np.float32([0.5, -2]),
        np.array([], int),
    ]
    for restored, original in zip(
        unpack(Message(0, "any", data=pack(*arrays))), arrays, strict=True
    ):
        assert (
            restored.dtype == original.dtype and restored.tolist() == original.tolist()
        )


def test_stirling_numbers_match_known_values_for_three_customers():
    assert np.exp(log_stirling(0.25, 3)[3]) == pytest.approx(
        [0, 0.75 * 1.75, 3 * 0.75, 1]
    )


@pytest.mark.parametrize("weight", [1e-300, 0.01, 3, 20, 400, 1e9])
@pytest.mark.parametrize("customers", [2, 30, 128, 129, 900])
def test_sampled_table_counts_follow_conditional_distribution(customers, weight):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling(0.8, customers)[customers] + table_counts * math.log(
        weight
    )
    probabilities = (
        np.exp(log_weights - log_weights.max())
        / np.exp(log_weights - log_weights.max()).sum()
    )
    samples = sample_table_counts(
        np.full(20_000, customers),
        np.full(20_000, weight),
        0.8,
        np.random.default_rng(1),
    )
    # Kolmogorov-Smirnov test: sampling noise alone puts the two CDFs this far apart with probability below 0.001.
    assert (
        np.abs(
            np.cumsum(
                np.bincount(samples, minlength=customers + 1) / 20_000 - probabilities
            )
        ).max()
        < 0.014
    )


@pytest.mark.parametrize("discount", [0.05, 0.5, 0.8, 0.97])
def test_integrated_stirling_matches_lookup_table_and_satisfies_recurrence(discount):
    for customers in (129, 900):
        log_values, _ = integrated_stirling(
            np.full(customers, customers), np.arange(1, customers + 1), discount
        )
        assert log_values + math.lgamma(customers) == pytest.approx(
            log_stirling(discount, customers)[-1, 1:], abs=1e-7
        )
    table_counts = np.unique(np.geomspace(1, 999_999, 300).round())
    large_n = 1_000_000
    log_values, ratio = integrated_stirling(
        np.full(len(table_counts), large_n), table_counts, discount
    )
    next_log_values, _ = integrated_stirling(
        np.full(len(table_counts), large_n + 1), table_counts + 1, discount
    )
    assert next_log_values == pytest.approx(
        log_values
        + np.log((1 + (large_n - discount * (table_counts + 1)) * ratio) / large_n),
        abs=1e-6,
    )


def reference_gibbs_scores(
    training_texts: list[str], eval_texts: list[str], model: PitmanYor
) -> list[float]:
    """Score ``eval_texts`` with a standard Chinese restaurant process Gibbs sampler that reseats one customer at a time."""
    rng = random.Random(0)
    restaurants = {}
    discount = model.discount
    strength = model.strength
    training_bigrams = [
        bigram
        for text in training_texts
        for bigram in pairwise(["", *split_words(text), ""])
    ]
    vocab_size = len({word for _, word in training_bigrams})

    def compute_weights(context, word):
        tables_by_word = restaurants.setdefault(context, {})
        parent_prob = (
            1 / (vocab_size + 1) if context is None else compute_probability(None, word)
        )
        new_table_weight = (
            strength + discount * sum(map(len, tables_by_word.values()))
        ) * parent_prob
        return [size - discount for size in tables_by_word.setdefault(word, [])] + [
            new_table_weight
        ]

    def compute_probability(context, word):
        return sum(compute_weights(context, word)) / (
            strength + sum(map(sum, restaurants[context].values()))
        )

    def add_customer(context, word):
        weights = compute_weights(context, word)
        tables = restaurants[context][word]
        [table_index] = rng.choices(range(len(weights)), weights)
        if table_index == len(tables):
            tables.append(0)
            if context is not None:
                add_customer(None, word)
        tables[table_index] += 1

    def remove_customer(context, word):
        tables = restaurants[context][word]
        [table_index] = rng.choices(range(len(tables)), tables)
        tables[table_index] -= 1
        if not tables[table_index]:
            del tables[table_index]
            if context is not None:
                remove_customer(None, word)

    eval_bigrams = [list(pairwise(["", *split_words(text), ""])) for text in eval_texts]
    mean_probs = Counter()
    for sweep in range(model.burn_in + model.n_samples):
        for bigram in training_bigrams:
            if sweep:
                remove_customer(*bigram)
            add_customer(*bigram)
        if sweep >= model.burn_in:
            mean_probs.update(
                {
                    bigram: compute_probability(*bigram) / model.n_samples
                    for bigram in set().union(*eval_bigrams)
                }
            )
    return [
        sum(math.log10(mean_probs[bigram]) for bigram in doc_bigrams)
        for doc_bigrams in eval_bigrams
    ]


def score_in_process(texts: list, n_training: int, model: PitmanYor) -> list[float]:
    """Score texts by running the block functions in process, passing messages directly so long chains are practical."""

    def parse_messages(results) -> list[Message]:
        non_null_columns = (
            {name: values for name, values in columns.items() if values[0] is not None}
            for columns in results
        )
        return list(read_messages(map(pa.record_batch, non_null_columns)))

    def run_step(block_fn, *inputs) -> list[Message]:
        inboxes = defaultdict(lambda: defaultdict(list))
        for message in sorted(chain(*inputs), key=lambda message: message.sender):
            inboxes[message.block][message.kind].append(message)
        return parse_messages(
            chain(
                *(
                    block_fn(block, inbox, iter(inbox["uses"]))
                    for block, inbox in inboxes.items()
                )
            )
        )

    def store(messages, *kinds):
        by_kind = {
            kind: [message for message in messages if message.kind == kind]
            for kind in kinds
        }
        return by_kind | {WHOLE: by_kind}, {
            kind: sum(message.amount for message in group)
            for kind, group in by_kind.items()
        }

    def emit_occurrences(tags) -> list[Message]:
        return parse_messages(
            grid.split_texts(
                [pa.record_batch({"tag": tags, "text": [text or "" for text in texts]})]
            )
        )

    grid = Grid(pitman_yor.MIN_GRID_SIDE, relayed=False)
    doc_indices = np.arange(len(texts))
    cells, _ = store(
        run_step(grid.count_cell, emit_occurrences(doc_indices < n_training)),
        "cell",
        "repeated",
    )
    word_reports = parse_messages(
        grid.report_words(
            [pa.record_batch(messages_to_columns(cells["cell"])).drop_columns("tags")]
        )
    )
    shards, totals = store(
        run_step(count_shard, word_reports),
        "words",
        "tokens",
        "all_routes",
        "repeated_routes",
    )
    sampler = pitman_yor._Sampler(model, totals["words"], totals["tokens"])
    with patch.multiple(
        pitman_yor,
        store=store,
        release=lambda table: [messages.clear() for messages in table.values()],
    ):
        roots, seatings, root_seatings = pitman_yor._run_chain(
            sampler, run_step, cells["repeated"], shards
        )
    estimates = run_step(
        pitman_yor._send_estimates,
        shards["words"],
        shards["all_routes"],
        *root_seatings,
    )
    score_messages = run_step(
        partial(sampler.score_cell, roots),
        cells["cell"],
        estimates,
        *seatings,
        emit_occurrences(doc_indices),
    )
    return sum(
        np.bincount(message.tags, unpack(message)[-1], len(texts))
        for message in score_messages
    ).tolist()


def test_long_chain_matches_reference_gibbs_sampler():
    texts = [random_text(seed, 40, "a b") for seed in range(25)] + ["a a unseen b"]
    expected = reference_gibbs_scores(texts[:20], texts, LONG_CHAIN)
    assert score_in_process(texts, 20, LONG_CHAIN) == pytest.approx(expected, rel=0.01)


def test_unigram_scores_are_exact_for_edge_case_rows_and_skewed_bigram(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 400_000, "a b"),
        *["hot hot hot"] * 900,
        "held out",
        "twice",
        "twice",
    ]
    ids = [*range(len(texts) - 2), None, None]
    docs = with_conflicting_columns(documents(spark, texts, ids), "tag").repartition(8)
    is_training = col("doc_id") < ids[-3]
    rows_by_id = {
        row.doc_id: row
        for row in score_documents(
            docs, is_training, model=ONE_SWEEP, cell_bytes=5000
        ).collect()
    }
    counts = Counter(token for text in texts[:-3] for token in [*split_words(text), ""])
    assert len(rows_by_id) == len(texts) - 1
    for doc_id, text in zip(ids, texts):
        row, tokens = rows_by_id[doc_id], [*split_words(text), ""] * (
            2 if doc_id is None else 1
        )
        unigram_score = sum(
            math.log10((counts[token] + 0.5) / (counts.total() + (len(counts) + 1) / 2))
            for token in tokens
        )
        assert row[1:5] == (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(unigram_score),
        )
        assert row.score < 0 and row.perplexity == pytest.approx(
            10 ** (-row.score / row.n_tokens)
        )


@pytest.mark.parametrize("largest_direct_side", [99, 0], ids=["direct", "relayed"])
def test_direct_and_relayed_shuffles_match_in_process_scores(
    spark, monkeypatch, largest_direct_side
):
    monkeypatch.setattr(pitman_yor, "LARGEST_DIRECT_SIDE", largest_direct_side)
    texts = [*EDGE_CASE_TEXTS, *(random_text(seed, 300) for seed in range(20))]
    model = PitmanYor(burn_in=0, n_samples=2)
    scores_df = score_documents(
        documents(spark, texts).repartition(5), col("doc_id") < 25, model=model
    )
    expected = score_in_process(texts, 25, model)
    assert [score for _, score in rows(scores_df, "doc_id", "score")] == pytest.approx(
        expected, rel=1e-9
    )


def test_token_probability_is_one_without_training_rows(spark):
    scores_df = score_documents(
        documents(spark, ["a b", None]), lit(False), model=ONE_SWEEP
    )
    assert rows(scores_df) == [(0, 3, 0, 0, 0, 0, 1), (1, 1, 0, 0, 0, 0, 1)]
    assert (
        score_documents(documents(spark, []), lit(True), model=ONE_SWEEP).collect()
        == []
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out_df = jobs.document_perplexities(spark, data_dir).where("held_out")
    model_score, unigram_score = held_out_df.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert unigram_score < model_score < 0
