import random

import pytest
import xxhash

from haulmap.llm import jobs
from haulmap.llm.simhash import (
    drop_near_duplicates,
    hamming_components,
    near_duplicate_groups,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    split_words,
    with_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.inputs import create_df


def plain_simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_groups(fingerprints: list[int], max_distance: int) -> list[int]:
    """Return the lowest index in each unsigned fingerprint's connected component."""
    roots = {}
    for root in range(len(fingerprints)):
        queue = [root] if roots.setdefault(root, root) == root else []
        for current in queue:
            for candidate, fingerprint in enumerate(fingerprints):
                if (
                    candidate not in roots
                    and (fingerprints[current] ^ fingerprint).bit_count()
                    <= max_distance
                ):
                    roots[candidate] = root
                    queue.append(candidate)
    return [roots[index] for index in range(len(fingerprints))]


@pytest.mark.parametrize(
    ("max_distance", "rows_per_task"), [(1, None), (4, 100), (5, None)]
)
def test_hamming_components_match_reference_for_random_bit_flips(
    spark, task_rows, max_distance, rows_per_task
):
    task_rows(rows_per_task)
    rng, values = random.Random(max_distance), set()

    def flip_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    for _ in range(300):
        base = rng.getrandbits(64)
        values |= {
            base,
            flip_bits(base, rng.choice([1, max_distance, max_distance + 1])),
        }
    values = sorted(values | {flip_bits(base, rng.randint(1, 6)) for _ in range(400)})
    df = create_df(spark, [(value - 2**63,) for value in values], "fingerprint bigint")
    actual = {
        value + 2**63: root + 2**63
        for value, root in hamming_components(df, max_distance).collect()
    }
    assert [actual.get(value, value) for value in values] == [
        values[i] for i in reference_groups(values, max_distance)
    ]


def test_fingerprints_and_groups_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 900),
        random_text(1, 901).upper(),
        random_text(2, 60_000),
        "a b c d a b c d",
        "a b c d e",
    ]
    expected = list(map(plain_simhash, texts))
    actual = rows(
        near_duplicate_groups(
            with_conflicting_columns(documents(spark, texts), "fingerprint")
        )
    )
    assert [fingerprint % 2**64 for _, fingerprint, _ in actual] == expected
    assert [group for *_, group in actual] == reference_groups(expected, 4)
    assert actual[12][2] == 11


def test_deduplication_keeps_one_row_per_group(spark, task_rows):
    task_rows(20)
    texts = ["a copy"] * 60 + ["same id", "no id", "no id", None, ""]
    ids = [5, 5, *range(6, 64), 5, None, None, 2, 1]
    docs = with_conflicting_columns(documents(spark, texts, ids), "component_id")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, "no id"),
        (1, ""),
        (5, "a copy"),
        (5, "same id"),
    ]


def test_prefilter_false_positives_are_not_dropped(spark, monkeypatch):
    monkeypatch.setattr("haulmap.llm.sieve.N_BITMAPS", 2)
    monkeypatch.setattr("haulmap.llm.sieve.BITMAP_BITS", 8)
    texts = [random_text(seed % 30, 40) for seed in range(40)]
    assert rows(
        drop_near_duplicates(documents(spark, texts)), "doc_id", "text"
    ) == list(enumerate(texts[:30]))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicates_job_matches_reference(spark, data_dir):
    ids, texts = zip(
        *rows(jobs.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    fingerprints = list(map(plain_simhash, texts))
    expected = [
        (ids[i], f"{fingerprints[i]:016x}", ids[root])
        for i, root in enumerate(reference_groups(fingerprints, 4))
    ]
    assert rows(jobs.near_duplicates(spark, data_dir)) == expected
