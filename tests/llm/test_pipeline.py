"""Test the corpus pipeline on synthetic documents that include a fake credential."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import (
    random_text,
    list_scratch_corpora,
    with_conflicting_columns,
)
from tests.llm.test_packing import tokenizer_path
from tests.support.compare import rows
from tests.support.inputs import arrow_table, create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = random_text(99, 20)
TEXTS = {
    1: random_text(1, 900),
    2: random_text(1, 901),
    3: "12 345",
    4: None,
    5: f"{random_text(5, 80)} {BENCHMARK_ITEM}",
    6: BENCHMARK_ITEM,
    7: f"{random_text(7, 80)} password = hunter22",
    8: "",
    None: random_text(9, 200_000),
}
CLEANED_TEXTS = {
    None: TEXTS[None],
    1: TEXTS[1],
    5: f"{random_text(5, 80)} [REMOVED]",
    7: f"{random_text(7, 80)} [SECRET]",
}


def write_tables(directory, texts: dict) -> str:
    docs = [
        (doc_id, text, "aa" if doc_id != 7 else None, None, len(text) if text else None)
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        arrow_table(docs * 2, DOCUMENT_SCHEMA), directory / "documents.parquet"
    )
    pq.write_table(
        arrow_table([(1, BENCHMARK_ITEM)], "item_id bigint, text string"),
        directory / "benchmark.parquet",
    )
    return str(directory)


def test_each_stage_transforms_documents_and_preserves_schema(spark, tmp_path):
    input_dir = write_tables(tmp_path, TEXTS)
    docs = with_conflicting_columns(
        spark.read.parquet(f"{input_dir}/documents.parquet"),
        "score",
        "spans",
        "secrets",
        "fingerprint",
    )
    expected_dtypes = docs.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(spark, docs, input_dir).write.parquet(
            output_path := f"{input_dir}/{stage.__name__}"
        )
        docs = spark.read.parquet(output_path)
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows(docs, "doc_id")])
        assert docs.dtypes == expected_dtypes
    assert doc_ids_by_stage == [
        [None, None, 1, 1, 2, 2, 5, 5, 6, 6, 7, 7],
        [None, 1, 5, 6, 7],
        [None, 1, 5, 7],
        [None, 1, 5, 7],
    ]
    assert rows(docs, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in CLEANED_TEXTS.items()
    ]


@pytest.mark.parametrize(
    ("texts", "cleaned"), [(TEXTS, CLEANED_TEXTS), ({}, {})], ids=["documents", "empty"]
)
def test_pipeline_packs_cleaned_texts(spark, tmp_path, texts, cleaned):
    scratch_before = list_scratch_corpora(spark)
    packed = (
        corpus_pipeline.run(spark, write_tables(tmp_path, texts))
        .orderBy("piece")
        .collect()
    )
    assert (
        list_scratch_corpora(spark) == scratch_before
        and (tmp_path / "documents.parquet").exists()
    )
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in cleaned.items()
    }
    actual = {
        row.doc_id: b"".join(
            piece.ids for piece in packed if piece.doc_id == row.doc_id
        )
        for row in packed
    }
    assert {
        doc_id: np.frombuffer(ids, "<u4").tolist() for doc_id, ids in actual.items()
    } == expected


def test_unlabelled_corpus_uses_language_samples_or_keeps_texts_with_letters(
    spark, tmp_path, caplog
):
    docs = create_df(
        spark,
        enumerate([random_text(1, 50), "только кириллица", "12 345", None]),
        DOCUMENT_SCHEMA,
    )
    assert rows(
        corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)), "doc_id"
    ) == [(0,), (1,)]
    assert "no language could be learned" in caplog.text
    samples = arrow_table([(random_text(2, 500), "aa")], "text string, lang string")
    pq.write_table(samples, tmp_path / "language_samples.parquet")
    assert rows(
        corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)), "doc_id"
    ) == [(0,)]
