"""Jobs that run the corpus operators over a directory of tables and return one row per document or chunk."""

import logging
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from haulmap.llm.archives import parse_warc_records
from haulmap.llm.decontamination import with_benchmark_overlap
from haulmap.llm.imatch import build_lexicon, is_blank, with_fingerprints
from haulmap.llm.importance import fit_importance, with_sample_ranks
from haulmap.llm.language import fit_languages
from haulmap.llm.merkle import Manifest, build_manifest
from haulmap.llm.ordered_packing import pack_in_order
from haulmap.llm.packing import with_sequences
from haulmap.llm.pitman_yor import score_documents
from haulmap.llm.quality import fit_quality
from haulmap.llm.revisits import resolve_revisits
from haulmap.llm.secrets import PATTERN_KINDS, with_secrets
from haulmap.llm.simhash import near_duplicate_groups
from haulmap.llm.texts import pack_rows, limit_arrow_batch_size, unpack_rows
from haulmap.llm.tokens import tokenize_documents
from haulmap.llm.urls import UrlRule, fit_url_model
from haulmap.llm.window_cuts import CutRules
from haulmap.sources.tables import Inputs

log = logging.getLogger(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 4096
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
LANGUAGE_SAMPLES = "language_samples"
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table and limit the session's Arrow batch size for long texts."""
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, "documents")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` of ``n_folds`` deterministic folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into chunks of token ids. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env var."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_documents(docs, path, END_OF_DOCUMENT, SEQUENCE_LENGTH)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = fit_languages(docs.where(~held_out)).with_languages(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def filter_by_language(docs: DataFrame, data_dir: str, min_score: float) -> DataFrame:
    """Keep documents that are mainly in one language, dropping null texts and texts without letters.

    The model is trained on ``language_samples`` (``text, lang``) if that table exists, and otherwise on the
    documents' own ``lang`` column, where a null only excludes the row from training. If no language is learned,
    as in a raw crawl, a warning is logged and every document that contains a letter is kept.
    """
    spark = docs.sparkSession
    samples = docs if "lang" in docs.columns else docs.withColumn("lang", lit(None))
    if Inputs(spark, data_dir).has(LANGUAGE_SAMPLES):
        samples = read_table(spark, data_dir, LANGUAGE_SAMPLES)
    if not (model := fit_languages(samples)).languages:
        log.warning(
            "no language could be learned, so none is filtered; add the table %s",
            LANGUAGE_SAMPLES,
        )
        return docs.where(col("text").rlike(r"\p{L}"))
    return unpack_rows(
        model.with_languages(pack_rows(docs, text="text")).where(
            col("score") >= min_score
        )
    )


def document_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document with a model trained on ``labels.quality``, holding out a fifth of the labels."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    held_out = in_fold(0, 5)
    predicted = (col("score") >= threshold).cast("int")
    scored = fit_quality(docs, labels.where(~held_out)).with_scores(docs)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def archive_revisits(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Resolve "not modified" revisit records in all plain or gzipped WARC files under a directory, recursively."""
    return resolve_archive_revisits(
        spark.read.load(archive_dir, "binaryFile", recursiveFileLookup=True)
    )


def resolve_archive_revisits(archives: DataFrame) -> DataFrame:
    """Resolve "not modified" revisit records in a DataFrame whose ``content`` column holds WARC file bytes."""
    limit_arrow_batch_size(archives.sparkSession)
    return resolve_revisits(parse_warc_records(archives))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using the corpus's own lexicon, and flag blank fingerprints."""
    docs = read_documents(spark, data_dir)
    fingerprinted = with_fingerprints(docs, build_lexicon(docs))
    return fingerprinted.select(
        "doc_id", "fingerprint", is_blank("fingerprint").alias("is_blank")
    )


def classify_pages(
    spark: SparkSession,
    data_dir: str,
    labelled: DataFrame,
    rules: Sequence[UrlRule] = (),
) -> DataFrame:
    """Classify each row of ``pages`` as allowed or blocked.

    Uses the longest matching rule, falling back to a model trained on ``labelled`` (``url, blocked``).
    """
    classified = fit_url_model(labelled).with_verdicts(
        read_table(spark, data_dir, "pages"), rules=rules
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    docs = read_documents(spark, data_dir)
    groups = near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document counts of pattern-matched secrets, a digest of their spans, and all detected spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return with_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def contamination_report(
    spark: SparkSession, data_dir: str, min_words: int = 10
) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, and which items they match."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return with_benchmark_overlap(docs, benchmark, min_words=min_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all document chunks into training sequences, replacing each chunk's token ids with a checksum."""
    chunks = document_pieces(read_documents(spark, data_dir), tokenizer_dir)
    return with_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out a fifth of the documents."""
    held_out = in_fold(1, 5)
    scores = score_documents(read_documents(spark, data_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def resampled_documents(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Compute each document's importance weight with ``benchmark`` as the target, and rank a sample.

    The sample is a fraction ``share`` of the documents with at least ``min_words`` words.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    weighted = (
        fit_importance(docs, read_table(spark, data_dir, "benchmark"))
        .with_weights(docs)
        .drop("text")
    )
    ranked = with_sample_ranks(weighted, share, col("n_words") >= min_words, seed)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def write_manifest(spark: SparkSession, data_dir: str, manifest_dir: str) -> DataFrame:
    """Write the Merkle manifest of ``documents`` to the new directory ``manifest_dir`` and return all proofs."""
    build_manifest(read_table(spark, data_dir, "documents"), MANIFEST_FIELDS).save(
        manifest_dir
    )
    return Manifest.load(spark, manifest_dir).audit()


def check_manifest(spark: SparkSession, data_dir: str, manifest_dir: str) -> DataFrame:
    """Check whether each document in a saved manifest is still present and unchanged in ``documents``."""
    return Manifest.load(spark, manifest_dir).audit(
        read_table(spark, data_dir, "documents")
    )


def audit_report(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Audit a ``copy`` of the documents against the manifest of the ``original``, with a digest for each proof."""
    audited = build_manifest(original, MANIFEST_FIELDS).audit(copy)
    proof = sha2(array_join("proof", ""), 256).alias("proof_sha256")
    return audited.select(
        "doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified"
    )


def pack_documents_in_order(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack documents in id order, splitting at sentence boundaries, with a checksum of each chunk's token ids."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER_FILE
    )
    chunks = pack_in_order(
        read_documents(spark, data_dir), path, END_OF_DOCUMENT, CutRules(capacity)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
