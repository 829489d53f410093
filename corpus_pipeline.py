"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last
return the retained documents with their columns preserved; stages that modify the text also update
``n_chars``. Every stage handles nulls in any column, duplicate rows, extra columns and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from haulmap.llm.decontamination import decontaminate
from haulmap.llm.jobs import (
    SEQUENCE_LENGTH,
    document_pieces,
    filter_by_language,
    read_table,
)
from haulmap.llm.packing import with_sequences
from haulmap.llm.secrets import redact_secrets
from haulmap.llm.simhash import drop_near_duplicates
from haulmap.llm.texts import limit_arrow_batch_size
from haulmap.runtime.scratch import release, releasing_shuffles, spill

# Allow long quotations in other languages, as long as one language makes up at least half of the document.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents without a dominant language, as determined by ``filter_by_language``."""
    limit_arrow_batch_size(spark)
    return filter_by_language(docs, sf_dir, MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the document with the smallest id in each near-duplicate cluster."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in the ``benchmark`` table and drop documents that are mostly contaminated."""
    limit_arrow_batch_size(spark)
    return _update_char_counts(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"), min_words=10)
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a redaction marker. No documents are dropped."""
    return _update_char_counts(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a training sequence."""
    limit_arrow_batch_size(spark)
    pieces = document_pieces(docs).withColumn("ids_crc32", crc32("ids"))
    packed = with_sequences(pieces, SEQUENCE_LENGTH)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to the shared scratch directory and kept until the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with releasing_shuffles(spark):
        for _, stage in PIPELINE_STAGES:
            docs = spill(stage(spark, docs, sf_dir))
            release(*previous_outputs)
            previous_outputs = [docs]
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
