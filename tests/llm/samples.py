"""Synthetic texts and DataFrames for testing the corpus operators."""

import random
import re
import string
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from haulmap.runtime.scratch import get_shared_folder
from tests.support.inputs import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "two Words",
    "12 345 ... !!!",
    "ÉCOLE école İstanbul ǅ ß e\u0301 J\u030c",
    "\ufeffmark first\xa0no-break em\x00nul\x1cfile\x85next",
    "😀 emoji 😀😀 and 漢字かな mixed",
    "it's <|endoftext|> a <|b|>, don't!' x<|endoftext|>",
    "x" * 5_000,
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(text))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text))


def split_mix(first: int, second: int) -> int:
    """Return the SplitMix64 hash of two integers."""
    state = (first * 0x9E3779B97F4A7C15 + second) % 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        state = (state ^ state >> shift) * factor % 2**64
    return state


def random_text(
    seed: int, n_words: int, syllables: str = "ta ko mi ren sul do ve ni pa lor"
) -> str:
    """Generate a text of ``n_words`` words, each with one to three random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    return create_df(
        spark, list(zip(ids or range(len(texts)), texts)), "doc_id bigint, text string"
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the columns in ``names``, a column with a dotted name, and columns that collide with operator internals."""
    return df.withColumns(
        {name: lit("kept") for name in (*names, "row", "_salt", "count", "odd.name")}
    )


def list_scratch_corpora(spark: SparkSession) -> set[Path]:
    """Return the paths of the session's scratch tables that contain documents."""
    part_files = Path(urlparse(get_shared_folder(spark)).path).glob("table-*/*.parquet")
    return {
        path.parent
        for path in part_files
        if {"doc_id", "text"} <= set(pq.read_schema(path).names)
    }
