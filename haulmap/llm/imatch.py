"""I-Match fingerprints with randomised lexicons (Chowdhury et al. 2002; Kolcz et al. 2004).

The lexicon holds terms with mid-range inverse document frequency (IDF): frequent terms are uninformative, and
the rarest are mostly noise. A signature is a hash of a text's sorted, distinct lexicon terms. A fingerprint
has one signature for the full lexicon and one for each of several random subsets, so an edit affects only
the signatures whose subset contains a changed term.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    ln,
    monotonically_increasing_id,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from haulmap.functions.values import let
from haulmap.llm.texts import (
    pack_rows,
    apply_text_udf,
    iter_text_slices,
    unpack_rows,
    sanitize_text,
    with_struct_fields,
)
from haulmap.llm.words import (
    LOWERCASE_NO_PUNCTUATION_TABLE,
    Words,
    hash_strings,
    combine_hashes,
    count_unique,
)
from haulmap.operators.lookup import salted_lookup
from haulmap.runtime.columns import Columns, build_list_array
from haulmap.runtime.scratch import materialize_and_count, releasing_shuffles, spill
from haulmap.runtime.tasks import map_batches

# Fraction of the lexicon in each subset. Dense subsets distinguish near duplicates; sparse ones tolerate heavy edits.
SUBSET_SHARES = tuple(2 ** (-k / 3) for k in range(32))
# Lexicons of up to this many terms (32 MB) are sent to every task. Larger ones are joined to the texts' terms.
MAX_BROADCAST_TERMS = 4_000_000
SEPARATOR = "-"


class Lexicon(NamedTuple):
    """A materialized DataFrame of 64-bit ``term`` hashes, with its row count."""

    terms: DataFrame
    size: int


def build_lexicon(
    docs: DataFrame,
    text: str = "text",
    min_idf: float = 2.0,
    max_idf: float = 10.0,
    min_docs: int = 2,
) -> Lexicon:
    """Build a lexicon of terms found in at least ``min_docs`` rows, with IDF between ``min_idf`` and ``max_idf``.

    Terms are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. IDF is
    ln(total rows / rows containing the term), counting every row, including duplicates and nulls.
    """

    def count_doc_frequencies(batches):
        for texts in (
            batch["text"][part]
            for batch in batches
            for part in iter_text_slices(batch["text"])
        ):
            _, codes, terms = _distinct_terms(texts)
            yield {"term": terms, "n_docs": np.bincount(codes)}

    counts = map_batches(
        docs.select(sanitize_text(text).alias("text")),
        count_doc_frequencies,
        "term bigint, n_docs bigint",
    )
    counts = counts.groupBy("term").agg(F.sum("n_docs").alias("n_docs"))
    in_lexicon = ln(docs.count() / col("n_docs")).between(min_idf, max_idf) & (
        col("n_docs") >= min_docs
    )
    with releasing_shuffles(docs.sparkSession):
        return Lexicon(
            *materialize_and_count(counts.where(in_lexicon).select("term"), spill)
        )


def with_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    texts: dict[str, str] | None = None,
    shares: Sequence[float] = SUBSET_SHARES,
    max_sent_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add an I-Match fingerprint column for each entry in ``texts``.

    ``texts`` maps output columns to text columns and defaults to ``{"fingerprint": "text"}``.

    A fingerprint is a dash-separated string of hex signatures. A signature is empty if its subset contains none
    of the text's terms, so all are empty for a text with no lexicon terms, such as a null or empty text.
    """
    texts, fingerprint_fn = texts or {"fingerprint": "text"}, partial(
        _compute_fingerprints, shares
    )
    if lexicon.size > max_sent_terms:
        return _fingerprint_with_join(docs, lexicon, texts, fingerprint_fn)
    lexicon_terms = np.sort(lexicon.terms.toArrow()["term"].to_numpy())

    def fingerprint_batch(texts: pa.Array) -> Columns:
        owners, codes, terms = _distinct_terms(texts)
        in_lexicon = np.searchsorted(lexicon_terms, terms, "right") > np.searchsorted(
            lexicon_terms, terms
        )
        return {
            "fingerprint": fingerprint_fn(
                len(texts), owners, codes, terms, in_lexicon[codes]
            )
        }

    fields = (
        apply_text_udf(fingerprint_batch, "fingerprint string", text)[
            "fingerprint"
        ].alias(name)
        for name, text in texts.items()
    )
    return with_struct_fields(docs, struct(*fields))


def fingerprint_similarity(
    left: Column | str, right: Column | str, shares: Sequence[float] = SUBSET_SHARES
) -> Column:
    """Return the similarity of two fingerprints, from 0 (no matching signatures) to 1 (identical).

    Subsets in which neither text has a term are ignored. The rest are weighted by inverse size, so the
    result tracks the fraction of shared terms instead of dropping to 0 after a few edits.
    Two texts with no lexicon terms have identical fingerprints, so check ``is_blank`` before dropping
    one as a duplicate. The result is null if either fingerprint is null.
    """
    weights = lit([1 / share for share in shares])

    def sum_weights(flags: Column) -> Column:
        weighted = zip_with(
            flags, weights, lambda flag, weight: when(flag, weight).otherwise(0.0)
        )
        return aggregate(weighted, lit(0.0), lambda total, weight: total + weight)

    def compute_match_ratio(matches: Column) -> Column:
        total_weight = sum_weights(transform(matches, lambda flag: flag.isNotNull()))
        return when(
            matches.isNotNull(),
            coalesce(try_divide(sum_weights(matches), total_weight), lit(1.0)),
        )

    signatures = (split(fingerprint, SEPARATOR) for fingerprint in (left, right))
    return let(
        zip_with(*signatures, lambda a, b: when((a != "") | (b != ""), a == b)),
        compute_match_ratio,
    )


def is_blank(fingerprint: Column | str) -> Column:
    """Check whether a fingerprint is uninformative because its text has no lexicon terms."""
    return btrim(fingerprint, lit(SEPARATOR)) == ""


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term index) pairs as two arrays, plus the sorted term hashes."""
    words = Words.of(texts, LOWERCASE_NO_PUNCTUATION_TABLE)
    terms, term_indices = np.unique(
        hash_strings(words.distinct).view(np.int64), return_inverse=True
    )
    pairs, _ = count_unique(words.owners * len(terms) + term_indices[words.codes])
    return *np.divmod(pairs, len(terms)), terms


def _compute_fingerprints(
    shares: Sequence[float],
    n_texts: int,
    owners: np.ndarray,
    codes: np.ndarray,
    terms: np.ndarray,
    in_lexicon: np.ndarray,
) -> list[str]:
    codes = codes[in_lexicon]
    text_starts = np.searchsorted(owners[in_lexicon], np.arange(n_texts + 1))
    signatures = []
    for subset, share in enumerate(shares):
        members = np.flatnonzero(
            (
                combine_hashes(terms.view(np.uint64), subset) >> 11
                < round(share * 2**53)
            )[codes]
        )
        data, offsets = terms[codes[members]].astype(
            "<i8"
        ).tobytes(), 8 * np.searchsorted(members, text_starts)
        signatures.append(
            [
                xxhash.xxh3_64_hexdigest(data[a:b]) if a < b else ""
                for a, b in pairwise(offsets.tolist())
            ]
        )
    return list(map(SEPARATOR.join, zip(*signatures)))


def _fingerprint_with_join(
    docs: DataFrame, lexicon: Lexicon, texts: dict[str, str], fingerprint_fn
) -> DataFrame:
    def extract_terms(texts: pa.Array) -> Columns:
        owners, codes, terms = _distinct_terms(texts)
        return {
            "terms": build_list_array(
                np.bincount(owners, minlength=len(texts)), terms[codes]
            )
        }

    def fingerprint_batch(term_lists: pa.Array) -> pa.Array:
        term_hashes, in_lexicon = (
            field.to_numpy(zero_copy_only=False)
            for field in term_lists.flatten().flatten()
        )
        terms, codes = np.unique(term_hashes, return_inverse=True)
        owners = term_lists.value_parent_indices().to_numpy()
        return pa.array(
            fingerprint_fn(len(term_lists), owners, codes, terms, in_lexicon),
            pa.string(),
        )

    rows = result = spill(pack_rows(docs, number=monotonically_increasing_id()))
    lexicon_terms = lexicon.terms.withColumn("member", lit(True))
    for k, text in enumerate(texts.values()):
        doc_terms = apply_text_udf(
            extract_terms, "terms array<bigint>", col("row")[text]
        )["terms"]
        terms = spill(rows.select("number", explode(doc_terms).alias("term")))
        flagged_terms = salted_lookup(
            terms, lexicon_terms, "term", spread_by="number", how="left"
        )
        term_lists = sort_array(
            collect_list(struct("term", col("member").isNotNull()))
        ).alias(f"terms_{k}")
        result = result.join(
            flagged_terms.groupBy("number").agg(term_lists), "number", "left"
        )
    return unpack_rows(
        result,
        **{
            name: arrow_udf(fingerprint_batch, "string")(f"terms_{k}")
            for k, name in enumerate(texts)
        },
    )
