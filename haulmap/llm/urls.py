"""Allowing or blocking URLs by rules and, where no rule fits, by a learned model. All in built-in expressions."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    pmod,
    regexp_extract,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from haulmap.functions.values import array_literal, let
from haulmap.llm.quasi_newton import minimise
from haulmap.llm.texts import sanitize_text, with_struct_fields
from haulmap.runtime.scratch import materialize_and_count

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
N_GRAM_SIZES = (3, 4, 5)
N_BUCKETS = 1 << 14


class UrlRule(NamedTuple):
    """A verdict for a host and its subdomains, on the paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column | str) -> Column:
    """A struct of ``host``, in lower case, and ``path``. Both are empty if ``url`` is null or has no ``://``."""
    host, path = (
        regexp_extract(sanitize_text(url), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return struct(ascii_lower(host).alias("host"), path.alias("path"))


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on the character n-grams of host and path: a weight per bucket, and last the bias."""

    weights: tuple[float, ...]

    def with_verdicts(
        self,
        pages: DataFrame,
        url: str = "url",
        rules: Sequence[UrlRule] = (),
        threshold: float = 0.5,
    ) -> DataFrame:
        """Add ``host``, ``path``, ``block_score``, ``rule`` and ``verdict``.

        Of the rules that fit, the longest decides; ties go to the longer host, and then to ``block``. Without
        one, ``rule`` is null and a URL is blocked if its score is above ``threshold``. A null or malformed
        URL is scored by its empty host and path.
        """
        parts = with_struct_fields(pages, parse_host_and_path(url))
        scored = with_struct_fields(
            parts, struct(let(_ngram_buckets(), self._block_score).alias("block_score"))
        )
        learned = when(col("block_score") > threshold, "block").otherwise("allow")
        ranked = sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        )[::-1]
        decisions = [
            when(
                _matches_rule(rule),
                _decision_struct(rule.host + rule.path, lit(rule.verdict)),
            )
            for rule in ranked
        ]
        return with_struct_fields(
            scored, coalesce(*decisions, _decision_struct(None, learned))
        )

    def _block_score(self, buckets: Column) -> Column:
        return 1 / (1 + exp(-self._log_odds(buckets)))

    def _log_odds(self, buckets: Column) -> Column:
        weights = expr(
            array_literal((weight or 0 for weight in self.weights), "double")
        )
        total = aggregate(
            buckets, lit(0.0), lambda total, bucket: total + get(weights, bucket)
        )
        return self.weights[-1] + total * _feature_value(buckets)


def fit_url_model(
    labelled: DataFrame,
    url: str = "url",
    blocked: str = "blocked",
    l2: float = 1e-4,
    tolerance: float = 1e-7,
) -> UrlModel:
    """Fit on all rows of ``labelled``, until the gradient is shorter than ``tolerance``; a step is one aggregation.

    The mean log loss plus ``l2`` times half the squared weights has one minimum, and the weights end within
    ``tolerance / l2`` of it. Rows whose boolean ``blocked`` is null are ignored, and repeated rows count repeatedly.
    Without any row every score is one half.
    """
    parts = labelled.select(
        inline(array(parse_host_and_path(url))), col(blocked).cast("int").alias("label")
    )
    examples, n_examples = materialize_and_count(
        parts.where("label IS NOT NULL").select(
            _ngram_buckets().alias("buckets"), "label"
        )
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        odds = UrlModel(tuple(weights.tolist()))._log_odds(col("buckets"))
        buckets = col("buckets")
        judged = examples.select(
            "*", odds.alias("odds"), _feature_value(buckets).alias("value")
        )
        # The bias and the loss are summed as two further buckets.
        terms = judged.withColumn(
            "bucket", explode(concat(buckets, lit([N_BUCKETS, N_BUCKETS + 1])))
        )
        slope = f"(1 / (1 + exp(-odds)) - label) * if(bucket < {N_BUCKETS}, value, 1)"
        loss = "greatest(odds, 0) - label * odds + log1p(exp(-abs(odds)))"
        sums = dict(
            terms.groupBy("bucket")
            .agg(expr(f"sum(if(bucket > {N_BUCKETS}, {loss}, {slope}))"))
            .collect()
        )
        means = np.array(
            [sums.get(bucket, 0) for bucket in range(N_BUCKETS + 2)]
        ) / max(n_examples, 1)
        return means[-1] + l2 * (weights @ weights) / 2, means[:-1] + l2 * weights

    return UrlModel(
        tuple(minimise(loss_and_gradient, np.zeros(N_BUCKETS + 1), tolerance).tolist())
    )


def _ngram_buckets() -> Column:
    """The bucket of each n-gram of the columns ``host`` and ``path``, whose two ends are marked."""

    def of_size(characters: Column, part: str, size: int) -> Column:
        starts = sequence(lit(1), greatest(F.size(characters) - size + 1, lit(1)))
        return transform(
            starts,
            lambda at: pmod(
                F.hash(lit(part), F.slice(characters, at, size)), N_BUCKETS
            ),
        )

    def of_part(part: str) -> Column:
        characters = split(concat(lit(" "), part, lit(" ")), "")
        return let(
            characters,
            lambda bound: concat(
                *(of_size(bound, part, size) for size in N_GRAM_SIZES)
            ),
        )

    return concat(of_part("host"), of_part("path"))


def _feature_value(buckets: Column) -> Column:
    """What each n-gram counts, so that long and short URLs have vectors of about the same length."""
    return 1 / sqrt(F.size(buckets))


def _matches_rule(rule: UrlRule) -> Column:
    return concat(lit("."), "host").endswith(f".{rule.host}") & col("path").startswith(
        rule.path
    )


def _decision_struct(rule: str | None, verdict: Column) -> Column:
    return struct(lit(rule).cast("string").alias("rule"), verdict.alias("verdict"))
