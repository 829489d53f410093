"""Finding and redacting credentials, by known shapes and by entropy. Everything is a built-in expression."""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    char,
    coalesce,
    col,
    concat,
    flatten,
    get,
    instr,
    least,
    length,
    lit,
    make_valid_utf8,
    overlay,
    regexp_extract,
    repeat,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from haulmap.functions.values import let
from haulmap.llm.spans import match_spans, replace_spans
from haulmap.llm.texts import pack_rows, unpack_rows, sanitize_text, with_struct_fields

# The known shapes: a value assigned to a telling name, a cloud access key, and a long hexadecimal number.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_KEY = "[0-9a-f]{24,}"
PATTERN_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_VALUE_LENGTH = 6

# Strings that look random and are harmless. Each pattern must match a whole candidate.
ALLOW_LIST = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"[0-9+/_-]+",  # numbers and dates
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[0-9]*+[+/_-][0-9]*+)++[0-9]{0,4}",  # words, identifiers and paths
    r"sha(1|256|384|512)-.*",  # integrity hashes
)
# Samples and alphabets. They excuse only their own part of a candidate, between slashes.
PLACEHOLDER_PATTERN = "(?i)example|placeholder|abcdefgh|01234567|12345678"

# Sums of c * log2(c) are kept as whole multiples of this, so that adding and removing a term cancel exactly.
UNIT = 2.0**-32


class CharacterClass(NamedTuple):
    """A run of ``alphabet`` is a secret if some ``window`` characters of it have ``min_bits`` of entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.9
    ),
    CharacterClass("entropy_base36", string.ascii_lowercase + string.digits, 24, 3.8),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.75),
)


def with_secrets(
    docs: DataFrame,
    text: str = "text",
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: an array of ``kind, start, end``, ordered by start and then by kind as listed here.

    The kinds are ``SHAPES`` and those of ``classes``. Spans of different kinds may overlap. A candidate for
    the entropy test is a longest run of characters of any class; ``allow_list`` suppresses whole candidates and
    runs, and ``SAMPLE_MARKS`` parts of them, but never a known shape. A null or empty text has an empty array.
    """
    body = sanitize_text(text)
    kinds = [*PATTERN_KINDS, *(members.kind for members in classes)]

    def found(body: Column) -> Column:
        assigned = F.filter(
            match_spans(body, ASSIGNMENT),
            lambda span: length(regexp_extract(span["value"], ASSIGNMENT, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH,
        )
        shaped = (assigned, match_spans(body, ACCESS_KEY), match_spans(body, HEX_KEY))
        random = [_find_high_entropy_runs(body, classes, allow_list)] if classes else []
        return concat(
            *(_tag_spans_with_rank(spans, rank) for rank, spans in enumerate(shaped)),
            *random,
        )

    def named(span: Column) -> Column:
        kind = get(lit(kinds), span["rank"])
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return with_struct_fields(
        docs, struct(transform(sort_array(let(body, found)), named).alias("secrets"))
    )


def redact_secrets(
    docs: DataFrame, text: str = "text", marker: str = "[SECRET]", **rules
) -> DataFrame:
    """``docs`` with ``marker`` in place of what ``with_secrets`` finds. Other texts, null too, stay as they are."""
    scanned = with_secrets(pack_rows(docs, text=make_valid_utf8(text)), **rules)
    return unpack_rows(
        scanned, **{text: replace_spans(col("text"), col("secrets"), marker)}
    )


def peak_entropy(
    run: Column, members: CharacterClass, enough: float = math.inf
) -> Column:
    """The highest Shannon entropy, in bits, of any window of a run that is at least one window long.

    With counts c the entropy is log2(window) - sum(c * log2(c)) / window. A step changes two counts, and
    so two terms of that sum. The scan rests from the first window on that has ``enough``.
    """
    if not 0 < members.window < 128:
        raise ValueError(f"a window holds 1 to 127 characters, not {members.window}")
    weights = [
        round(count * math.log2(count or 1) / UNIT)
        for count in range(members.window + 1)
    ]
    gains = array(
        *(lit(more - less).cast("bigint") for less, more in zip(weights, weights[1:]))
    )

    def bits(total: Column) -> Column:
        return math.log2(members.window) - total * UNIT / members.window

    def state(counts: Column, total: Column, lowest: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), lowest.alias("lowest")
        )

    # The counts are bytes, so that changing one is a copy of memory and no loop over the alphabet.
    def count_of(counts: Column, symbol: Column) -> Column:
        return F.ascii(substring(counts, symbol, 1).cast("string"))

    def with_count(counts: Column, symbol: Column, count: Column) -> Column:
        return overlay(counts, char(count).cast("binary"), symbol)

    def slide(symbols: Column) -> Column:
        def step(before: Column, i: Column) -> Column:
            counts = before["counts"]
            entering = get(symbols, i)
            leaving = get(symbols, i - members.window)
            n_left = count_of(counts, leaving) - 1
            n_met = count_of(counts, entering) - entering.eqNullSafe(leaving).cast(
                "int"
            )
            total = (
                before["total"]
                - coalesce(get(gains, n_left), lit(0))
                + get(gains, n_met)
            )
            counts = with_count(
                coalesce(with_count(counts, leaving, n_left), counts),
                entering,
                n_met + 1,
            )
            after = state(
                counts,
                total,
                least(before["lowest"], when(i >= members.window - 1, total)),
            )
            return when(bits(before["lowest"]) >= enough, before).otherwise(after)

        empty = state(
            lit(bytes(len(members.alphabet))),
            lit(0).cast("bigint"),
            lit(None).cast("bigint"),
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1),
            empty,
            step,
            lambda last: last["lowest"],
        )

    symbols = transform(
        split(run, ""), lambda character: instr(lit(members.alphabet), character)
    )
    return bits(let(symbols, slide))


def _find_high_entropy_runs(
    body: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """``start, rank, end`` of the runs of each class, within candidates, that reach the class's entropy."""
    alphabet = "".join(members.alphabet for members in classes)
    candidates = match_spans(
        body, _run_pattern(alphabet, min(members.window for members in classes))
    )
    allowed = "|".join(f"^(?:{pattern})$" for pattern in allow_list) or "(?!)"

    def suspects(spans: Column) -> Column:
        return F.filter(spans, lambda span: ~span["value"].rlike(allowed))

    def without_samples(candidate: Column) -> Column:
        def blanked(part: Column) -> Column:
            return when(
                part.rlike(PLACEHOLDER_PATTERN), repeat(lit(" "), length(part))
            ).otherwise(part)

        return candidate.withField(
            "value", array_join(transform(split(candidate["value"], "/"), blanked), "/")
        )

    def of_class(candidate: Column, rank: int, members: CharacterClass) -> Column:
        runs = suspects(
            match_spans(
                candidate["value"], _run_pattern(members.alphabet, members.window)
            )
        )
        random = F.filter(
            runs,
            lambda run: peak_entropy(run["value"], members, members.min_bits)
            >= members.min_bits,
        )
        return _tag_spans_with_rank(random, rank, candidate["start"])

    def of_all_classes(candidate: Column) -> Column:
        return concat(
            *(
                of_class(candidate, *ranked)
                for ranked in enumerate(classes, len(PATTERN_KINDS))
            )
        )

    return flatten(
        transform(transform(suspects(candidates), without_samples), of_all_classes)
    )


def _run_pattern(alphabet: str, shortest: int) -> str:
    member = (
        "["
        + "".join(f"\\x{{{ord(character):x}}}" for character in sorted(set(alphabet)))
        + "]"
    )
    return f"(?<!{member}){member}{{{shortest},}}"


def _tag_spans_with_rank(spans: Column, rank: int, shift: Column | int = 0) -> Column:
    def shifted(span: Column) -> Column:
        start = span["start"] + shift
        end = span["end"] + shift
        return struct(start.alias("start"), lit(rank).alias("rank"), end.alias("end"))

    return transform(spans, shifted)
