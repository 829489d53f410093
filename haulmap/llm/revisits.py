"""Restore the content of "not modified" revisit records in a web archive.

When a server responds to a conditional request with 304, the WARC file stores only a revisit record. Its content
comes from the latest preceding full response for the same resource, provided their validators match
(RFC 9111, section 4.3.4), with some of that response's headers updated from the revisit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    nullif,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
)

from haulmap.functions.values import let
from haulmap.llm.sieve import Sieve
from haulmap.llm.texts import sanitize_text, with_struct_fields
from haulmap.llm.urls import ascii_lower
from haulmap.operators.lookup import Salting
from haulmap.operators.ordered import OrderedGroups
from haulmap.runtime.scratch import spill

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers a 304 response may update. Excludes hop-by-hop headers and those that describe the stored bytes.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
# Captures scheme, host, port, path and query. Userinfo and fragment are accepted but not captured.
URL_PARTS = r"^[\s<]*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s>]+)(?::(\d*))?([^?#>]*)\??([^#>]*)"
TRACKING_PARAMETER = r"(?i)^(utm_\w+|fbclid|gclid)(=|$)"
ESCAPE = "%[0-9A-Fa-f]{2}"
# Percent-encoded letters, digits and - . _ ~
UNRESERVED_ESCAPE = "%(2[DE]|3[0-9]|[46][1-9A-F]|5[0-9AF]|7[0-9AE])"


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it is invalid.

    Lowercases the scheme and host, replaces an empty path with ``/``, and sorts query parameters. Removes userinfo,
    default ports, fragments and tracking parameters. Percent-encoding and dot segments are normalised per RFC 3986.
    """
    scheme, host, port, path, query = (
        regexp_extract(rtrim(url), URL_PARTS, group) for group in range(1, 6)
    )
    path = let(let(path, _normalize_percent_encoding), _remove_dot_segments)
    query = let(query, _normalize_percent_encoding)
    scheme = ascii_lower(scheme)
    port = when(~concat(scheme, port).isin("http80", "https443"), nullif(port, lit("")))
    parameters = F.filter(
        split(query, "&"), lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER)
    )
    query = array_join(sort_array(parameters), "&")
    base_url = concat(scheme, lit("://"), concat_ws(":", ascii_lower(host), port), path)
    return when(
        host != "",
        concat_ws("?", base_url, let(query, lambda value: when(value != "", value))),
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_chunk(chunk: Column) -> Column:
        escape = upper(substring(chunk, 1, 3))
        decoded = when(
            escape.rlike(UNRESERVED_ESCAPE),
            unhex(substring(chunk, 2, 2)).cast("string"),
        )
        return when(
            chunk.rlike(f"^{ESCAPE}"), overlay(chunk, decoded.otherwise(escape), 1, 3)
        ).otherwise(chunk)

    chunks = transform(split(text, f"(?={ESCAPE})"), normalize_chunk)
    return when(text.contains("%"), array_join(chunks, "")).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments in an absolute path. A path ending in either gets a trailing slash."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"/\.\.?$", "$0/"), "/")
    resolved = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(path == "", "/").when(path.contains("/."), resolved).otherwise(path)


def parse_headers(http_head: Column | str) -> Column:
    """Parse each header after the status line into a lowercase ``name`` and a ``value``, joining folded lines."""
    unfolded = regexp_replace(sanitize_text(http_head), r"\r?\n[ \t]+", " ")

    def parse_line(line: Column) -> Column:
        name, value = (get(split(line, ":", 2), k) for k in (0, 1))
        return struct(
            ascii_lower(name).alias("name"), btrim(value, lit(" \t")).alias("value")
        )

    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^\s:]+:[^\r\n]*)"), 1), parse_line
    )


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per "not modified" revisit in ``records``, including duplicates.

    ``records`` must have ``record_id, warc_type, target_uri, warc_date, profile, truncated, http_head, payload``;
    other columns are not read. A full response has status 200, a payload, a date, and a null ``truncated``.
    Only strictly earlier responses are matched, and timestamp ties are broken by the greatest ``record_id``.

    The result has ``record_id, url, warc_date, outcome``, the ``refers_to`` and ``refers_to_date`` of the
    response, and, where the outcome is ``resolved``, the merged ``headers`` and the ``payload``. Other outcomes
    are ``unusable`` (invalid URL or missing date), ``no_earlier_response``, ``validator_mismatch``, and
    ``unvalidated`` (at least one record has a validator, but the two share no validator type).
    """
    is_revisit = (col("warc_type") == "revisit") & col("profile").endswith(
        NOT_MODIFIED_PROFILE
    )
    is_full = (col("warc_type") == "response") & col("http_head").rlike(
        r"^HTTP/\S+ +200\b"
    )
    is_full &= col("payload").isNotNull() & col("truncated").isNull()
    digest = unhex(sha2("payload", 256)).alias("digest")

    # Exclude payloads from the as-of join, then look up only the required ones by digest.
    url = canonical_url("target_uri").alias("url")
    captures = records.where(is_revisit | is_full).withColumn(
        "is_full", col("warc_type") == "response"
    )
    captures = spill(
        captures.select("record_id", url, "warc_date", "is_full", "http_head", digest)
    )
    validated = spill(
        _validate_revisits(_with_latest_response(captures), permitted_headers)
    )

    salting = Salting.of(validated, "digest")
    payloads = with_struct_fields(
        records.where(is_full).select("payload"), struct(digest)
    )
    payloads = Sieve.of(validated, "digest").caught(payloads)
    payloads = salting.repeat(payloads).dropDuplicates(["digest", "_salt"])
    revisits = salting.deal(validated, struct("record_id", "warc_date"))
    return revisits.join(payloads, ["digest", "_salt"], "left").drop("digest", "_salt")


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """Return the revisits with a ``stored`` struct holding the latest preceding full response for the same URL."""
    is_valid = col("url").isNotNull() & col("warc_date").isNotNull()
    order_cols = ["warc_date", "is_full", "record_id", "digest", "http_head"]
    captures_by_url = OrderedGroups.of(captures.where(is_valid), ["url"], order_cols)
    matched = captures_by_url.with_latest(
        "stored", when(col("is_full"), struct(*order_cols))
    ).rows
    return matched.unionByName(
        captures.where(~is_valid), allowMissingColumns=True
    ).where("NOT is_full")


def _validate_revisits(
    revisits: DataFrame, permitted_headers: Sequence[str]
) -> DataFrame:
    parsed = struct(
        parse_headers("http_head").alias("new"),
        parse_headers("stored.http_head").alias("old"),
    )
    new_headers = col("new")
    old_headers = col("old")
    outcome = (
        when(col("url").isNull() | col("warc_date").isNull(), "unusable")
        .when(col("stored").isNull(), "no_earlier_response")
        .otherwise(_compare_validators(new_headers, old_headers))
    )
    updates = F.filter(
        new_headers,
        lambda header: header["name"].isin(
            [name.lower() for name in permitted_headers]
        ),
    )
    merged = concat(
        F.filter(
            old_headers, lambda header: ~array_contains(updates["name"], header["name"])
        ),
        updates,
    )
    is_resolved = col("outcome") == "resolved"
    return with_struct_fields(
        with_struct_fields(revisits, parsed), struct(outcome.alias("outcome"))
    ).select(
        "record_id",
        "url",
        "warc_date",
        "outcome",
        col("stored.record_id").alias("refers_to"),
        col("stored.warc_date").alias("refers_to_date"),
        when(is_resolved, merged).alias("headers"),
        when(is_resolved, col("stored.digest")).alias("digest"),
    )


def _compare_validators(new_headers: Column, old_headers: Column) -> Column:
    """Compare ETags if both sides have one, otherwise fall back to Last-Modified.

    A strong ETag in the revisit requires the same strong ETag in the response; a weak one matches either form.
    """

    def get_header(headers: Column, name: str) -> Column:
        return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]

    new_etag = get_header(new_headers, "etag")
    old_etag = get_header(old_headers, "etag")
    new_modified = get_header(new_headers, "last-modified")
    old_modified = get_header(old_headers, "last-modified")
    is_match = coalesce(
        (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag)),
        new_modified == old_modified,
    )
    no_validators = coalesce(new_etag, old_etag, new_modified, old_modified).isNull()
    return (
        when(is_match | no_validators, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("unvalidated")
    )
