"""Tests for revisit resolution using synthetic WARC records."""

import gzip
import random
from datetime import UTC, datetime
from itertools import accumulate

from haulmap.llm.archives import parse_warc_records
from haulmap.llm.revisits import canonical_url, resolve_revisits
from tests.llm.samples import with_conflicting_columns
from tests.support.compare import rows
from tests.support.inputs import create_df

RECORD_SCHEMA = """record_id string, warc_type string, target_uri string, warc_date timestamp, profile string,
             truncated string, http_head string, payload binary"""
NOT_MODIFIED = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def to_utc_datetime(timestamp):
    return None if timestamp is None else datetime.fromtimestamp(timestamp, UTC)


def response(
    record_id, url, timestamp, *headers, status=200, truncated=None, payload=b""
):
    http_head = "\r\n".join([f"HTTP/1.1 {status} Whatever", *headers])
    return (
        record_id,
        "response",
        url,
        to_utc_datetime(timestamp),
        None,
        truncated,
        http_head,
        payload or (record_id or "").encode(),
    )


def revisit(record_id, url, timestamp, *headers, profile=NOT_MODIFIED):
    return (
        record_id,
        "revisit",
        url,
        to_utc_datetime(timestamp),
        profile,
        None,
        "\r\n".join(["HTTP/1.1 304 Not Modified", *headers]),
    )


def test_canonical_urls(spark):
    expected = {
        "HTTP://User@Example.COM:80?b=2&utm_source=x&a=1#top": "http://example.com/?a=1&b=2",
        "<https://example.com:443/A/b>": "https://example.com/A/b",
        "https://[::1]:8443/?utm_medium=y": "https://[::1]:8443/",
        **{
            f"http://a/{path}": "http://a/~u/x"
            for path in ("~u/x", "%7Eu/x", "%7eu/./x", "~u/y/../x")
        },
        "http://a/../b//c/%2e%2E": "http://a/b//",
        "http://a/.well/%2f%c3%a9%zz%?%61=%3d": "http://a/.well/%2F%C3%A9%zz%?a=%3D",
        "example.com/page": None,
        "": None,
        None: None,
    }
    urls_df = create_df(spark, [(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == expected


def test_revisit_resolves_to_latest_prior_full_response_when_validators_match(spark):
    a, b, c, d = (f"http://example.com/{name}" for name in "abcd")
    records = [
        response("a1", a, 10, 'ETag: "1"', "Last-Modified: May"),
        response("a2", a, 20, 'ETag: "2"'),
        response("a3", a, 20, 'ETag: "3"'),
        response("a3", a, 20, 'ETag: "3"'),
        response("error", a, 30, status=404),
        response("cut", a, 31, truncated="length"),
        response("undated", a, None),
        response("b1", b, 10, 'ETag: W/"1"'),
        response(None, c, 10, payload=b"c" * 3_000_000),
        revisit("other kind", a, 15, profile="identical-payload-digest"),
        (None,),
    ]
    expected = [
        (revisit("early", a, 10, 'ETag: "1"'), "no_earlier_response", None),
        (
            revisit("respelled", "HTTP://EXAMPLE.com:80/a#x", 11, 'etag:"1"'),
            "resolved",
            "a1",
        ),
        (revisit("weak", a, 12, 'ETag: W/"1"'), "resolved", "a1"),
        (revisit("weak", a, 12, 'ETag: W/"1"'), "resolved", "a1"),
        (revisit("by time", a, 13, "Last-Modified: May"), "resolved", "a1"),
        (
            revisit("other time", a, 14, "Last-Modified: June"),
            "validator_mismatch",
            "a1",
        ),
        (
            revisit("tag first", a, 15, 'ETag: "9"', "Last-Modified: May"),
            "validator_mismatch",
            "a1",
        ),
        (revisit("bare", a, 16), "unvalidated", "a1"),
        (revisit("tie", a, 40, 'ETag: "3"'), "resolved", "a3"),
        (revisit("stale", a, 41, 'ETag: "1"'), "validator_mismatch", "a3"),
        (revisit("strong", b, 11, 'ETag: "1"'), "validator_mismatch", "b1"),
        (revisit(None, c, 11)[:6], "resolved", None),
        (revisit("unknown", d, 11), "no_earlier_response", None),
        (revisit("no url", None, 11), "unusable", None),
        (revisit("no date", a, None), "unusable", None),
    ]
    records_df = with_conflicting_columns(
        create_df(spark, records + [case[0] for case in expected], RECORD_SCHEMA),
        "url",
        "digest",
        "is_full",
    )
    actual = resolve_revisits(records_df).collect()
    assert sorted(
        ((row.record_id, row.outcome, row.refers_to) for row in actual), key=str
    ) == sorted(((record[0], *result) for record, *result in expected), key=str)
    for row in actual:
        assert row.payload == (
            (row.refers_to or "c" * 3_000_000).encode()
            if row.outcome == "resolved"
            else None
        )


def test_random_histories_match_reference_as_of_join(spark):
    rng = random.Random(4)
    history = []
    records = []
    expected = []
    for n in range(600):
        page, timestamp, is_response = (
            rng.choice([0, 0, rng.randrange(30)]),
            rng.randrange(90),
            n % 2 == 0,
        )
        header_choices = {
            "etag": ['"1"', '"2"', 'W/"1"'],
            "last-modified": ["May", "June"],
        }
        header_choices |= dict.fromkeys(["age", "server"], [str(n)])
        headers = {
            name: rng.choice(values)
            for name, values in header_choices.items()
            if rng.random() < 0.5
        }
        status, truncated = rng.choice([(200, None)] * 4 + [(404, None), (200, "time")])
        url = rng.choice(["http://a/{}", "HTTP://A:80/./{}#top"]).format(page)
        args = (f"{n:03}", url, timestamp, *map(": ".join, headers.items()))
        records.append(
            response(*args, status=status, truncated=truncated)
            if is_response
            else revisit(*args)
        )
        history.append(
            (
                timestamp,
                f"{n:03}",
                page,
                headers,
                is_response,
                (status, truncated) == (200, None),
            )
        )

    for timestamp, record_id, page, new_headers, _, _ in (
        event for event in history if not event[4]
    ):
        prior_responses = [
            event
            for event in history
            if event[0] < timestamp and event[2] == page and all(event[4:])
        ]
        _, source_id, _, old_headers, _, _ = max(prior_responses, default=[None] * 6)
        if old_headers is None:
            outcome = "no_earlier_response"
        elif shared := [
            validator
            for validator in ("etag", "last-modified")
            if validator in old_headers.keys() & new_headers
        ]:
            outcome = (
                "resolved"
                if new_headers[shared[0]]
                in (old_headers[shared[0]], f"W/{old_headers[shared[0]]}")
                else "validator_mismatch"
            )
        else:
            outcome = (
                "unvalidated"
                if {"etag", "last-modified"} & {*old_headers, *new_headers}
                else "resolved"
            )
        updates = {
            header: value for header, value in new_headers.items() if header != "server"
        }
        restored = (
            (old_headers | updates, source_id.encode())
            if outcome == "resolved"
            else ({}, None)
        )
        expected.append((record_id, outcome, source_id, *restored))
    resolved_df = resolve_revisits(create_df(spark, records, RECORD_SCHEMA))
    actual = rows(
        resolved_df, "record_id", "outcome", "refers_to", "headers", "payload"
    )
    assert [(*row[:3], dict(row[3] or []), row[4]) for row in actual] == expected


def test_only_permitted_headers_are_updated(spark):
    old_headers = (
        "Content-Length: 5",
        "Vary: a",
        "Vary: b",
        'ETag: "1"',
        "Link: one,\r\n two",
    )
    new_headers = (
        "Content-Length: 0",
        "VARY: c",
        'ETag: "1"',
        "Connection: close",
        "Date: 12:30",
    )
    records = [
        response("r", "http://a/", 1, *old_headers),
        revisit("v", "http://a/", 2, *new_headers),
    ]
    headers = resolve_revisits(create_df(spark, records, RECORD_SCHEMA)).first().headers
    assert headers == [
        ("content-length", "5"),
        ("link", "one, two"),
        ("vary", "c"),
        ("etag", '"1"'),
        ("date", "12:30"),
    ]


def test_resolves_skewed_url_across_multiple_tasks(spark, task_rows):
    task_rows(20)
    records = [
        response(f"r{timestamp}", "http://hot/", timestamp) for timestamp in (0, 250)
    ]
    records += [
        revisit(f"{timestamp:03}", "http://hot/", timestamp)
        for timestamp in range(1, 300)
    ]
    expected = [
        (f"{timestamp:03}", b"r250" if timestamp > 250 else b"r0")
        for timestamp in range(1, 300)
    ]
    assert (
        rows(
            resolve_revisits(create_df(spark, records, RECORD_SCHEMA)),
            "record_id",
            "payload",
        )
        == expected
    )


def serialise_warc_record(
    record_id, warc_type, url, date, profile, _, http_head, payload=b""
) -> bytes:
    block = http_head.encode() + b"\r\n\r\n" + payload
    fields = {
        "Record-ID": record_id,
        "Type": warc_type,
        "Target-URI": url,
        "Date": f"{date:%FT%TZ}",
        "Profile": profile,
    }
    lines = [
        "WARC/1.1",
        *(f"WARC-{field}: {value}" for field, value in fields.items() if value),
    ]
    lines += [
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def test_revisits_are_resolved_across_uncompressed_and_gzipped_files(spark, tmp_path):
    payload = b"\xff\r\n\r\nWARC/1.1\r\n" * 200_000
    original, *revisits = response("r", "http://a/", 1, payload=payload), *(
        revisit(n, "http://a/", 2) for n in "uvw"
    )
    (tmp_path / "first.warc").write_bytes(serialise_warc_record(*original))
    # Deliberately truncate the last record.
    (tmp_path / "later.warc.gz").write_bytes(
        b"".join(gzip.compress(serialise_warc_record(*record)) for record in revisits)[
            :-40
        ]
    )
    records_df = parse_warc_records(spark.read.format("binaryFile").load(str(tmp_path)))
    assert rows(resolve_revisits(records_df), "record_id", "payload") == [
        ("u", payload),
        ("v", payload),
    ]
    assert records_df.where("warc_type = 'damaged'").count() == 1
    assert (
        parse_warc_records(
            create_df(spark, [(None,), (b"",)], "content binary")
        ).collect()
        == []
    )


def test_corrupt_record_is_isolated_and_reported_by_file_and_offset(spark):
    uncompressed = [
        serialise_warc_record(*response(f"{n:02}", "http://a/", n, payload=b"x" * 50))
        for n in range(100)
    ]
    compressed = list(map(gzip.compress, uncompressed))
    files = {}
    # All corruption cases are synthetic.
    for length in (b"9", b"90", b"9999", b"999999", b"many"):
        malformed = uncompressed[2].replace(b"Length: 75", b"Length: " + length)
        files |= {
            f"plain {length}": (uncompressed, 2, malformed),
            f"packed {length}": (compressed, 2, gzip.compress(malformed)),
        }
    files |= {
        "cut": (compressed, 2, compressed[2][:-30]),
        "checksum": (compressed, 2, compressed[2][:-8] + bytes(8)),
    }
    files |= {
        "no magic": (compressed, 0, compressed[0][1:]),
        "no version": (uncompressed, 0, uncompressed[0][1:]),
        "end": (uncompressed, 99, b"WA"),
    }
    file_rows, expected = [], []
    for name, (parts, corrupt_index, corrupt_record) in files.items():
        parts = [*parts[:corrupt_index], corrupt_record, *parts[corrupt_index + 1 :]]
        file_rows.append((name, b"".join(parts)))
        offsets = enumerate(accumulate(map(len, parts[:-1]), initial=0))
        expected += [
            (
                name,
                offset,
                *(("damaged", None) if n == corrupt_index else ("response", b"x" * 50)),
            )
            for n, offset in offsets
        ]
    records_df = parse_warc_records(
        create_df(spark, file_rows, "path string, content binary")
    )
    assert rows(records_df, "file", "offset", "warc_type", "payload") == sorted(
        expected
    )


def test_parses_lf_line_endings_and_records_spanning_gzip_members(spark):
    block = b"HTTP/1.1 200 OK\nAge: 1\n\nfirst\r\n\r\nsecond"
    lf_archive = (
        b"WARC/1.0\nContent-Type: application/http\nContent-Length: %d\n\n%b\n\n"
        % (len(block), block)
        * 2
    )
    multi_member = b"".join(
        gzip.compress(lf_archive[offset : offset + 7])
        for offset in range(0, len(lf_archive), 7)
    )
    records_df = parse_warc_records(
        create_df(
            spark,
            [(lf_archive,), (gzip.compress(lf_archive),), (multi_member,)],
            "content binary",
        )
    )
    assert (
        rows(records_df, "http_head", "payload")
        == [("HTTP/1.1 200 OK\nAge: 1", b"first\r\n\r\nsecond")] * 6
    )


def test_empty_archive_returns_no_rows(spark):
    assert resolve_revisits(create_df(spark, [], RECORD_SCHEMA)).collect() == []
