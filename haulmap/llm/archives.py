"""Parse WARC files into the records DataFrame expected by ``resolve_revisits``."""

import re
import zlib
from collections import deque
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from haulmap.llm.texts import SLICE_BYTES
from haulmap.runtime.columns import Columns
from haulmap.runtime.tasks import map_batches

# Maps output columns to the WARC header fields they are read from.
HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "target_uri": "warc-target-uri",
    "warc_date": "warc-date",
    "profile": "warc-profile",
    "truncated": "warc-truncated",
}
COLUMNS = dict.fromkeys([*HEADER_FIELDS, "http_head", "file"], "string") | {
    "offset": "bigint",
    "payload": "binary",
}

# Markers for the start of a gzip member, the start of a record, the end of a header and the end of a record.
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
RECORD_START = re.compile(rb"WARC/\d\.\d\d?\r?\n")
BLANK_LINE = re.compile(rb"\n\r?\n")
RECORD_END = re.compile(rb"(\r?\n){2}|[\r\n]*\Z")
NOT_BLANK = re.compile(rb"\S")
MAX_MARKER_BYTES = 16
COMPRESSED_CHUNK_BYTES = 1 << 14


def parse_warc_records(
    archives: DataFrame, content: str = "content", path: str = "path"
) -> DataFrame:
    """Parse plain or gzipped WARC files from the ``binaryFile`` source into one row of ``COLUMNS`` per record.

    ``file`` is copied from the ``path`` column, if present, and ``offset`` is the start of the record or its gzip
    member. Files are decompressed record by record; null or empty files produce no rows. Each corrupt section produces
    one row with ``warc_type`` set to ``damaged``, and parsing resumes at the next record or member. Bare LF line
    endings are accepted. Unparseable dates become null.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, n_bytes = [], 0
        for file_path, data in (
            pair for batch in batches for pair in zip(batch[0].to_pylist(), batch[1])
        ):
            for record in _iter_file_records(memoryview(data.as_buffer())):
                buffer.append(record | {"file": file_path})
                n_bytes += record.get("size", 0)
                if n_bytes > SLICE_BYTES:
                    yield {
                        column: [row.get(column) for row in buffer]
                        for column in COLUMNS
                    }
                    buffer, n_bytes = [], 0
        yield {column: [row.get(column) for row in buffer] for column in COLUMNS}

    path_col = (col(path) if path in archives.columns else lit(None)).cast("string")
    files = archives.where(col(content).isNotNull()).select(
        path_col.alias("name"), col(content).alias("content")
    )
    records = map_batches(
        files, parse_batches, ", ".join(map(" ".join, COLUMNS.items()))
    )
    return records.withColumn("warc_date", col("warc_date").try_cast("timestamp"))


class _ArchiveStream:
    """A buffered reader that starts at ``offset`` in a file and decompresses lazily.

    Attributes:
        held: the buffer of bytes that have been read but not yet dropped.
        broken_at: the offset of the truncated or corrupt gzip member that ended the stream, if any.
    """

    def __init__(self, content: memoryview, offset: int, is_gzipped: bool):
        self.held = bytearray()
        self.broken_at = None
        self._is_gzipped = is_gzipped
        self._n_dropped = 0
        self._members = deque([(0, offset)])
        raw_chunks = (
            content[start : start + SLICE_BYTES]
            for start in range(offset, len(content), SLICE_BYTES)
        )
        self._chunks = self._inflated(content, offset) if is_gzipped else raw_chunks

    @property
    def offset(self) -> int:
        """The file offset of the first buffered byte, or of the gzip member containing it."""
        while len(self._members) > 1 and self._members[1][0] <= self._n_dropped:
            self._members.popleft()
        return self._members[0][1] if self._is_gzipped else self._n_dropped

    def hold(self, n_bytes: int) -> bool:
        """Fill the buffer to at least ``n_bytes``; return False if the stream ends first."""
        while (
            len(self.held) < n_bytes and (chunk := next(self._chunks, None)) is not None
        ):
            self.held += chunk
        return len(self.held) >= n_bytes

    def drop(self, n_bytes: int) -> None:
        del self.held[:n_bytes]
        self._n_dropped += n_bytes

    def find(self, pattern: re.Pattern, start: int = 0) -> tuple[int, int] | None:
        """Return the buffer span of the next ``pattern`` match, reading more as needed, or None if there is none."""
        while not (match := pattern.search(self.held, start)):
            start = max(start, len(self.held) - MAX_MARKER_BYTES)
            if not self.hold(len(self.held) + 1):
                return None
        return match.span()

    def _inflated(self, content: memoryview, offset: int) -> Iterator[bytes]:
        while offset < len(content):
            decompressor = zlib.decompressobj(wbits=31)
            member_start = offset
            self._members.append((self._n_dropped + len(self.held), member_start))
            with suppress(zlib.error):
                while not decompressor.eof and len(
                    chunk := content[offset : offset + COMPRESSED_CHUNK_BYTES]
                ):
                    yield decompressor.decompress(chunk)
                    offset += len(chunk) - len(decompressor.unused_data)
            if not decompressor.eof:
                self.broken_at = member_start
                return


def _iter_file_records(content: memoryview) -> Iterator[dict]:
    previous_damaged = False
    for offset, record in _scan_records(content):
        if record or not previous_damaged:
            yield (record or {"warc_type": "damaged"}) | {"offset": offset}
        previous_damaged = not record


def _scan_records(content: memoryview) -> Iterator[tuple[int, dict | None]]:
    """Yield ``(offset, record)`` for each expected record start; ``record`` is ``None`` if it cannot be parsed."""
    is_gzipped = bool(GZIP_MAGIC.match(content) or not RECORD_START.search(content))
    start = 0
    while True:
        stream = _ArchiveStream(content, start, is_gzipped)
        span = stream.find(NOT_BLANK)
        while span:
            stream.drop(span[0])
            yield stream.offset, (record := _parse_record(stream))
            span = (
                stream.find(NOT_BLANK, record["size"])
                if record
                else stream.find(RECORD_START, 1)
            )
        if stream.broken_at is None:
            return
        yield stream.broken_at, None
        if not (next_member := GZIP_MAGIC.search(content, stream.broken_at + 1)):
            return
        start = next_member.start()


def _parse_record(stream: _ArchiveStream) -> dict | None:
    """Return the record at the start of ``stream``, including its ``size``, or None if truncated or malformed."""
    if not (separator := stream.find(BLANK_LINE)) or not RECORD_START.match(
        stream.held
    ):
        return None
    lines = (
        line.partition(":")
        for line in stream.held[: separator[0]].decode(errors="replace").split("\n")
    )
    headers = {name.lower(): value.strip() for name, _, value in lines}
    if not re.fullmatch("[0-9]{1,18}", length := headers.get("content-length", "")):
        return None
    stream.hold((end := separator[1] + int(length)) + len(b"\r\n\r\n"))
    if len(stream.held) < end or not RECORD_END.match(stream.held, end):
        return None
    record = {column: headers.get(field) for column, field in HEADER_FIELDS.items()}
    start = separator[1]
    if headers.get("content-type", "").startswith("application/http"):
        start = (
            http_separator.end()
            if (http_separator := BLANK_LINE.search(stream.held, start, end))
            else end
        )
        record["http_head"] = (
            stream.held[separator[1] : start].rstrip(b"\r\n").decode("latin-1")
        )
    return record | {"payload": bytes(stream.held[start:end]), "size": end}
