"""Web archive record formats: legacy ARC (versions 1 and 2) and WARC.

Both formats declare the length of each record, so content is never scanned for delimiters. Files
may be uncompressed or gzipped, either as a whole or per record.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

# ARC record header patterns by version. Old crawlers left spaces in URLs and content types.
_ARC_HEADER_PREFIX = (
    rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?) "
)
_ARC_HEADER_PATTERNS = {
    b"1": re.compile(_ARC_HEADER_PREFIX + rb"(?P<length>\d{1,18})\r?\n"),
    b"2": re.compile(
        _ARC_HEADER_PREFIX
        + rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+) "
        rb"(?P<file>\S+) (?P<length>\d{1,18})\r?\n"
    ),
}
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_MAX_HEADER_BYTES = 1 << 16
_READ_CHUNK_BYTES = 1 << 24
_GZIP_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record. ``offset`` is the byte offset of its header line in the uncompressed file."""

    offset: int
    url: str
    ip: str
    date: str
    content_type: str
    content: bytes
    truncated: bool

    @property
    def describes_file(self) -> bool:
        """Whether this is the version block at the start of an ARC file."""
        return self.url.startswith("filedesc:")

    @property
    def timestamp(self) -> str:
        """The date in WARC format. Short dates are zero-padded; invalid dates become the epoch."""
        digits = self.date.ljust(14, "0")
        try:
            return (
                datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}").isoformat() + "Z"
            )
        except ValueError:
            return "1970-01-01T00:00:00Z"


def iter_arc_records(data: bytes) -> Iterator[ArcRecord | None]:
    """Yield the records of an ARC file, with None for each corrupt section.

    Parsing resumes at the next valid header line, but stops on a decompression error.
    """
    stream = _open_archive(data)
    header_pattern = _ARC_HEADER_PATTERNS[b"1"]
    in_sync = True
    try:
        while line := stream.readline(_MAX_HEADER_BYTES):
            if line.isspace():
                continue
            if not (
                fields := header_pattern.fullmatch(line) or _match_version_line(line)
            ):
                if in_sync:
                    yield None
                in_sync = False
                continue
            offset, length, in_sync = (
                stream.tell() - len(line),
                int(fields["length"]),
                True,
            )
            content = _read(stream, length)
            decoded_fields = [
                _text(fields[name]) for name in ("url", "ip", "date", "content_type")
            ]
            record = ArcRecord(offset, *decoded_fields, content, len(content) < length)
            if record.describes_file:
                header_pattern = _ARC_HEADER_PATTERNS.get(content[:1], header_pattern)
            yield record
    except _GZIP_ERRORS:
        yield None


def iter_warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes] | None]:
    """Yield ``(headers, block)`` for each WARC record. On corrupt input, yield None and stop."""
    stream = _open_archive(data)
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            headers = parse_headers(
                b"\n".join(iter(lambda: stream.readline().rstrip(), b""))
            )
            length = headers.get("content-length", "")
            has_valid_header = line.startswith(b"WARC/") and re.fullmatch(
                "[0-9]{1,18}", length
            )
            if not has_valid_header or len(block := _read(stream, int(length))) < int(
                length
            ):
                yield None
                return
            yield headers, block
    except _GZIP_ERRORS:
        yield None


def build_warc_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, omitting headers whose value is empty or None."""
    lines = [
        f"{name}: {' '.join(value.splitlines())}"
        for name, value in headers.items()
        if value
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    return header_text.encode() + block + b"\r\n\r\n"


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its headers (including the trailing blank line) and payload.

    Non-HTTP content is returned entirely as payload.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _END_OF_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse ``Name: value`` lines into a dict keyed by lowercase header name."""
    lines = re.sub(r"\r?\n[ \t]+", " ", _text(raw_headers)).split("\n")
    fields = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


def _match_version_line(line: bytes) -> re.Match | None:
    """Match a ``filedesc:`` header line of either ARC version.

    Files of different versions may be concatenated; the version 1 pattern matches both.
    """
    return (
        _ARC_HEADER_PATTERNS[b"1"].fullmatch(line)
        if line.startswith(b"filedesc:")
        else None
    )


def _open_archive(data: bytes) -> BinaryIO:
    stream = io.BytesIO(data)
    return gzip.GzipFile(fileobj=stream) if data.startswith(b"\x1f\x8b") else stream


def _read(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, to avoid over-allocating if the length is corrupt."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _text(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode("latin-1")
