"""Parse and serialise WARC 1.1 records and their HTTP messages: framing, segmentation and chunked transfer encoding."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

_LINE_END = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_HEADER_LINE_BYTES = 1 << 24
_MAX_BLOCK_BYTES = (1 << 31) - 1
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class CorruptRecordError(ValueError):
    """Raised when a record has invalid framing or does not match its declared lengths or digest."""


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block. Field names are written as given and lowercased on read."""

    fields: dict[str, str]
    block: bytes

    def number(self, name: str) -> int | None:
        """Parse a header field as a non-negative integer, returning None if it is missing or invalid."""
        value = self.fields.get(name, "")
        return (
            int(value)
            if value.isascii() and value.isdigit() and len(value) < 19
            else None
        )

    def compressed(self) -> bytes:
        """Serialise the record as a standalone gzip member so that readers can seek to it."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return zlib.compress(
            b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), self.block),
            level=1,
            wbits=31,
        )

    def segments(self, max_bytes: int) -> Iterator[Record]:
        """Yield the record if its block fits in ``max_bytes``, otherwise a first segment and continuation records."""
        if len(self.block) <= max_bytes:
            yield self
            return
        origin_id = self.fields["WARC-Record-ID"]
        yield Record(
            {**self.fields, "WARC-Segment-Number": "1"}, self.block[:max_bytes]
        )
        for number, start in enumerate(range(max_bytes, len(self.block), max_bytes), 2):
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"{origin_id.removesuffix('>')}:{number}>",
                "WARC-Date": self.fields["WARC-Date"],
                "WARC-Target-URI": self.fields["WARC-Target-URI"],
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Number": str(number),
            }
            if start + max_bytes >= len(self.block):
                fields["WARC-Segment-Total-Length"] = str(len(self.block))
            yield Record(fields, self.block[start : start + max_bytes])

    def payload(self) -> bytes:
        """Return the HTTP body with its transfer encoding decoded, or the raw block for non-HTTP records.

        Verifies the SHA-1 payload digest, if present. Archivers disagree on whether it covers the chunk framing, so
        both forms are accepted.
        """
        body = payload = self.block
        if self.fields.get("content-type", "").lower().startswith("application/http"):
            separator = _END_OF_HEADERS.search(self.block)
            if not separator:
                raise CorruptRecordError("the HTTP header has no end")
            body = self.block[separator.end() :]
            payload = (
                decode_chunks(body)
                if _CHUNKED.search(self.block, 0, separator.start())
                else body
            )
        algorithm, _, expected_digest = (
            self.fields.get("warc-payload-digest", "").upper().partition(":")
        )
        if algorithm == "SHA1" and not any(
            expected_digest in _sha1_encodings(content) for content in (payload, body)
        ):
            raise CorruptRecordError("the payload doesn't have the stated digest")
        return payload


def _sha1_encodings(content: bytes) -> tuple[str, str]:
    digest = hashlib.sha1(content).digest()
    return base64.b32encode(digest).decode(), digest.hex().upper()


def encode_chunks(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunks(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailers."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        chunk_end = size_match.end() + size
        if body[chunk_end : chunk_end + len(_LINE_END)] != _LINE_END:
            break
        chunks.append(body[size_match.end() : chunk_end])
        offset = chunk_end + len(_LINE_END)
    raise CorruptRecordError("the chunked framing is broken")


def parse_archive(content: bytes) -> Iterator[Record]:
    """Yield records from a plain or gzipped archive, raising ``CorruptRecordError`` at the first malformed one."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline(_MAX_HEADER_LINE_BYTES):
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise CorruptRecordError("a record doesn't start with a WARC version")
    except (EOFError, gzip.BadGzipFile, zlib.error) as exc:
        raise CorruptRecordError("the gzip data is broken") from exc


def _read_record(stream: io.BufferedIOBase) -> Record:
    fields, name = {}, ""
    while (
        line := stream.readline(_MAX_HEADER_LINE_BYTES)
        .rstrip(_LINE_END)
        .decode(errors="replace")
    ):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    length = Record(fields, b"").number("content-length")
    if length is None or length > _MAX_BLOCK_BYTES:
        raise CorruptRecordError("a record has no usable length")
    block = stream.read(length)
    if len(block) < length:
        raise CorruptRecordError("the archive ends within a record")
    return Record(fields, block)


def join_segments(segments: Iterable[Record]) -> bytes:
    """Reassemble a record's block from segments sorted by segment number, ignoring exact duplicates."""
    blocks, expected_length = [], None
    for segment in segments:
        number = segment.number("warc-segment-number")
        if number == len(blocks) + 1:
            blocks.append(segment.block)
        elif not blocks or number != len(blocks):
            raise CorruptRecordError(f"segment {len(blocks) + 1} is missing")
        elif segment.block != blocks[-1]:
            raise CorruptRecordError(f"segment {number} has two versions")
        expected_length = segment.number("warc-segment-total-length")
    if expected_length is None:
        raise CorruptRecordError("the last segment is missing")
    if expected_length != sum(map(len, blocks)):
        raise CorruptRecordError("the segments don't have the stated total length")
    return b"".join(blocks)
