"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RECORD_SCHEMA = """archive STRING, offset BIGINT, record_type STRING, record_id STRING, url STRING, date STRING,
    page_id BIGINT, refers_to_record STRING, refers_to BIGINT, payload BINARY, payload_bytes BIGINT,
    payload_digest STRING, error STRING"""

READ_BYTES = 2**20
# zlib copies any input past the end of a member, so pass it chunks much smaller than the read buffer.
_READ_CHUNK_BYTES = 2**14
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**24
_DIGEST_ALGORITHMS = {
    name for name in hashlib.algorithms_guaranteed if not name.startswith("shake")
}


class CorruptArchiveError(ValueError):
    """Raised when a gzip member, a record's framing or a digest is invalid."""


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    record_id: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Build a gzipped response record, or a revisit record (HTTP header, no payload) if ``original`` is given."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_urn(record_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Page-ID": page_id,
    }
    if original:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = _format_urn(original["record_id"])
        fields["WARC-Refers-To-Page-ID"] = original["page_id"]
    else:
        block += payload
    fields["WARC-Payload-Digest"] = _format_digest(payload)
    fields["WARC-Block-Digest"] = _format_digest(block)
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    header = "WARC/1.1" + "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]), wbits=_GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield an archive's records in order. Corrupt records contain only ``offset`` and ``error``."""
    reader = _GzipMemberReader(stream)
    while reader.has_more():
        offset = reader.offset
        chunks = reader.inflate_next()
        try:
            try:
                record = _validate_record(*_parse_record(chunks))
            except ValueError as error:
                record = {"error": str(error)}
            for _ in chunks:
                pass
        except (zlib.error, EOFError) as error:
            yield {
                "offset": offset,
                "error": f"the rest of the file is unreadable: {error}",
            }
            return
        yield record | {"offset": offset}


class _GzipMemberReader:
    """Decompresses a stream's gzip members sequentially, one chunk at a time."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._unread = memoryview(b"")
        self.offset = 0

    def has_more(self) -> bool:
        if not self._unread:
            self._unread = memoryview(self._stream.read(READ_BYTES))
        return bool(self._unread)

    def inflate_next(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if not self.has_more():
                raise EOFError("the gzip member is cut off")
            compressed = self._unread[:_READ_CHUNK_BYTES]
            chunk = decompressor.decompress(compressed)
            consumed_bytes = len(compressed) - len(decompressor.unused_data)
            self._unread, self.offset = (
                self._unread[consumed_bytes:],
                self.offset + consumed_bytes,
            )
            yield chunk


def _parse_record(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """The header fields and the block of a member. No more is held than its Content-Length announces."""
    buffer, header_end = bytearray(), -1
    for chunk in chunks:
        buffer += chunk
        if (header_end := buffer.find(_BLANK_LINE)) >= 0 or len(
            buffer
        ) > _MAX_HEADER_BYTES:
            break
    if header_end < 0 or not buffer.startswith(b"WARC/"):
        raise CorruptArchiveError("no WARC header")
    fields = _parse_header_fields(buffer[:header_end])
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("no Content-Length")

    start = header_end + len(_BLANK_LINE)
    end = start + int(fields["content-length"])
    for chunk in chunks:
        buffer += chunk
        if len(buffer) > end + len(_BLANK_LINE):
            break
    if buffer[end:] != _BLANK_LINE:
        raise CorruptArchiveError(
            "the member does not end where its Content-Length says"
        )
    return fields, bytes(buffer[start:end])


def _validate_record(fields: dict[str, str], block: bytes) -> dict:
    http_fields, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        header, _, payload = block.partition(_BLANK_LINE)
        http_fields = _parse_header_fields(header)
    _check_digest(fields, "warc-block-digest", block)
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int_field(http_fields, "content-length")
        digest = (
            _parse_digest(fields["warc-payload-digest"])[1]
            if "warc-payload-digest" in fields
            else b""
        )
    else:
        size = len(payload)
        digest = _check_digest(fields, "warc-payload-digest", payload) or _sha1(payload)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": _parse_int_field(fields, "warc-page-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_int_field(fields, "warc-refers-to-page-id"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest.hex() or None,
    }


def _parse_header_fields(header: bytes | bytearray) -> dict[str, str]:
    """Parse the fields after the first line into a dict keyed by lowercase name, unfolding continuation lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_int_field(fields: dict[str, str], name: str) -> int | None:
    if not re.fullmatch("-?[0-9]+", fields.get(name, "")):
        return None
    if not -(2**63) <= (value := int(fields[name])) < 2**63:
        raise CorruptArchiveError(f"{name} is out of range")
    return value


def _check_digest(fields: dict[str, str], name: str, data: bytes) -> bytes | None:
    """Verify ``data`` against the digest in field ``name``. Return the digest, or None if the field is missing."""
    if name not in fields:
        return None
    algorithm, expected = _parse_digest(fields[name])
    if hashlib.new(algorithm, data).digest() != expected:
        raise CorruptArchiveError(f"{name} does not match")
    return expected


def _parse_digest(labelled_digest: str) -> tuple[str, bytes]:
    """Parse an ``algorithm:value`` digest whose value is Base32- or hex-encoded."""
    label, _, value = labelled_digest.partition(":")
    if (algorithm := label.lower().replace("-", "")) not in _DIGEST_ALGORITHMS:
        raise CorruptArchiveError(f"unknown digest algorithm {label!r}")
    if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def _format_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(_sha1(data)).decode()}"


def _sha1(data: bytes) -> bytes:
    return hashlib.sha1(data).digest()


def _format_urn(record_id: bytes) -> str:
    return f"<{uuid.UUID(bytes=record_id, version=3).urn}>"
