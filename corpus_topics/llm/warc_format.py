"""Serialization and parsing of individual WARC 1.1 records and the HTTP messages they contain."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
READ_BYTES = 2**24

HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
CHUNKED_ENCODING_PATTERN = re.compile(rb"(?im)^transfer-encoding:.*\bchunked[ \t]*\r?$")
CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
LINE_END_PATTERN = re.compile(rb"\r?\n")

Fields = Mapping[str, object]


class MalformedError(ValueError):
    """Raised when a WARC record or HTTP message cannot be parsed."""


def serialize_record(fields: Fields, block: bytes) -> bytes:
    """Serialize one WARC record, omitting header fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", CRLF, header.encode(), CRLF, block, CRLF, CRLF])


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline(READ_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedError("a record does not start with its version")
        fields = _read_fields(stream)
        length = parse_long(fields.get("content-length"))
        if length is None or length < 0:
            raise MalformedError("a record has no length")
        yield fields, _read_exactly(stream, length)


def parse_long(value: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, or return None if it is not one."""
    is_long = (
        value
        and re.fullmatch("-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
    )
    return int(value) if is_long else None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding chunked transfer encoding if present."""
    header, *body = HEADER_END_PATTERN.split(message, maxsplit=1)
    if not body:
        raise MalformedError("the HTTP header does not end")
    return (
        _decode_chunked(body[0])
        if body[0] and CHUNKED_ENCODING_PATTERN.search(header)
        else body[0]
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body (the inverse of `encode_chunked`), skipping extensions and trailers."""
    chunks, offset = [], 0
    while size_line := CHUNK_SIZE_PATTERN.match(body, offset):
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        if not (line_end := LINE_END_PATTERN.match(body, size_line.end() + size)):
            break
        chunks.append(body[size_line.end() : line_end.start()])
        offset = line_end.end()
    raise MalformedError("the chunked body is broken")


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip(" \t")
    return fields


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly `length` bytes, in chunks so a corrupt length cannot cause a huge allocation."""
    parts = []
    while length:
        if not (part := stream.read(min(length, READ_BYTES))):
            raise MalformedError("the file ends within a record")
        parts.append(part)
        length -= len(part)
    return b"".join(parts)
