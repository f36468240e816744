"""A minimal PDF object parser, sufficient to read page content streams.

Names are parsed as ``str``, strings as ``bytes`` and numbers as ``float``.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import Any, NamedTuple

from corpus_topics.sources.formats import (
    SPARK_VALUE_BYTES,
    TextTooLargeError,
    UnsupportedContentError,
)

_REGULAR_CHAR = rb"[^\s\0()<>\[\]{}/%]"
_TOKEN = re.compile(
    rb"(?:[\s\0]|%[^\r\n]*)*+(?:(?P<open><<|\[)|(?P<close>>>|\])|<(?P<hex>[^>]*)>|(?P<string>\()"
    rb"|(?P<link>\d+)\s+\d+\s+R\b|(?P<number>[+-]?(?:\d+\.?\d*|\.\d+))"
    rb"|/(?P<name>"
    + _REGULAR_CHAR
    + rb"*)|(?P<keyword>"
    + _REGULAR_CHAR
    + rb"+)|(?P<end>\Z))"
)
_STRING_PART = re.compile(rb"\\[0-7]{1,3}|\\\r\n|\\.|[()]|[^\\()]+", re.DOTALL)
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}
_CONSTANTS = {b"true": True, b"false": False, b"null": None}
_STREAM_END = re.compile(rb"\s*endstream")
_IMAGE_END = re.compile(rb"\sEI(?!\S)")
_INFLATE_CHUNK_BYTES = 2**20


class IndirectReference(NamedTuple):
    """A reference to an indirect object by its object number."""

    number: int


class Stream(NamedTuple):
    """A stream object: a dictionary and its raw, possibly compressed, bytes."""

    info: dict
    data: bytes


class PdfFile:
    """The objects of a PDF file, parsed sequentially so later revisions override earlier ones."""

    def __init__(self, content: bytes) -> None:
        start = content.index(b"%PDF-")
        end = content.rindex(b"%%EOF", start)
        self._objects: dict[int, Any] = {}
        self._has_object_streams = False
        self.trailer: dict = {}
        object_number = None
        for keyword, operands in parse_statements([content[start:end]]):
            if keyword == "obj":
                object_number = int(operands[-2])
            elif keyword == "endobj":
                self._objects[object_number] = value = operands[0] if operands else None
                if isinstance(value, Stream):
                    self._has_object_streams |= value.info.get("Type") == "ObjStm"
                    self.trailer |= (
                        value.info if value.info.get("Type") == "XRef" else {}
                    )
            elif keyword == "startxref" and operands:
                self.trailer |= operands[-1]
        if "Encrypt" in self.trailer:
            raise UnsupportedContentError("the file is encrypted")

    def resolve(self, value: Any) -> Any:
        """Resolve an indirect reference, or return any other value unchanged."""
        if not isinstance(value, IndirectReference):
            return value
        if value.number not in self._objects and self._has_object_streams:
            raise UnsupportedContentError("objects are packed in streams")
        return self._objects[value.number]

    def each(self, value: Any) -> list:
        """Normalize a null, a single value or an array to a list of resolved values."""
        value = self.resolve(value)
        if isinstance(value, list):
            return [self.resolve(item) for item in value]
        return [] if value is None else [value]

    def unpack(self, stream: Stream) -> Iterable[bytes]:
        """Return the decoded bytes of an uncompressed or Flate-compressed stream, in chunks."""
        decode_params = self.each(stream.info.get("DecodeParms"))
        if any(entry and entry.get("Predictor", 1) != 1 for entry in decode_params):
            raise UnsupportedContentError("a stream uses a predictor")
        chunks = [stream.data]
        for name in self.each(stream.info.get("Filter")):
            if name != "FlateDecode":
                raise UnsupportedContentError(f"a stream uses the filter {name}")
            chunks = _inflate(chunks)
        return chunks


def parse_statements(chunks: Iterable[bytes]) -> Iterator[tuple[str, list]]:
    """Yield each keyword in a file or content stream with the operands that precede it.

    Only the incomplete statement at the end of a chunk is carried over to the next chunk.
    """
    buffer, min_parse_bytes = b"", 1
    for chunk in chunks:
        if len(buffer) >= min_parse_bytes:
            consumed = 0
            # Malformed input stays in `buffer` and raises below unless later chunks complete it.
            with suppress(ValueError, AttributeError):
                for keyword, operands, end in _parse(buffer):
                    if end < len(buffer):
                        yield keyword, operands
                        consumed = end
            buffer = buffer[consumed:].lstrip()
            min_parse_bytes = 2 * len(buffer)
        if min_parse_bytes > SPARK_VALUE_BYTES:
            raise TextTooLargeError
        buffer += chunk
    yield from ((keyword, operands) for keyword, operands, _ in _parse(buffer))


def _inflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    inflater = zlib.decompressobj()
    for compressed in chunks:
        while not inflater.eof and (
            decompressed := inflater.decompress(compressed, _INFLATE_CHUNK_BYTES)
        ):
            yield decompressed
            compressed = inflater.unconsumed_tail
    if not inflater.eof:
        raise ValueError("a stream is cut short")


def _parse(data: bytes) -> Iterator[tuple[str, list, int]]:
    """Yield the keyword, operands and end offset of each statement in `data`."""
    stack: list[list] = [[]]
    pos = 0
    while (token := _TOKEN.match(data, pos)) and token.lastgroup != "end":
        kind = token.lastgroup
        text = token[token.lastgroup]
        pos = token.end()
        if kind == "open":
            stack.append([])
        elif kind == "close":
            items = stack.pop()
            stack[-1].append(
                items if text == b"]" else dict(zip(items[::2], items[1::2]))
            )
        elif kind == "string":
            value, pos = _parse_literal_string(data, pos)
            stack[-1].append(value)
        elif kind != "keyword" or text in _CONSTANTS:
            stack[-1].append(_parse_scalar(kind, text))
        elif text == b"stream":
            stack[-1][-1], pos = _parse_stream(stack[-1][-1], data, pos)
        elif text == b"ID":
            pos = _IMAGE_END.search(data, pos).start()
        else:
            (operands,) = stack
            yield text.decode("latin-1"), operands, pos
            stack = [[]]
    if token is None or len(stack) > 1:
        raise ValueError(f"malformed syntax after byte {pos}")


def _parse_scalar(kind: str, text: bytes) -> Any:
    if kind == "hex":
        digits = b"".join(text.split()).decode()
        return bytes.fromhex(digits + "0" * (len(digits) % 2))
    if kind == "name":
        return re.sub(
            "#([0-9A-Fa-f]{2})", lambda m: chr(int(m[1], 16)), text.decode("latin-1")
        )
    if kind == "link":
        return IndirectReference(int(text))
    return float(text) if kind == "number" else _CONSTANTS[text]


def _parse_literal_string(data: bytes, pos: int) -> tuple[bytes, int]:
    parts, depth = [], 1
    for match in _STRING_PART.finditer(data, pos):
        part = match[0]
        depth += (part == b"(") - (part == b")")
        if depth == 0:
            return b"".join(parts), match.end()
        if not part.startswith(b"\\"):
            parts.append(part)
        elif part[1:2] in b"01234567":
            parts.append(bytes([int(part[1:], 8) & 0xFF]))
        else:
            parts.append(_ESCAPES.get(part[1:], part[1:].strip(b"\r\n")))
    raise ValueError("a string is never closed")


def _parse_stream(stream_dict: dict, data: bytes, pos: int) -> tuple[Stream, int]:
    start = pos + (2 if data.startswith(b"\r\n", pos) else 1)
    length = stream_dict["Length"]
    end = start + int(length) if isinstance(length, float) and length >= 0 else start
    if not _STREAM_END.match(data, end):
        end = data.index(b"endstream", start)
    return Stream(stream_dict, data[start:end]), _STREAM_END.match(data, end).end()
