"""Lightweight readers that extract plain text from a file's bytes.

Readers parse files incrementally, so memory usage scales with the text rather than the markup. Any
exception other than those defined below means that the file is corrupt.
"""

from __future__ import annotations

from collections.abc import Iterable

# The JVM's maximum array size limits the length of a Spark string, regardless of how it was read.
SPARK_VALUE_BYTES = 2**31 - 2**16


class UnsupportedContentError(Exception):
    """The file may be valid, but its text cannot be extracted correctly."""


class TextTooLargeError(Exception):
    """The file may be valid, but its text exceeds Spark's size limit for a single value."""


class ReaderTimeoutError(Exception):
    """The file may be valid, but reading it exceeded the caller's timeout."""


class ReaderUnavailableError(Exception):
    """A reader dependency is unavailable on the executor. This fails the job, not the file."""


def join_text(chunks: Iterable[str]) -> str:
    """Concatenate text chunks, raising `TextTooLargeError` as soon as they exceed Spark's limit."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk.encode(errors="surrogatepass")
        if len(buffer) > SPARK_VALUE_BYTES:
            raise TextTooLargeError
    return buffer.decode(errors="surrogatepass")
