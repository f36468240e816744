"""Extract text from other file formats using an external program installed on the executors."""

from __future__ import annotations

import shutil
import subprocess
from dataclasses import dataclass

from corpus_topics.sources.formats import ReaderTimeoutError, ReaderUnavailableError


@dataclass(frozen=True)
class Converter:
    """A reader that pipes a file to an external command and decodes its stdout as UTF-8.

    Examples are ``catdoc -w -d utf-8`` for doc files and ``pdftotext - -`` for complex PDFs. If
    the command fails, the file is treated as corrupt.

    Attributes:
        timeout_seconds: Mark a file as 'timed_out' after this many seconds. No timeout by default.
    """

    command: tuple[str, ...]
    timeout_seconds: float | None = None

    def __call__(self, content: bytes) -> str:
        if shutil.which(self.command[0]) is None:
            raise ReaderUnavailableError(
                f"{self.command[0]} is not installed on this executor"
            )
        try:
            result = subprocess.run(
                self.command,
                input=content,
                capture_output=True,
                timeout=self.timeout_seconds,
                check=True,
            )
        except subprocess.TimeoutExpired as error:
            raise ReaderTimeoutError from error
        return result.stdout.decode()
