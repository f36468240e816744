"""Fuzzy detection of short license notices in text.

A phrase that allows ``e`` edits is split into ``e + 1`` seeds, so any match contains at least one
seed unchanged. A single Aho-Corasick pass finds the seeds of all phrases, and only the few words
around each hit are verified with the fuzzy matcher of the ``regex`` library.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise, product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from corpus_topics.llm.texts import map_texts, sanitize_text

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
NORMALIZATION_TABLE = bytes(
    byte if WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()


def _normalize_text(text: str) -> str:
    """Lowercase ASCII letters and join the words with single spaces, padding both ends with one."""
    return b" ".join(
        [b"", *text.encode().translate(NORMALIZATION_TABLE).split(), b""]
    ).decode()


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a license.

    Attributes:
        phrase: Lowercase words separated by single spaces.
        max_edits: Maximum edit distance (character insertions, deletions and substitutions).
        name: A substring of the phrase that must match exactly, because an edit there would
            identify a different license or version.
    """

    label: str
    phrase: str
    max_edits: int = 0
    name: str = ""

    def __post_init__(self) -> None:
        if (
            _normalize_text(self.phrase) != f" {self.phrase} "
            or self.name not in self.phrase
        ):
            raise ValueError(
                f"{self.phrase!r} must be lower-case words that hold {self.name!r}"
            )
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError("a phrase must be longer than its number of edits")


# Standard notice phrases for common licenses.
NOTICES = (
    LicenseNotice("mit", "under the mit license", 2, "mit"),
    LicenseNotice("mit", "spdx license identifier mit", 2, "mit"),
    LicenseNotice("mit", "permission is hereby granted free of charge", 3),
    LicenseNotice("apache-2", "apache license version 2", 2, "2"),
    LicenseNotice("apache-2", "apache license 2 0", 2, "2"),
    LicenseNotice("apache-2", "spdx license identifier apache 2", 2, "2"),
    LicenseNotice("bsd", "under the bsd license", 2, "bsd"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 3),
    LicenseNotice("gpl", "gnu general public license", 3),
    LicenseNotice("lgpl", "gnu lesser general public license", 3, "lesser"),
    LicenseNotice("agpl", "gnu affero general public license", 3, "affero"),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("cc-by", "cc by 4 0"),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial", 3, "non"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike", 3),
    LicenseNotice("public-domain", "cc0 1 0"),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
)

FINDING_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "likeness": pa.float64(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
SCAN_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(FINDING_TYPE)})


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Add ``n_words`` and ``notices`` (all findings, in text order) without a shuffle.

    Matching runs on normalized text (ASCII lowercased, one space between words) and is aligned to
    word boundaries. Each finding has the notice's ``label`` and ``phrase``, the edit distance
    ``edits``, the similarity ``likeness`` (1 - edits / phrase length), the zero-based index of its
    first ``word``, and ``start`` and ``end`` code point offsets into the original text. All exact
    matches are reported. A fuzzy match is dropped if it overlaps a better match, or an equally
    good earlier one, with the same label. Null or empty text has no words and no findings.
    """
    if not notices:
        raise ValueError("there must be a notice to look for")

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(NoticeFinder(notices).scan, texts.to_pylist()), SCAN_TYPE)

    scanned = docs.withColumn(
        "notices", map_texts(sanitize_text(), scan_batch, from_arrow_type(SCAN_TYPE))
    )
    return scanned.withColumns(
        {name: F.col("notices")[name] for name in SCAN_TYPE.names}
    )


class _Match(NamedTuple):
    """A verified match in normalized text. Matches with fewer edits sort first."""

    edits: int
    start: int
    end: int
    notice_no: int


class NoticeFinder:
    """Fuzzy matcher for license notices, backed by an Aho-Corasick index of their seeds."""

    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        self._notices = notices
        self._known_edits: dict[tuple[int, str], int | None] = {}
        postings_by_seed = defaultdict(list)
        for notice_idx, notice in enumerate(notices):
            n_seeds = notice.max_edits + 1
            boundaries = (len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1))
            for start, end in pairwise(boundaries):
                postings_by_seed[notice.phrase[start:end]].append((notice_idx, end))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in postings_by_seed.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def scan(self, text: str) -> dict:
        """Return the word count and findings for one text, as described in `scan_licenses`."""
        normalized = _normalize_text(text)
        matches = [
            _Match(edits, start, end, notice_idx)
            for notice_idx, start, end in set(self._candidates(normalized))
            if (edits := self._edits(notice_idx, normalized[start:end])) is not None
        ]
        findings = (
            self._locate(self._best(matches), normalized, text) if matches else []
        )
        return {"n_words": normalized.count(" ") - 1, "notices": findings}

    def _candidates(self, normalized: str) -> Iterator[tuple[int, int, int]]:
        """Yield (notice index, start, end) for word-aligned candidate spans around each seed hit."""
        for hit_end, postings in self._seeds.iter(normalized):
            for notice_idx, seed_end in postings:
                notice = self._notices[notice_idx]
                start = hit_end + 1 - seed_end
                left_spaces = _find_nearby_spaces(
                    normalized, start - 1, notice.max_edits
                )
                right_spaces = _find_nearby_spaces(
                    normalized, start + len(notice.phrase), notice.max_edits
                )
                yield from (
                    (notice_idx, a + 1, b)
                    for a, b in product(left_spaces, right_spaces)
                    if a < b
                )

    def _edits(self, notice_idx: int, candidate: str) -> int | None:
        """Return the edit distance from a notice's phrase to `candidate`, or None if no match."""
        if (notice_idx, candidate) not in self._known_edits:
            notice = self._notices[notice_idx]
            min_edits = None
            limit = notice.max_edits if notice.name in candidate else -1
            while limit >= 0 and (
                match := _fuzzy_match(notice.phrase, candidate, limit)
            ):
                min_edits = sum(match.fuzzy_counts)
                limit = min_edits - 1
            self._known_edits[notice_idx, candidate] = min_edits
        return self._known_edits[notice_idx, candidate]

    def _best(self, matches: Iterable[_Match]) -> list[_Match]:
        selected, covered_by_label = [], defaultdict(set)
        for match in sorted(matches):
            covered = covered_by_label[self._notices[match.notice_no].label]
            if match.edits == 0 or covered.isdisjoint(range(match.start, match.end)):
                covered.update(range(match.start, match.end))
                selected.append(match)
        return sorted(selected, key=lambda match: match.start)

    def _locate(self, matches: list[_Match], normalized: str, text: str) -> list[dict]:
        """Convert matches, sorted by start, to findings with offsets into the original text."""
        findings = []
        words = WORD.finditer(text)
        word_idx = -1
        offset = 0
        for match in matches:
            if n_advanced := normalized.count(" ", offset, match.start):
                first_word = next(islice(words, n_advanced - 1, None))
            word_idx = word_idx + n_advanced
            offset = match.start
            n_spaces = normalized.count(" ", match.start, match.end)
            last_word = next(
                islice(WORD.finditer(text, first_word.start()), n_spaces, None)
            )
            notice = self._notices[match.notice_no]
            findings.append(
                {
                    "label": notice.label,
                    "phrase": notice.phrase,
                    "edits": match.edits,
                    "likeness": 1 - match.edits / len(notice.phrase),
                    "word": word_idx,
                    "start": first_word.start(),
                    "end": last_word.end(),
                }
            )
        return findings


def _find_nearby_spaces(normalized: str, position: int, radius: int) -> list[int]:
    window = range(
        max(position - radius, 0), min(position + radius + 1, len(normalized))
    )
    return [i for i in window if normalized[i] == " "]


def _fuzzy_match(phrase: str, candidate: str, max_edits: int) -> regex.Match | None:
    return regex.fullmatch(f"(?:{regex.escape(phrase)}){{e<={max_edits}}}", candidate)
