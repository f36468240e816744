"""Executor-side word segmentation, vectorized over all characters in a batch."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from corpus_topics.batches import index_in

HAN_RANGES = ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FFFF))
FULL_WIDTH_FORMS = range(0xFF01, 0xFF5F)
FULL_WIDTH_OFFSET = 0xFEE0

# Chinese numerals and common measure words. Longer measure words are listed first.
NUMERALS = "〇零一二两三四五六七八九十百千万亿"
MEASURE_WORDS = (
    "平方米 立方米 公里 公斤 公顷 小时 分钟 季度 年 月 日 天 周 岁 号 元 角 米 吨 斤 亩 "
    "个 人 名 位 户 家 件 份 张 本 册 页 条 款 项 章 期 届 次 批 台 辆 套 倍"
).split()
_QUANTITY_PATTERN = re.compile(
    rf"((?:[0-9]+(?:\.[0-9]+)?|[{NUMERALS}])[{NUMERALS}]*)(?:{'|'.join(MEASURE_WORDS)})?"
)

# Long texts are segmented in chunks to bound memory usage. Each chunk extends to the next
# separator, so no segment crosses a chunk boundary.
STRETCH_LENGTH = 500_000
_SEPARATOR_PATTERN = re.compile(r"[\s,，。]")

_CODE_POINT_BITS = 21
_NOT_HAN = 2**_CODE_POINT_BITS - 1

# Start and end offsets of candidate words.
Spans = tuple[np.ndarray, np.ndarray]


class WordTrie:
    """A trie of dictionary words, stored by level to match all text positions at once."""

    def __init__(self, words: Sequence[str]) -> None:
        code_points = _code_points("".join(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        nodes = np.zeros(len(words), np.int64)
        self._levels: list[tuple[pa.Array, np.ndarray]] = []
        while len(starts):
            depth = len(self._levels)
            edges = nodes << _CODE_POINT_BITS | code_points[starts + depth]
            edges, nodes = np.unique(edges, return_inverse=True)
            has_next = lengths > depth + 1
            is_terminal = np.bincount(nodes[~has_next], minlength=len(edges)) > 0
            self._levels.append((pa.array(edges), is_terminal))
            starts = starts[has_next]
            lengths = lengths[has_next]
            nodes = nodes[has_next]

    def matches(self, code_points: np.ndarray, is_han: np.ndarray) -> Iterator[Spans]:
        """Yield the spans of all dictionary words within runs of Han characters, shortest first."""
        han_code_points = np.where(is_han, code_points, _NOT_HAN)
        starts = np.flatnonzero(is_han)
        nodes = np.zeros(len(starts), np.int64)
        for depth, (edges, is_terminal) in enumerate(self._levels):
            if not len(starts):
                return
            edge_indices = index_in(
                nodes << _CODE_POINT_BITS | han_code_points[starts + depth], edges
            )
            starts = starts[edge_indices >= 0]
            nodes = edge_indices[edge_indices >= 0].astype(np.int64)
            word_starts = starts[is_terminal[nodes]]
            yield word_starts, word_starts + depth + 1


def cut(
    texts: Sequence[str], trie: WordTrie, weigh_readings: bool
) -> tuple[pa.Array, np.ndarray]:
    """Segment the texts, returning all segments in order and the source text index of each."""
    lowercased = [(text or "").lower() + "\n" for text in texts]
    joined, start = "".join(lowercased), 0
    segments, offsets = [], []
    while start < len(joined):
        end = _SEPARATOR_PATTERN.search(
            joined, min(start + STRETCH_LENGTH, len(joined) - 1)
        ).end()
        chunk_segments, chunk_offsets = _segment_chunk(
            joined[start:end], trie, weigh_readings
        )
        segments.append(chunk_segments)
        offsets.append(chunk_offsets + start)
        start = end
    text_ends = np.cumsum([len(text) for text in lowercased])
    return pa.concat_arrays(segments), np.searchsorted(
        text_ends, np.concatenate(offsets), "right"
    )


def _segment_chunk(
    text: str, trie: WordTrie, weigh_readings: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return segments and their start offsets. `text` must be lowercase and end in a separator."""
    code_points = _code_points(text).copy()
    is_full_width = (code_points >= FULL_WIDTH_FORMS.start) & (
        code_points < FULL_WIDTH_FORMS.stop
    )
    code_points[is_full_width] -= FULL_WIDTH_OFFSET
    normalized = code_points.tobytes().decode("utf-32-le")

    is_han = np.logical_or.reduce(
        [(code_points >= low) & (code_points <= high) for low, high in HAN_RANGES]
    )
    is_non_han_alnum = np.zeros(len(code_points), bool)
    is_non_han_alnum[~is_han] = np.char.isalnum(code_points[~is_han].view("<U1"))
    run_boundaries = np.flatnonzero(np.diff(is_non_han_alnum, prepend=False))
    word_spans = [
        (run_boundaries[::2], run_boundaries[1::2]),
        *trie.matches(code_points, is_han),
    ]

    if weigh_readings:
        can_split = ~(is_non_han_alnum & np.roll(is_non_han_alnum, 1))
        boundaries = _segment_by_best_path(
            [*word_spans, _find_quantity_spans(normalized, can_split)], can_split
        )
    else:
        boundaries = _segment_by_longest_match(word_spans, len(code_points))

    is_segment = (is_han | is_non_han_alnum)[boundaries]
    return _pieces(normalized, boundaries).filter(is_segment), boundaries[is_segment]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _pieces(text: str, boundaries: np.ndarray) -> pa.Array:
    """Split the text before each boundary, without allocating a Python string per substring."""
    data = text.encode()
    char_byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    offsets = np.append(char_byte_offsets[boundaries], len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(boundaries), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _find_quantity_spans(text: str, can_split: np.ndarray) -> Spans:
    """Return the spans of all numbers, both with and without the following measure word."""
    spans = [
        (match.span(1), match.span()) for match in _QUANTITY_PATTERN.finditer(text)
    ]
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    is_aligned = can_split[starts] & can_split[ends]
    return starts[is_aligned], ends[is_aligned]


def _find_longest_match_ends(
    word_spans: list[Spans], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per position, the end of its longest match and whether no word crosses it."""
    match_ends = np.arange(1, length + 1)
    for starts, ends in word_spans:
        np.maximum.at(match_ends, starts, ends)
    is_boundary_after = np.maximum.accumulate(match_ends) == np.arange(1, length + 1)
    return match_ends, np.append(True, is_boundary_after)


def _traverse_links(links: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Follow the links from all known boundaries at once and return every visited position."""
    frontier = np.flatnonzero(is_boundary)
    while len(frontier):
        frontier = links[frontier]
        frontier = frontier[~is_boundary[frontier]]
        is_boundary[frontier] = True
    return np.flatnonzero(is_boundary[:-1])


def _segment_by_longest_match(word_spans: list[Spans], length: int) -> np.ndarray:
    """Return segment boundaries using forward maximum matching (greedy longest match)."""
    match_ends, is_boundary = _find_longest_match_ends(word_spans, length)
    return _traverse_links(np.append(match_ends, length), is_boundary)


def _segment_by_best_path(word_spans: list[Spans], can_split: np.ndarray) -> np.ndarray:
    """Return segment boundaries along the best path through each run of overlapping words.

    The best path covers the most characters with words. Ties are broken by the fewest segments,
    then the most uniform segment lengths, then the longest final segment.
    """
    _, is_boundary = _find_longest_match_ends(word_spans, len(can_split))
    char_starts = np.flatnonzero(can_split & np.append(can_split[1:], True))
    starts, ends = (
        np.concatenate(offsets)
        for offsets in zip((char_starts, char_starts + 1), *word_spans)
    )
    covered_chars = np.where(
        np.arange(len(starts)) < len(char_starts), 0, ends - starts
    )
    span_scores = (covered_chars << 32) - (1 << 16) - np.minimum(ends - starts, 64) ** 2

    positions = np.arange(len(is_boundary))
    relative_ends = (
        ends - np.maximum.accumulate(np.where(is_boundary, positions, 0))[starts]
    )
    sort_order = np.argsort(relative_ends, kind="stable")
    best_scores = np.full(len(is_boundary), np.iinfo(np.int64).min)
    backpointers = positions.copy()
    for span_indices in np.split(
        sort_order, np.flatnonzero(np.diff(relative_ends[sort_order])) + 1
    ):
        start = starts[span_indices]
        end = ends[span_indices]
        score = (
            np.where(is_boundary[start], 0, best_scores[start])
            + span_scores[span_indices]
        )
        np.maximum.at(best_scores, end, score)
        is_best = score == best_scores[end]
        np.minimum.at(backpointers, end[is_best], start[is_best])
    return _traverse_links(backpointers, is_boundary)
