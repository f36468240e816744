"""Extract the text layer from simple PDF files."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby

from corpus_topics.sources.formats import UnsupportedContentError, join_text
from corpus_topics.sources.formats.pdf_objects import PdfFile, Stream, parse_statements

# Font encodings that can be decoded without a glyph map, mapped to their Python codecs.
FONT_CODECS = {"WinAnsiEncoding": "cp1252", "UniGB-UCS2-H": "utf-16-be"}

Matrix = tuple[float, ...]
_IDENTITY: Matrix = (1, 0, 0, 1, 0, 0)
# Operators that show or position text. All others only affect rendering.
_TEXT_OPERATORS = set("q Q cm Do BT Tf TL Tm Td TD T* Tj TJ ' \"".split())


@dataclass(frozen=True)
class _GraphicsState:
    """The subset of the graphics state needed for text extraction."""

    matrix: Matrix = _IDENTITY
    font: dict | None = None
    leading: float = 0


class _FormCache:
    """A cache of parsed form XObjects. Forms without text are skipped after their first use."""

    def __init__(self, pdf: PdfFile) -> None:
        self.pdf = pdf
        self._drawings: dict[tuple[int, int], list] = {}

    def show(
        self, form: Stream, resources: dict, state: _GraphicsState
    ) -> Iterator[tuple[float, str]]:
        key, text_run = (id(form), id(resources)), None
        if key not in self._drawings:
            statements = parse_statements(self.pdf.unpack(form))
            self._drawings[key] = [
                stmt for stmt in statements if stmt[0] in _TEXT_OPERATORS
            ]
        for text_run in _iter_text_strings(self, self._drawings[key], resources, state):
            yield text_run
        if text_run is None:
            self._drawings[key] = []


def read_pdf(content: bytes) -> str:
    """Extract text page by page, joining consecutive strings on the same baseline into a line."""
    text = join_text(_pieces(PdfFile(content)))
    # Round-trip through UTF-16 to recombine surrogate pairs split across two strings.
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le")


def _pieces(pdf: PdfFile) -> Iterator[str]:
    form_cache = _FormCache(pdf)
    for page, resources in _iter_pages(pdf):
        streams = (
            chain(pdf.unpack(stream), [b"\n"])
            for stream in pdf.each(page.get("Contents"))
        )
        statements = parse_statements(chain.from_iterable(streams))
        text_runs = _iter_text_strings(
            form_cache, statements, resources, _GraphicsState()
        )
        for _, line_runs in groupby(text_runs, key=lambda run: run[0]):
            yield from (text for _, text in line_runs)
            yield "\n"


def _iter_pages(pdf: PdfFile) -> Iterator[tuple[dict, dict]]:
    """Yield the leaves of the page tree in order, each with its own or inherited resources."""
    stack = [(pdf.resolve(pdf.resolve(pdf.trailer["Root"])["Pages"]), {})]
    visited = set()
    while stack:
        node, inherited = stack.pop()
        if id(node) in visited:
            raise ValueError("the pages do not form a tree")
        visited.add(id(node))
        resources = pdf.resolve(node.get("Resources", inherited))
        if "Kids" in node:
            stack.extend(
                (child, resources) for child in reversed(pdf.each(node["Kids"]))
            )
        else:
            yield node, resources


def _iter_text_strings(
    form_cache: _FormCache,
    statements: Iterable[tuple[str, list]],
    resources: dict,
    state: _GraphicsState,
) -> Iterator[tuple[float, str]]:
    """Yield the baseline and decoded text of each string shown by a content stream."""
    pdf = form_cache.pdf
    state_stack = []
    line_matrix = _IDENTITY
    for operator, operands in statements:
        if operator == "q":
            state_stack.append(state)
        elif operator == "Q" and state_stack:
            state = state_stack.pop()
        elif operator == "cm":
            state = replace(state, matrix=_multiply_matrices(operands, state.matrix))
        elif operator == "Tf":
            state = replace(
                state, font=pdf.resolve(pdf.resolve(resources["Font"])[operands[0]])
            )
        elif operator in ("TL", "TD"):
            state = replace(
                state, leading=operands[0] if operator == "TL" else -operands[1]
            )
        elif operator == "Do":
            form = pdf.resolve(pdf.resolve(resources["XObject"])[operands[0]])
            if form.info.get("Subtype") == "Form":
                matrix = _multiply_matrices(
                    pdf.resolve(form.info.get("Matrix", _IDENTITY)), state.matrix
                )
                form_resources = pdf.resolve(form.info.get("Resources", resources))
                yield from form_cache.show(
                    form, form_resources, replace(state, matrix=matrix)
                )

        if operator in ("BT", "Tm"):
            line_matrix = tuple(operands) if operator == "Tm" else _IDENTITY
        elif operator in ("Td", "TD"):
            line_matrix = _multiply_matrices((1, 0, 0, 1, *operands), line_matrix)
        elif operator in ("T*", "'", '"'):
            line_matrix = _multiply_matrices(
                (1, 0, 0, 1, 0, -state.leading), line_matrix
            )

        if operator in ("Tj", "TJ", "'", '"'):
            codes = b"".join(
                item for item in pdf.each(operands[-1]) if isinstance(item, bytes)
            )
            if codes:
                yield _baseline(_multiply_matrices(line_matrix, state.matrix)), _decode(
                    pdf, codes, state.font
                )


def _decode(pdf: PdfFile, codes: bytes, font: dict) -> str:
    encoding = pdf.resolve(font.get("Encoding"))
    if isinstance(encoding, dict) and not encoding.get("Differences"):
        encoding = encoding.get("BaseEncoding")
    if not isinstance(encoding, str) or encoding not in FONT_CODECS:
        raise UnsupportedContentError("a font needs a glyph map")
    return codes.decode(FONT_CODECS[encoding], "surrogatepass")


def _multiply_matrices(left: Matrix, right: Matrix) -> Matrix:
    a, b, c, d, x, y = left
    p, q, r, s, u, v = right
    linear_part = (a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s)
    return *linear_part, x * p + y * r + u, x * q + y * s + v


def _baseline(matrix: Matrix) -> float:
    """Return the signed distance from the origin to the baseline, for any text direction."""
    a, b, _, _, x, y = matrix
    return round((a * y - b * x) / (math.hypot(a, b) or 1), 3)
