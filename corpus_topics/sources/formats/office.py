"""Extract plain text from docx, xlsx and pptx files, which are zip archives of XML parts."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterator
from functools import cache, cached_property
from xml.etree.ElementTree import Element, iterparse

from corpus_topics.sources.formats import join_text

# Elements that map to a single character, and elements excluded from the extracted text:
# paragraph properties, tracked deletions, and the fallback copy of a drawing.
_SPECIAL_CHARACTERS = {"tab": "\t", "br": "\n", "cr": "\n"}
_SKIPPED_TAGS = {"pPr", "del", "moveFrom", "Fallback"}
# A spreadsheet string stores its text either directly or in rich text runs.
_STRING_TEXT_PATHS = (["t"], ["r", "t"])

# (tag path, element) pairs in end-tag order. The path excludes the root element.
Elements = Iterator[tuple[list[str], Element]]


def read_docx(content: bytes) -> str:
    """Extract the main body's paragraphs, including those in tables, each terminated by LF."""
    return join_text(
        _iter_paragraph_text(_Package(content, "word/document.xml").main())
    )


def read_pptx(content: bytes) -> str:
    """Extract the paragraphs of each slide, in the order of the presentation's slide list."""
    package = _Package(content, "ppt/presentation.xml")
    slides = (
        package.linked(entry)
        for path, entry in package.main()
        if path == ["sldIdLst", "sldId"]
    )
    return join_text(
        fragment for slide in slides for fragment in _iter_paragraph_text(slide)
    )


def read_xlsx(content: bytes) -> str:
    """Extract each sheet's name, then one line per row of tab-separated non-empty cells."""
    package = _Package(content, "xl/workbook.xml")

    @cache
    def get_shared_strings() -> list[str]:
        return list(_iter_shared_strings(package.linked_by_type("sharedStrings")))

    def iter_lines() -> Iterator[str]:
        for path, sheet in package.main():
            if path == ["sheets", "sheet"]:
                yield sheet.attrib["name"]
                yield from _iter_rows(package.linked(sheet), get_shared_strings)

    return join_text(f"{line}\n" for line in iter_lines())


class _Package:
    """An Office Open XML package, giving access to its main part and related parts."""

    def __init__(self, content: bytes, default_main_part: str) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self._usual_main = default_main_part
        self._main_name = self._links_of("").get("officeDocument", default_main_part)

    def main(self) -> Elements:
        for path, element in self._parse(self._main_name):
            if not path and f"{_local_name(element)}.xml" != posixpath.basename(
                self._usual_main
            ):
                raise ValueError("the archive holds another kind of document")
            yield path, element

    def linked(self, entry: Element) -> Elements:
        (rel_id,) = (value for name, value in entry.items() if name.endswith("}id"))
        return self._parse(self._main_links[rel_id])

    def linked_by_type(self, rel_type: str) -> Elements:
        default_part = posixpath.join(
            posixpath.dirname(self._main_name), f"{rel_type}.xml"
        )
        return self._parse(self._main_links.get(rel_type, default_part))

    @cached_property
    def _main_links(self) -> dict[str, str]:
        return self._links_of(self._main_name)

    def _links_of(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by ID and by the type's last URI segment."""
        folder, name = posixpath.split(part)
        rels_part = posixpath.join(folder, "_rels", f"{name}.rels")
        targets = {}
        for path, rel in (
            self._parse(rels_part) if rels_part in self._archive.namelist() else ()
        ):
            if len(path) == 1:
                target = posixpath.normpath(
                    posixpath.join(folder, rel.attrib["Target"])
                )
                rel_type = posixpath.basename(rel.get("Type", ""))
                targets[rel.attrib["Id"]] = targets[rel_type] = target.lstrip("/")
        return targets

    def _parse(self, member: str) -> Elements:
        """Parse a part incrementally, detaching each element once yielded to limit memory use."""
        ancestors, path = [], []
        with self._archive.open(member) as part:
            for event, element in iterparse(part, ("start", "end")):
                if event == "start":
                    path += [_local_name(element)] if ancestors else []
                    ancestors.append(element)
                    continue
                yield path, ancestors.pop()
                if ancestors:
                    ancestors[-1].remove(element)
                    path.pop()


def _local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _iter_paragraph_text(elements: Elements) -> Iterator[str]:
    """Yield each paragraph's text fragments. Text boxes follow their enclosing paragraph."""
    # Buffers keyed by depth: the open paragraph's text, and its completed nested paragraphs.
    current: dict[int, list[str]] = {}
    nested: dict[int, list[str]] = {}
    for path, element in elements:
        tag = path[-1] if path else ""
        if tag not in ("p", "t", *_SPECIAL_CHARACTERS) or not _SKIPPED_TAGS.isdisjoint(
            path
        ):
            continue
        depth = path.count("p")
        if tag == "p":
            fragments = [*current.pop(depth, ()), "\n", *nested.pop(depth, ())]
        else:
            fragments = (
                [_SPECIAL_CHARACTERS.get(tag) or element.text]
                if tag != "t" or element.text
                else []
            )
        if depth == 1:
            yield from fragments
        elif depth:
            buffer = (
                nested.setdefault(depth - 1, [])
                if tag == "p"
                else current.setdefault(depth, [])
            )
            buffer += fragments


def _iter_shared_strings(elements: Elements) -> Iterator[str]:
    text = ""
    for path, element in elements:
        if path == ["si"]:
            yield text
            text = ""
        elif path[:1] == ["si"] and path[1:] in _STRING_TEXT_PATHS:
            text += element.text or ""


def _iter_rows(
    elements: Elements, get_shared_strings: Callable[[], list[str]]
) -> Iterator[str]:
    cells, raw_value, inline_text = [], "", ""
    for path, element in elements:
        if path[:2] != ["sheetData", "row"]:
            continue
        if path[2:] == ["c", "v"]:
            raw_value = element.text or ""
        elif path[2:4] == ["c", "is"] and path[4:] in _STRING_TEXT_PATHS:
            inline_text += element.text or ""
        elif path[2:] == ["c"]:
            if value := _cell_value(
                element.get("t"), raw_value, inline_text, get_shared_strings
            ):
                cells.append((element.get("r"), value))
            raw_value = inline_text = ""
        elif len(path) == 2:
            if all(address for address, _ in cells):
                cells.sort(key=lambda cell: (len(cell[0]), cell[0]))
            yield "\t".join(value for _, value in cells)
            cells = []


def _cell_value(
    cell_type: str | None,
    raw_value: str,
    inline_text: str,
    get_shared_strings: Callable[[], list[str]],
) -> str:
    if cell_type != "s" or not raw_value:
        return inline_text if cell_type == "inlineStr" else raw_value
    if int(raw_value) < 0:
        raise ValueError("a cell names no shared string")
    return get_shared_strings()[int(raw_value)]
