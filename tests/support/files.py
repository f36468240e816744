"""Builders for minimal Office and PDF test files. All content is synthetic."""

import io
import zipfile
import zlib

_OOXML_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_RELATIONSHIPS_NAMESPACE = f"{_OOXML_SCHEMA_BASE_URL}/officeDocument/2006/relationships"

LATIN_FONT = b"<< /Type /Font /Subtype /Type1 /Encoding /WinAnsiEncoding >>"
CJK_FONT = b"<< /Type /Font /Subtype /Type0 /Encoding /UniGB-UCS2-H >>"
IDENTITY_H_FONT = b"<< /Type /Font /Subtype /Type0 /Encoding /Identity-H >>"


def build_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def remove_zip_member(content, name):
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return build_zip(
            {
                member: archive.read(member)
                for member in archive.namelist()
                if member != name
            }
        )


def _build_relationships_xml(*targets):
    entries = "".join(
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{_OOXML_SCHEMA_BASE_URL}/package/2006/relationships">{entries}</Relationships>'


def docx(body, main="word/document.xml"):
    namespaces = (
        f'xmlns:w="{_OOXML_SCHEMA_BASE_URL}/wordprocessingml/2006/main" '
        f'xmlns:mc="{_OOXML_SCHEMA_BASE_URL}/markup-compatibility/2006"'
    )
    document = f"<w:document {namespaces}><w:body>{body}</w:body></w:document>"
    return build_zip(
        {
            "_rels/.rels": _build_relationships_xml(("officeDocument", main)),
            main: document,
        }
    )


def build_docx_paragraph(text):
    return f"<w:p><w:r><w:t>{text}</w:t></w:r></w:p>"


def xlsx(sheets, shared_strings=""):
    """Build a workbook from a mapping of sheet name to row XML.

    Sheet files are numbered in reverse sheet order.
    """
    main = f'xmlns="{_OOXML_SCHEMA_BASE_URL}/spreadsheetml/2006/main"'
    sheet_paths = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{index}"/>' for index, name in enumerate(sheets)
    )
    targets = [
        *(("worksheet", path) for path in sheet_paths),
        ("sharedStrings", "/xl/strings.xml"),
    ]
    members = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {main} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(*targets),
        "xl/strings.xml": f"<sst {main}>{shared_strings}</sst>",
    }
    for path, rows in zip(sheet_paths, sheets.values()):
        members[f"xl/{path}"] = (
            f"<worksheet {main}><sheetData>{rows}</sheetData></worksheet>"
        )
    return build_zip(members)


def pptx(*slides):
    """Build a presentation with slide files and IDs numbered in reverse slide order."""
    namespaces = (
        f'xmlns:p="{_OOXML_SCHEMA_BASE_URL}/presentationml/2006/main" '
        f'xmlns:a="{_OOXML_SCHEMA_BASE_URL}/drawingml/2006/main" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"'
    )
    slide_paths = [
        f"slides/slide{len(slides) - index}.xml" for index in range(len(slides))
    ]
    slide_ids_xml = "".join(
        f'<p:sldId id="{900 - index}" r:id="r{index}"/>' for index in range(len(slides))
    )
    members = {
        "_rels/.rels": _build_relationships_xml(
            ("officeDocument", "ppt/presentation.xml")
        ),
        "ppt/presentation.xml": (
            f"<p:presentation {namespaces}><p:sldIdLst>{slide_ids_xml}</p:sldIdLst></p:presentation>"
        ),
        "ppt/_rels/presentation.xml.rels": _build_relationships_xml(
            *(("slide", path) for path in slide_paths)
        ),
    }
    for path, paragraphs in zip(slide_paths, slides):
        members[f"ppt/{path}"] = (
            f"<p:sld {namespaces}><p:txBody>{paragraphs}</p:txBody></p:sld>"
        )
    return build_zip(members)


def build_pdf_stream(data, entries=b"", compress=False):
    if compress:
        data = zlib.compress(data)
        entries = entries + b" /Filter /FlateDecode"
    return b"<< /Length %d %s >>\nstream\n%s\nendstream" % (len(data), entries, data)


def build_pdf_from_objects(objects, trailer=b""):
    """Build a PDF from objects numbered from 1. The first must be the document catalog."""
    content = b"%PDF-1.4\n%\xe2\xe3\xcf\xd3\n"
    xref_entries = b"0000000000 65535 f \n"
    for object_number, body in enumerate(objects, 1):
        xref_entries += b"%010d 00000 n \n" % len(content)
        content += b"%d 0 obj\n%s\nendobj\n" % (object_number, body)
    xref = b"xref\n0 %d\n%s" % (len(objects) + 1, xref_entries)
    trailer_section = b"trailer\n<< /Size %d /Root 1 0 R %s >>\n" % (
        len(objects) + 1,
        trailer,
    )
    return content + xref + trailer_section + b"startxref\n%d\n%%%%EOF\n" % len(content)


def pdf(*pages, entries=b"", compress=False, trailer=b""):
    """Build a PDF whose pages are stored in reverse and inherit fonts /Latin, /Han and /Glyphs."""
    kids = b" ".join(
        b"%d 0 R" % (3 + 2 * index) for index in reversed(range(len(pages)))
    )
    fonts = b"<< /Latin %s /Han %s /Glyphs %s >>" % (
        LATIN_FONT,
        CJK_FONT,
        IDENTITY_H_FONT,
    )
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%s] /Resources << /Font %s >> >>" % (kids, fonts),
    ]
    for content_stream in reversed(pages):
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (len(objects) + 2)
        )
        objects.append(build_pdf_stream(content_stream, entries, compress))
    return build_pdf_from_objects(objects, trailer)


def encode_pdf_utf16_string(text):
    return b"<%s>" % text.encode("utf-16-be").hex().encode()
