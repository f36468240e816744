"""Tests for the file format readers. The corrupt files used here are synthetic."""

import tracemalloc
import zipfile
from xml.etree.ElementTree import ParseError

import pytest

from corpus_topics.sources import formats
from corpus_topics.sources.formats import TextTooLargeError, UnsupportedContentError
from corpus_topics.sources.formats.office import read_docx, read_pptx, read_xlsx
from corpus_topics.sources.formats.pdf import read_pdf
from corpus_topics.sources.formats.pdf_objects import parse_statements
from tests.support import files
from tests.support.files import encode_pdf_utf16_string, build_docx_paragraph


def test_docx_extracts_only_runs_tabs_breaks_tables_and_insertions():
    body = (
        '<w:p><w:pPr><w:tabs><w:tab w:pos="9"/></w:tabs></w:pPr>'
        "<w:r><w:t> 甲 &amp; </w:t><w:tab/><w:t>乙</w:t><w:br/></w:r>"
        "<w:del><w:r><w:delText>删</w:delText><w:tab/></w:r></w:del>"
        "<w:r><w:instrText>PAGE</w:instrText></w:r>"
        "<w:ins><w:r><w:t>增</w:t></w:r></w:ins></w:p>"
        f"<w:p/><w:tbl><w:tr><w:tc>{build_docx_paragraph('格')}</w:tc></w:tr></w:tbl>"
    )
    assert read_docx(files.docx(body)) == " 甲 & \t乙\n增\n\n格\n"


def test_docx_extracts_text_boxes_once_with_custom_main_part_path():
    text_box = f"<w:txbxContent>{build_docx_paragraph('框')}</w:txbxContent>"
    choices = f"<mc:Choice>{text_box}</mc:Choice><mc:Fallback>{text_box}</mc:Fallback>"
    body = f"<w:p><w:r><mc:AlternateContent>{choices}</mc:AlternateContent><w:t>外</w:t></w:r></w:p>"
    assert read_docx(files.docx(body, main="word/other.xml")) == "外\n框\n"


def test_xlsx_reads_sheets_in_workbook_order_and_cells_in_column_order():
    shared_strings = (
        "<si><t/></si><si><r><t>富</t></r><r><t> 文</t></r><rPh><t>注音</t></rPh></si>"
    )
    rows = (
        '<row><c r="AA1"><f>1+1</f><v>2.50</v></c><c r="A1" t="s"><v>1</v></c>'
        '<c r="B1" t="s"><v>0</v></c><c r="C1"/></row>'
        '<row/><row><c t="inlineStr"><is><t>a&lt;b</t></is></c></row>'
    )
    workbook = files.xlsx({"首": rows, "次": ""}, shared_strings)
    assert read_xlsx(workbook) == "首\n富 文\t2.50\n\na<b\n次\n"


def test_xlsx_requires_shared_strings_only_when_referenced():
    def read_without_shared_strings(cell):
        workbook = files.xlsx({"表": f"<row>{cell}</row>"})
        return read_xlsx(files.remove_zip_member(workbook, "xl/strings.xml"))

    assert read_without_shared_strings("<c><v>0</v></c>") == "表\n0\n"
    with pytest.raises(KeyError):
        read_without_shared_strings('<c t="s"><v>0</v></c>')


def test_pptx_reads_slides_in_slide_list_order():
    first_slide = (
        "<a:p><a:r><a:t>一</a:t></a:r><a:br/><a:r><a:t> 二</a:t></a:r></a:p><a:p/>"
    )
    assert (
        read_pptx(files.pptx(first_slide, "<a:p><a:r><a:t>三</a:t></a:r></a:p>"))
        == "一\n 二\n\n三\n"
    )


@pytest.mark.parametrize(
    ("reader", "content", "error"),
    [
        (read_docx, files.docx("<w:p/>")[:-25], zipfile.BadZipFile),
        (read_docx, files.docx("<w:p>"), ParseError),
        (read_docx, files.xlsx({"表": ""}), ValueError),
        (
            read_xlsx,
            files.remove_zip_member(files.xlsx({}), "xl/workbook.xml"),
            KeyError,
        ),
        (
            read_pptx,
            files.remove_zip_member(files.pptx(""), "ppt/slides/slide1.xml"),
            KeyError,
        ),
    ],
    ids=["cut short", "not well-formed", "another format", "no workbook", "no slide"],
)
def test_corrupt_office_file_raises(reader, content, error):
    with pytest.raises(error):
        reader(content)


@pytest.mark.parametrize("compress", [False, True])
def test_pdf_reads_in_page_tree_order_and_joins_strings_on_same_baseline(compress):
    text_operators = b"%s Tj 30 0 Td [%s -15 <D842> 3 <DFB7>] TJ" % (
        encode_pdf_utf16_string("税"),
        encode_pdf_utf16_string("务"),
    )
    first_page = b"BT /Han 9 Tf 12 TL 50 700 Td %s T* <> Tj ET" % text_operators
    last_page = rb"BT /Latin 9 Tf 50 700 Td (caf\351 \(a\) (b) \200) Tj 0 -12 TD (x) Tj (y) ' ET"
    content = files.pdf(first_page, b"", last_page, compress=compress)
    assert read_pdf(content) == "税务𠮷\ncafé (a) (b) €\nx\ny\n"


def test_pdf_baselines_account_for_all_transformation_matrices():
    content_stream = (
        b"/Latin 9 Tf BT 0 100 Td (a) Tj ET q 2 0 0 2 0 0 cm BT 9 50 Td (b) Tj ET Q "
        b"BT 9 50 Td (c) Tj 0 1 -1 0 70 0 Tm (d) Tj 20 0 Td (e) Tj ET"
    )
    assert read_pdf(files.pdf(content_stream)) == "ab\nc\nde\n"


def test_pdf_reads_form_xobjects_and_split_content_streams_and_skips_images():
    resources = (
        b"<< /Font << /F %s >> /XObject << /Form 6 0 R /Im 7 0 R >> >>"
        % files.LATIN_FONT
    )
    objects = [
        b"<< /Pages 2 0 R >>",
        b"<< /Kids [3 0 R] >>",
        b"<< /Resources %s /Contents [4 0 R 5 0 R] >>" % resources,
        files.build_pdf_stream(
            b"/Im Do BI /W 1 /H 1 ID ((\xff EI BT /F 9 Tf (page) Tj"
        ),
        b"<< /Length 8 0 R >>\nstream\r\nET /Form Do\r\nendstream",
        files.build_pdf_stream(
            b"BT (form) Tj ET", b"/Subtype /Form /Matrix [1 0 0 1 0 -20]"
        ),
        files.build_pdf_stream(
            b"endstream endobj ((", b"/Subtype /Image /Filter /DCTDecode"
        ),
        b"11",
    ]
    assert read_pdf(files.build_pdf_from_objects(objects)) == "page\nform\n"


def test_pdf_uses_latest_object_revision():
    original = files.pdf(b"BT /Latin 9 Tf (old) Tj ET")
    revision = b"4 0 obj\n%s\nendobj\n%%%%EOF" % files.build_pdf_stream(
        b"BT /Latin 9 Tf (new) Tj ET"
    )
    assert read_pdf(original + revision) == "new\n"


def test_pdf_ignores_unsupported_font_that_renders_no_text():
    assert read_pdf(files.pdf(b"BT /Glyphs 9 Tf /Latin 9 Tf (a) Tj ET")) == "a\n"


@pytest.mark.parametrize(
    "content",
    [
        files.pdf(b"BT /Glyphs 9 Tf <0102> Tj ET"),
        files.pdf(b"", trailer=b"/Encrypt << /V 1 >>"),
        files.pdf(b"\x80", entries=b"/Filter /LZWDecode"),
        files.build_pdf_from_objects(
            [b"<< /Pages 9 0 R >>", files.build_pdf_stream(b"", b"/Type /ObjStm")]
        ),
    ],
    ids=["glyph ids", "encrypted", "another filter", "object streams"],
)
def test_undecodable_pdf_raises_unsupported_content_error(content):
    with pytest.raises(UnsupportedContentError):
        read_pdf(content)


@pytest.mark.parametrize(
    "content",
    [
        files.pdf(b"")[5:],
        files.pdf(b"")[:-8],
        files.pdf(b"BT /Latin 9 Tf (never closed Tj ET"),
        files.pdf(b"x\x9c", entries=b"/Filter /FlateDecode"),
        files.build_pdf_from_objects([b"<< /Pages 2 0 R >>", b"<< /Kids [2 0 R] >>"]),
    ],
    ids=["no header", "no end", "open string", "stream cut short", "page cycle"],
)
def test_corrupt_pdf_raises(content):
    with pytest.raises(ValueError):
        read_pdf(content)


def test_pdf_tolerates_leading_and_trailing_padding():
    assert (
        read_pdf(bytes(5_000) + files.pdf(b"BT /Latin 9 Tf (a) Tj ET") + bytes(5_000))
        == "a\n"
    )


def build_nested_form_xobjects(depth, leaf_content):
    """Build a one-page PDF of nested form XObjects, each invoking the next ten times."""

    def build_resources(object_number):
        return b"/Resources << /Font << /F %s >> /XObject << /X %d 0 R >> >>" % (
            files.LATIN_FONT,
            object_number,
        )

    forms = [
        files.build_pdf_stream(
            b"/X Do " * 10, b"/Subtype /Form " + build_resources(6 + level)
        )
        for level in range(depth)
    ]
    page = [
        b"<< %s /Contents 4 0 R >>" % build_resources(5),
        files.build_pdf_stream(b"/F 9 Tf (a) Tj /X Do"),
    ]
    leaf_form = files.build_pdf_stream(leaf_content, b"/Subtype /Form")
    page_tree = [b"<< /Pages 2 0 R >>", b"<< /Kids [3 0 R] >>"]
    return files.build_pdf_from_objects([*page_tree, *page, *forms, leaf_form])


def test_pdf_revisits_form_xobjects_only_if_they_contain_text():
    assert read_pdf(build_nested_form_xobjects(12, b"0 0 m 1 1 l S")) == "a\n"
    assert read_pdf(build_nested_form_xobjects(2, b"(b) Tj")) == "a" + "b" * 100 + "\n"


@pytest.mark.parametrize("size", [1, 2, 7])
def test_pdf_statement_parsing_is_independent_of_chunk_boundaries(size):
    content_stream = b"1 0 0 RG % note Tj\n BI /W 1 ID (( EIx EI [(a Tj b) <41 42>] TJ << /K [1] >> BDC T*"
    chunks = [
        content_stream[offset : offset + size]
        for offset in range(0, len(content_stream), size)
    ]
    assert list(parse_statements(chunks)) == list(parse_statements([content_stream]))


@pytest.mark.parametrize(
    ("reader", "content"),
    [
        (read_docx, files.docx(f"<w:p>{'<w:r/>' * 150_000}<w:t>a</w:t></w:p>")),
        (read_xlsx, files.xlsx({"a": f"<row>{'<c/>' * 150_000}</row>"})),
        (read_pdf, files.pdf(b" " * 2**25 + b"/Latin 9 Tf (a) Tj", compress=True)),
    ],
    ids=["docx", "xlsx", "pdf"],
)
def test_peak_memory_does_not_scale_with_markup_size(reader, content):
    tracemalloc.start()
    try:
        assert reader(content).strip() == "a"
        assert tracemalloc.get_traced_memory()[1] < 6 * 2**20
    finally:
        tracemalloc.stop()


def test_reader_aborts_when_text_exceeds_spark_value_limit(monkeypatch):
    monkeypatch.setattr(formats, "SPARK_VALUE_BYTES", 1_000)
    with pytest.raises(TextTooLargeError):
        read_pdf(build_nested_form_xobjects(12, b"(b) Tj"))
