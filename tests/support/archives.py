"""Builders for small test archives of edge-case rows. All data is synthetic."""

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from corpus_topics.sources.archive import SCHEMAS
from tests.support import files

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}
FILE_MODIFIED_AT = datetime(2020, 12, 31, 23, 30, tzinfo=UTC)


def make_arrow_table(table_name, rows):
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in fields}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_archive(output_dir, tables):
    """Write every archive table as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def change(change_id, path, change_type, day, text=None):
    """Build a change row timestamped 23:00 UTC on the given day of January 2024.

    In time zones east of UTC, this timestamp falls on the next day.
    """
    changed_at = day and datetime(2024, 1, day, 23, tzinfo=UTC)
    return (
        change_id,
        path,
        change_type,
        changed_at,
        datetime(2024, 2, 1, tzinfo=UTC),
        text,
    )


def make_source_file_row(name, content):
    return f"file:/archive/{name}", FILE_MODIFIED_AT, len(content or b"lost"), content


def build_edge_case_tables():
    return {
        "source_files": _build_source_file_rows(),
        "doc_texts": _texts(),
        "doc_changes": _build_change_rows(),
        "doc_tokens": _tokens(),
        "documents": list(enumerate(_SPACE_DELIMITED_TEXTS)),
        "lexicon_lines": list(enumerate(_LEXICON_LINES, 1)),
        "word_lists": [
            *(
                ("stop", line_no, line)
                for line_no, line in enumerate(_STOPWORD_LINES, 1)
            ),
            *(
                ("user", line_no, line)
                for line_no, line in enumerate(_USER_DICTIONARY_LINES, 1)
            ),
            ("other", 1, "审计预算"),
        ],
        "model_terms": [
            (term, _to_dense_topic_counts(counts))
            for term, counts in _MODEL_TERMS.items()
        ],
        "model_docs": [
            (doc_id, _to_dense_topic_counts(counts))
            for doc_id, counts in _MODEL_DOCS.items()
        ],
    }


_LEXICON_LINES = [
    *(
        "税务\tn\t7",
        "税务局 nt\r",
        "发票\tv",
        "发票\tn",
        "管理\tvn",
        "重要\tad",
        "电子\tn",
        "税\tn",
    ),
    *(
        "国家\tn",
        "预算\tn",
        "会议\tn",
        "稽查\tN",
        "vat\tnx",
        "GDP\tn",
        "𠮷祥\ta",
        "一举两得\ti",
    ),
    *(
        " 前导\tn",
        "双隔\t\tn",
        "无标",
        "全角\u3000n",
        "",
        None,
        "预算\t",
        "审计\x0bn",
        "𠮷\tn",
    ),
]
_STOPWORD_LINES = ["的\r", "国家\r", " 关于 ", "", None, "国家"]
_USER_DICTIONARY_LINES = [
    "电子发票",
    "\t国家",
    "会议",
    "新词",
    "审计预算",
    "A股",
    "\u3000",
]
_SPACE_DELIMITED_TEXTS = [
    "Déjà vu, DÉJÀ vu",
    "a b",
    None,
    " \n",
    "  ",
    "naïve_Straße 42",
    "vu x1 x2 x3 x4",
]

_MODEL_TERMS = {
    "税务": {0: 5.0, 1: 1.0},
    "税务局": {0: 5.0},
    "发票": {0: 2.5, 1: 4.0},
    "预算": {1: 4.0, 2: 0.5},
    "国家": {1: 9.0},
    "无人使用": {0: 7.0, 3: 1.0},
    "会议": {},
}
_MODEL_DOCS = {
    1: {0: 3.0, 1: 1.0},
    2: {0: 2.0, 1: 2.0},
    3: {2: 1.0},
    5: {1: 0.25},
    6: {},
    7: {19: 1.0},
    8: {0: 6.0, 1: 2.0},
    99: {3: 1.0},
    2**40: {0: 1.0, 5: 0.5},
}


def _to_dense_topic_counts(sparse_counts):
    return [sparse_counts.get(topic, 0.0) for topic in range(20)]


def _texts():
    notice = "\n \n内部资料 \r\n\r\n关于电子发票管理的通知\n\u3000国家税务局的重要发票，ＶＡＴ税务。\n"
    return [
        (1, "file:/r/a.doc", "office_1", FILE_MODIFIED_AT, notice),
        (
            2,
            "file:/r/a.doc",
            "office_1",
            FILE_MODIFIED_AT,
            "预算会议纪要 第3号 预算\x0b\n审计发票",
        ),
        (3, "file:/r/empty", None, None, " \n\t\n"),
        (4, "file:/r/null", "office_2", FILE_MODIFIED_AT, None),
        (5, "hdfs://n/file:/b", None, None, "   "),
        (6, "/r/𠮷", "unknown", FILE_MODIFIED_AT, "《未闭合\u2028《𠮷祥》GDP\r会议"),
        (7, "/r/￮", None, FILE_MODIFIED_AT, '会议"引号"\\\x01{"index":'),
        (8, "file:file:/c", "office_2", FILE_MODIFIED_AT, notice),
        (9, "file:file:/c", "office_2", None, "无空格文本"),
        (
            2**40,
            "file:/r/d",
            "office_1",
            FILE_MODIFIED_AT,
            "特密级急税务\u00a0税务局 电子\u0085审计预算重要",
        ),
    ]


def _build_change_rows():
    return [
        change(1, "file:/r/a.doc", "save", 3, "旧的预算"),
        change(2, "file:/r/a.doc", "save", 5, "关于预算的请示\n发票审计"),
        change(2, "file:/r/a.doc", "save", 5, "关于预算的请示\n发票审计"),
        change(3, "file:/r/a.doc", "delete", 4),
        change(4, "file:/r/d", "save", 2, "税务"),
        change(5, "file:/r/d", "delete", 2),
        change(6, "file:/new", "delete", 1),
        change(7, "file:/new", "save", 2, "税务局 𠮷祥vat"),
        change(8, "file:/never", "delete", 1),
        change(9, "file:file:/c", "save", 6, None),
        change(10, "file:/unknown-terms", "save", 6, "审计"),
        change(11, None, "save", 1, "税务"),
        change(12, "/r/𠮷", "delete", None),
        change(13, "/r/𠮷", "SAVE", 9, "税务"),
        change(13, "/r/𠮷", "SAVE", 9, "税务"),
        change(14, "/r/𠮷", None, 9),
    ]


def _tokens():
    tokens_by_doc = {
        1: ["税务", "的", "税务", None, "", "发票", "管理", "国家", "an", "c0", "2020"],
        2: [None],
        3: ["税", "𠮷", "的"],
        4: [
            "VAT",
            "vat",
            "ｖａｔ",
            "𠮷祥",
            "新词",
            "一举两得",
            "稽查",
            "c0",
            "税务",
            "  ",
            "12\n",
        ],
        2**40: ["发票", "￮￮", "２０", "税务"],
    }
    rows = [
        (doc_id, position, token)
        for doc_id in tokens_by_doc
        for position, token in enumerate(tokens_by_doc[doc_id])
    ]
    return rows[::-1]


def _build_source_file_rows():
    letter_docx = files.docx(
        files.build_docx_paragraph("关于预算的函")
        + files.build_docx_paragraph("预算会议")
    )
    sheet_xml = '<row><c t="inlineStr"><is><t>发票</t></is></c><c><v>7</v></c></row>'
    content_by_name = {
        "a/通知 (2).txt": "关于发票的通知\r\n\r\n税务局发票".encode("gbk"),
        "a/5%+1.txt": "\ufeff重要会议。".encode(),
        "a/both.txt": "税务".encode(),
        "a/wide.txt": "税务".encode("utf-16"),
        "a/blank.txt": b" \r\n",
        "a/zero.txt": b"",
        "a/lost.txt": None,
        "a/.hidden.txt": b"hidden",
        "a/_draft=1.docx": letter_docx,
        "a/LOUD.TXT": b"loud",
        "b.d/no-extension": b"plain",
        "b.d/old.doc": b"\xd0\xcf\x11\xe0",
        "b.d/letter.docx": letter_docx,
        "b.d/cut.docx": letter_docx[:-30],
        "b.d/book.xlsx": files.xlsx({"税务": sheet_xml}),
        "b.d/talk.pptx": files.pptx("<a:p><a:r><a:t>审计预算</a:t></a:r></a:p>"),
        "b.d/page.pdf": files.pdf(
            b"BT /Han 9 Tf %s Tj ET" % files.encode_pdf_utf16_string("电子税务")
        ),
        "b.d/glyphs.pdf": files.pdf(b"BT /Glyphs 9 Tf <0102> Tj ET"),
    }
    return [
        make_source_file_row(name, content) for name, content in content_by_name.items()
    ]
