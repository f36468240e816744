"""Test data and DataFrame helpers. All texts are synthetic."""

import random
import re

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key count n size draw copies share target source_key fingerprint root text_hash "
    "component_id score sentences toxic signature token_ids decoded digest salt notices n_words "
    "n_tokens payload original shard tile col pos a.b"
).split()

# Texts built from fragments that tokenizers and word splitters often mishandle.
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(
        [
            " ",
            "  ",
            "\n",
            "\t",
            "\r\n",
            "\x0b",
            "\x1c",
            "\x85",
            "\xa0",
            "　",
            "\0",
            "'",
            "'ll",
        ]
        + [
            "'s",
            "l",
            "A",
            "the",
            "É",
            "ß",
            "税",
            "😀",
            "7",
            "½",
            ".",
            "!?",
            "_",
            "<|endoftext|>",
        ]
    ),
    max_size=30,
).map("".join)


def generate_random_text(seed, n_words, vocabulary=5_000):
    """Generate random words, with a period after every twelfth word."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return " ".join(f"w{n}" + "." * (i % 12 == 11) for i, n in enumerate(word_ids))


def tokenize_words(text):
    """Lowercase ASCII letters and split on ASCII whitespace."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n", None),
    (4, "One", None),
    (5, generate_random_text(5, 40), "a"),
    (5, generate_random_text(5, 40), "a"),
    (6, generate_random_text(6, 40), "b"),
    (6, generate_random_text(7, 40), "b"),
    (7, generate_random_text(6, 40), "😀"),
    (None, generate_random_text(8, 30), "￿"),
    (None, None, None),
    (-(2**63), "ÉCOLE İ 税务　😀\0 it's\xa0 <|endoftext|>\x1c\r\n", ""),
    (2**63 - 1, generate_random_text(9, 30_000), "b"),
    (8, "x" * 40_000, "a"),
]


def table(spark, schema, rows):
    """Create a DataFrame from `rows`, coalesced to two partitions."""
    data = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(data).coalesce(2)


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return table(spark, DOCUMENT_SCHEMA, rows)


def add_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def assert_extra_columns_preserved(result, *overwritten_columns):
    row = result.first()
    assert all(
        row[name] == "extra"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in overwritten_columns
    )
    assert len(set(result.columns)) == len(result.columns)
