"""Fixtures for edge-case documents and reference tokenizers."""

import base64
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from corpus_topics.llm.pre_tokens import SPLIT_PATTERN
from corpus_topics.llm.queries import RANKS_FILE, TOKENIZER_FILE
from corpus_topics.llm.tables import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, add_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def tiktoken_ids():
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
