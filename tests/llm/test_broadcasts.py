"""Tests that broadcast values can be unpickled on executors without this package installed."""

import pickle
import subprocess
import sys

import numpy as np

from corpus_topics.llm.broadcasts import CloudpickleWrapper
from corpus_topics.llm.byte_merges import ByteVocabulary
from corpus_topics.llm.json_tokenizer import JsonTokenizer
from corpus_topics.llm.maxent import ContextFeature, MaxEntModel
from corpus_topics.llm.queries import RANKS_FILE, TOKENIZER_FILE
from corpus_topics.llm.tables import resolve_tokenizer_path

WORKER_SCRIPT = """
import pickle, sys, pyarrow as pa
sys.modules["corpus_topics"] = None
vocabulary, tokenizer, model = pickle.load(sys.stdin.buffer)
ids = tokenizer.encode(pa.array(["some text"]))
print(vocabulary.decode(ids)[0].as_py(), model.copy().features)
"""


def test_vocabularies_and_models_unpickle_without_package_installed():
    values = (
        ByteVocabulary.read(resolve_tokenizer_path(RANKS_FILE)),
        JsonTokenizer(resolve_tokenizer_path(TOKENIZER_FILE)),
        MaxEntModel.unigram([ContextFeature((1,))], np.ones((2, 2)), 4),
    )
    payload = pickle.dumps(CloudpickleWrapper(values))
    stdout = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT], input=payload
    )
    assert stdout == b"b'some text' [Feature(distances=(1,), coarse=False)]\n"
