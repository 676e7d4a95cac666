from __future__ import annotations

import os

import pytest

from loadbay.llm.corpus_jobs import PIECE_MODEL


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a DataFrame from texts, with `doc_id` numbered from 0."""
    return lambda texts: frame("doc_id long, text string", *enumerate(texts))


@pytest.fixture(scope="session")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
