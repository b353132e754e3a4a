import os
from pathlib import Path

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, write_corpus


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def no_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no_corpus"))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write each corpus table with one row per edge-case text, a duplicate and a null-ID row."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (len(EDGE_CASE_TEXTS) - 1, EDGE_CASE_TEXTS[-1]),
        (None, "no id here"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (row_id, text, "en" if row_id != 7 else None, None, None)
            for row_id, text in rows
        ],
        labels=[(row_id, 1 if row_id != 7 else None) for row_id, _ in rows],
        embeddings=[
            (row_id, None if row_id == 7 else [0.5, 0.25]) for row_id, _ in rows
        ],
        pages=[(row_id, None, text) for row_id, text in rows],
    )
