"""Shared tokenizer and sample text fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from tests.comparison import connect
from visitodds.llm.bpe import BytePairCodec
from visitodds.llm.vocabularies import BYTE_BPE_FILE, vocabulary_path


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec(vocabulary_path(BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_path(BYTE_BPE_FILE)))


@pytest.fixture(scope="session")
def sample_texts(medium_dir) -> dict[int, str]:
    return dict(
        connect(medium_dir).execute("SELECT doc_id, text FROM documents").fetchall()
    )
