"""Fixtures that load the same BPE vocabulary with lotledger and with tiktoken."""

from __future__ import annotations

import pytest
import tiktoken

from lotledger.llm.bpe import Vocabulary, get_tokenizer_path
from lotledger.llm.queries import RANK_FILE
from tests.llm.corpora import build_tiktoken_encoding


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(get_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="session")
def encoding() -> tiktoken.Encoding:
    return build_tiktoken_encoding()
