"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tidewharf.llm.jobs import default_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return default_tokenizer_path()


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)
