"""Fixtures for the reference tokenizer."""

import pytest
from tokenizers import Tokenizer

from scorebook.llm.jobs import load_default_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
