"""Fixtures for the vocabulary under test and the reference tokenizer."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallymill.llm.bpe.vocabulary import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))
