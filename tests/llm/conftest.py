"""Fixture for the tokenizer file path."""

import os
from pathlib import Path

import pytest

from tablesync.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
