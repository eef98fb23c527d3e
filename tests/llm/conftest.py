"""Fixtures for the corpus tests."""

from __future__ import annotations

import os

import pytest

from tillwatch.llm.queries import default_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabulary files")
    return default_tokenizer_path()
