"""Session and vocabulary folder for the corpus tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.environ["TOKENIZER_DIR"]
