"""Shared fixtures for the corpus operator tests."""

import pytest

from reelmart.llm.token_counts import read_model


@pytest.fixture(scope="session")
def piece_model() -> bytes:
    return read_model()
