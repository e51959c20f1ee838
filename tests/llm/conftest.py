"""Shared fixtures for the corpus operator tests."""

import pytest

from shardwright.llm import jobs
from shardwright.llm.tokenizer import TokenizerFile, get_tokenizer_path
from tests.llm.corpus import DOCUMENTS_SCHEMA, with_conflicting_columns


@pytest.fixture(scope="session")
def documents(table):
    """Return a DataFrame factory for (id, text) pairs that adds columns colliding with operator-internal names."""
    return lambda pairs: with_conflicting_columns(table(pairs, DOCUMENTS_SCHEMA))


@pytest.fixture(scope="session")
def word_tokenizer(spark):
    return jobs.load_word_tokenizer(spark)


@pytest.fixture(scope="session")
def byte_tokenizer(spark):
    return TokenizerFile(spark, get_tokenizer_path(jobs.BYTE_TOKENIZER_FILE))
