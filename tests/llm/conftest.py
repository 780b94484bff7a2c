"""Shared tokenizer and DataFrame fixtures for the corpus tests."""

import os

import pytest
import tokenizers

from adtally.llm.tokenizer import DEFAULT_VOCABULARY, Tokenizer
from tests.llm.corpus import DOCS_SCHEMA


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer():
    """Reference tokenizer from the ``tokenizers`` library, loaded with the same vocabulary as ours."""
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], f"{DOCS_SCHEMA}, lang STRING, source STRING")
