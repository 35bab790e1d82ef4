"""Shared tokenizer and edge-case document fixtures for the corpus operator tests."""

import os

import pytest
from tokenizers import Tokenizer

from riskloom.llm.tokens import ByteBpe
from tests.llm.corpora import EDGE_CASE_ROWS, with_conflicting_columns


@pytest.fixture(scope="session")
def tokenizer(spark):
    return ByteBpe(spark)


@pytest.fixture(scope="session")
def plain_tokenizer():
    """Load the same vocabulary as ``tokenizer`` without the Spark wrapper."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="session")
def awkward(spark):
    return with_conflicting_columns(spark, EDGE_CASE_ROWS)
