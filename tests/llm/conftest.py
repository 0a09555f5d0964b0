"""Shared tokenizer fixtures."""

import os

import pytest
import tokenizers

from martwright.llm.bpe import DEFAULT_TOKENIZER_FILE, Tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer.load(spark)


@pytest.fixture(scope="session")
def library() -> tokenizers.Tokenizer:
    """Load the reference Hugging Face tokenizer whose output the operators must match."""
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
