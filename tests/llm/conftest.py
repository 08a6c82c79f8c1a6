"""Tokenizer fixtures."""

import os
from collections.abc import Callable
from functools import cache

import pytest
from tokenizers import Tokenizer

from shelflift.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the folder of the tokenizer files"
    )


@pytest.fixture(scope="session")
def byte_vocabulary(tokenizer_dir: str) -> Vocabulary:
    return Vocabulary(
        os.path.join(tokenizer_dir, "byte_bpe_50k.json"), end_id=2, by_words=True
    )


@pytest.fixture(scope="session")
def word_vocabulary(tokenizer_dir: str) -> Vocabulary:
    return Vocabulary(
        os.path.join(tokenizer_dir, "word_bpe_49k.json"), end_id=1, by_words=True
    )


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[Vocabulary, str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole document in one call and appends the end token id."""
    load_tokenizer = cache(Tokenizer.from_file)

    def encode(vocabulary: Vocabulary, text: str | None) -> list[int]:
        tokenizer = load_tokenizer(vocabulary.path)
        tokenizer.encode_special_tokens = True
        return [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        ]

    return encode
