"""Shared tokenizer fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from platewatch.llm.tokenizing import DEFAULT_TOKENIZER, DocumentEncoder


@pytest.fixture(scope="session")
def encoder() -> DocumentEncoder:
    return DocumentEncoder()


@pytest.fixture(scope="session")
def ids_of() -> Callable[[str | None], list[int]]:
    """Reference encoder that calls the tokenizer directly and appends the end-of-document token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
