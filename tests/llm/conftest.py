import os

import pytest
from tokenizers import Tokenizer

from ledgerline.llm.tokens import DEFAULT_TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """Return a reference encoder that tokenizes the full text in a single call."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
