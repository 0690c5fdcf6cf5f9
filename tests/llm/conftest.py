import pytest
from tokenizers import Tokenizer

from yieldmill.llm.tables import resolve_tokenizer_file


@pytest.fixture(scope="session")
def token_ids():
    """Return a reference encoder that converts a full text to token IDs using `tokenizers` directly."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
