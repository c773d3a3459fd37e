import pytest
import tiktoken

from postlake.llm.bpe import Tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="session")
def expected_ids(tokenizer):
    """Return a function that encodes text to reference token IDs using tiktoken."""
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=tokenizer.ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
