import pytest
from tokenizers import Tokenizer

from starkeep.llm.queries import default_tokenizer


@pytest.fixture(scope="session")
def tokenizer_path():
    return default_tokenizer()


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.001")
