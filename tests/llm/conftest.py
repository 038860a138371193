import pytest

from tallyhouse.llm.bpe import BytePairCodec
from tallyhouse.llm.queries import RANK_FILE
from tallyhouse.llm.token_ids import tokenizer_path


@pytest.fixture(scope="session")
def codec():
    return BytePairCodec.from_file(tokenizer_path(RANK_FILE))
