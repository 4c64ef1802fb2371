import os
from functools import cache

import pytest
from tokenizers import Tokenizer

from orgpulse.llm.queries import load_vocabulary


@pytest.fixture(scope="session")
def tokenizers():
    """Return a cached loader mapping a file name to our vocabulary and the reference tokenizer."""

    @cache
    def load(filename):
        path = os.path.join(os.environ["TOKENIZER_DIR"], filename)
        return load_vocabulary(filename), Tokenizer.from_file(path)

    return load
