"""Small made-up documents, and odd ones, for the corpus operations."""

from __future__ import annotations

import os
import random

import pytest
from made_up import SCHEMA, prose, with_extras


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, repeated rows and ids, empty, blank, very long and one-word texts."""
    rng = random.Random(3)
    text = prose(rng)
    rows = [(1, text, "en", "a"), (1, text, "en", "a"), (1, prose(rng), "en", None), (None, text, None, "b"), (None, None, None, None),
            (2, None, "en", "b"), (3, "", "en", "b"), (4, " \n\t \n", "de", "a"), (5, "word", "de", "b"), (6, "x" * 20_000, "en", "c"),
            (7, "\n".join(prose(rng, "de", 60) for _ in range(300)), "de", "c"), (8, "1 2 3   \x00 \U0001F600", None, "")]
    return spark.createDataFrame(with_extras(rows), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
