"""Small made-up document tables with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 60) -> str:
    """Random words from a small vocabulary; the same seed gives the same text."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choice("aeioubdklmnrst") for _ in range(pick.randint(2, 8))) for _ in range(400)]
    return " ".join(pick.choice(vocabulary) for _ in range(words))


def table(spark, texts):
    """Documents numbered in order, with null languages and sources."""
    return spark.createDataFrame([(i, t, None, None, None if t is None else len(t)) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, one word, other scripts, a very long text and repeats."""
    return [None, "", " \n\t", "word", "word", "Привет мир", "日本語 テキスト", prose(1), prose(1), prose(2, 30_000), None]
