"""Small made-up documents that every corpus operation must cope with."""

from __future__ import annotations

import os
import random

import pytest

COLUMNS = "doc_id long, text string, source string, id string, tag string, kept string, row string, spans string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioubcdlmnrst", k=draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def rows():
    """Ids and texts: plain, copied, altered, NULL, empty, blank, very long, without id, repeated."""
    base, other = prose(1, 120), prose(2, 90)
    near = base.split()
    near[60] = "changed"
    return [(5, base), (3, base), (9, " ".join(near)), (4, other), (8, prose(3, 20) + "\n" + other), (10, None), (11, ""),
            (12, " \t\n "), (13, "One"), (14, "one"), (15, prose(4, 30_000)), (16, "Été  déjà  vu <|endoftext|> 's"),
            (None, base), (None, None), (4, other), (17, "x " * 400)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, None if i == 3 else "s", "a", "b", "c", "d", "e") for i, t in rows], COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
