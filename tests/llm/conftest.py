"""Small made-up documents that hold the odd cases every text operator must accept."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part int, score double"


def prose(seed: int, words: int) -> str:
    """Made-up prose; the same seed gives the same text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["the", "on", "er", "sh", "ti", "ha", "ed"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    long = prose(1, 9000)
    return [
        (1, prose(2, 80)),
        (2, None),
        (3, ""),
        (4, " \n\t "),
        (5, long),
        (6, long + " And one more word."),
        (7, prose(2, 80)),
        (7, prose(2, 80)),  # the same row twice
        (8, "Äpfel, naïve café — 東京 🙂 it's we'll  double  spaces\r\n\r\nend"),
        (9, "x" * 5000),
        (None, prose(2, 80)),
        (None, None),
        (10, "short"),
        (11, prose(3, 60) + " " + prose(2, 80) + " " + prose(4, 60)),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with columns whose names operators also use inside."""
    rows = [(i, t, None, "a", len(t or ""), 1, 0.5) for i, t in odd_texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def rank_file() -> bytes:
    from loomline.llm.reports import read_ranks

    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks()
