"""Documents made up for the tests, with nulls, copies, repeated rows and column names that clash."""

from __future__ import annotations

import random

import pytest

WORDS = "snow pit layer depth north ridge probe radar grain crust wind slab melt river tower valley".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    made = [rng.choice(WORDS) + rng.choice(WORDS) if rng.random() < 0.7 else rng.choice(WORDS) for _ in range(words)]
    return " ".join(made)


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    passage = prose(1000, 60)
    rows = [(i, prose(i, 20 + 7 * i)) for i in range(24)]
    rows += [(30, None), (31, ""), (32, ""), (33, "   \n"), (34, "one"), (35, "two words")]
    rows += [(40 + i, prose(200 + i, 15) + " " + passage + " " + prose(300 + i, 9)) for i in range(6)]
    rows += [(50, prose(5, 55)), (51, prose(5, 55)), (52, prose(5, 55) + " end"), (51, prose(5, 55))]
    rows += [(None, prose(5, 55)), (None, None), (60, "a" * 5000), (61, "é" * 300), (62, prose(62, 20_000))]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(doc_id, text, "x", 1, "y") for doc_id, text in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, row_id int, spans string").repartition(3)
