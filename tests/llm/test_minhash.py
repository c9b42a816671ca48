"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from cornice.llm import minhash


def plain_groups(docs):
    sets = []
    for i, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = [w for w in re.split("[\x20\x09-\x0d]+", lower) if w]
        k = min(3, len(words))
        sets.append((i, {" ".join(words[j : j + k]) for j in range(len(words) - k + 1)} if words else set()))
    root = {i: i for i, _ in docs}

    def find(i):
        return i if root[i] == i else find(root[i])

    for (i, a), (j, b) in combinations(sets, 2):
        if a and 100 * len(a & b) >= 85 * len(a | b):
            low, high = sorted((find(i), find(j)))
            root[high] = low
    return {(i, len(s), find(i), find(i) == i) for i, s in sets}


@pytest.fixture(scope="module")
def copies():
    """Texts made up for the test: originals, copies with more and more changed words, and a passage that many share."""
    rng = random.Random(3)
    made, words = [], [f"w{i}" for i in range(3000)]
    for _ in range(12):
        text = rng.choices(words, k=rng.choice([30, 90, 300]))
        made.append(text)
        for edits in range(12):
            copy = list(text)
            for _ in range(edits * len(text) // 150 + edits % 2):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            made.append(copy)
    passage = rng.choices(words, k=60)
    made += [passage + rng.choices(words, k=60) for _ in range(150)]
    rng.shuffle(made)
    return [(i * 3, " ".join(text)) for i, text in enumerate(made)]


def test_equals_all_pairs(spark, copies):
    odd = [(5000, None), (5001, ""), (5002, " \n"), (5003, "one"), (5004, "ONE"), (5005, "two words"), (5006, "É a b"),
           (5007, "é a b"), (5008, "x y z " * 40_000), (5009, "y z x " * 40_000)]
    docs = copies + odd
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, node string, band int")
    got = {tuple(r) for r in minhash.near_duplicates(table).collect()}
    assert got == plain_groups(docs)


def test_rows_without_or_with_repeated_ids(spark):
    docs = [(3, "a b c d"), (7, "a b c d"), (7, "e f g h"), (5, "e f g h"), (None, "a b c d"), (None, None), (9, "i j k")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    rows = [(r.doc_id, r.component_id, r.kept) for r in minhash.near_duplicates(table).collect()]
    assert sorted(rows, key=str) == sorted(
        [(3, 3, True), (7, 3, False), (7, 3, False), (5, 3, False), (None, None, True), (None, None, True), (9, 9, True)], key=str)
    assert minhash.near_duplicates(table.limit(0)).count() == 0


def test_estimates_and_merged_registers():
    rng = np.random.default_rng(1)
    common, a, b = (rng.integers(-(1 << 62), 1 << 62, n) for n in (800, 150, 50))
    one, two = np.concatenate([common, a]), np.concatenate([common, b])
    rows = [minhash.registers(s)[None] for s in (one, two, np.concatenate([one, b]))]
    assert (np.maximum(rows[0], rows[1]) == rows[2]).all()
    estimate = minhash.estimated_similarity(rows[0], rows[1], np.array([950]), np.array([850]))
    assert abs(estimate[0] - 0.8) < 0.1
