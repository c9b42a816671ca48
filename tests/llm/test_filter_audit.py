"""The filter audit against a plain loop over documents and orders."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from cornice.llm.filter_audit import COUNTS, filter_interactions


def plain_audit(docs, labels):
    """docs: (doc_id, text, source); labels: (doc_id, quality, toxic)."""
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    out = defaultdict(Counter)
    for i, text, source in docs:
        text, part = text or "", source or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and first[text] < i,
        }
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                row, removed = out[part, "".join(order), step], fails[name] and not gone
                row["removed"] += removed
                row["redundant"] += fails[name] and gone
                row["unique_fails"] += fails[name] and sum(fails.values()) == 1
                row["good_lost"] += removed and i in good
                row["toxic_lost"] += removed and i in toxic
                out[part, name]["shapley"] += removed
                gone |= fails[name]
                row["kept"] += not gone
    return {key: (*(row[c] for c in COUNTS), out[key[0], key[1][key[2] - 1]]["shapley"])
            for key, row in out.items() if len(key) == 3}


def test_equals_a_loop_over_all_orders(spark):
    long = " ".join(f"word{i}" for i in range(260))
    docs = [
        (1, long, "a"), (2, long, "a"), (3, long, "b"), (3, long, "b"), (4, "same " * 300, "a"), (5, None, None),
        (6, "", ""), (7, "LOUD words", "b"), (8, long + " #", "b"), (9, "Z" * 20 + " " + long, None), (None, long, "a"),
        (10, "é " * 150 + "\x0b\x0c" + long, "a"), (11, "same " * 300 + "$", "a"), (12, long + " x" * 100_000, "b"),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (4, 1, 0), (7, None, 1), (None, 1, 1), (8, 1, None), (99, 1, 1)]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, source string, fails int, part string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = filter_interactions(table, marks).collect()
    got = {(r.part, r.filter_order, r.step): (*(r[c] for c in COUNTS), r.shapley) for r in rows}
    assert len(rows) == len(got) == 3 * 600
    assert got == plain_audit(docs, labels)
    assert filter_interactions(table.limit(0), marks).count() == 0
