"""Packing, sharding, token counts, search, toxicity and leaks against plain versions or held-out rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from cornice.llm import decontamination, knn, packing, sharding, token_counts, toxicity
from cornice.llm.tokenizer import encode, tokenizer_folder
from tests.llm.conftest import prose

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_tokenizer
def test_both_encoders_agree():
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(os.path.join(tokenizer_folder(), "byte_bpe_50k.json"))
    for text in ["", "Ää  \n\n x<|endoftext|>y", " " * 3000 + "z", "a" * 4000, "it's 12345 ñ🙂\t ", prose(3, 500)]:
        assert encode(text, tokenizer_folder()).tolist() == full.encode(text, add_special_tokens=False).ids


@needs_tokenizer
def test_packed_pieces_give_the_documents_back(docs, texts):
    pieces = packing.pack_documents(docs, capacity=256).collect()
    ids = [np.append(encode(text, tokenizer_folder()), 1).astype("<u4") for _, text in texts]
    want = sorted(
        (-1 if doc_id is None else doc_id, start, len(x[start : start + 256]), zlib.crc32(x[start : start + 256].tobytes()), len(x))
        for (doc_id, _), x in zip(texts, ids) for start in range(0, len(x), 256)
    )
    assert sorted((-1 if p.doc_id is None else p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces) == want
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(places))])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 256
    assert len(sequences) <= sum(map(len, ids)) / 256 + 3


def test_best_fill_leaves_the_least_slack():
    rng = random.Random(2)
    for _ in range(200):
        left = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(rng.randint(0, 5))}
        room, sums = rng.randint(0, 60), {0}
        for length, count in left.items():
            sums |= {s + length * c for s in sums for c in range(count + 1)}
        chosen = packing.best_fill(left, room)
        assert all(count <= left[length] for length, count in chosen.items())
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= room)


@needs_tokenizer
def test_token_counts_for_every_limit(docs, texts):
    lengths = np.array([len(encode(text, tokenizer_folder())) for _, text in texts])
    rows = token_counts.context_limits(token_counts.length_histogram(docs)).collect()
    assert {r.context_limit for r in rows} == set(lengths.tolist())
    for r in rows:
        assert r.kept_tokens == np.minimum(lengths, r.context_limit).sum()
        assert r.longer_documents == (lengths > r.context_limit).sum()
        assert r.quantile == pytest.approx((lengths <= r.context_limit).mean())
        assert r.total_tokens == lengths.sum()


def test_shards_are_even_and_numbered(spark):
    rows = [(i, prose(i // 3, 5 + i % 40)) for i in range(3000)] + [(-1, None), (-2, ""), (None, "x"), (-1, None)]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5).toPandas()
    assert len(got) == len(rows)
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in got.groupby("shard")["slot"])
    assert got.groupby("text_crc32")["shard"].nunique().max() == 1
    crowd = spark.createDataFrame([(i, "same") for i in range(50)], "doc_id long, text string")
    assert sharding.shard_documents(crowd, 4).select("shard").distinct().count() == 1
    assert sharding.shard_documents(crowd.limit(0), 4).count() == 0


def test_top_k_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(knn, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(3)
    vectors = [rng.normal(size=4).astype("float32").tolist() for _ in range(200)] + [[1.0, 2.0, 3.0, 4.0]] * 60
    vectors += [None, [], [float("nan")], [None, 1.0], [float("inf")], [1.0, 2.0]]
    table = spark.createDataFrame([*enumerate(vectors), (None, [1.0])], "vec_id long, embedding array<float>")
    usable = {
        i: np.floor(64 * np.pad(np.array(v, dtype=float), (0, 4 - len(v)))).astype(int)
        for i, v in enumerate(vectors) if v is not None and None not in v and np.isfinite(v).all()
    }
    want = []
    for i, q in usable.items():
        if i % 2 == 0:
            best = sorted((-int(q @ x), j) for j, x in usable.items() if j != i)[:7]
            want += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    got = knn.top_k(table, "vec_id % 2 = 0", 7)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert knn.top_k(table.limit(0), "true").count() == 0
    assert knn.query_groups(pd.DataFrame({"n": [3, 9, 2]}), most=4)["first"].tolist() == [0, 1, 4]


def test_repeated_rows_take_no_ranks(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.integers(-9, 9, 4).astype(float).tolist()) for i in range(80)]
    repeated = [*rows, rows[0], rows[0], rows[5], (7, [9.0, -9.0, 9.0, -9.0]), (10, [-9.0, 9.0, 0.0, 1.0])]
    scores: dict[tuple[int, int], int] = {}
    for i, q in repeated:
        for j, x in repeated:
            if i % 10 == 0 and i != j:
                scores[i, j] = max(scores.get((i, j), -(10**9)), int(np.dot(q, x)))
    want = []
    for i in range(0, 80, 10):
        best = sorted((-score, j) for (q, j), score in scores.items() if q == i)[:20]
        want += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    table = spark.createDataFrame(repeated, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, knn.top_k(table, "vec_id % 10 = 0", scale=1).collect())) == sorted(want)


def test_toxicity_on_held_out_documents(spark):
    # insults made up for the test; only some of their forms occur in the training rows
    insults = [stem + tail for stem in ("grobnik", "vlastur") for tail in ("", "en", "ish", "ful", "dom", "ward")]
    rng = random.Random(5)
    rows = [(i, prose(i, 40) + (" " + rng.choice(insults) + " " + prose(-i, 5)) * (i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.train(table.drop("toxic"), table.drop("text"))
    extra = table.unionByName(spark.createDataFrame([(None, None, 0), (-1, "", 0)], table.schema))
    scored = extra.withColumn("score", toxicity.toxicity_score(machine)).where(f"doc_id is null or {toxicity.HELD_OUT} or doc_id < 0").collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.97
    assert toxicity.keep_clean(table, table.drop("text").where("toxic = 0")).count() == len(rows), "one kind of label: keep all"
    assert toxicity.keep_clean(table.limit(0), table.limit(0)).count() == 0


def test_toxicity_that_only_pairs_of_words_tell():
    # words made up for the test: each occurs as often in toxic texts as in others, only who is called what matters
    rng = random.Random(8)
    rows = []
    for i in range(2400):
        one, two = rng.choice(["drem", "folk"]), rng.choice(["zorb", "quil"])
        words = [*prose(i, 25).split(), one, two]
        rng.shuffle(words)
        rows.append((" ".join(words), int((one == "drem") == (two == "zorb"))))
    terms, labels = [toxicity.text_terms(text) for text, _ in rows], np.array([label for _, label in rows])
    machine = toxicity.fit_machine(terms[:2000], labels[:2000])

    def accuracy():
        return np.mean([(machine.score(text) >= 0.5) == label for text, label in rows[2000:]])

    assert accuracy() > 0.95
    machine.factors = np.zeros_like(machine.factors)
    assert accuracy() < 0.65


def test_benchmark_items_are_found_with_edits(docs, spark):
    item = "The probe reached nine layers; below them, a crust of melted grains carried the whole slab."
    edited = item.upper().replace("NINE", "TEN").replace(";", " -")
    rows = [(1, prose(1, 300) + " " + item + " " + prose(2, 90)), (2, edited), (3, prose(3, 500)), (4, None), (5, ""), (5, item)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, row_hash int")
    items = spark.createDataFrame([(7, item), (8, "two words"), (9, None), (None, "x y z")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.contaminated(table, items).collect()}
    assert found == {(1, 7): 0, (2, 7): 3, (5, 7): 0}
    kept = decontamination.keep_uncontaminated(table, items)
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_every_copy_within_the_edit_limit_is_found():
    rng = random.Random(6)
    items = [(i, prose(i, 6 + i % 40)) for i in range(150)]
    texts = []
    for i, item in items:
        # copies corrupted on purpose: a letter in every second word, or edits at random places up to the limit
        words = [w[:2] + "q" + w[3:] if n % 2 else w for n, w in enumerate(item.split())]
        letters = list(item)
        for _ in range(int(0.15 * len(item))):
            at = rng.randrange(len(letters))
            letters[at : at + 1] = rng.choice(["", "q", letters[at] + "q"])
        texts += [f"{prose(900 + i, 30)} {copy} {prose(800 + i, 30)}" for copy in (" ".join(words), "".join(letters))]
    index = decontamination.ItemIndex(items)
    found = {(n, item): edits for n, item, edits in index.matches(texts)}
    for n, text in enumerate(texts):
        item = items[n // 2][1]
        edits = decontamination.fewest_edits(item.encode(), decontamination.plain_words(text))
        assert found.get((n, n // 2)) == (edits if edits <= 0.15 * len(item) else None)
    assert len({n for n, _ in found}) > 250


def test_items_without_spaces_and_short_items(monkeypatch):
    monkeypatch.setattr(decontamination, "SCAN_BYTES", 50)
    chinese = "积雪深度在北坡达到两米并且雪层之间有一层坚硬的冰壳"
    index = decontamination.ItemIndex([(1, chinese), (2, "ice"), (3, "雪崩"), (4, "hoar"), (5, "..."), (6, "rime ice")])
    texts = [f"昨天的报告说{chinese}所以我们没有上山" * 2, "Slice the price", "On ice, hoarse", "今天有雪崩危险", "x " * 60 + "Rime-ice!", None]
    assert sorted(index.matches(texts)) == [(0, 0, 0), (2, 1, 0), (3, 2, 0), (4, 1, 0), (4, 4, 0)]


def test_edit_distance_to_any_part():
    rng = random.Random(1)
    for _ in range(300):
        item = bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 9)))
        region = bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 14)))
        above = [0] * (len(region) + 1)
        for i, x in enumerate(item, 1):
            row = [i]
            for j, y in enumerate(region, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
            above = row
        assert decontamination.fewest_edits(item, region) == min(above)
