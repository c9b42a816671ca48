"""Repeated strings, passages, lines and near copies against plain versions of the same rules."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cornice.llm import chunks, simhash, suffixes, templates
from cornice.llm.components import connected_components
from tests.llm.conftest import prose


def without_repeats(texts: list[bytes], size: int) -> list[tuple[int, int, str]]:
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if seen[text[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out.append((len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize(("size", "prefix"), [(60, 20), (40, 40)])
def test_repeated_strings_go_everywhere(docs, texts, size, prefix):
    short = docs.where("text is null or length(text) < 20000")
    got = suffixes.drop_repeated_strings(short, size, prefix, batches=3).collect()
    want = without_repeats([(t or "").encode() for _, t in texts if len(t or "") < 20000], size)
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got) == sorted(want)


def test_repeated_strings_across_pieces_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "PIECE_BYTES", 100)
    rows = [prose(1, 90), "x " + prose(1, 90)[37:400] + prose(2, 30), prose(3, 50)]
    got = suffixes.drop_repeated_strings(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), 50, 16)
    want = without_repeats([r.encode() for r in rows], 50)
    assert [r.n_removed for r in got.orderBy("doc_id").collect()] == [w[1] for w in want]


def test_passages_keep_one_occurrence(docs, texts):
    rows = chunks.drop_passages(docs).collect()
    assert len(rows) == len(texts)
    by_id = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert by_id[30].text is None and by_id[31].text == ""
    assert by_id[40].n_removed == 0
    assert all(by_id[i].n_removed > 200 for i in range(41, 46))
    assert all(by_id[i].n_removed == 0 for i in range(6, 24)), "documents without copies stay whole"
    assert "".join(r.text or "" for r in rows).count(prose(1000, 60)) == 1


def test_kept_and_removed_bytes_add_up_in_any_script(spark):
    rng = np.random.default_rng(3)
    signs = [chr(0x4E00 + int(c)) for c in rng.integers(0, 3000, 4000)]
    shared = "".join(signs[:400])
    rows = [(i, "".join(signs[400 + 90 * i : 490 + 90 * i]) + shared + "é🙂" * i) for i in range(20)]
    got = chunks.drop_passages(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [len(r.text.encode()) + r.n_removed for r in got] == [r.n_bytes for r in got]
    assert all(r.n_removed > 800 for r in got[1:]) and got[0].text == rows[0][1]
    assert all(r.text.startswith(text[:90]) for r, (_, text) in zip(got, rows))


def test_passages_match_a_plain_pass_over_the_chunks(spark):
    base = [prose(i, 90) for i in range(12)]
    rows = [(i, base[i % 12] + " " + prose(100 + i, 30) + " " + base[(i * 5 + 1) % 12]) for i in range(30)]
    seen, want = set(), []
    for _, text in rows:
        data, start, runs = text.encode(), 0, [[0, 0]]
        for end in chunks.cut_points(np.frombuffer(data, np.uint8)).tolist():
            if data[start:end] in seen:
                runs = runs[:-1] + [[runs[-1][0], end]] if runs[-1][1] == start else [*runs, [start, end]]
            seen.add(data[start:end])
            start = end
        want.append(sum(b - a for a, b in runs if b - a >= chunks.PASSAGE_BYTES))
    got = chunks.drop_passages(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_removed for r in got] == want and sum(want) > 5000


def test_chunks_fall_into_step_after_an_insertion():
    text = prose(9, 400).encode()
    moved = b"inserted " + text
    cuts = [set(np.frombuffer(t, np.uint8).size - chunks.cut_points(np.frombuffer(t, np.uint8))) for t in (text, moved)]
    assert len(cuts[0] & cuts[1]) > 0.9 * len(cuts[0])


def test_recurring_lines_go_and_all_else_stays(spark):
    rows = [
        (i, f"{prose(i, 12)}\nAll rights reserved.\nseen {i} times at station {i * 7} on the north ridge today\n\n{prose(50 + i, 9)}")
        for i in range(15)
    ]
    rows += [(20, None), (21, ""), (22, rows[3][1])]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, line string")
    got = {r.doc_id: r for r in templates.drop_recurring_lines(docs).collect()}
    assert docs.columns == list(got[0].asDict()) and len(got) == len(rows)
    assert got[0].text == rows[0][1], "the first document keeps its lines"
    assert got[5].text == f"{prose(5, 12)}\n\n{prose(55, 9)}"
    assert got[20].text is None and got[21].text == ""
    few = templates.drop_recurring_lines(docs, fewest_families=16)
    assert {r.doc_id: r.text for r in few.collect()} == dict(rows)


def test_lines_shared_by_a_site_go_below_long_common_footers(spark):
    head, footers = "Accept all cookies to read on", [prose(7000, 40), prose(7001, 38)]
    bodies = ["\n".join(prose(10 * i + n, 9) for n in range(6)) for i in range(1000)]
    rows = [(i, "\n".join([head, body, *footers])) for i, body in enumerate(bodies)]
    copies = [(2000 + i, prose(9000, 30) + "\n" + prose(9001, 25)) for i in range(20)]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string")
    got = {r.doc_id: r.text for r in templates.drop_recurring_lines(docs).collect()}
    assert got == {**dict(enumerate(bodies)), 0: rows[0][1], **dict(copies)}


def test_lines_that_share_only_a_beginning_keep_their_endings(spark):
    rows = [(i, f"{prose(i, 12)}\nThe capital of the country {prose(400 + i, 3)}") for i in range(20)]
    rows += [(100 + i, f"{prose(50 + i, 12)}\n{i} {i * i} {i + 3} kg") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in templates.drop_recurring_lines(docs).collect()} == dict(rows)


def test_recurring_lines_match_a_plain_count(spark):
    rng = np.random.default_rng(8)
    pool = [prose(500 + i, 4 + i) + (f" of %d" if i % 3 else "") for i in range(40)]
    rows = []
    for i in range(60):
        shared = [pool[int(p)] for p in rng.choice(40, 3, replace=False)]
        rows.append((i, "\n".join([prose(1000 + i, 40), *(s % i if "%d" in s else s for s in shared)])))
    groups: dict[str, list[int]] = {}
    form = {line: " ".join("<*>" if any(map(str.isdigit, w)) else w for w in line.split()) for _, t in rows for line in t.split("\n")}
    for i, text in rows:
        for line in set(text.split("\n")):
            groups.setdefault(form[line], []).append(i)
    recurs = {t for t, where in groups.items() if len(where) >= (2 if len(t.split()) >= 20 else 5)}
    want = {
        i: "\n".join(line for line in text.split("\n") if form[line] not in recurs or groups[form[line]][0] == i)
        for i, text in rows
    }
    got = templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), fewest_families=5)
    assert {r.doc_id: r.text for r in got.collect()} == want and want != dict(rows)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_all_pairs(docs, texts):
    got = simhash.near_duplicates(docs).collect()
    prints = [(doc_id, plain_fingerprint(text)) for doc_id, text in texts]
    groups = [{i} for i in range(len(prints))]
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3 and groups[i] is not groups[j]:
                groups[j] |= groups[i]
                for member in groups[i]:
                    groups[member] = groups[j]
    ids = [min((prints[m][0] for m in g if prints[m][0] is not None), default=None) for g in groups]
    want = [(doc_id, f"{bits:016x}", root) for (doc_id, bits), root in zip(prints, ids)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_links_join_a_chain_of_close_fingerprints(spark):
    rng = np.random.default_rng(4)
    chain = [int(rng.integers(0, 1 << 62))]
    for _ in range(40):
        chain.append(chain[-1] ^ sum(1 << int(b) for b in rng.choice(64, 3, replace=False)))
    signed = [(b - (1 << 64) if b >> 63 else b,) for b in chain]
    links = simhash.links(spark.createDataFrame(signed, "bits long").distinct())
    assert connected_components(links).select("root").distinct().count() == 1


def test_one_of_each_group_stays(docs):
    kept = simhash.keep_representatives(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 5 in ids and 50 not in ids and 51 not in ids and ids.count(30) == 1 and 32 not in ids


def test_empty_tables(docs):
    none = docs.limit(0)
    assert suffixes.drop_repeated_strings(none).count() == 0
    assert chunks.drop_passages(none).count() == 0
    assert templates.drop_recurring_lines(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
