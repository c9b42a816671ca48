"""The conversation trie against one built from whole rebuilt sequences."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from cornice.llm import prefix_trie
from cornice.session import uncoalesced_shuffles

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain_trie(rows):
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [t[2:] for t in sorted(turns)] for conv, turns in own.items()}
    nodes, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(own):
        head = zlib.crc32(str(conv).encode()) % 4
        rebuilt = own.get(conv - conv % 20, [])[:head] + own[conv][head:]
        for depth in range(len(rebuilt) + 1):
            nodes[tuple(rebuilt[:depth])].append(conv)
        ends[tuple(rebuilt)].append(conv)
    below = defaultdict(lambda: [0, 0, 0])
    for node in sorted(nodes, key=len, reverse=True):
        words = len([w for w in re.split("[\x20\x09-\x0d]+", node[-1][1]) if w]) if node else 0
        below[node][0] += (len(nodes[node]) - 1) * words
        below[node][1] += not below[node][2]
        if node:
            up = below[node[:-1]]
            up[0], up[1], up[2] = up[0] + below[node][0], up[1] + below[node][1], up[2] + 1
    return {(convs[0], len(node)): (
        nodes[node[:-1]][0] if node else None, len(convs), below[node][2], below[node][1], below[node][0],
        hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, convs in nodes.items()}


def made_up_turns():
    """Chat turns made up for the test: shared beginnings, copies, ties, nulls, repeated rows, one long conversation."""
    rng = random.Random(7)
    rows = []
    for conv in [*range(0, 130), *range(200, 215), 5_000_001]:
        say = [rng.choice(["hi", "hello there", "a  b\tc", ""]) for _ in range(rng.randrange(1, 7))]
        rows += [(conv, i, "user" if i % 2 == 0 else "helper", text, 1) for i, text in enumerate(say)]
    rows += [(140, i, "user", f"turn {i % 7}", 1) for i in range(9000)]
    rows += [(141, i, "user", f"turn {i % 7}", 1) for i in range(8990)]
    rows += [(150, None, None, None, 1), (150, None, "user", "x", 1), (150, 3, "b", "c", 1), (150, 3, "a", "d", 1)]
    rows += [(151, 1, "user", "again", 1)] * 3 + [(None, 1, "user", "nobody", 1), (160, 0, "user", "w " * 50_000, 1)]
    return rows


def test_equals_the_trie_of_whole_sequences(spark):
    rows = made_up_turns()
    want = plain_trie([r for r in rows if r[0] not in (140, 141)])
    table = spark.createDataFrame(rows, SCHEMA)
    got = prefix_trie.prefix_trie(table.where("conv_id is null or conv_id not in (140, 141)")).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == want
    assert len(got) == len(want)
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0


def test_a_conversation_longer_than_a_partition(spark):
    """Two conversations of thousands of turns, cut by several partitions, share all but their borrowed heads."""
    rows = [r for r in made_up_turns() if r[0] in (140, 141, 160)]
    table = spark.createDataFrame(rows, SCHEMA)
    with uncoalesced_shuffles(spark):
        assert prefix_trie.parts_that_go_on(prefix_trie.stored_turns(table, 0))
        nodes = {(r.conv_id, r.depth): r for r in prefix_trie.prefix_trie(table).collect()}
    assert nodes[140, 0].n_leaves == 2 and nodes[140, 0].n_convs == 3
    assert nodes[140, 8990].n_convs == 2 and nodes[140, 8991].n_convs == 1 and nodes[140, 9000].n_children == 0
    assert nodes[140, 0].saved_tokens == 2 * 8990 and nodes[140, 4000].saved_tokens == 2 * 4991


def test_a_wrong_fingerprint_is_noticed(spark):
    turns = spark.createDataFrame([(1, "user", "a"), (2, "user", "a"), (3, "user", "b")], "ref long, role string, text string")
    rows = spark.createDataFrame([(1, 5, 6, ref) for ref in (1, 2, 3)], "depth long, one long, two long, ref long")

    def node(last):
        part = rows.where(F.col("ref") <= last)
        zeros = [F.lit(0).alias(name) for name in ("up_one", "last_up_one", "up_two", "last_up_two")]
        found = part.groupBy("depth", "one", "two").agg(F.min("ref").alias("first_ref"), F.max("ref").alias("last_ref"))
        return part, found.select("*", *zeros), turns

    assert not prefix_trie.confused(*node(2))
    assert prefix_trie.confused(*node(3))
