"""The prefix trie of rebuilt conversations, from fingerprints that can be composed.

A conversation is rebuilt from the first turns of its base and its own later
turns.  Its text is never put together: the fingerprint of a sequence of turns
is a sum ``x0 + x1 * B + x2 * B**2 ...`` of turn hashes modulo 2**64, so that of
a borrowed head followed by an own suffix comes from the fingerprints of the
two.  Two such sums, with independent turn hashes, name a node of the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cornice.llm.common import read_table, sieve, sifted, staged
from cornice.llm.rolling import BASE, power_table

FAMILY = 20  # conversations c with the same c - c % 20 share a base
LONGEST_HEAD = 3  # turns at most that a conversation takes from its base
BLOCK = 4096  # conversation ids, or depths, that one group holds at most
ROWS_A_PART = 33  # a turn's reference is its partition, shifted by so many bits, plus its row there
LANES = ["one", "two"]
SUMS = [*LANES, "up_one", "up_two"]  # of a turn's prefix, and of the prefix before that turn
NODE = ["depth", *LANES]


def power(exponents: np.ndarray) -> np.ndarray:
    """``BASE`` to each exponent modulo 2**64; negative ones give inverses."""
    low = int(min(exponents.min(initial=0), 0))
    high = int(max(exponents.max(initial=0), 0))
    up = power_table(BASE, high + 1)[np.maximum(exponents, 0)]
    return up * power_table(pow(BASE, -1, 1 << 64), 1 - low)[-np.minimum(exponents, 0)]


def unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def with_columns(batch: pa.RecordBatch, new: dict[str, np.ndarray]) -> pa.RecordBatch:
    """The batch with columns replaced or added; unsigned numbers become signed ones of the same bits."""
    kept = {name: batch.column(name) for name in batch.schema.names}
    kept |= {name: pa.array(values.view(np.int64) if values.dtype == np.uint64 else values) for name, values in new.items()}
    return pa.RecordBatch.from_arrays(list(kept.values()), list(kept))


def stored_turns(conversations: DataFrame, seed: int) -> DataFrame:
    """Every turn in order, with its reference and the fingerprints of its conversation up to it.

    Turns are dealt by ranges of conversation and turn, so a conversation that
    holds much of the table spreads over many tasks.  ``at`` and the
    fingerprints count from where the conversation begins in its partition;
    :func:`placed` adds what lies before.
    """
    order = ["conv_id", "turn", "role", "text"]
    empty = F.lit("")
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    hashes = [F.xxhash64(F.lit(2 * seed + i), F.col("role"), F.col("text")).alias(lane) for i, lane in enumerate(LANES)]
    dealt = turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.monotonically_increasing_id().alias("ref"), "role", "text", *hashes)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, length, sums = None, 0, [np.uint64(0)] * 2
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("conv_id").to_numpy()
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            sizes = np.diff(np.r_[starts, len(ids)])
            at = np.arange(len(ids)) - np.repeat(starts, sizes)
            goes_on = ids[0] == last
            at[: sizes[0]] += length if goes_on else 0
            weights, new = power(at), {"at": at}
            new["words"] = np.array([len(text.as_py().encode().split()) for text in batch.column("text")], dtype=np.int64)
            for i, lane in enumerate(LANES):
                terms = unsigned(batch.column(lane)) * weights
                totals = np.cumsum(terms, dtype=np.uint64)
                before = (totals - terms)[starts]
                before[0] -= sums[i] if goes_on else np.uint64(0)
                new[lane] = totals - np.repeat(before, sizes)
                new["up_" + lane] = new[lane] - terms
                sums[i] = new[lane][-1]
            last, length = ids[-1], int(at[-1]) + 1
            yield with_columns(batch, new).select(
                ["conv_id", "ref", "role", "text", "at", "words", *SUMS])

    numbers = ", ".join(f"{name} long" for name in ["at", "words", *SUMS])
    return staged(dealt.mapInArrow(scan, f"conv_id long, ref long, role string, text string, {numbers}"), "turns")


def parts_that_go_on(turns: DataFrame) -> dict[int, tuple[int, int, int, int]]:
    """Partition -> conversation that began in an earlier one, with its turns and fingerprints there.

    One row per partition reaches the driver.
    """
    part = F.shiftright("ref", ROWS_A_PART)
    edges = turns.groupBy(part.alias("part")).agg(
        F.min("conv_id").alias("first"), F.max_by(F.struct("conv_id", "at", *LANES), "ref").alias("last"))
    found, before = {}, (None, 0, 0, 0)
    for edge in edges.orderBy("part").collect():
        conv, length, sums = edge.last.conv_id, edge.last.at + 1, [edge.last.one, edge.last.two]
        if edge.first == before[0]:
            found[edge.part] = before
            if conv == before[0]:
                shift = pow(BASE, before[1], 1 << 64)
                sums = [(b + shift * s) % (1 << 64) for b, s in zip(before[2:], sums)]
                length += before[1]
        before = (conv, length, *sums)
    return {part: (conv, length, one % (1 << 64), two % (1 << 64)) for part, (conv, length, one, two) in found.items()}


def placed(turns: DataFrame) -> DataFrame:
    """The turns without texts; ``at`` and fingerprints count from the conversation's first turn."""
    narrow, goes_on = turns.drop("role", "text"), parts_that_go_on(turns)
    if not goes_on:
        return narrow

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column("conv_id").to_numpy(), batch.column("at").to_numpy().copy()
            parts = batch.column("ref").to_numpy() >> ROWS_A_PART
            sums = {name: unsigned(batch.column(name)).copy() for name in SUMS}
            for part in np.unique(parts):
                conv, length, *before = goes_on.get(int(part), (None, 0, 0, 0))
                rows = np.flatnonzero((parts == part) & (ids == conv)) if length else []
                if len(rows):
                    at[rows] += length
                    for name, added in zip(SUMS, before * 2):
                        sums[name][rows] = np.uint64(added) + np.uint64(pow(BASE, length, 1 << 64)) * sums[name][rows]
            yield with_columns(batch, {"at": at, **sums})

    return narrow.mapInArrow(move, narrow.schema)


def members(turns: DataFrame) -> DataFrame:
    """One row per rebuilt conversation and prefix of it: the node's name, its parent's, and the last turn.

    ``ref`` names the stored turn that ends the prefix, ``ends`` is true for the whole conversation.
    """
    rows = placed(turns)
    head = F.when(F.col("at") < LONGEST_HEAD, F.struct("at", *SUMS, "ref", "words"))
    convs = staged(rows.groupBy("conv_id").agg(
        F.count("*").alias("length"), F.array_sort(F.collect_list(head)).alias("head")), "conversations")
    own = convs.select(
        "conv_id", "length", "head", (F.col("conv_id") - F.col("conv_id") % FAMILY).alias("base"),
        (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (LONGEST_HEAD + 1)).cast("int").alias("taken"))
    bases = convs.where(F.col("conv_id") % FAMILY == 0).select(F.col("conv_id").alias("base"), F.col("head").alias("base_head"))
    joined = own.join(bases, "base", "left").withColumn(
        "borrowed", F.slice(F.coalesce("base_head", F.array().cast(convs.schema["head"].dataType)), F.lit(1), F.col("taken")))
    last_borrowed, last_replaced = F.try_element_at("borrowed", F.lit(-1)), F.get("head", F.col("taken") - 1)
    zero = F.lit(0).cast("long")
    plan = staged(joined.select(
        "conv_id", "taken", "borrowed", F.size("borrowed").cast("long").alias("n_borrowed"),
        (F.size("borrowed") + F.greatest(F.col("length") - F.col("taken"), zero)).alias("total"),
        *[F.coalesce(last_borrowed[lane], zero).alias("base_" + lane) for lane in LANES],
        *[F.coalesce(last_replaced[lane], zero).alias("own_" + lane) for lane in LANES]), "rebuilt")

    depth, nothing = F.col("turn.at") + 1, F.lit(None).cast("long")
    roots = plan.select("conv_id", zero.alias("depth"), *[zero.alias(name) for name in SUMS], nothing.alias("ref"),
                        zero.alias("words"), (F.col("total") == 0).alias("ends"))
    heads = plan.select("conv_id", "total", F.explode("borrowed").alias("turn")).select(
        "conv_id", depth.alias("depth"), *[F.col("turn." + name).alias(name) for name in SUMS], "turn.ref", "turn.words",
        (depth == F.col("total")).alias("ends"))

    names = roots.columns

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            borrowed, taken = (batch.column(name).to_numpy().astype(np.int64) for name in ("n_borrowed", "taken"))
            shift, depths = power(borrowed - taken), batch.column("at").to_numpy() + 1 + borrowed - taken
            sums = {
                name: unsigned(batch.column("base_" + lane)) + shift * (unsigned(batch.column(name)) - unsigned(batch.column("own_" + lane)))
                for name, lane in zip(SUMS, LANES * 2)
            }
            ends = pa.array(depths == batch.column("total").to_numpy())
            columns = with_columns(batch, {"depth": depths, **sums})
            yield pa.RecordBatch.from_arrays([*map(columns.column, names[:-1]), ends], names)

    suffixes = rows.join(plan.drop("borrowed"), "conv_id").where(F.col("at") >= F.col("taken")).mapInArrow(compose, roots.schema)
    return staged(roots.unionByName(heads).unionByName(suffixes), "prefixes")


def confused(rows: DataFrame, nodes: DataFrame, turns: DataFrame) -> bool:
    """Whether a node holds two different sequences, found by comparing the stored turns that its members name.

    Equal parents and equal last turns at every node make the whole sequences equal.
    """
    if not nodes.where("up_one != last_up_one or up_two != last_up_two").isEmpty():
        return True
    several = nodes.where("first_ref < last_ref").select(*NODE, "first_ref")
    named = staged(rows.join(several, NODE).select("first_ref", "ref").distinct(), "shared-turns")
    wanted = sifted(turns.select("ref", "role", "text"), "ref", sieve(named, "ref"))
    texts = named.join(wanted, "ref").groupBy("first_ref").agg(
        F.min("role").alias("min_role"), F.max("role").alias("max_role"),
        F.min("text").alias("min_text"), F.max("text").alias("max_text"))
    return not texts.where("min_role != max_role or min_text != max_text").isEmpty()


def trie_nodes(conversations: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The members and the nodes of the trie; should fingerprints ever confuse two sequences, other hashes are taken."""
    turns = stored_turns(conversations, seed)
    rows = members(turns)
    nodes = staged(rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("words").alias("words"),
        F.min("up_one").alias("up_one"), F.max("up_one").alias("last_up_one"),
        F.min("up_two").alias("up_two"), F.max("up_two").alias("last_up_two"),
        F.min("ref").alias("first_ref"), F.max("ref").alias("last_ref")), "nodes")
    return trie_nodes(conversations, seed + 1) if confused(rows, nodes, turns) else (rows, nodes)


def chain_totals(chains: DataFrame) -> DataFrame:
    """``conv_id, saved, leaves``: each chain's own sums plus those of all chains that hang from it, at any distance.

    ``chains`` holds ``conv_id, above, saved, leaves``.  Each round adds what
    lies up to twice as far, so the number of rounds is the logarithm of the
    longest way up.
    """
    now = staged(chains, "chains")
    while not now.where("above is not null").isEmpty():
        below = now.where("above is not null").groupBy(F.col("above").alias("conv_id")).agg(
            F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))
        higher = now.where("above is not null").select(F.col("conv_id").alias("above"), F.col("above").alias("higher"))
        zero = F.lit(0)
        now = staged(now.join(below, "conv_id", "left").join(higher, "above", "left").select(
            "conv_id", F.col("higher").alias("above"), (F.col("saved") + F.coalesce("more_saved", zero)).alias("saved"),
            (F.col("leaves") + F.coalesce("more_leaves", zero)).alias("leaves")), "chains")
    return now.select("conv_id", "saved", "leaves")


def sums_below(nodes: DataFrame) -> DataFrame:
    """``conv_id, depth, saved_tokens, n_leaves``: the sums of ``saved`` and ``leaves`` over each node's subtree.

    All nodes named after one conversation lie on one path down, a chain, that
    hangs from a chain named after a smaller id.  So a subtree is the rest of
    its chain plus the chains that hang from there.
    """
    top = F.min_by(F.struct("parent_conv_id", "depth"), "depth")
    chains = staged(nodes.groupBy("conv_id").agg(
        top.alias("top"), F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")), "chain-sums")
    totals = chain_totals(chains.select("conv_id", F.col("top.parent_conv_id").alias("above"), "saved", "leaves"))
    hanging = totals.join(chains.select("conv_id", "top"), "conv_id").where("top.parent_conv_id is not null").select(
        F.col("top.parent_conv_id").alias("conv_id"), (F.col("top.depth") - 1).alias("depth"), "saved", "leaves")
    own = nodes.select("conv_id", "depth", "saved", "leaves").unionByName(hanging).groupBy("conv_id", "depth").agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    return sums_from_here(staged(own.withColumn("block", F.floor(F.col("depth") / BLOCK)), "node-sums"))


def sums_from_here(own: DataFrame) -> DataFrame:
    """Sums over each chain from a depth on, in blocks of depths, so that no task needs a whole long chain."""
    inside = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = own.groupBy("conv_id", "block").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")).select(
        "conv_id", "block", *[F.coalesce(F.sum(name).over(later), F.lit(0)).alias("later_" + name) for name in ("saved", "leaves")])
    return own.withColumn("here_saved", F.sum("saved").over(inside)).withColumn(
        "here_leaves", F.sum("leaves").over(inside)).join(blocks, ["conv_id", "block"]).select(
        "conv_id", "depth", (F.col("here_saved") + F.col("later_saved")).alias("saved_tokens"),
        (F.col("here_leaves") + F.col("later_leaves")).alias("n_leaves"))


def digests_of_ends(rows: DataFrame) -> DataFrame:
    """Per node where conversations end: the SHA-256 of their ids in ascending order, joined by commas.

    Ids are first joined in blocks; a node's blocks then pass through one hash in order.
    """
    by_block = rows.where("ends").groupBy(*NODE, F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *name, ids in zip(*[batch.column(c).to_pylist() for c in [*NODE, "ids"]]):
                if name == node:
                    state.update(b",")
                else:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = name, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(side) for side in zip(*done)], [*NODE, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], [*NODE, "ends_sha256"])

    ordered = by_block.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids")
    return ordered.mapInArrow(digest, "depth long, one long, two long, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix of the rebuilt conversations.

    Turns are ordered by number (null first); those that share one by role and
    text.  Null roles and texts count as empty, repeated rows as turns of their
    own; rows without conv_id take no part.  A table without conversations gives no rows.
    """
    rows, nodes = trie_nodes(conversations)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("one").alias("up_one"), F.col("two").alias("up_two"),
                           F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(parents, ["depth", "up_one", "up_two"], "left")
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("up_one").alias("one"), F.col("up_two").alias("two")).agg(
        F.count("*").alias("n_children"))
    none = hashlib.sha256(b"").hexdigest()
    full = staged(named.join(children, NODE, "left").join(digests_of_ends(rows), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), F.isnull("n_children").cast("long").alias("leaves"),
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256")), "trie")
    return full.join(sums_below(full), ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations."""
    return prefix_trie(read_table(spark, folder, "conversations"))
