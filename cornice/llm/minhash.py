"""Near-duplicate documents by the Jaccard similarity of their word shingles, found through SetSketch registers.

A register is the smallest value that one hash takes over a document's
shingles, rounded down on an exponential scale.  Registers of a union are the
larger ones of its parts, and two documents share a register about as often as
their similarity says.  They serve twice: agreeing on a band of registers makes
two documents a candidate pair, and all registers together estimate the pair's
similarity.  What is left is decided on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cornice.llm.common import read_table, sieve, sifted, staged
from cornice.llm.components import connected_components
from cornice.llm.rolling import RangeHashes, mixed
from cornice.llm.words import word_ranges

SHINGLE_WORDS = 3
LEAST_PERCENT = 85  # similarity from which two documents are linked
# A pair at that similarity agrees on a band with a chance of 0.38, and on none of the 40 with one of 6 in a billion.
BANDS, WIDTH = 40, 6
REGISTERS = BANDS * WIDTH
SCALE = 1.001  # step between two register values
LOWEST_ESTIMATE = 0.71  # six standard errors below the similarity asked for

# Parity bits of a set, as 64-bit columns: two sets differ in at least as many shingles as in bits.
PARITY = [f"parity_{i}" for i in range(8)]

_rng = np.random.default_rng(20210101)
_FLIPS = _rng.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
_FACTORS = _rng.integers(0, 1 << 32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_WEIGHTS = _rng.integers(0, 1 << 63, WIDTH, dtype=np.uint64) | np.uint64(1)
_BAND_NAMES = _rng.integers(0, 1 << 63, BANDS, dtype=np.uint64)


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, lower-cased in A-Z; a shorter text is one shingle."""
    plain = np.frombuffer(b" ".join((text or b"").lower().split()), dtype=np.uint8)
    starts, ends = word_ranges(plain)
    more = min(SHINGLE_WORDS, len(starts)) - 1
    if more < 0:
        return np.empty(0, dtype=np.int64)
    return np.unique(RangeHashes(plain).of(starts[: len(starts) - more], ends[more:]).view(np.int64))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a set that isn't empty."""
    values = (hashes.view(np.uint64) >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, (1 << 32) - 1, dtype=np.uint32)
    for start in range(0, len(values), 256):
        block = (values[start : start + 256, None] ^ _FLIPS) * _FACTORS
        np.minimum(least, block.min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / (1 << 32))
    return np.clip(np.floor(5000 - np.log(exponential) / np.log(SCALE)), 0, 65535).astype(np.uint16)


def parity(hashes: np.ndarray) -> list[int]:
    """For each of 512 places, whether an odd number of the set's hashes falls there."""
    odd = np.bincount(hashes & (64 * len(PARITY) - 1), minlength=64 * len(PARITY)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def may_be_similar(a: str, b: str) -> Column:
    """False only for pairs that surely differ in too many shingles; ``a`` and ``b`` are patterns of column names."""
    differ = sum((F.bit_count(F.col(a.format(p)).bitwiseXOR(F.col(b.format(p)))) for p in PARITY), F.lit(0))
    total = F.col(a.format("n_shingles")) + F.col(b.format("n_shingles"))
    return (100 + LEAST_PERCENT) * differ <= (100 - LEAST_PERCENT) * total


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of each pair, given both rows of registers and both set sizes.

    How often either register is larger follows from the sizes and the
    similarity; the likelihood has one maximum, found by narrowing it in.
    """
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    share_a, share_b = size_a / (size_a + size_b), size_b / (size_a + size_b)

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        larger = [-np.log1p(-np.maximum(x, 0) * (SCALE - 1) / SCALE) / np.log(SCALE)
                  for x in (share_a - share_b * similarity, share_b - share_a * similarity)]
        chances = [*larger, 1 - larger[0] - larger[1]]
        return sum(n * np.log(np.maximum(p, 1e-12)) for n, p in zip((above, below, equal), chances))

    low, high = np.zeros(len(a)), np.minimum(share_a, share_b) / np.maximum(share_a, share_b)
    for _ in range(20):
        left, right = low + (high - low) / 3, high - (high - low) / 3
        rises = log_likelihood(left) < log_likelihood(right)
        low, high = np.where(rises, left, low), np.where(rises, high, right)
    return (low + high) / 2


def register_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)


def band_hashes(rows: np.ndarray) -> np.ndarray:
    sums = (rows.reshape(-1, BANDS, WIDTH).astype(np.uint64) * _WEIGHTS).sum(axis=2, dtype=np.uint64)
    return mixed(sums ^ _BAND_NAMES)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, registers`` and parity bits of every document; null for an empty set."""
    names = ["n_shingles", "digest", "registers", *PARITY]
    kinds = [pa.int64(), pa.binary(), pa.binary(), *[pa.int64()] * len(PARITY)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = shingles(text.as_py())
                full = [xxh3_128_digest(found.tobytes()), registers(found).tobytes(), *parity(found)] if len(found) else []
                rows.append([len(found), *(full or [None] * (len(names) - 1))])
            columns = zip(*rows) if rows else [()] * len(names)
            arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", *names])

    numbers = ", ".join(f"{name} long" for name in PARITY)
    return documents(docs).mapInArrow(scan, f"doc_id long, n_shingles long, digest binary, registers binary, {numbers}")


def documents(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node, shingles``: the whole sets of at least the documents in ``wanted``, made anew from their texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = pa.array([shingles(text.as_py()) for text in part.column("text")], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], ["node", "shingles"])

    few = sifted(documents(docs), "doc_id", sieve(wanted, "doc_id"))
    return few.mapInArrow(scan, "node long, shingles array<long>")


def buckets(sets: DataFrame) -> DataFrame:
    """``node, bucket``: one row for each set and band of registers."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                hashes = band_hashes(register_rows(batch.column("registers")))
                nodes = np.repeat(batch.column("node").to_numpy(), BANDS)
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(hashes.ravel().view(np.int64))], ["node", "bucket"])

    return sets.select("node", "registers").mapInArrow(scan, "node long, bucket long")


def with_both(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """The pairs ``a, b`` with the columns that ``table`` has for each of the two nodes."""
    for side in ("a", "b"):
        named = [F.col(name).alias(f"{name}_{side}") for name in table.columns if name != "node"]
        pairs = pairs.join(table.select(F.col("node").alias(side), *named), side)
    return pairs


def confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose documents are similar enough: first by the estimate, then on their whole sets."""

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [register_rows(batch.column("registers_" + side)) for side in "ab"]
                sizes = [batch.column("n_shingles_" + side).to_numpy() for side in "ab"]
                near = estimated_similarity(*found, *sizes) >= LOWEST_ESTIMATE
                yield batch.select(["a", "b"]).filter(pa.array(near))

    sized = with_both(pairs, sets).where(may_be_similar("{}_a", "{}_b")).select(
        "a", "b", "n_shingles_a", "n_shingles_b", "registers_a", "registers_b")
    left = staged(sized.mapInArrow(likely, "a long, b long"), "likely-pairs")
    wanted = left.select(F.col("a").alias("doc_id")).union(left.select("b"))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    total = F.size("shingles_a") + F.size("shingles_b") - common
    return with_both(left, shingle_sets(docs, wanted)).where(100 * common >= LEAST_PERCENT * total).select("a", "b")


def pairs_with_centres(shared: DataFrame) -> DataFrame:
    """Each set of a bucket with the bucket's centre, the member that meets most others over all its buckets.

    A text and its altered copies differ less from the text than from each
    other, and the text shares more bands with them than they do.
    """
    met = shared.groupBy("node").agg(F.sum("n").alias("met"))
    centres = staged(shared.join(met, "node").groupBy("bucket").agg(
        F.max_by("node", F.struct("met", -F.col("node"))).alias("centre")), "centres")
    return shared.join(centres, "bucket").where("node != centre").select(
        F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def own_shingles(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, own``: how many shingles each of the nodes shares with no other of them."""
    sets = shingle_sets(docs, nodes.select(F.col("node").alias("doc_id")))
    holders = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("last"))
    return holders.where("node = last").groupBy("node").agg(F.count("*").alias("own"))


def pairs_between_groups(shared: DataFrame, groups: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs of a bucket that lie in different groups so far and may be similar enough.

    A partner lacks all shingles that a set has to itself, and those bound the
    similarity of the two.  So a passage that many documents share, or a copy
    with many changes of its own among thousands, rarely gives a pair.
    """
    rows = shared.join(groups, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "bucket")
    rows = staged(rows, "bucket-rows")
    several = rows.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    rows = staged(rows.join(several.select("bucket"), "bucket"), "open-buckets")
    nodes = staged(rows.select("node").distinct(), "open-nodes")
    counted = nodes.join(sets.drop("registers"), "node").join(own_shingles(docs, nodes), "node", "left").fillna(0, ["own"])
    left = staged(rows.join(staged(counted, "own-shingles"), "node"), "open-rows")
    size, own = F.col("n_shingles"), F.col("own")
    smallest = left.groupBy("bucket").agg(F.min(size).alias("smallest"))
    other = F.greatest(F.col("smallest"), F.ceil(size * LEAST_PERCENT / 100))
    able = staged(left.join(smallest, "bucket").where(100 * (size - own) >= LEAST_PERCENT * (other + own)), "able-rows")
    a, b = able.alias("a"), able.alias("b")
    met = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.root") != F.col("b.root"))
    return a.join(b, met & may_be_similar("a.{}", "b.{}")).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked if their sets of three-word shingles have a Jaccard
    similarity of 0.85 or more; ``component_id`` is the smallest doc_id
    reachable over links, and that document is kept.  Equal sets form one
    group from the start.  Each bucket's members are compared with its centre
    first; then only pairs that could still join two groups are looked at.

    Null texts and texts without words have no shingles and no links.  Rows
    that repeat a doc_id are linked by their own texts and belong together.
    Rows without doc_id are kept, with a null component_id.
    """
    marked = staged(sketches(docs), "sketches")
    named = marked.where("digest is not null and doc_id is not null")
    first = staged(named.groupBy("digest").agg(F.min("doc_id").alias("node")), "distinct-sets")
    sets = staged(named.join(first, "digest").where("doc_id = node").dropDuplicates(["digest"]).select(
        "node", "n_shingles", "registers", *PARITY), "sets")
    rows = staged(buckets(sets), "buckets")
    crowds = staged(rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "crowds")
    shared = staged(rows.join(crowds, "bucket"), "shared-buckets")
    stars = staged(pairs_with_centres(shared), "centre-pairs")
    links = staged(confirmed(stars, sets, docs), "centre-links")
    left = pairs_between_groups(shared, connected_components(links), sets, docs).join(stars, ["a", "b"], "left_anti")
    repeated = named.select("doc_id", "digest").join(first, "digest").groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b"))
    links = links.union(confirmed(left, sets, docs)).union(repeated.where("a < b").select("a", "b"))
    roots = connected_components(links)
    groups = staged(first.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("root")), "groups")
    return marked.join(groups, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus."""
    return near_duplicates(read_table(spark, folder, "documents"))
