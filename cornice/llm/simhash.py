"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cornice.llm.common import complete_runs, read_table, staged
from cornice.llm.components import connected_components

HASH_SEED = 42
PAIRS_OF_BITS = 0x5555555555555555  # the low bit of each two-bit segment


def majority_bits(hashes: np.ndarray) -> int:
    """The unsigned 64-bit number whose bits are set in more than half of the hashes."""
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    Words are lower-cased in A-Z only and split at ASCII white space.  A text
    with fewer words than a shingle takes is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(
        (xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in range(count)),
        dtype=np.uint64, count=count,
    )
    return majority_bits(hashes)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every document as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array(
                [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")], dtype=np.uint64
            ).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, bits long")


def segment_counts(bits: np.ndarray) -> np.ndarray:
    """Popcounts of the 32 two-bit segments of each fingerprint: a point on a 32-dimensional grid."""
    pairs = np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").reshape(-1, 32, 2)
    return pairs.sum(axis=2, dtype=np.int8)


def axis_groups(max_distance: int, spare: int) -> list[int]:
    """Masks of the grid axes that stay fixed in each table of the range join.

    The 32 axes fall into ``max_distance + spare`` groups.  Points within
    ``max_distance`` differ in at most that many groups, so they agree on some
    choice of ``spare`` groups: each choice is one table, joined by equality.
    """
    groups = [0] * (max_distance + spare)
    for axis in range(32):
        groups[axis * len(groups) // 32] |= 3 << (2 * axis)
    masks = [sum(chosen) for chosen in combinations(groups, spare)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def cell_links(bits: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the points of one grid cell as all its pairs within the distance would.

    The Manhattan distance of segment counts never exceeds the number of
    differing bits, so it rules points out before the exact comparison.  Each
    point is reached once: n near copies give n - 1 links, not all pairs.
    """
    points, left = segment_counts(bits), np.arange(len(bits))
    heads, tails, queue = [], [], []
    while len(left):
        if not queue:
            queue.append(left[0])
            left = left[1:]
            continue
        at = queue.pop()
        maybe = np.flatnonzero(np.abs(points[left] - points[at]).sum(axis=1) <= max_distance)
        near = maybe[np.bitwise_count(bits[left[maybe]] ^ bits[at]) <= max_distance]
        heads += [at] * len(near)
        tails += left[near].tolist()
        queue += left[near].tolist()
        left = np.delete(left, near)
    return bits[np.array(heads, dtype=np.int64)], bits[np.array(tails, dtype=np.int64)]


def links(distinct: DataFrame, max_distance: int = 3, spare: int = 3) -> DataFrame:
    """``a, b``: links between distinct fingerprints that give the components of all close pairs.

    A range join on the grid of segment counts: every point goes to one cell
    per table of ``axis_groups``, and each cell is solved where it lies.
    ``spare`` more groups make smaller cells and more tables, for larger corpora.
    """
    mask, bits, shifted = F.lit(PAIRS_OF_BITS), F.col("bits"), F.shiftrightunsigned("bits", 1)
    one, two = bits.bitwiseXOR(shifted).bitwiseAND(mask), bits.bitwiseAND(shifted).bitwiseAND(mask)
    point = F.shiftleft(two, 1).bitwiseOR(one)  # each segment's popcount, in the segment's place
    tables = [
        F.xxhash64(F.lit(i), F.col("point").bitwiseAND(F.lit(m)))
        for i, m in enumerate(axis_groups(max_distance, spare))
    ]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_runs(batches, "cell"):
            cells = table.column("cell").to_numpy()
            bits = table.column("bits").to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
            sizes = np.diff(np.r_[starts, len(cells)])
            two = starts[sizes == 2]
            two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= max_distance]
            found = [(bits[two], bits[two + 1])]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                found.append(cell_links(bits[start : start + size], max_distance))
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    cells = (
        distinct.select("bits", point.alias("point"))
        .select("bits", F.explode(F.array(*tables)).alias("cell"))
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return cells.mapInArrow(solve, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest doc_id reachable
    over such links.  Null and empty texts have fingerprint zero and link like
    any other.  A row without doc_id keeps it null and takes its component's id,
    which is null if no row of the component has one.
    """
    marked = staged(fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(distinct, max_distance))
    joined = distinct.join(roots, distinct.bits == roots.node, "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = joined.join(smallest, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_representatives(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents without all but the smallest doc_id of each near-duplicate component.

    Rows that repeat a doc_id count as one document, of which one row stays.
    Rows without doc_id stay.
    """
    groups = staged(near_duplicates(docs, shingle_words, max_distance), "near-duplicates")
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the corpus: three-word shingles, at most three differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
