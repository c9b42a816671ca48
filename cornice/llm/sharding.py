"""Deal documents into shards of equal bytes by a histogram sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornice.llm.common import numbered, read_table, staged

SHARDS = 16
PROBES = 64
TOLERANCE = 0.0005
ROWS_PER_BLOCK = 50_000
KEY_LOW, KEY_HIGH = -(1 << 63), (1 << 63) - 1


def bytes_below(sized: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Exact bytes of the rows whose key lies below each probe; partial histograms, one sum per gap."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gap = np.searchsorted(probes, batch.column("key").to_numpy(), side="right")
            found = np.unique(gap)
            sums = np.zeros(len(probes) + 1, dtype=np.int64)
            np.add.at(sums, gap, batch.column("size").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(sums[found])], ["gap", "bytes"])

    parts = sized.select("key", "size").mapInArrow(count, "gap long, bytes long")
    gaps = np.zeros(len(probes) + 1, dtype=np.int64)
    for row in parts.groupBy("gap").agg(F.sum("bytes").alias("bytes")).collect():  # one row per probe at most
        gaps[row["gap"]] = row["bytes"]
    return np.cumsum(gaps)[:-1]


def find_splitters(sized: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys that cut the table into ``shards`` ranges of equal bytes.

    Each round counts the bytes below evenly spread probes of every range that
    still holds a splitter, until each is within ``tolerance`` of a shard of
    its goal or no key lies between its neighbours: then one key's rows weigh
    more than that, and they stay together.
    """
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    goals = [total * i / shards for i in range(1, shards)]
    ranges = [(KEY_LOW, 0, KEY_HIGH, total)] * (shards - 1)
    chosen: list[int | None] = [None] * (shards - 1)
    while None in chosen:
        wanted = {
            low + (high - low) * step // PROBES
            for (low, _, high, _), done in zip(ranges, chosen) if done is None for step in range(1, PROBES + 1)
        }
        probes = np.array(sorted(wanted), dtype=np.int64)
        below = dict(zip(probes.tolist(), bytes_below(sized, probes).tolist()))
        for i, goal in enumerate(goals):
            if chosen[i] is not None:
                continue
            low, low_bytes, high, high_bytes = ranges[i]
            for probe, amount in below.items():
                if low < probe < high and amount <= goal:
                    low, low_bytes = probe, amount
                elif low < probe < high:
                    high, high_bytes = probe, amount
                    break
            ranges[i] = (low, low_bytes, high, high_bytes)
            near, off = min(((low, goal - low_bytes), (high, high_bytes - goal)), key=lambda end: end[1])
            if off <= tolerance * total / shards or high - low <= 1:
                chosen[i] = near
    return [splitter for splitter in chosen if splitter is not None]


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` of every document.

    Shards are ranges of a hash of the text with nearly equal bytes (the UTF-8
    size and one more per row).  Equal texts share a shard, so the largest
    group of copies bounds how far sizes can differ.  ``slot`` numbers the
    rows of a shard from 0.  Null texts count one byte and have a null checksum.
    """
    binary = F.col("text").cast("binary")
    sized = staged(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.coalesce(F.octet_length(binary), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(binary).alias("text_crc32"),
            F.xxhash64("text").alias("key"),
        ),
        "sizes",
    )
    splitters = find_splitters(sized, shards)
    shard = sum((F.when(F.col("key") >= F.lit(s), 1).otherwise(0) for s in splitters), F.lit(0))
    blocks = sized.count() // (shards * ROWS_PER_BLOCK) + 1
    dealt = numbered(sized.withColumn("shard", shard.cast("int")), "shard", ["key", "doc_id"], "slot", blocks)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus in 16 shards of nearly equal bytes."""
    return shard_documents(read_table(spark, folder, "documents"))
