"""Remove repeated passages by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornice.llm.common import columns_of, read_table, row_key, staged
from cornice.llm.rolling import RangeHashes, merged

GEAR = np.random.default_rng(20210430).integers(0, 1 << 32, 256, dtype=np.uint32)
CUT_BITS = 5
SHORTEST, LONGEST = 16, 1024
PASSAGE_BYTES = 128

CHUNK = "row_id long, row_hash long, start int, length int, digest long"


def cut_points(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of a byte string.

    A gear hash of the last 32 bytes ends a chunk where its top bits are zero,
    so that chunks fall into step again soon after an insertion.  The hash of
    every position comes from five doublings of the covered width.  Cuts never
    split a character of UTF-8: they move to its first byte.
    """
    gear = GEAR[data]
    for width in (1, 2, 4, 8, 16):
        gear[width:] = gear[width:] + (gear[:-width] << np.uint32(width))
    inside = np.append(data & 0xC0 == 0x80, False)

    def border(at: int) -> int:
        return next((at - back for back in range(4) if not inside[at - back]), at)

    ends, last = [], 0
    for end in [*(np.flatnonzero(gear >> np.uint32(32 - CUT_BITS) == 0) + 1).tolist(), len(data)]:
        end = border(end)
        while end - last > LONGEST:
            last = border(last + LONGEST)
            ends.append(last)
        if end - last >= SHORTEST or end == len(data) > last:
            ends.append(end)
            last = end
    return np.array(ends, dtype=np.int64)


def chunk_table(docs: DataFrame) -> DataFrame:
    """One row per chunk of every document, with the digest of its bytes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for row_id, row_hash, text in zip(*(batch.column(c).to_pylist() for c in ("row_id", "row_hash", "text"))):
                data = np.frombuffer(text or b"", dtype=np.uint8)
                ends = cut_points(data)
                starts = np.r_[0, ends][:-1]
                digests = RangeHashes(data).of(starts, ends).view(np.int64)
                same = np.ones(len(ends), dtype=np.int64)
                parts.append((same * row_id, same * row_hash, starts, ends - starts, digests))
            yield columns_of(parts, CHUNK)

    return docs.select(*row_key(), F.col("text").cast("binary").alias("text")).mapInArrow(scan, CHUNK)


def repeated_chunks(chunks: DataFrame) -> DataFrame:
    """Per document, the chunks whose bytes occur earlier in the corpus, as ``repeats`` of (start, length).

    Earlier means a smaller document key or, in one document, a smaller
    position, so exactly one occurrence of each chunk is never listed.
    """
    place = F.struct("row_id", "row_hash", "start")
    firsts = chunks.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    return (
        chunks.join(firsts, "digest")
        .where(place != F.col("first"))
        .groupBy("row_id", "row_hash")
        .agg(F.collect_list(F.struct("start", "length")).alias("repeats"))
    )


def drop_passages(docs: DataFrame, passage_bytes: int = PASSAGE_BYTES) -> DataFrame:
    """Documents without the passages that occur earlier in the corpus.

    Returns ``doc_id, text, n_bytes, n_removed, n_spans``.  Neighbouring
    repeated chunks form a passage; passages under ``passage_bytes`` stay, since
    common phrases repeat by chance.  One occurrence of everything is kept.
    Null texts stay null.  Of rows equal in doc_id and text, all are kept.
    """
    repeats = repeated_chunks(staged(chunk_table(docs), "chunks"))
    schema = "doc_id long, text string, n_bytes long, n_removed long, n_spans long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, repeats in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "repeats"))):
                starts = np.array([r["start"] for r in repeats or []], dtype=np.int64)
                lengths = np.array([r["length"] for r in repeats or []], dtype=np.int64)
                starts, ends = merged(starts, starts + lengths)
                long = ends - starts >= passage_bytes
                starts, ends = starts[long].tolist(), ends[long].tolist()
                kept = text and b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
                kept = None if kept is None else kept.decode(errors="replace")
                rows.append((doc_id, kept, len(text or b""), sum(ends) - sum(starts), len(starts)))
            names = schema.replace(" long", "").replace(" string", "").split(", ")
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), *row_key())
    return (
        texts.join(repeats, ["row_id", "row_hash"], "left").select("doc_id", "text", "repeats").mapInArrow(cut, schema)
    )


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus without passages that occur earlier in it."""
    return drop_passages(read_table(spark, folder, "documents"))
