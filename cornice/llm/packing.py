"""Pack tokenized documents into training sequences with almost no padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornice.llm.common import numbered, read_table, staged
from cornice.llm.tokenizer import encode, tokenizer_folder

SEQUENCE_TOKENS = 2048
END_ID = 1
PIECES_PER_BLOCK = 50_000

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLACED = PIECE + ", sequence_id long, offset long"


def cut_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut each document's ids, with an end id, into full windows and one remainder."""
    folder = tokenizer_folder(tokenizer_dir)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.append(encode(text.as_py(), folder), END_ID).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((doc_id.as_py(), start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            columns = list(zip(*rows)) or [()] * 5
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, PIECE)


def best_fill(left: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths that fills ``room`` with the least slack, as counts by length.

    Subset sums are one integer whose bit s says that s can be reached.  It is
    kept after each added item, so that the choice can be traced back.
    """
    reach, steps = 1, []
    window = (1 << (room + 1)) - 1
    for length in sorted((n for n in left if n <= room), reverse=True):
        for _ in range(min(left[length], room // length)):
            grown = (reach | reach << length) & window
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def plan_windows(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Minimum bin slack over a histogram of piece lengths.

    Each pattern takes the longest piece left and the best fill of the rest,
    and is repeated while the counts last.  Rows of the result, sorted by the
    first two: length, first piece number, pieces per sequence, first
    sequence, offset in the sequence.  The size depends on the capacity, not
    on the number of pieces.
    """
    left, used, rows, sequence = dict(histogram), dict.fromkeys(histogram, 0), [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        pattern = best_fill({n: c for n, c in left.items() if c}, capacity - longest)
        left[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        copies, offset = min(left[n] // c for n, c in pattern.items()), 0
        for length, count in sorted(pattern.items(), reverse=True):
            rows.append((length, used[length], count, sequence, offset))
            used[length] += copies * count
            left[length] -= copies * count
            if not left[length]:
                del left[length]
            offset += length * count
        sequence += copies
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece its sequence and its place there."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    plan = plan_windows(counts, capacity)
    blocks = sum(counts.values()) // PIECES_PER_BLOCK + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts = plan[:, 0], plan[:, 1]
        begin = {n: i for i, n in reversed(list(enumerate(lengths.tolist())))}
        end = {n: i + 1 for i, n in enumerate(lengths.tolist())}
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            row = np.empty(len(length), dtype=np.int64)
            for n in np.unique(length).tolist():
                here = length == n
                row[here] = begin[n] + np.searchsorted(firsts[begin[n] : end[n]], number[here], side="right") - 1
            _, first, per_sequence, sequence, offset = plan[row].T
            copy, slot = np.divmod(number - first, per_sequence)
            placed = [pa.array(sequence + copy), pa.array(offset + slot * length)]
            yield pa.RecordBatch.from_arrays(batch.columns[:5] + placed, PLACED.replace(" long", "").split(", "))

    order = ["doc_id", "start", "ids_crc32"]
    ranked = numbered(pieces, "length", order, "number", blocks)
    return ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "number").mapInArrow(place, PLACED)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: where it lies in which training sequence.

    A document is its token ids and an end id; null and empty texts are the end
    id alone.  Repeated rows are packed as often as they occur.  Sequences hold
    ``capacity`` tokens; a few of the last ones may hold less.
    """
    return pack(staged(cut_documents(docs, tokenizer_dir, capacity), "pieces"), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
