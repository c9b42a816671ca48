"""Remove every long string that occurs more than once, found in a growing family of suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornice.llm.common import columns_of, complete_runs, read_table, row_key, sieve, sifted, staged
from cornice.llm.rolling import RangeHashes, merged, mixed

MATCH_BYTES = 400
PREFIX_BYTES = 128
BATCHES = 4
PIECE_BYTES = 1 << 17
WINDOWS_PER_TASK = 1 << 20

SUFFIX = "prefix long, span long, row_id long, row_hash long, first int, last int"
STARTS = "row_id long, row_hash long, first int, last int"


def sampled_suffixes(data: np.ndarray, match: int, prefix: int) -> tuple[np.ndarray, ...]:
    """The suffixes that stand for every ``match``-byte string of a text.

    Each such string is represented by the suffix, among those that start in
    it at least ``prefix`` bytes before its end, whose prefix has the smallest
    hash.  The choice depends on the string alone, so equal strings meet at
    equal prefixes.  Returns per suffix: hash of its prefix, hash of the whole
    span of the strings that it represents, first and last start of them.
    """
    parts = []
    reach = match - prefix + 1  # suffixes to choose from in each string
    for at in range(0, len(data) - match + 1, PIECE_BYTES):
        piece = data[at : at + PIECE_BYTES + match - 1]
        hashes = RangeHashes(piece)
        heads = hashes.windows(prefix)
        place = np.arange(len(heads), dtype=np.uint64)
        ranked = (heads >> np.uint64(20) << np.uint64(20)) | place
        blocks = np.append(ranked, np.full(-len(ranked) % reach, np.uint64(2**64 - 1))).reshape(-1, reach)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(piece) - match + 1
        chosen = (np.minimum(behind[:count], ahead[reach - 1 : reach - 1 + count]) & np.uint64(0xFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        last = np.r_[first[1:], count] - 1
        suffix = chosen[first]
        shape = (suffix - first << 32) + last - first
        span = mixed(hashes.of(first, last + match) + mixed(shape.astype(np.uint64)))
        parts.append((heads[suffix].view(np.int64), span.view(np.int64), first + at, last + at))
    return tuple(np.concatenate(side) for side in zip(*parts)) if parts else (np.empty(0, np.int64),) * 4


def suffix_table(docs: DataFrame, match: int, prefix: int) -> DataFrame:
    """The sampled suffixes of all texts (binary column ``text``, with the row key)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for row_id, row_hash, text in zip(*(batch.column(c).to_pylist() for c in ("row_id", "row_hash", "text"))):
                heads, spans, first, last = sampled_suffixes(np.frombuffer(text or b"", np.uint8), match, prefix)
                same = np.ones(len(heads), dtype=np.int64)
                parts.append((heads, spans, same * row_id, same * row_hash, first, last))
            yield columns_of(parts, SUFFIX)

    return docs.select("row_id", "row_hash", "text").mapInArrow(scan, SUFFIX)


class SuffixArrayFamily:
    """Suffix arrays of geometrically growing size, each a table sorted by suffix prefix.

    A batch is matched inside itself and against every level, then becomes a
    level.  Levels of equal size merge before the next batch comes, so n
    batches keep about log2(n) levels and each suffix is rewritten as often.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.shared: list[DataFrame] = []

    def add(self, suffixes: DataFrame) -> None:
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, new), (_, old) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self._sorted(old.unionByName(new))))
        batch = self._sorted(suffixes)
        scanned = batch.select("prefix", F.lit(True).alias("new"))
        for _, level in self.levels:
            scanned = scanned.unionByName(level.select("prefix", F.lit(False).alias("new")))
        met = scanned.groupBy("prefix").agg(F.count("*").alias("n"), F.max("new").alias("new")).where("n > 1 and new")
        self.shared.append(staged(met.select("prefix"), "suffix-matches"))
        self.levels.append((1, batch))

    @staticmethod
    def _sorted(suffixes: DataFrame) -> DataFrame:
        return staged(suffixes.repartition("prefix").sortWithinPartitions("prefix", "span"), "suffix-array")

    def matches(self) -> DataFrame:
        """All suffixes whose prefix occurs more than once in the family."""
        shared, everything = self.shared[0], self.levels[0][1]
        for more in self.shared[1:]:
            shared = shared.union(more)
        for _, level in self.levels[1:]:
            everything = everything.unionByName(level)
        shared = staged(shared.distinct(), "shared-prefixes")
        return sifted(everything, "prefix", sieve(shared, "prefix")).join(shared, "prefix", "left_semi")


def repeated_spans(docs: DataFrame, match: int = MATCH_BYTES, prefix: int = PREFIX_BYTES, batches: int = BATCHES) -> DataFrame:
    """Per document, ``spans`` of (first, last): starts of ``match``-byte strings that occur elsewhere too.

    Suffixes whose whole span recurs are settled at once.  Where spans with
    one prefix differ, one text of each span is read again, and its strings are
    compared one by one.
    """
    keyed = docs.select(*row_key(), F.col("text").cast("binary").alias("text")).where(F.octet_length("text") >= match)
    family = SuffixArrayFamily()
    for number in range(batches):
        family.add(suffix_table(keyed.where(F.pmod("row_hash", F.lit(batches)) == number), match, prefix))
    found = staged(family.matches(), "suffix-matches")
    place = F.struct("row_id", "row_hash", "first", "last")
    kinds = staged(found.groupBy("prefix", "span").agg(F.count("*").alias("n"), F.min(place).alias("at")), "span-kinds")
    settled = found.join(kinds.where("n > 1").select("prefix", "span"), ["prefix", "span"], "left_semi")
    mixed_prefixes = kinds.groupBy("prefix").agg(
        F.count("*").alias("kinds"), F.sum(F.expr("at.last - at.first + 1")).alias("strings")
    ).where("kinds > 1")
    open_spans = (
        kinds.join(mixed_prefixes, "prefix")
        .select("at.row_id", "at.row_hash", F.struct("prefix", "n", "at.first", "at.last", "strings").alias("one"))
        .groupBy("row_id", "row_hash").agg(F.collect_list("one").alias("open"))
    )
    open_spans = staged(open_spans, "open-spans")
    texts = sifted(keyed, "row_hash", sieve(open_spans, "row_hash")).join(open_spans, ["row_id", "row_hash"])
    compared = compare_strings(texts, match)
    spans = settled.select("row_id", "row_hash", "first", "last").unionByName(compared)
    return spans.groupBy("row_id", "row_hash").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def compare_strings(texts: DataFrame, match: int) -> DataFrame:
    """Of the spans listed in ``open``, the runs of strings that occur in another place.

    Strings meet by the prefix of their suffix.  A prefix with very many
    strings is split further by the strings' hashes.
    """
    listed = "prefix long, task int, n long, row_id long, row_hash long, first int, hashes binary, places binary"

    def list_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split(" ")[0] for field in listed.split(", ")]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
        for batch in batches:
            for row in batch.to_pylist():
                data, rows = np.frombuffer(row["text"], np.uint8), []
                for one in row["open"]:
                    hashes = RangeHashes(data[one["first"] : one["last"] + match]).windows(match)
                    tasks = one["strings"] // WINDOWS_PER_TASK + 1
                    dealt = hashes % np.uint64(tasks)
                    for task in np.unique(dealt).tolist():
                        places = np.flatnonzero(dealt == task)
                        head = (one["prefix"], task, one["n"], row["row_id"], row["row_hash"], one["first"])
                        rows.append((*head, hashes[places].tobytes(), places.astype("<u2").tobytes()))
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_runs(batches, "prefix"):
            hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64)
            places = np.frombuffer(b"".join(table.column("places").to_pylist()), "<u2").astype(np.int64)
            sizes = np.array([len(p.as_py()) // 2 for p in table.column("places")])
            owner = np.repeat(np.arange(table.num_rows), sizes)
            _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
            single = table.column("n").to_numpy()[owner] == 1  # the others are settled already
            hit = single & (count[which] > 1)
            row_id, row_hash, first = (table.column(c).to_numpy()[owner[hit]] for c in ("row_id", "row_hash", "first"))
            start = first + places[hit]
            new = np.r_[True, (owner[hit][1:] != owner[hit][:-1]) | (start[1:] != start[:-1] + 1)][: len(start)]
            ends = np.r_[new[1:], True][: len(start)]
            yield columns_of([(row_id[new], row_hash[new], start[new], start[ends])], STARTS)

    strings = texts.select("row_id", "row_hash", "text", "open").mapInArrow(list_strings, listed)
    return strings.repartition("prefix", "task").sortWithinPartitions("prefix", "task").mapInArrow(meet, STARTS)


def drop_repeated_strings(docs: DataFrame, match: int = MATCH_BYTES, prefix: int = PREFIX_BYTES, batches: int = BATCHES) -> DataFrame:
    """Documents without any byte covered by a ``match``-byte string that also starts elsewhere.

    Returns ``doc_id, kept`` (the remaining bytes), ``n_bytes, n_removed,
    n_spans``.  Both occurrences go, in one document or two, overlapping or
    not; strings are judged on the input.  Null texts count as empty, and a row
    repeated whole is an occurrence of its own.
    """
    spans = staged(repeated_spans(docs, match, prefix, batches), "repeated-spans")
    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                text = text or b""
                first, last = (np.array([s[end] for s in found or []], dtype=np.int64) for end in ("first", "last"))
                starts, ends = (side.tolist() for side in merged(first, last + match))
                kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
                rows.append((doc_id, kept, len(text), len(text) - len(kept), len(starts)))
            names = [field.split(" ")[0] for field in schema.split(", ")]
            kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), *row_key())
    marks = sieve(spans, "row_hash")
    whole = sifted(texts, "row_hash", marks, keep=False).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    touched = sifted(texts, "row_hash", marks).join(spans, ["row_id", "row_hash"], "left")
    return whole.unionByName(touched).select("doc_id", "text", "spans").mapInArrow(cut, schema)


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much 400-byte repetition was removed, and the digest of what remains."""
    cleaned = drop_repeated_strings(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
