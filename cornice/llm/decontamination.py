"""Find benchmark items inside documents, edits included."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornice.llm.common import read_table, row_key, staged
from cornice.llm.rolling import RangeHashes
from cornice.llm.words import plain_words

MOST_EDITS = 0.15
SHORT_BYTES = 13  # items below this are searched as they are
WIDEST_PIECE = 5
SCAN_BYTES = 1 << 15
ITEMS_PER_SCAN = 10_000

UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def word_edge(plain: bytes, at: int) -> bool:
    """Whether a word may start or end here: at a space, or beside a character of a script without spaces."""
    sides = plain[max(0, at - 4) : at].decode(errors="ignore")[-1:], plain[at : at + 4].decode(errors="ignore")[:1]
    return any(side in ("", " ") or UNSPACED.match(side) for side in sides)


def fewest_edits(item: bytes, region: bytes) -> int:
    """Smallest edit distance between the item and any part of the region, by bit-parallel columns."""
    if item in region:
        return 0
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    where: dict[int, int] = {}
    for i, symbol in enumerate(item):
        where[symbol] = where.get(symbol, 0) | 1 << i
    up, down, score = full, 0, len(item)
    best = score
    for symbol in region:
        equal = where.get(symbol, 0)
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | (full & ~(across | up)), up & across
        score += bool(more & top) - bool(less & top)
        best = min(best, score)
        more, less = more << 1 & full, less << 1 & full
        level = equal | down
        up, down = less | (full & ~(level | more)), more & level
    return best


def piece_width(size: int) -> int:
    """Bytes of the longest pieces of which edits within the limit leave one whole at least."""
    return next(width for width in range(WIDEST_PIECE, 0, -1) if size // width > int(size * MOST_EDITS))


class PieceTable:
    """Places of equally long byte strings, by their hash."""

    def __init__(self, width: int, pieces: list[tuple[int, int, bytes]]) -> None:
        self.width = width
        hashes = np.array([RangeHashes(np.frombuffer(p, np.uint8)).windows(width)[0] for _, _, p in pieces], np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.item, self.offset = (np.array([p[side] for p in pieces], dtype=np.int64)[order] for side in (0, 1))
        self.hashes, self.first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def hits(self, text: RangeHashes) -> tuple[np.ndarray, np.ndarray]:
        """Item, and where it would start, for every place of the text that equals a piece."""
        hashes = text.windows(self.width) if len(text.sums) > self.width else np.empty(0, np.uint64)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        found = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[found] == hashes[at]
        at, found = at[same], found[same]
        count = self.count[found]
        rows = np.arange(count.sum()) + np.repeat(self.first[found] - np.cumsum(count) + count, count)
        return self.item[rows], np.repeat(at, count) - self.offset[rows]


class ItemIndex:
    """Benchmark items cut into pieces, of which any copy within the edit limit keeps some.

    An edit spoils one piece at most, and shifts what follows by one byte at
    most.  So a copy holds all pieces but as many as there are edits, and the
    starts of the item that they point to lie within as many bytes.  Counting
    them misses no copy; the edit distance then decides.
    """

    def __init__(self, items: list[tuple[int, str]]) -> None:
        plain = [(item_id, plain_words(text)) for item_id, text in items]
        self.items = [(item_id, text) for item_id, text in plain if text]
        self.sizes = np.array([len(text) for _, text in self.items], dtype=np.int64)
        self.edits = (self.sizes * MOST_EDITS).astype(np.int64)
        self.fewest = np.ones(len(self.items), dtype=np.int64)
        pieces: dict[int, list[tuple[int, int, bytes]]] = {}
        for i, (_, text) in enumerate(self.items):
            width = len(text) if len(text) < SHORT_BYTES else piece_width(len(text))
            starts = range(0, len(text) - width + 1, width)
            key = -width if len(text) < SHORT_BYTES else width
            pieces.setdefault(key, []).extend((i, at, text[at : at + width]) for at in starts)
            self.fewest[i] = max(1, len(starts) - self.edits[i])
        self.short = [PieceTable(-key, found) for key, found in pieces.items() if key < 0]
        self.long = [PieceTable(key, found) for key, found in pieces.items() if key > 0]
        self.small = [[(at, text[at : at + 4]) for at in range(0, len(text) - 3, 4)] for _, text in self.items]
        self.overlap = int((self.sizes + 2 * self.edits).max(initial=0))

    def places(self, text: RangeHashes) -> Iterator[tuple[int, int, int]]:
        """Item, first and last start that enough of its pieces point to."""
        size, step = len(text.sums) - 1, self.edits + 1  # two steps in a row hold all starts of a copy
        cells = np.r_[0, np.cumsum((size + self.sizes) // step + 2)]
        for table in self.long:
            item, start = table.hits(text)
            counts = np.bincount(cells[item] + (start + self.sizes[item]) // step[item], minlength=cells[-1] + 1)
            near = counts[:-1] + counts[1:]
            some = np.flatnonzero(near >= self.fewest.min())
            owner = np.searchsorted(cells, some, side="right") - 1
            enough = near[some] >= self.fewest[owner]
            for i, cell in zip(owner[enough].tolist(), some[enough].tolist()):
                low = (cell - int(cells[i])) * int(step[i]) - int(self.sizes[i])
                yield i, low, low + 2 * int(step[i])

    def keeps_enough(self, item: int, plain: bytes, low: int, high: int) -> bool:
        """Whether enough pieces of four bytes lie where the item may start from ``low`` to ``high``: a closer look."""
        spare = int(self.edits[item])
        for at, piece in self.small[item]:
            if plain.find(piece, max(0, low + at), max(0, high + at + 4)) < 0:
                spare -= 1
                if spare < 0:
                    return False
        return True

    def matches(self, texts: list[str | None]) -> list[tuple[int, int, int]]:
        """(text, item, edits) of every item found in the texts, at its best place."""
        best: dict[tuple[int, int], int] = {}
        for n, text in enumerate(texts):
            whole = plain_words(text)
            for begin in range(0, len(whole), SCAN_BYTES):
                plain = whole[begin : begin + SCAN_BYTES + self.overlap]
                hashes = RangeHashes(np.frombuffer(plain, np.uint8))
                for item, start in (hit for table in self.short for hit in zip(*map(np.ndarray.tolist, table.hits(hashes)))):
                    ends = begin + start, begin + start + len(self.items[item][1])
                    if (n, item) not in best and all(word_edge(whole, end) for end in ends):
                        best[n, item] = 0
                for item, low, high in self.places(hashes):
                    if best.get((n, item), 1) and self.keeps_enough(item, plain, low, high):
                        text, most = self.items[item][1], int(self.edits[item])
                        edits = fewest_edits(text, plain[max(0, low - most) : high + len(text) + most])
                        if edits <= most:
                            best[n, item] = min(edits, best.get((n, item), edits))
        return [(n, item, edits) for (n, item), edits in best.items()]


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``row_id, row_hash, doc_id, item_id, edits, similarity``: benchmark items found in documents.

    An item counts as found where some part of the text is at most 15 % of its
    length away in edits; case and punctuation don't matter.  Items under 13 bytes
    are found only unedited and as whole words.  Items without any letter or
    digit name no text.  Items are taken in blocks of bounded size, each compared
    with all documents.
    """
    schema = "row_id long, row_hash long, doc_id long, item_id long, edits int, similarity double"
    keyed = docs.select(*row_key(), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    named = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    blocks = named.count() // ITEMS_PER_SCAN + 1

    def scan_with(index: ItemIndex):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = [field.split(" ")[0] for field in schema.split(", ")]
            kinds = [pa.int64()] * 4 + [pa.int32(), pa.float64()]
            for batch in batches:
                found = index.matches(batch.column("text").to_pylist())
                keys = batch.select(["row_id", "row_hash", "doc_id"]).to_pylist() if found else []
                rows = [
                    (*keys[n].values(), index.items[item][0], edits, 1 - edits / len(index.items[item][1]))
                    for n, item, edits in found
                ]
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        return scan

    found = None
    for block in range(blocks):
        part = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        matched = keyed.mapInArrow(scan_with(ItemIndex([tuple(r) for r in part])), schema)
        found = matched if found is None else found.unionByName(matched)
    return found


def keep_uncontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found, all columns as they were."""
    found = staged(contaminated(docs, items).select("row_id", "row_hash").distinct(), "contaminated")
    row_id, row_hash = row_key()
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row_id, row_hash)
    return packed.join(found, ["row_id", "row_hash"], "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of document and benchmark item found in it, with the number of edits."""
    found = contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    best = found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"), F.max("similarity").alias("similarity"))
    return best
