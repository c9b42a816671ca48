"""Exact top-k search by inner product: a Voronoi join of queries with vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cornice.llm.common import columns_of, read_table, staged

PIVOTS = 64
RINGS = 16
GROUP_QUERIES = 4096
BLOCK_VECTORS = 2048
EXACT_IN_DOUBLE = 1 << 53

SCORED = "query_id long, vec_id long, score long"


def matrix(packed: list[bytes]) -> np.ndarray:
    """Rows of little-endian longs, shorter ones padded with zeros."""
    rows = [np.frombuffer(row, dtype="<i8") for row in packed]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), dtype=np.int64)
    for row, values in zip(out, rows):
        row[: len(values)] = values
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; in doubles where no sum can lose a bit."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(width, 1)
    if largest < EXACT_IN_DOUBLE:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def scaled_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id, packed``: each component x as floor(scale * x), packed in longs.

    Rows without an id, without a vector, or with a null or non-finite
    component take no part.
    """
    parts = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.floor(scale * np.array(v, dtype=np.float64)).astype("<i8").tobytes() for v in batch.column("parts").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(packed, pa.binary())], ["vec_id", "packed"])

    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(usable, F.lit(False)))
    return rows.select(F.col("vec_id").cast("long"), parts.alias("parts")).mapInArrow(pack, "vec_id long, packed binary")


def assign_cells(vectors: DataFrame, pivots: np.ndarray, ring_width: float) -> DataFrame:
    """Add ``cell``, the nearest pivot, ``distance`` to it, and ``ring``, that distance in steps."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("packed").to_pylist())
            width = max(rows.shape[1], pivots.shape[1])
            a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))).astype(np.float64) for m in (rows, pivots))
            cells = np.argmin((b**2).sum(axis=1) - 2 * a @ b.T, axis=1)
            distance = np.sqrt(((a - b[cells]) ** 2).sum(axis=1))
            rings = np.minimum(distance / ring_width, RINGS - 1)
            extra = [pa.array(cells.astype(np.int32)), pa.array(distance), pa.array(rings.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(batch.columns + extra, [*batch.schema.names, "cell", "distance", "ring"])

    return vectors.mapInArrow(assign, "vec_id long, packed binary, cell int, distance double, ring int")


def query_groups(cells: pd.DataFrame, most: int = GROUP_QUERIES) -> pd.DataFrame:
    """Add ``first, parts``: the groups that the queries of each cell go to.

    Small cells share a group of at most ``most`` queries, crowded ones take several.
    """
    first, parts, group, filled = [], [], 0, 0
    for n in cells["n"]:
        if filled and filled + n > most:
            group, filled = group + 1, 0
        first.append(group)
        parts.append(int(-(-n // most)))
        filled += n
        if filled > most:
            group, filled = group + parts[-1], 0
    return cells.assign(first=first, parts=parts)


def needed_rings(pivots: np.ndarray, rings: pd.DataFrame, cells: pd.DataFrame, enough: int) -> pd.DataFrame:
    """``group, cell, ring, n``: the vectors that each query group may need, from summaries alone.

    With q = p + f and x = c + e around their pivots, q.x differs from p.c by
    at most |p||e| + |c||f| + |f||e|.  The lower ends, best first until
    ``enough`` vectors are counted, bound the last wanted score of all queries of
    a cell; rings whose upper end is below can't contribute.
    """
    centres = pivots.astype(np.float64)
    norms, products_ = np.sqrt((centres**2).sum(axis=1)), centres @ centres.T
    cell, radius = rings["cell"].to_numpy(), rings["radius"].to_numpy()
    found = [pd.DataFrame({"group": [], "cell": [], "ring": [], "n": []}, dtype="int64")]
    for own, reach, first, parts in cells[["cell", "radius", "first", "parts"]].itertuples(index=False):
        middle = products_[own, cell]
        slack = (norms[own] * radius + norms[cell] * reach + radius * reach) * (1 + 1e-9) + 1e-3
        best = np.argsort(slack - middle, kind="stable")
        last = np.searchsorted(np.cumsum(rings["n"].to_numpy()[best]), enough)
        bound = (middle - slack)[best[last]] if last < len(best) else -np.inf
        need = rings.loc[middle + slack >= bound, ["cell", "ring", "n"]]
        found += [need.assign(group=first + part) for part in range(parts)]
    return pd.concat(found).drop_duplicates(["group", "cell", "ring"])[["group", "cell", "ring", "n"]]


def best_of_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k best ids of one block for each query, without the query's own id."""
    ids = vectors.column("vec_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], matrix(vectors.column("packed").to_pylist())[order]
    ids, first = np.unique(ids, return_index=True)
    names, wanted = queries.column("query_id").to_numpy(), matrix(queries.column("query").to_pylist())
    found = []
    for start in range(0, len(names) if len(ids) else 0, 256):
        by_id = np.maximum.reduceat(products(wanted[start : start + 256], rows), first, axis=1)
        for name, scores in zip(names[start : start + 256], by_id):
            others = np.flatnonzero(ids != name)
            if len(others) > k:
                limit = np.partition(scores[others], -k)[-k]
                others = others[scores[others] >= limit]
            best = others[np.argsort(-scores[others], kind="stable")[:k]]
            found.append((np.full(len(best), name), ids[best], scores[best]))
    return pa.Table.from_batches([columns_of(found, SCORED)])


def top_k(vectors: DataFrame, is_query: str, k: int = 20, scale: int = 64, pivots: int = PIVOTS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best inner products of each query with all other ids.

    ``is_query`` is a condition on vec_id that states the query set.  Ties go to
    the smaller vec_id; with fewer than k other ids, all are returned.  Vectors
    of different lengths compare as if padded with zeros.  Rows that repeat an
    id and its vector count once; an id with different vectors is one query and
    one neighbour, scored by its best pair.

    Queries and vectors are grouped by their nearest pivot.  A summary of at
    most pivots * rings rows tells which rings of which cells each query group
    needs; only those are copied to it, dealt into blocks that are solved where
    they lie.  A crowded cell is many blocks and, if need be, several groups.
    """
    spark, packed = vectors.sparkSession, staged(scaled_vectors(vectors, scale).distinct(), "vectors")
    per_id = packed.groupBy("vec_id").count().agg(F.max("count")).first()[0] or 1
    chosen = matrix([r["packed"] for r in packed.orderBy(F.xxhash64("vec_id"), "packed").limit(pivots).collect()])
    chosen = np.unique(chosen, axis=0) if len(chosen) else np.zeros((1, 1), dtype=np.int64)
    spread = np.sqrt((chosen.astype(np.float64) ** 2).sum(axis=1).mean())
    placed = staged(assign_cells(packed, chosen, max(1.0, 2 * spread / RINGS)), "vector-cells")
    queries = placed.where(is_query)
    sizes = [F.max("distance").alias("radius"), F.count("*").alias("n")]
    cells = query_groups(queries.groupBy("cell").agg(*sizes).orderBy("cell").toPandas())
    need = needed_rings(chosen, placed.groupBy("cell", "ring").agg(*sizes).toPandas(), cells, (k + 1) * per_id)  # one id more: the query's own
    blocks = (need.groupby("group")["n"].sum() // BLOCK_VECTORS + 1).rename("blocks").reset_index()
    need = spark.createDataFrame(need.merge(blocks, on="group"), "group long, cell int, ring int, n long, blocks long")
    homes = spark.createDataFrame(cells[["cell", "first", "parts"]], "cell int, first long, parts long")
    blocks = spark.createDataFrame(blocks, "group long, blocks long")

    dealt = F.xxhash64("vec_id")
    sent = placed.join(need, ["cell", "ring"]).select("group", F.pmod(dealt, "blocks").alias("block"), "vec_id", "packed")
    asked = (
        queries.join(homes, "cell")
        .withColumn("group", F.col("first") + F.pmod(dealt, "parts"))
        .join(blocks, "group")
        .select(
            "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
            F.col("vec_id").alias("query_id"), F.col("packed").alias("query"),
        )
    )
    scored = (
        asked.groupBy("group", "block")
        .cogroup(sent.groupBy("group", "block"))
        .applyInArrow(lambda q, v: best_of_block(q, v, k), SCORED)
    )
    if per_id > 1:
        scored = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all embeddings."""
    return top_k(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0")
