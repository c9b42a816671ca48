"""Helpers shared by the training-data operators: staged tables, row keys, numbering, sorted runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cornice.session import new_output_dir

SIEVE_WORDS = 1 << 17


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back: a lost executor repeats one step only."""
    path = new_output_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> list[Column]:
    """Columns ``row_id, row_hash`` naming a document row by its id and text.

    Rows without an id, and rows that share one, stay apart as long as their texts differ.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1).cast("long")).alias("row_id"),
        F.xxhash64(F.col("text")).alias("row_hash"),
    ]


def sieve(keys: DataFrame, column: str) -> DataFrame:
    """A bitmap of at most ``SIEVE_WORDS`` rows that marks a hash of every key: one megabyte for any table."""
    place = F.pmod(F.xxhash64(column), F.lit(64 * SIEVE_WORDS))
    marked = keys.select(F.floor(place / 64).alias("sieve_word"), F.pmod(place, F.lit(64)).cast("int").alias("bit"))
    return marked.groupBy("sieve_word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("sieve_bits"))


def sifted(df: DataFrame, column: str, marks: DataFrame, keep: bool = True) -> DataFrame:
    """The rows whose key may be in the sieve, or those whose key surely isn't.

    Sifting before a join spares most rows the shuffle.  It never drops a
    match; with very many keys it lets more rows pass and only saves less.
    """
    place = F.pmod(F.xxhash64(column), F.lit(64 * SIEVE_WORDS))
    joined = df.withColumn("sieve_word", F.floor(place / 64)).join(F.broadcast(marks), "sieve_word", "left")
    marked = F.getbit(F.coalesce("sieve_bits", F.lit(0).cast("long")), F.pmod(place, F.lit(64)).cast("int")) == 1
    return joined.where(marked if keep else ~marked).select(df.columns)


def numbered(df: DataFrame, key: str, order: list[str], out: str, blocks: int) -> DataFrame:
    """Number the rows of each key from 0 without gaps, in ``blocks`` tasks per key.

    A key that holds most rows is ordered in blocks dealt by a hash of the
    order columns; the small table of block sizes gives each block its offset.
    """
    dealt = df.withColumn("block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(key, "block").count().select(
        key, "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("block_start")
    )
    inside = Window.partitionBy(key, "block").orderBy(*order)
    return (
        dealt.withColumn("in_block", F.row_number().over(inside) - 1)
        .join(offsets, [key, "block"])
        .withColumn(out, F.col("block_start") + F.col("in_block"))
        .drop("block", "block_start", "in_block")
    )


def complete_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no run of equal keys is cut between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1]
        if held and held[0].column(key)[-1] == last and keys[0] == last:
            held.append(batch)
            continue
        cut = pc.index(keys, last).as_py()
        if held or cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def columns_of(parts: list[tuple[np.ndarray, ...]], schema: str) -> pa.RecordBatch:
    """One record batch from per-document tuples of equally long arrays; ``schema`` as Spark states it."""
    kinds = {"long": np.int64, "int": np.int32, "double": np.float64}
    fields = [field.split(" ") for field in schema.split(", ")]
    sides = list(zip(*parts)) if parts else [[]] * len(fields)
    arrays = [
        pa.array(np.concatenate([np.empty(0, kinds[kind]), *side]).astype(kinds[kind], copy=False))
        for side, (_, kind) in zip(sides, fields)
    ]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])
