"""Token totals, quantiles and truncated totals of a corpus for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cornice.llm.common import read_table, staged
from cornice.llm.tokenizer import encode, tokenizer_folder

LENGTHS_PER_BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``length, documents``: how many documents have each exact token count; null texts have 0."""
    folder = tokenizer_folder(tokenizer_dir)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [len(encode(text.as_py(), folder)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["length"])

    lengths = docs.select(F.col("text").cast("string")).mapInArrow(scan, "length long")
    return lengths.groupBy("length").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit means for the corpus, one row per token count that occurs.

    * ``context_limit``: the limit, in tokens
    * ``documents``: documents of exactly this length
    * ``longer_documents``, ``longer_tokens``: documents over the limit and their tokens
    * ``kept_tokens``: tokens left when every document is cut at the limit
    * ``quantile``: share of documents that fit the limit whole
    * ``total_documents``, ``total_tokens``: the whole corpus

    Between two rows nothing but ``kept_tokens`` changes, and that grows by
    ``longer_documents`` a token, so the rows answer every limit exactly.  The
    suffix sums run in blocks of lengths: block totals first, then inside each.
    """
    sized = histogram.withColumn("tokens", F.col("length") * F.col("documents")).withColumn(
        "block", F.floor(F.col("length") / LENGTHS_PER_BLOCK)
    )
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = sized.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block",
        F.coalesce(F.sum("d").over(after), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("t").over(after), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(every).alias("total_documents"),
        F.sum("t").over(every).alias("total_tokens"),
    )
    inside = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    summed = (
        sized.withColumn("d", F.coalesce(F.sum("documents").over(inside), F.lit(0)))
        .withColumn("t", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
        .join(blocks, "block")
        .withColumn("longer_documents", F.col("d") + F.col("later_documents"))
        .withColumn("longer_tokens", F.col("t") + F.col("later_tokens"))
    )
    cut = F.col("total_tokens") - F.col("longer_tokens") + F.col("length") * F.col("longer_documents")
    fits = 1 - F.col("longer_documents") / F.col("total_documents")
    return summed.select(
        F.col("length").alias("context_limit"), "documents", "longer_documents", "longer_tokens",
        cut.alias("kept_tokens"), fits.alias("quantile"), "total_documents", "total_tokens",
    )


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the corpus for every context limit."""
    return context_limits(staged(length_histogram(read_table(spark, folder, "documents")), "token-lengths"))
