"""Listing and lines of files that arrive in any order, kept so that a file can be read again when more of it comes.

Every micro-batch is stored in a folder of its own, named by batch id: a
replayed batch overwrites itself, so nothing counts twice.  Stored rows are
cut into buckets by file, and a batch reads back only the buckets of the files
it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.corpus import StagedCorpus, stage_corpus
from ..sources.tables import SCHEMAS, Tables

FILE_BUCKETS = 64
LISTING, LINE = "survey_files", "file_lines"
STORED = ("file_id bigint, line_no int, text string, path string, modified_at timestamp, dataset string, "
          "n_bytes bigint, listed boolean, batch bigint, file_bucket int")


def table_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw table as a stream of the Parquet files that hold it, be it a single file or a folder of them.

    All files that wait are one batch: a batch reads the touched files' earlier rows again, so cutting a
    backlog into many batches would read and write the same rows many times.
    """
    # A pattern, as a stream takes a plain path for a folder.
    return spark.readStream.schema(SCHEMAS[table]).parquet(f"{source_dir.rstrip('/')}/{table}.parque[t]")


def file_arrivals(spark: SparkSession, source_dir: str, listing: DataFrame | None = None,
                  lines: DataFrame | None = None) -> DataFrame:
    """Rows of the file listing and of the files' lines as one stream; either may be given as a stream of its own."""
    listing = table_stream(spark, source_dir, LISTING) if listing is None else listing
    lines = table_stream(spark, source_dir, LINE) if lines is None else lines
    return lines.withColumn("listed", F.lit(False)).unionByName(
        listing.withColumn("listed", F.lit(True)), allowMissingColumns=True)


def corpus_of_touched(spark: SparkSession, source_dir: str, root: str, batch: DataFrame,
                      batch_id: int) -> tuple[StagedCorpus, DataFrame]:
    """Store a batch of arrivals; returns the corpus of the files it touches, all their rows so far included, and their ids."""
    arrived, stage = f"{root}/arrived", f"{root}/stage/batch={batch_id}"
    bucket = F.pmod("file_id", F.lit(FILE_BUCKETS)).cast("int")
    known = batch.filter("file_id is not null").withColumn("file_bucket", bucket)
    known.write.mode("overwrite").partitionBy("file_bucket").parquet(f"{arrived}/batch={batch_id}")
    every = spark.read.schema(STORED).parquet(arrived)
    every.filter(F.col("batch") == batch_id).select("file_id", "file_bucket").distinct().write.mode("overwrite").parquet(
        f"{stage}/touched")
    touched = spark.read.schema("file_id bigint, file_bucket int").parquet(f"{stage}/touched")
    buckets = [row.file_bucket for row in touched.select("file_bucket").distinct().collect()]
    rows = every.filter(F.col("file_bucket").isin(buckets)).join(touched.select("file_id"), "file_id", "left_semi")
    listing = rows.filter("listed").select("file_id", "path", "modified_at", "dataset", "n_bytes")
    lines = rows.filter("not listed").select("file_id", "line_no", "text")
    corpus = stage_corpus(Tables(spark, source_dir, lines=lines, listing=listing), f"{stage}/corpus")
    return corpus, touched.select("file_id")
