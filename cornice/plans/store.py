"""Parquet tables whose rows are replaced by source file, and dimensions whose rows are looked up before they are added."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path object for a path."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def read_or_none(like: DataFrame, path: str) -> DataFrame | None:
    """The table at ``path`` with the schema of ``like``, also when it holds no file; None before its first write."""
    spark = like.sparkSession
    return spark.read.schema(like.schema).parquet(path) if exists(spark, path) else None


def rewrite_partitions(rows: DataFrame, path: str, partition_by: list[str], touched: DataFrame, stage: str) -> None:
    """Write ``rows`` over the ``touched`` partitions; those left without a row are removed.

    Rows may come from the table itself: they are staged first.  Only the keys
    of touched partitions reach this process, never rows.
    """
    spark = rows.sparkSession
    staged_at = f"{stage}/{uuid.uuid4().hex[:8]}"
    rows.write.partitionBy(*partition_by).parquet(staged_at)
    staged = spark.read.schema(rows.schema).parquet(staged_at)
    emptied = touched.join(staged.select(*partition_by).distinct(), partition_by, "left_anti").collect()
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    folder_of = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    for key in emptied:
        # This partition was written by the table's own loads and now holds no row.
        fs, folder = file_system(spark, "/".join([path, *(folder_of(name, str(key[name])) for name in partition_by)]))
        fs.delete(folder, True)


def replace_by_file(new: DataFrame, path: str, files: DataFrame, partition_by: list[str], stage: str) -> DataFrame:
    """Put ``new`` in the place of every row that the table at ``path`` holds of ``files``; all other rows stay.

    Only partitions that lose rows are rewritten; to all others the new rows are
    added, so that loading part by part writes each row once.  Returns the table.
    """
    spark, ids = new.sparkSession, files.select("file_id").distinct()
    old = read_or_none(new, path)
    if old is not None:
        lost = old.join(ids, "file_id", "left_semi").select(*partition_by).distinct()
        touched = spark.createDataFrame(lost.collect(), lost.schema)
        if not touched.isEmpty():
            keys = F.broadcast(touched)

            def same(rows: DataFrame):
                return reduce(lambda a, b: a & b, [rows[c].eqNullSafe(keys[c]) for c in partition_by])

            kept = old.join(keys, same(old), "left_semi").join(ids, "file_id", "left_anti").select(*new.columns)
            rewrite_partitions(kept.union(new.join(keys, same(new), "left_semi")), path, partition_by, touched, stage)
            new = new.join(keys, same(new), "left_anti")
    new.write.mode("append").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(new.schema).parquet(path)


def hashed_id(*cols) -> F.Column:
    """64-bit id of a natural key; nulls are distinct from every text (keys hashed as JSON).

    Parts are named by place, so that a fact's columns and a dimension's give the same id.
    """
    parts = [(F.col(c) if isinstance(c, str) else c).alias(f"part{i}") for i, c in enumerate(cols)]
    return F.xxhash64(F.to_json(F.struct(*parts)))


def get_or_create(rows: DataFrame, path: str, key: list[str], stage: str) -> DataFrame:
    """Add the rows whose key the dimension at ``path`` lacks; returns those added.

    ``rows`` holds each key once.  Ids are hashes of keys, null matching only
    null, so they are the same in every load; known rows keep all their columns.
    """
    named = rows.withColumn("id", hashed_id(*key))
    known = read_or_none(named, path)
    fresh = named if known is None else named.join(known.select("id"), "id", "left_anti").select(*named.columns)
    staged_at = f"{stage}/{uuid.uuid4().hex[:8]}"
    fresh.write.parquet(staged_at)
    added = rows.sparkSession.read.schema(named.schema).parquet(staged_at)
    added.write.mode("append").parquet(path)
    return added
