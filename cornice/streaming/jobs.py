"""Streaming loads built on file-source streams and idempotent micro-batch upserts.

The jobs keep their progress in a Structured Streaming checkpoint and
write each micro-batch with ``foreachBatch``:

1. the batch's raw rows are written to a folder named by batch id
   (a replayed batch overwrites its own folder, so replays never duplicate);
2. the keys the batch touches (files, sites or days) are recomputed from
   all their stored rows so far and written over their part of the result.

Late rows, repeated rows and restarts therefore all converge on the result
a batch job over the whole input gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.points import POINT_FACT_COLUMNS, Points, file_outcomes, finalize_points
from ..operators.profiles import SITE_COLUMNS, Profiles, merge_sites
from ..operators.stations import LOGGER_OFFSET, melt_station_rows, normalize_station_rows
from ..plans.store import read_or_none, replace_by_file, rewrite_partitions
from ..session import configure, new_output_dir
from ..sources.tables import SCHEMAS, Tables
from .arrivals import corpus_of_touched, file_arrivals, table_stream

SITE_BUCKETS = 64


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


# ------------------------------------------------------------ station hours
def station_hourly_stream(spark: SparkSession, source_dir: str, root: str, source: DataFrame | None = None):
    """Start the hourly station stream; returns (query, result path).

    ``source`` may replace the default file stream of the station log (tests
    feed rows in chosen order and timing).
    """
    configure(spark)
    tables = Tables(spark, source_dir)
    stations, aliases = tables.stations, tables.aliases
    bronze, result = f"{root}/bronze", f"{root}/hourly"
    stream = source if source is not None else table_stream(spark, source_dir, "station_log")
    stored = f"{SCHEMAS['station_log']}, batch long, logged_day date"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        logged = F.to_utc_timestamp(F.try_to_timestamp("logged_at", F.lit("yyyy-MM-dd HH:mm:ss")), LOGGER_OFFSET)
        dated = batch.withColumn("logged_day", F.to_date(logged)).filter("logged_day is not null")
        dated.write.mode("overwrite").partitionBy("logged_day").parquet(f"{bronze}/batch={batch_id}")
        # Whole days are written over below, so all stations of a touched day are recomputed;
        # stored rows of other days are pruned by their folder.
        days = dated.select("logged_day").distinct()
        if days.isEmpty():
            return
        every = spark.read.schema(stored).parquet(bronze)
        rows = every.join(days, "logged_day", "left_semi").drop("logged_day", "batch")
        series = melt_station_rows(normalize_station_rows(rows, stations), aliases, stations)
        hourly = series.groupBy("station", F.date_trunc("hour", "datetime").alias("hour"), "type").agg(
            F.count("value").alias("n"), F.avg("value").alias("mean"))
        _overwrite_partitions(hourly.withColumn("day", F.to_date("hour")), result, ["day"])

    query = (stream.writeStream.foreachBatch(upsert)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    return query, result


def stream_station_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_output_dir(spark, "station-stream")
    query, result = station_hourly_stream(spark, source_dir, root)
    query.awaitTermination()
    return spark.read.parquet(result).select("station", "hour", "type", "n", "mean")


# -------------------------------------------------------------- point load
def point_load_stream(spark: SparkSession, source_dir: str, root: str, listing: DataFrame | None = None,
                      lines: DataFrame | None = None):
    """Start the continuous point load; returns (query, facts path).

    Each batch recomputes the files it touched from all their lines so far
    (header lines and listings that arrive late are applied the same way) and
    replaces those files' facts.
    """
    configure(spark)
    facts_path = f"{root}/points"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        corpus, touched = corpus_of_touched(spark, source_dir, root, batch, batch_id)
        points = Points(corpus)
        rows = points.point_rows.join(points.load_inputs.select("file_id"), "file_id", "left_semi")
        staged_path = f"{root}/stage/batch={batch_id}/rows"
        rows.write.mode("overwrite").parquet(staged_path)
        staged = spark.read.schema(rows.schema).parquet(staged_path)
        facts = finalize_points(staged, file_outcomes(staged)).select(
            *POINT_FACT_COLUMNS, (F.col("file_id") % 1024).cast("int").alias("file_bucket"))
        replace_by_file(facts, facts_path, touched, ["file_bucket"], f"{root}/stage/replaced")

    query = (file_arrivals(spark, source_dir, listing, lines).writeStream.foreachBatch(upsert)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    return query, facts_path


def stream_point_load(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_output_dir(spark, "point-stream")
    query, facts = point_load_stream(spark, source_dir, root)
    query.awaitTermination()
    return spark.read.parquet(facts).drop("file_bucket")


# ------------------------------------------------------------------- sites
def _site_bucket() -> F.Column:
    return F.pmod(F.xxhash64("site_name"), F.lit(SITE_BUCKETS)).cast("int")


def site_updates_stream(spark: SparkSession, source_dir: str, root: str, listing: DataFrame | None = None,
                        lines: DataFrame | None = None):
    """Start keeping the sites table current while pit files arrive; returns (query, sites path).

    Each file's header record is kept with the site that it names.  A batch
    replaces the records of the files it touches and merges the sites of the
    buckets that lost or gained a record, so the order of files decides, never
    the order of arrival, and a file that turns out to have data takes back
    the details it gave.
    """
    configure(spark)
    records_path, sites_path = f"{root}/site_records", f"{root}/sites"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        stage = f"{root}/stage/batch={batch_id}"
        corpus, touched = corpus_of_touched(spark, source_dir, root, batch, batch_id)
        found = Profiles(corpus).site_records.withColumn("site_bucket", _site_bucket())
        found.write.mode("overwrite").parquet(f"{stage}/records")
        new = spark.read.schema(found.schema).parquet(f"{stage}/records")
        changed, old = new.select("site_bucket"), read_or_none(new, records_path)
        if old is not None:
            changed = changed.union(old.join(touched, "file_id", "left_semi").select("site_bucket"))
        # Written before any record is replaced and added to by replays: a batch that stopped
        # half-way still knows the sites that it took records from.
        changed.distinct().write.mode("append").parquet(f"{stage}/changed")
        keys = spark.read.schema("site_bucket int").parquet(f"{stage}/changed").distinct().collect()
        records = replace_by_file(new, records_path, touched, ["site_bucket"], f"{root}/stage/replaced")
        sites = merge_sites(records.filter(F.col("site_bucket").isin([key.site_bucket for key in keys])))
        rewrite_partitions(sites.select(*SITE_COLUMNS, _site_bucket().alias("site_bucket")), sites_path, ["site_bucket"],
                           spark.createDataFrame(keys, "site_bucket int"), f"{root}/stage/merged")

    query = (file_arrivals(spark, source_dir, listing, lines).writeStream.foreachBatch(upsert)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    return query, sites_path


def stream_site_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sites table after the listing and all lines have arrived as streams."""
    root = new_output_dir(spark, "site-stream")
    query, sites = site_updates_stream(spark, source_dir, root)
    query.awaitTermination()
    return spark.read.parquet(sites).select(*SITE_COLUMNS)
