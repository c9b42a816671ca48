"""Weather-station logger rows as point measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import SCHEMAS, Tables
from .sizing import broadcast_if_small

# Logger instants are local standard time at a fixed UTC-7.
LOGGER_OFFSET = "-07:00"
STATION_SCOPE = "station"


def _reading_columns() -> list[str]:
    """The numeric logger columns of the fixed station-log schema."""
    cols = [c.strip().split(" ") for c in SCHEMAS["station_log"].split(",")]
    return [name for name, typ in cols if typ == "double"]


def normalize_station_rows(log: DataFrame, stations: DataFrame) -> DataFrame:
    """Logger rows of known stations, one per station and instant (the greatest record wins)."""
    rows = log.withColumn("station", F.upper(F.trim("station")))
    known = stations.select("station", "latitude", "longitude", "elevation", "campaign")
    rows = rows.join(known.select("station"), "station", "left_semi")
    readings = _reading_columns()
    # The greatest record wins; rows tied on it prefer more readings, then larger ones.
    filled = sum(F.col(c).isNotNull().cast("int") for c in readings)
    rank = F.struct(F.col("record"), filled.alias("_filled"), *[F.col(c) for c in readings])
    best = rows.groupBy("station", "logged_at").agg(
        F.max_by(F.struct("record", *readings), rank).alias("r"))
    return best.select("station", "logged_at", "r.*")


def melt_station_rows(rows: DataFrame, aliases: DataFrame, stations: DataFrame) -> DataFrame:
    """One point per station, instant and station-scope variable, with its units and station place."""
    readings = _reading_columns()
    entries = F.map_from_arrays(F.array(*[F.lit(c) for c in readings]),
                                F.array(*[F.col(c).cast("double") for c in readings]))
    long = rows.select("station", "logged_at", F.explode(entries).alias("column", "value"))
    vocab = broadcast_if_small(aliases.filter(F.col("scope") == STATION_SCOPE).filter(~F.col("ignore")).select(
        F.col("alias").alias("column"), F.col("code").alias("type"), "units"))
    long = long.join(vocab, "column")
    value = F.when(F.isnan("value") | (F.col("value") == -9999.0), F.lit(None).cast("double")).otherwise(
        F.col("value"))
    ts = F.to_utc_timestamp(F.try_to_timestamp("logged_at", F.lit("yyyy-MM-dd HH:mm:ss")), LOGGER_OFFSET)
    place = stations.select("station", "latitude", "longitude", "elevation", "campaign")
    return long.join(place, "station").select(
        "station", ts.alias("datetime"), "type", value.alias("value"), "units", "latitude", "longitude",
        "elevation", "campaign")


def load_station_series(t: Tables) -> DataFrame:
    rows = normalize_station_rows(t.station_log(), t.stations)
    return melt_station_rows(rows, t.aliases, t.stations)


def station_daily_means(series: DataFrame) -> DataFrame:
    """Daily mean of every station variable over local standard (UTC-7) days."""
    day = F.to_date(F.from_utc_timestamp("datetime", LOGGER_OFFSET))
    return series.groupBy("station", day.alias("day"), "type").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"))
