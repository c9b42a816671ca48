"""What was measured on each day in the field, by the clock of the place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spatial import zone_column


def field_day_log(points: DataFrame, cells: DataFrame) -> DataFrame:
    """Per time zone, local date and instrument: the points measured, and the first and last local time.

    ``points`` are loaded facts; a line that measured several types counts
    once.  ``cells`` is the index of the zones' areas by
    :func:`~cornice.operators.spatial.zone_cells`.  Where no area holds the position, the zone is null and the
    day is that of UTC.  Null instruments form a group of their own.
    """
    placed = zone_column(points, "latitude", "longitude", cells, "zone")
    local = placed.withColumn("local", F.from_utc_timestamp("datetime", F.coalesce("zone", F.lit("UTC"))))
    days = local.groupBy("zone", F.to_date("local").alias("local_date"), "instrument").agg(
        F.countDistinct(F.struct("file_id", "line_no")).alias("n_points"),
        F.min("local").alias("first"), F.max("local").alias("last"))
    return days.select(
        "zone", "local_date", "instrument", "n_points",
        F.date_format("first", "HH:mm:ss").alias("first_time"), F.date_format("last", "HH:mm:ss").alias("last_time"))
