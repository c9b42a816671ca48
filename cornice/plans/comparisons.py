"""Reports that set one kind of measurement against another, or against a map.

Each takes the loaded tables as DataFrames, so it works on any selection of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import to_number

MAP_SQUARE_M = 50
RADAR_INSTRUMENT = "gpr"
PROBE_INSTRUMENTS = ["magnaprobe", "mesa", "pit ruler"]
# A radar depth is compared with the nearest probed one within the last radius and this many days.
SEARCH_RADII_M = [2, 10, 50]
PROBE_DAYS = 7
STATION_AIR_TEMP = "air_temperature_10ft"
STATION_MINUTES = 30


def _square(axis: str, width: int) -> Column:
    return F.floor(F.col(axis) / width).cast("long")


def _depths(points: DataFrame) -> DataFrame:
    return points.filter((F.col("type") == "depth") & F.col("value").isNotNull()).withColumn(
        "date", F.to_date("datetime"))


def depth_maps(points: DataFrame) -> DataFrame:
    """Number, mean and range of the snow depths in each map square and UTC day."""
    return _depths(points).groupBy(
        "date", F.col("utm_zone").cast("int").alias("utm_zone"),
        _square("easting", MAP_SQUARE_M).alias("cell_x"), _square("northing", MAP_SQUARE_M).alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_depth"),
          F.min("value").alias("min_depth"), F.max("value").alias("max_depth"))


def nearest_probed(radar: DataFrame, probed: DataFrame, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The nearest probed depth of each radar depth that has one in reach: ``file_id, line_no, probed``.

    The search starts with a small radius, and only radar depths without a
    match go on to the next one.  Densely probed ground is thus settled among
    few neighbours.  Of equal distances the smallest file and line counts.
    """
    # Probed depths of one spot and day are equally near to everything, so the first stands for all.
    spots = probed.groupBy("utm_zone", "easting", "northing", "date").agg(
        F.min(F.struct("file_id", "line_no", "value")).alias("probe"))
    spots = stage(spots.select("utm_zone", "date", "probe", F.col("easting").alias("probe_x"),
                               F.col("northing").alias("probe_y")), "probed")
    left = radar.select("file_id", "line_no", "utm_zone", "easting", "northing", F.col("date").alias("radar_date"))
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    distance = F.hypot(F.col("easting") - F.col("probe_x"), F.col("northing") - F.col("probe_y"))
    matches = None
    for radius in SEARCH_RADII_M:
        near = spots.select("*", F.explode(around).alias("dx")).select("*", F.explode(around).alias("dy")).select(
            "utm_zone", "date", "probe", "probe_x", "probe_y", (_square("probe_x", radius) + F.col("dx")).alias("cell_x"),
            (_square("probe_y", radius) + F.col("dy")).alias("cell_y"))
        here = left.withColumn("cell_x", _square("easting", radius)).withColumn("cell_y", _square("northing", radius))
        found = here.join(near, ["utm_zone", "cell_x", "cell_y"]).filter(
            (distance <= radius) & (F.abs(F.datediff("radar_date", "date")) <= PROBE_DAYS))
        found = stage(found.groupBy("file_id", "line_no").agg(
            F.min(F.struct(distance.alias("distance"), "probe")).alias("best")).select(
            "file_id", "line_no", F.col("best.probe.value").alias("probed")), f"probed-within-{radius}")
        matches = found if matches is None else matches.unionByName(found)
        left = left.join(found, ["file_id", "line_no"], "left_anti")
    return matches


def validate_radar_depths(points: DataFrame, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Per radar file: its depths, those with a probed depth nearby, and how far the two differ."""
    depths = _depths(points)
    radar = depths.filter(F.col("instrument") == RADAR_INSTRUMENT)
    matches = nearest_probed(radar, depths.filter(F.col("instrument").isin(PROBE_INSTRUMENTS)), stage)
    difference = F.col("value") - F.col("probed")
    return radar.select("file_id", "line_no", "value").join(matches, ["file_id", "line_no"], "left").groupBy(
        "file_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.count("probed").alias("n_matched"),
        F.avg(difference).alias("mean_difference"), F.sqrt(F.avg(difference * difference)).alias("rmse"))


def reconcile_pit_summaries(summaries: DataFrame, bulk: DataFrame) -> DataFrame:
    """Published densities and water equivalents beside those computed from the pit's own layers.

    A published pit id names the pit whose site name it equals or continues
    after an underscore; the longest such name counts.
    """
    published = summaries.filter(F.col("type").isin("density", "swe") & F.col("value").isNotNull()).select(
        "file_id", "line_no", "type", "pit_id", F.col("value").alias("published"))
    parts = F.split("pit_id", "_")
    names = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "_"))
    pits = bulk.select("site_name", "bulk_density", "swe_mm")
    best = published.select("pit_id").filter("pit_id is not null").distinct().select(
        "pit_id", F.explode(names).alias("site_name")).join(pits, "site_name").groupBy("pit_id").agg(
        F.max_by(F.struct("site_name", "bulk_density", "swe_mm"), F.length("site_name")).alias("pit"))
    computed = F.when(F.col("type") == "density", F.col("pit.bulk_density")).otherwise(F.col("pit.swe_mm"))
    return published.join(best, "pit_id", "left").select(
        "file_id", "line_no", "type", F.col("pit.site_name").alias("site_name"), "published",
        computed.alias("computed"), (F.col("published") - computed).alias("difference"))


def weather_at_pits(sites: DataFrame, stations: DataFrame, series: DataFrame) -> DataFrame:
    """Each pit's air temperature beside the reading of its campaign's nearest station at that time."""
    places = stations.select("station", "campaign", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"))
    visits = sites.filter("datetime is not null and latitude is not null and longitude is not null").select(
        "site_name", "campaign", "datetime", "latitude", "longitude", "air_temp")
    distance = F.hypot(F.col("latitude") - F.col("s_lat"), F.col("longitude") - F.col("s_lon"))
    visits = visits.join(places, "campaign").groupBy("site_name", "datetime", "air_temp").agg(
        F.min(F.struct(distance.alias("distance"), "station")).alias("nearest")).select(
        "site_name", "datetime", "air_temp", F.col("nearest.station").alias("station"))

    def slot(column):
        return F.floor(F.unix_micros(column) / (STATION_MINUTES * 60_000_000)).cast("long")

    readings = series.filter((F.col("type") == STATION_AIR_TEMP) & F.col("value").isNotNull()).select(
        "station", F.col("datetime").alias("station_time"), F.col("value").alias("station_air_temp"),
        slot(F.col("datetime")).alias("slot"))
    apart = F.abs(F.unix_micros("station_time") - F.unix_micros("datetime"))
    near = visits.select("site_name", "station", "datetime", F.explode(F.sequence(
        slot(F.col("datetime")) - 1, slot(F.col("datetime")) + 1)).alias("slot")).join(readings, ["station", "slot"])
    near = near.filter(apart <= STATION_MINUTES * 60_000_000).groupBy("site_name").agg(
        F.min(F.struct(apart.alias("apart"), "station_time", "station_air_temp")).alias("reading"))
    return visits.join(near, "site_name", "left").select(
        "site_name", "station", "air_temp", F.col("reading.station_time").alias("station_time"),
        F.col("reading.station_air_temp").alias("station_air_temp"),
        (F.col("air_temp") - F.col("reading.station_air_temp")).alias("difference"))


def force_by_hardness(layers: DataFrame, profiles: DataFrame, samples: DataFrame) -> DataFrame:
    """Mean penetrometer force within each hand-hardness layer of the pits that have such profiles.

    ``profiles`` lists penetrometer files (``file_id, name``), ``samples`` their
    readings (``file_id, depth`` in mm below the surface, ``value``).  A profile
    belongs to the pits whose site name ends with its file name, less the
    extension and all up to the first underscore.
    """
    surface = layers.groupBy("file_id").agg(F.max("depth").alias("surface"))
    hard = layers.filter("type = 'hand_hardness' and depth is not null and bottom_depth is not null").join(
        surface, "file_id").select(
        "file_id", "line_no", "site_name", F.col("value").alias("hand_hardness"),
        (10 * (F.col("surface") - F.col("depth"))).alias("top_mm"),
        (10 * (F.col("surface") - F.col("bottom_depth"))).alias("bottom_mm"))
    ending = F.regexp_extract("name", r"^[^_]*_(.+?)(?:\.[^.]*)?$", 1)
    endings = profiles.select(F.col("file_id").alias("profile_id"), ending.alias("ending")).filter("ending != ''")
    sites = hard.select("site_name").distinct().select("site_name", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("site_name")), lambda i: F.substring("site_name", i, F.length("site_name")))
    ).alias("ending"))
    links = sites.join(endings, "ending").select("site_name", "profile_id")
    pits = links.groupBy("site_name").agg(F.count(F.lit(1)).alias("n_profiles"))
    readings = samples.select(F.col("file_id").alias("profile_id"), F.col("depth").alias("sample_mm"),
                              to_number("value").alias("force")).filter("sample_mm is not null and force is not null")
    inside = (F.col("sample_mm") >= F.col("top_mm")) & (F.col("sample_mm") < F.col("bottom_mm"))
    means = hard.join(links, "site_name").join(readings, "profile_id").filter(inside).groupBy(
        "file_id", "line_no").agg(F.count(F.lit(1)).alias("n_samples"), F.avg("force").alias("mean_force"))
    return hard.join(pits, "site_name").join(means, ["file_id", "line_no"], "left").select(
        "file_id", "line_no", "site_name", "hand_hardness", "n_profiles",
        F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples"), "mean_force")
