"""Streams of a made-up survey whose rows arrive out of order and partly twice, stopped and started again between deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cornice.plans import jobs
from cornice.sources.tables import SCHEMAS
from cornice.streaming.jobs import point_load_stream, site_updates_stream

from .survey import FILES, write_survey

# A second file of details, and one that has data although its name says otherwise; both are made up for the tests.
LATE = {
    "pits/FS_PITS_COSPN1_20210111_siteDetails_v02.csv": ("iop_pits", 8, [
        "# Location,Later", "# PitID,COSPN1_20210111", "# Date/Local Time,2021-01-11T10:40", "# Slope (deg),15", "# Sky,Clear"]),
    "pits/FS_PITS_COSPN1_20210111_siteDetails_v03.csv": ("iop_pits", 8, [
        "# PitID,COSPN1_20210111", "# Slope (deg),40", "# Top (cm),Bottom (cm),Density A (kg/m3)", "30,20,150"]),
}
# What has arrived of the listing and of the lines before each run of a stream. Files 1 to 5 are the pit files in path
# order: the first one, which creates a site, comes after the details, and so do the data of the fourth.
DELIVERIES = [("file_id % 2 = 0", "file_id <> 1 and line_no <> 4"), ("true", "file_id = 1 or line_no >= 3")]


@pytest.fixture(scope="module")
def survey(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("survey") / "corpus")
    return write_survey(spark, folder, f"{data_root}/sf0.001", FILES | LATE)


def deliver(spark, survey, start, arrived):
    """Run the stream once after each delivery; returns its result after the last."""
    tables = {"listing": "survey_files", "lines": "file_lines"}
    for number, conditions in enumerate(DELIVERIES):
        streams = {}
        for (kind, table), condition in zip(tables.items(), conditions):
            rows = spark.read.parquet(f"{survey}/{table}.parquet").filter(condition)
            rows.coalesce(1).write.parquet(str(arrived / kind / str(number)))
            streams[kind] = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true").parquet(str(arrived / kind))
        query, result = start(spark, survey, str(arrived / "stream"), **streams)
        query.awaitTermination()
    return spark.read.parquet(result)


def contents(table, columns):
    return sorted(map(repr, table.select(*columns).collect()))


def test_sites_do_not_depend_on_the_order_of_arrival(spark, survey, tmp_path):
    whole = jobs.merge_site_details(spark, survey)
    sites = deliver(spark, survey, site_updates_stream, tmp_path)
    assert contents(sites, whole.columns) == contents(whole, whole.columns)
    site = sites.filter(F.col("site_name") == "COSPN1_20210111").first()
    assert (site.slope_angle, site.sky_cover, site.observers) == (15.0, "Clear", ["B. Flint"])


def test_points_do_not_depend_on_the_order_of_arrival(spark, survey, tmp_path):
    whole = jobs.load_point_files(spark, survey)
    points = deliver(spark, survey, point_load_stream, tmp_path)
    assert contents(points, whole.columns) == contents(whole, whole.columns)
    assert points.count() == 3


def test_tables_cut_into_many_files_arrive_whole(spark, survey, small_dir, tmp_path):
    points, sites = jobs.load_point_files(spark, survey), jobs.merge_site_details(spark, survey)
    assert contents(jobs.stream_point_load(spark, survey), points.columns) == contents(points, points.columns)
    assert contents(jobs.stream_site_updates(spark, survey), sites.columns) == contents(sites, sites.columns)
    for table in ("station_log", "met_stations", "column_aliases"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    hours = jobs.stream_station_hourly(spark, str(tmp_path))
    assert hours.count() == jobs.stream_station_hourly(spark, small_dir).count() > 0
