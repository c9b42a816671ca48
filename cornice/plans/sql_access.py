"""The loaded warehouse for free SQL: views of its tables, and functions for distance and zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import jobs

VIEWS = {"points": jobs.points_flat_view, "layers": jobs.layers_flat_view, "sites": jobs.merge_site_details}

EARTH_RADIUS_M = 6_371_000

# Plain SQL bodies: Spark puts them into the plan of the query, so filters on them stay in compiled code.
FUNCTIONS = f"""
CREATE OR REPLACE TEMPORARY FUNCTION distance_m(lon1 DOUBLE, lat1 DOUBLE, lon2 DOUBLE, lat2 DOUBLE) RETURNS DOUBLE
COMMENT 'Great-circle distance in metres between two positions in degrees; null for a null argument'
RETURN CASE WHEN lon1 + lat1 + lon2 + lat2 IS NOT NULL THEN 2 * {EARTH_RADIUS_M} * asin(least(1, sqrt(
    power(sin(radians(lat2 - lat1) / 2), 2)
    + cos(radians(lat1)) * cos(radians(lat2)) * power(sin(radians(lon2 - lon1) / 2), 2)
))) END;
CREATE OR REPLACE TEMPORARY FUNCTION utm_zone(lon DOUBLE) RETURNS INT
COMMENT 'UTM zone of a longitude in degrees'
RETURN CAST(floor((lon + 180) / 6) AS INT) + 1;
CREATE OR REPLACE TEMPORARY FUNCTION cells_around(lon DOUBLE, lat DOUBLE, metres DOUBLE, reach INT)
RETURNS ARRAY<STRUCT<x: BIGINT, y: BIGINT, z: BIGINT>>
COMMENT 'Cubes of a side in metres around a position on the globe, up to reach cubes away; positions within one side lie at most one cube apart'
RETURN flatten(transform(sequence(-reach, reach), i -> flatten(transform(sequence(-reach, reach), j -> transform(
    sequence(-reach, reach), k -> named_struct(
        'x', floor({EARTH_RADIUS_M} * cos(radians(lat)) * cos(radians(lon)) / metres) + i,
        'y', floor({EARTH_RADIUS_M} * cos(radians(lat)) * sin(radians(lon)) / metres) + j,
        'z', floor({EARTH_RADIUS_M} * sin(radians(lat)) / metres) + k))))))
"""

MEASURED_AROUND_PITS = """
WITH around AS (
    SELECT site_name, longitude, latitude, day, explode(cells) AS cell FROM (
        SELECT site_name, longitude, latitude, to_date(datetime) AS day, cells_around(longitude, latitude, 500, 1) AS cells
        FROM sites WHERE longitude IS NOT NULL AND latitude IS NOT NULL)
), measured AS (
    SELECT type, value, longitude, latitude, date AS day, cells_around(longitude, latitude, 500, 0)[0] AS cell
    FROM points WHERE value IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
), near AS (
    SELECT site_name, type, value, s.longitude, distance_m(s.longitude, s.latitude, p.longitude, p.latitude) AS metres
    FROM around s JOIN measured p ON s.day = p.day AND s.cell = p.cell
)
SELECT site_name, type, utm_zone(first(longitude)) AS utm_zone, count(*) AS n_points, avg(value) AS mean_value, min(metres) AS nearest_m
FROM near WHERE metres <= 500 GROUP BY site_name, type
"""


def define_functions(spark: SparkSession) -> None:
    for statement in FUNCTIONS.split(";\n"):
        spark.sql(statement)


def open_warehouse(spark: SparkSession, source_dir: str) -> None:
    """Register the views ``points``, ``layers`` and ``sites`` of a corpus, and the functions, in the session."""
    for name, view in VIEWS.items():
        view(spark, source_dir).createOrReplaceTempView(name)
    define_functions(spark)


def query(spark: SparkSession, source_dir: str, statement: str) -> DataFrame:
    """The answer to any SQL statement over the loaded warehouse."""
    open_warehouse(spark, source_dir)
    return spark.sql(statement)


def measured_around_pits(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was measured within 500 m of each pit on the day of its visit, asked in SQL."""
    return query(spark, source_dir, MEASURED_AROUND_PITS)
