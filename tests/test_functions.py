"""Column helpers on small rows built here, odd values included (nulls, blanks, junk)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cornice.functions import geo
from cornice.functions.angles import angle_value, aspect_value
from cornice.functions.text import csv_fields, header_units, leading_int, missing_to_null, standardize, to_number
from cornice.functions.times import add_clock_micros, add_day_of_year_instant, local_to_utc, parse_date, parse_datetime


def one_col(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr_fn(F.col("v"))).collect()]


def test_missing_spellings_become_null(spark):
    values = [" 5 ", "", "NaN", "none", "None ", "-9999", "-9999.00", "abc", None, "-9999.5", "  "]
    assert one_col(spark, values, missing_to_null) == [
        "5", None, None, None, None, None, None, "abc", None, "-9999.5", None]


def test_to_number_reads_only_numbers(spark):
    values = ["1.5", " 2 ", "x", "nan", "-9999", None, "1e3"]
    assert one_col(spark, values, to_number) == [1.5, 2.0, None, None, None, None, 1000.0]


def test_csv_fields_honour_quotes(spark):
    values = ['a,"b,c",,"d""e"', "", "x", 'one,two,']
    assert one_col(spark, values, csv_fields) == [["a", "b,c", "", 'd"e'], [""], ["x"], ["one", "two", ""]]


def test_standardize_and_units(spark):
    raw = ["Depth (cm)", " Snow-Void [CM] ", '"Time: "', "HS  (cm)", "site id"]
    assert one_col(spark, raw, standardize) == ["depth", "snow_void", "time", "hs", "site_id"]
    assert one_col(spark, raw, header_units) == ["cm", "cm", None, "cm", None]


def test_leading_int(spark):
    assert one_col(spark, ["12N", " 6 ", "N12", "", None, "11"], leading_int) == [12, 6, None, None, None, 11]


def test_angles(spark):
    assert one_col(spark, ["25-30", "-5", "12°", "Â30", "flat", "", None, "steep"], angle_value) == [
        30.0, -5.0, 12.0, 30.0, 0.0, None, None, None]


def test_aspects(spark):
    raw = ["N", "NE", "northwest", "S/W", "SSW", "270°", "flat", "bogus", None]
    got = one_col(spark, raw, lambda c: F.struct(*aspect_value(c)))
    assert [(r[0], r[1]) for r in got] == [
        (0.0, False), (45.0, False), (315.0, False), (225.0, False), (202.5, False), (270.0, False),
        (0.0, False), (None, True), (None, False)]


def test_dates_and_times(spark):
    stamps = ["2020-02-01T13:45", "2/1/2020 9:05", "2020-02-01 13:45:10", "garbage", None]
    assert one_col(spark, stamps, parse_datetime) == [
        dt.datetime(2020, 2, 1, 13, 45), dt.datetime(2020, 2, 1, 9, 5), dt.datetime(2020, 2, 1, 13, 45, 10),
        None, None]
    dates = ["20200201", "020120", "1-feb-20", "2020-02-01", "2020/02/01", "13-Xyz-20"]
    assert one_col(spark, dates, parse_date) == [dt.date(2020, 2, 1)] * 4 + [None, None]


def test_clock_parse(spark):
    values = ["13:45", "134500", "9:05:30.5", "4500", "25:00", "", None, "12:61"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r.us for r in add_clock_micros(df, "v", "us").orderBy("i").collect()]
    s = 1_000_000
    assert got == [49_500 * s, 49_500 * s, int((9 * 3600 + 5 * 60 + 30.5) * s), 45 * 60 * s, None, None, None, None]


def test_day_of_year_instant(spark):
    df = spark.createDataFrame([("2020", "32", "134500"), ("2020.0", "1", "000000"), (None, "5", "1200")],
                               "y string, d string, t string")
    got = [r.ts for r in add_day_of_year_instant(df, "y", "d", "t", "ts").collect()]
    assert got == [dt.datetime(2020, 2, 1, 13, 45), dt.datetime(2020, 1, 1), None]


def test_local_to_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 2, 1, 12), "MST"), (dt.datetime(2020, 7, 1, 12), "US/Pacific"),
                                (dt.datetime(2020, 2, 1, 12), "US/Mountain"), (dt.datetime(2020, 2, 1, 12), None)],
                               "ts timestamp, z string")
    got = [r[0] for r in df.select(local_to_utc(F.col("ts"), F.col("z"))).collect()]
    assert got == [dt.datetime(2020, 2, 1, 19), dt.datetime(2020, 7, 1, 19), dt.datetime(2020, 2, 1, 19), None]


def test_utm_series_known_values():
    # On the central meridian at the equator the grid origin is (500000, 0).
    assert geo.py_to_utm(0.0, -111.0, 12) == pytest.approx((500000.0, 0.0), abs=1e-6)
    # Scaled meridian arc to 45 degrees on the GRS80 ellipsoid.
    _, n = geo.py_to_utm(45.0, -111.0, 12)
    assert n == pytest.approx(0.9996 * 4_984_944.378, abs=0.05)
    # Points east and west of the central meridian mirror each other.
    e1, n1 = geo.py_to_utm(39.0, -108.0, 12)
    e2, n2 = geo.py_to_utm(39.0, -114.0, 12)
    assert e1 - 500000 == pytest.approx(500000 - e2, abs=1e-6) and n1 == pytest.approx(n2, abs=1e-6)


def test_utm_columns_round_trip(spark):
    pts = [(39.03, -108.13, 12), (43.9, -115.2, 11), (64.8, -147.7, 6), (45.0, -111.0, 12)]
    df = spark.createDataFrame(pts, "lat double, lon double, zone int")
    df = geo.add_utm(df, "lat", "lon", "zone", "e", "n")
    df = geo.add_latlon(df, "e", "n", "zone", "lat2", "lon2")
    for r in df.collect():
        e, n = geo.py_to_utm(r.lat, r.lon, r.zone)
        assert r.e == pytest.approx(e, abs=1e-6) and r.n == pytest.approx(n, abs=1e-6)
        # The truncated series round-trips to well under a centimetre (1e-7 degrees).
        assert r.lat2 == pytest.approx(r.lat, abs=1e-7) and r.lon2 == pytest.approx(r.lon, abs=1e-7)


def test_add_position_prefers_lat_lon(spark):
    e, n = geo.py_to_utm(39.0, -108.2, 12)
    rows = [
        (39.0, -108.2, 1.0, 2.0, None),     # lat/lon win, UTM recomputed in the standard zone
        (None, None, e, n, 12),             # UTM only
        (39.0, None, e, n, 12),             # half a lat/lon pair counts as absent
        (None, None, None, None, None),     # nothing
    ]
    df = spark.createDataFrame(rows, "lat double, lon double, e double, n double, z int")
    got = geo.add_position(df, "lat", "lon", "e", "n", "z", "p_").collect()
    assert got[0].p_utm_zone == 12 and got[0].p_easting == pytest.approx(e, abs=1e-6)
    assert got[1].p_latitude == pytest.approx(39.0, abs=1e-7) and got[1].p_longitude == pytest.approx(-108.2, abs=1e-7)
    assert got[2].p_latitude == pytest.approx(39.0, abs=1e-7)
    assert got[3].p_latitude is None and got[3].p_easting is None
    assert not math.isnan(got[1].p_northing)
