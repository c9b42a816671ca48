"""Days in the field, tables found in unknown files, and free SQL, against plain Python over made-up rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from cornice.operators.field_days import field_day_log
from cornice.operators.spatial import zone_cells
from cornice.plans import jobs, sql_access


def test_days_follow_the_clock_of_the_place(spark):
    west = ([-120.0, -110.0, -110.0, -120.0, -120.0], [30.0, 30.0, 45.0, 45.0, 30.0])
    east = ([-110.0, -100.0, -100.0, -110.0, -110.0], [30.0, 30.0, 45.0, 45.0, 30.0])
    zones = spark.createDataFrame(
        [("America/Phoenix", *west), ("America/Denver", *east)], "zone_name string, ring_lon array<double>, ring_lat array<double>")
    rows = [
        (1, 1, "depth", "probe", -105.0, 40.0, datetime(2021, 3, 14, 8, 59, 59, 900000)),  # before clocks go forward
        (1, 1, "swe", "probe", -105.0, 40.0, datetime(2021, 3, 14, 8, 59, 59, 900000)),
        (1, 2, "depth", "probe", -105.0, 40.0, datetime(2021, 3, 14, 9, 0)),
        (1, 3, "depth", "probe", -105.0, 40.0, datetime(2021, 3, 15, 5, 30)),
        (2, 1, "depth", None, -115.0, 40.0, datetime(2021, 3, 15, 6, 30)),
        (2, 2, "depth", None, -90.0, 40.0, datetime(2021, 3, 15, 6, 30)),
        (2, 3, "depth", None, None, None, datetime(2021, 3, 15, 7, 30)),
    ]
    points = spark.createDataFrame(
        rows, "file_id long, line_no int, type string, instrument string, longitude double, latitude double, datetime timestamp")
    got = {tuple(r) for r in field_day_log(points, zone_cells(zones)).collect()}
    assert got == {
        ("America/Denver", date(2021, 3, 14), "probe", 3, "01:59:59", "23:30:00"),
        ("America/Phoenix", date(2021, 3, 14), None, 1, "23:30:00", "23:30:00"),
        (None, date(2021, 3, 15), None, 2, "06:30:00", "07:30:00"),
    }


def plain_marks(lines):
    """Whether each line is marked, read one after the other."""
    marks, is_open = [], False
    for line in lines:
        marks.append(line.startswith("#") or is_open)
        is_open = marks[-1] and is_open != (line.count('"') % 2 == 1)
    return marks


def test_found_headers_equal_those_known_by_file_family(spark, small_dir):
    known = jobs.split_header_body(spark, small_dir).where("kind = 'header'").select("file_id", "line_no")
    found = jobs.detect_header_lines(spark, small_dir).where("header_line is not null").select("file_id", "header_line")
    assert sorted(found.collect()) == sorted(known.collect()) and found.count() > 10


def metres(a, b):
    (lon1, lat1), (lon2, lat2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_sql_answer_equals_all_pairs(spark):
    rng = random.Random(4)
    day = datetime(2021, 2, 1)
    wests = [rng.choice([179.995, -108.0]) + rng.uniform(0, 0.01) for _ in range(900)]  # half of them across the date line
    wrapped = [(lon - 360 if lon > 180 else lon, 39 + rng.uniform(0, 0.01)) for lon in wests]
    sites = [(f"s{i}", *p, day + timedelta(days=i % 2, hours=23)) for i, p in enumerate(wrapped[:40])]
    points = [(rng.choice(["depth", "swe"]), rng.choice([None, 1.0, 2.5]), *p, (day + timedelta(days=i % 3)).date())
              for i, p in enumerate(wrapped[40:])]
    spark.createDataFrame([*sites, ("nowhere", None, None, day)], "site_name string, longitude double, latitude double, datetime timestamp"
                          ).createOrReplaceTempView("sites")
    spark.createDataFrame(points, "type string, value double, longitude double, latitude double, date date").createOrReplaceTempView("points")
    want = defaultdict(list)
    for name, lon, lat, when in sites:
        for kind, value, x, y, seen in points:
            if value is not None and seen == when.date() and metres((lon, lat), (x, y)) <= 500:
                want[name, kind].append((value, metres((lon, lat), (x, y))))
    sql_access.define_functions(spark)
    got = {(r.site_name, r.type): r for r in spark.sql(sql_access.MEASURED_AROUND_PITS).collect()}
    assert got.keys() == want.keys() and len(want) > 50
    for key, found in want.items():
        values, far = zip(*found)
        assert got[key].n_points == len(found) and abs(got[key].mean_value - sum(values) / len(values)) < 1e-9
        assert abs(got[key].nearest_m - min(far)) < 0.001
    assert spark.sql("SELECT utm_zone(-106.5), utm_zone(NULL), distance_m(1, NULL, 2, 3)").first()[:] == (13, None, None)


def test_any_statement_reads_only_the_partitions_it_needs(spark, small_dir):
    answer = sql_access.query(spark, small_dir, "SELECT count(*) AS n FROM points WHERE type = 'depth' AND distance_m(longitude, latitude, -108, 39) < 1e6")
    plan = answer._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(type" in plan
    points = jobs.points_flat_view(spark, small_dir).where("type = 'depth'").select("longitude", "latitude").collect()
    assert answer.first().n == sum(1 for p in points if p.longitude is not None and metres(p, (-108, 39)) < 1e6) > 0
