"""Water estimates against all pairs, and aligned profiles by hand, on small tables made up for the tests."""

from __future__ import annotations

import datetime
import math
import random

from cornice.plans import snowpack


def metres(lon1, lat1, lon2, lat2):
    a, b, c, d = map(math.radians, (lon1, lat1, lon2, lat2))
    return 2 * 6_371_000 * math.asin(math.sqrt(math.sin((d - b) / 2) ** 2 + math.cos(b) * math.cos(d) * math.sin((c - a) / 2) ** 2))


def test_depths_take_the_density_of_the_nearest_pit(spark, tmp_path):
    pick = random.Random(4)

    def place():
        return pick.choice([-108.2, 179.99, -179.99]) + pick.uniform(0, 0.2) * pick.choice([0.01, 1]), 39 + pick.uniform(0, 0.2)

    def day():
        return datetime.datetime(2021, 2, pick.randint(1, 28), pick.randint(0, 23))

    pits = [(f"P{i}", *place(), day(), pick.uniform(100, 400)) for i in range(60)]
    pits += [("A0", *pits[0][1:4], 111.0), ("A1", *pits[1][1:3], pits[1][3] + datetime.timedelta(days=2), 112.0),
             ("none", None, 39.0, day(), 1.0), ("never", -108.2, 39.0, None, 1.0)]
    depths = [(1, i, "depth", pick.uniform(-5, 200), *place(), day()) for i in range(300)]
    depths += [(2, i, "depth", 50.0, *pits[i % 2][1:3], pits[i % 2][3]) for i in range(6)]
    others = [(2, 0, "swe", 9.0, None, None, None), (2, 1, "swe", None, None, None, None), (3, 1, "depth", None, -108.2, 39.0, day())]
    lost = [(3, 2, "depth", 7.0, None, 39.0, day()), (3, 3, "depth", 7.0, -108.2, 39.0, None), (3, 4, "depth", 7.0, 0.0, 0.0, day())]
    points = spark.createDataFrame(depths + others + lost, "file_id long, line_no int, type string, value double, "
                                   "longitude double, latitude double, datetime timestamp")
    sites = spark.createDataFrame([p[:4] for p in pits], "site_name string, longitude double, latitude double, datetime timestamp")
    bulk = spark.createDataFrame([(p[0], p[4]) for p in pits] + [("unknown", 5.0)], "site_name string, bulk_density double")

    def stage(df, name):
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    got = {(r.file_id, r.line_no): r for r in snowpack.estimate_swe(points, sites, bulk, stage).collect()}
    wanted = [d for d in depths if d[:2] != (2, 0)] + lost
    assert len(got) == len(wanted)
    matched = 0
    for file_id, line_no, _, depth, lon, lat, when in wanted:
        near = [(round(metres(lon, lat, p[1], p[2]), 3), abs((when.date() - p[3].date()).days), p[0], p[4])
                for p in pits if None not in (lon, when, p[1], p[3])]
        near = min((n for n in near if n[0] <= 10_000 and n[1] <= 7), default=None)
        row = got[file_id, line_no]
        if near is None:
            assert tuple(row)[2:] == (depth, None, None, None, None)
        else:
            matched += 1
            assert (row.site_name, row.density) == near[2:] and abs(row.distance_m - near[0]) < 0.01
            assert math.isclose(row.swe_mm, depth * near[3] / 100)
    assert 100 < matched < len(wanted)


def test_profiles_of_a_pit_side_by_side(spark):
    rows = [
        (1, 1, "density", "1", 30.0, 10.0, "300", 300.0), (1, 1, "density", "2", 30.0, 10.0, "320", 320.0),
        (1, 2, "density", "1", 14.0, 6.0, "100", 100.0),  # holds no middle of a slice
        (1, 3, "density", "1", 15.0, 5.0, "wet", None),  # holds the middle at 5 but not that at 15
        (2, 1, "snow_temperature", None, 20.0, None, "-4", -4.0), (2, 2, "snow_temperature", None, 29.9, None, "-2", -2.0),
        (2, 3, "snow_temperature", None, -0.5, None, "0", 0.0), (2, 4, "snow_temperature", None, None, None, "9", 9.0),
        (4, 1, "hand_hardness", None, 28.0, 12.0, "P", None), (3, 2, "hand_hardness", None, 28.0, 22.0, "4F", None),
        (3, 1, "hand_hardness", None, 16.0, 0.0, "K", None), (3, 1, "grain_type", None, 16.0, 0.0, "FC", None),
        (3, 9, "force", None, 95.0, None, "1", 1.0),
    ]
    layers = spark.createDataFrame([(*r, "pit") for r in rows], "file_id long, line_no int, type string, sample string, depth double, "
                                   "bottom_depth double, value string, value_num double, site_name string")
    want = {
        ("pit", -1, None, None, 0.0, None, None, None),
        ("pit", 0, None, None, None, None, "K", "FC"),
        ("pit", 1, 310.0, None, None, None, "P", "FC"),
        ("pit", 2, 310.0, None, -3.0, None, "4F", None),
    }
    for table in (layers, layers.orderBy("value")):
        assert {tuple(r) for r in snowpack.align_pit_profiles(table).collect()} == want
