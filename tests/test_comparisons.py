"""Comparison reports over small tables made up for the tests, checked by hand or against all pairs."""

from __future__ import annotations

import datetime
import math
import random

from cornice.plans import comparisons

POINT = ("file_id long, line_no int, type string, value double, datetime timestamp, instrument string, "
         "utm_zone int, easting double, northing double")


def noon(day: int) -> datetime.datetime:
    return datetime.datetime(2021, 2, day, 12)


def test_depth_maps_cut_days_and_squares(spark):
    rows = [
        (1, 1, "depth", 10.0, noon(1), "gpr", 12, 99.0, 100.0),
        (1, 2, "depth", -4.0, noon(1), "mesa", 12, 50.0, 149.9),
        (1, 3, "depth", 7.0, noon(1), "mesa", 12, 100.0, 100.0),
        (1, 4, "depth", None, noon(1), "mesa", 12, 99.0, 100.0),
        (1, 5, "swe", 7.0, noon(1), "mesa", 12, 99.0, 100.0),
        (1, 6, "depth", 5.0, noon(2), "mesa", None, None, None),
    ]
    got = {tuple(r) for r in comparisons.depth_maps(spark.createDataFrame(rows, POINT)).collect()}
    day = datetime.date(2021, 2, 1)
    assert got == {(day, 12, 1, 2, 2, 3.0, -4.0, 10.0), (day, 12, 2, 2, 1, 7.0, 7.0, 7.0),
                   (day.replace(day=2), None, None, None, 1, 5.0, 5.0, 5.0)}


def test_radar_depths_meet_the_nearest_probe(spark, tmp_path):
    pick = random.Random(5)

    def some(file_id, n, instrument):
        return [(file_id, i, "depth", pick.uniform(0, 200), noon(pick.randint(1, 20)), instrument, pick.choice([11, 12]),
                 float(pick.randint(0, 300)), float(pick.randint(0, 300))) for i in range(n)]

    radar = some(1, 80, "gpr") + some(2, 80, "gpr") + [(3, 1, "depth", 1.0, noon(1), "gpr", 12, 9e5, 9e5)]
    probes = some(4, 60, "mesa") + some(5, 60, "magnaprobe") + some(6, 20, "camera")

    def stage(df, name):
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    got = {r.file_id: r for r in comparisons.validate_radar_depths(
        spark.createDataFrame(radar + probes, POINT), stage).collect()}
    for file_id in (1, 2, 3):
        differences = []
        for r in (x for x in radar if x[0] == file_id):
            near = [(math.hypot(r[7] - p[7], r[8] - p[8]), p[0], p[1], p[3]) for p in probes
                    if p[5] != "camera" and p[6] == r[6] and abs((p[4] - r[4]).days) <= 7]
            near = [n for n in near if n[0] <= 50]
            if near:
                differences.append(r[3] - min(near)[3])
        row = got[file_id]
        assert (row.n_points, row.n_matched) == (sum(x[0] == file_id for x in radar), len(differences))
        if differences:
            assert math.isclose(row.mean_difference, sum(differences) / len(differences), abs_tol=1e-9)
            assert math.isclose(row.rmse, math.sqrt(sum(d * d for d in differences) / len(differences)))
        else:
            assert row.mean_difference is None and row.rmse is None


def test_published_pits_find_the_longest_site_name(spark):
    published = spark.createDataFrame(
        [(1, 1, "density", "P1_2021_0900", 300.0), (1, 2, "swe", "P1_2021", 90.0), (1, 3, "swe", "P12", 5.0),
         (1, 4, "swe", None, 6.0), (1, 5, "depth", "P1", 7.0), (1, 6, "swe", "P1", None)],
        "file_id long, line_no int, type string, pit_id string, value double")
    pits = spark.createDataFrame([("P1", 1.0, 2.0), ("P1_2021", 310.0, 100.0)],
                                 "site_name string, bulk_density double, swe_mm double")
    got = {tuple(r)[1:] for r in comparisons.reconcile_pit_summaries(published, pits).collect()}
    assert got == {(1, "density", "P1_2021", 300.0, 310.0, -10.0), (2, "swe", "P1_2021", 90.0, 100.0, -10.0),
                   (3, "swe", None, 5.0, None, None), (4, "swe", None, 6.0, None, None)}


def test_weather_comes_from_the_nearest_station_in_time(spark):
    sites = spark.createDataFrame(
        [("a", "north", noon(1), 40.0, -105.0, -3.0), ("b", "north", noon(2), 40.0, -105.0, None),
         ("c", "south", noon(1), 40.0, -105.0, 1.0), ("d", "north", noon(3), None, None, 1.0)],
        "site_name string, campaign string, datetime timestamp, latitude double, longitude double, air_temp double")
    stations = spark.createDataFrame([("S2", "north", 40.1, -105.0), ("S1", "north", 40.1, -105.0), ("S0", "north", 42.0, -105.0)],
                                     "station string, campaign string, latitude double, longitude double")
    minutes = datetime.timedelta(minutes=1)
    series = spark.createDataFrame(
        [("S1", noon(1) - 30 * minutes, "air_temperature_10ft", -5.0), ("S1", noon(1) + 30 * minutes, "air_temperature_10ft", 9.0),
         ("S1", noon(1), "wind", 1.0), ("S1", noon(2) + 31 * minutes, "air_temperature_10ft", 9.0),
         ("S2", noon(1), "air_temperature_10ft", 7.0)],
        "station string, datetime timestamp, type string, value double")
    got = {tuple(r) for r in comparisons.weather_at_pits(sites, stations, series).collect()}
    assert got == {("a", "S1", -3.0, noon(1) - 30 * minutes, -5.0, 2.0), ("b", "S1", None, None, None, None)}


def test_force_within_hardness_layers(spark):
    layers = spark.createDataFrame(
        [(1, 1, "hand_hardness", "4F", "CON1_2021", 100.0, 60.0), (1, 2, "hand_hardness", "P", "CON1_2021", 60.0, 0.0),
         (1, 3, "density", "300", "CON1_2021", 110.0, 100.0), (2, 1, "hand_hardness", "K", "CON9_2021", 50.0, 0.0)],
        "file_id long, line_no int, type string, value string, site_name string, depth double, bottom_depth double")
    profiles = spark.createDataFrame([(7, "S07M_N1_2021.CSV"), (8, "S08M_N1_2021.CSV"), (9, "plain.CSV")], "file_id long, name string")
    samples = spark.createDataFrame(
        [(7, 99.9, "5"), (7, 100.0, "1"), (8, 499.0, "3"), (8, 500.0, "8"), (8, 501.0, "NaN"), (9, 100.0, "100")],
        "file_id long, depth double, value string")
    got = {tuple(r) for r in comparisons.force_by_hardness(layers, profiles, samples).collect()}
    assert got == {(1, 1, "CON1_2021", "4F", 2, 2, 2.0), (1, 2, "CON1_2021", "P", 2, 1, 8.0)}
