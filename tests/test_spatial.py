"""Grid-cell spatial joins against brute-force Python on rows built here."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from cornice.operators.sizing import broadcast_if_small
from cornice.operators.spatial import pairs_within, zone_cells, zone_column


def brute_pairs(left, right, d):
    out = set()
    for lk, lx, ly in left:
        for rk, rx, ry in right:
            dist = math.hypot(lx - rx, ly - ry)
            if dist <= d:
                out.add((lk, rk, round(dist, 9)))
    return out


def test_pairs_within_matches_brute_force(spark):
    rng = random.Random(7)
    d = 0.25
    left = [(f"p{i}", rng.uniform(-2, 2), rng.uniform(-2, 2)) for i in range(300)]
    # Odd rows: points exactly on cell borders, exactly d apart, and repeated positions.
    left += [("edge0", 0.0, 0.0), ("edge1", 0.25, 0.0), ("edge2", -0.25, -0.25), ("dup", 1.0, 1.0)]
    right = [(f"s{i}", rng.uniform(-2, 2), rng.uniform(-2, 2)) for i in range(120)]
    right += [("r_edge", 0.0, 0.25), ("r_dup_a", 1.0, 1.0), ("r_dup_b", 1.0, 1.0)]
    ldf = spark.createDataFrame(left, "k string, x double, y double")
    rdf = spark.createDataFrame(right, "s string, x double, y double")
    got = {(r.k, r.s, round(r.distance, 9)) for r in pairs_within(ldf, rdf, d, "k", "s").collect()}
    assert got == brute_pairs(left, right, d)


def test_self_pairs_keep_same_named_keys_apart(spark):
    pts = [("a", 0.0, 0.0), ("b", 0.0003, 0.0), ("c", 0.01, 0.0)]
    df = spark.createDataFrame(pts, "site_name string, x double, y double")
    got = {(r.left_site_name, r.right_site_name) for r in pairs_within(df, df, 0.0005, "site_name", "site_name")
           .filter(F.col("left_site_name") < F.col("right_site_name")).collect()}
    assert got == {("a", "b")}


def ray_inside(x, y, xs, ys):
    inside = False
    for i in range(len(xs) - 1):
        xi, yi, xj, yj = xs[i], ys[i], xs[i + 1], ys[i + 1]
        if (yi > y) != (yj > y) and x < (xj - xi) * (y - yi) / (yj - yi) + xi:
            inside = not inside
    return inside


# Made-up zones: a square and an L-shape sharing an edge, rings closed.
ZONES = [
    ("square", [0.0, 2.0, 2.0, 0.0, 0.0], [0.0, 0.0, 2.0, 2.0, 0.0]),
    ("ell", [2.0, 5.0, 5.0, 3.0, 3.0, 2.0, 2.0], [0.0, 0.0, 1.0, 1.0, 3.5, 3.5, 0.0]),
]


def brute_zone(lat, lon):
    if lat is None or lon is None:
        return None
    hits = sorted(name for name, xs, ys in ZONES if ray_inside(lon, lat, xs, ys))
    return hits[0] if hits else None


def test_zone_lookups_match_brute_force(spark):
    rng = random.Random(11)
    pts = [(f"p{i}", rng.uniform(-1, 6), rng.uniform(-1, 4)) for i in range(400)]
    pts += [("nolat", None, 1.0), ("far", 40.0, -100.0), ("corner", 0.5, 0.5)]
    zones = spark.createDataFrame(ZONES, "zone_name string, ring_lon array<double>, ring_lat array<double>")
    df = spark.createDataFrame(pts, "k string, lat double, lon double")
    want = {k: brute_zone(lat, lon) for k, lat, lon in pts}

    got_col = {r.k: r.zone for r in zone_column(df, "lat", "lon", zone_cells(zones), "zone").collect()}
    assert got_col == want


def winding_ring(rng, lon, lat, size, vertices):
    """A closed ring around a centre whose distance from it varies from vertex to vertex."""
    turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(vertices))
    far = [size * rng.uniform(0.6, 1.0) for _ in turns]
    xs, ys = [lon + r * math.cos(t) for r, t in zip(far, turns)], [lat + r * math.sin(t) for r, t in zip(far, turns)]
    return [*xs, xs[0]], [*ys, ys[0]]


def test_long_winding_borders_match_ray_casting_over_whole_rings(spark):
    rng = random.Random(5)
    rings = [(f"z{i % 4}", *winding_ring(rng, -110 + 4.2 * i, 39 + i % 2, 2.0, 1500)) for i in range(6)]
    rings += [("tiny", *winding_ring(rng, -120.3, 39.1, 0.02, 12)), ("round", [-130.0, -125.0, -125.0, -130.0, -130.0], [35.0, 35.0, 40.0, 40.0, 35.0])]
    points = [(i, rng.uniform(34, 42), rng.uniform(-131, -85)) for i in range(6000)]
    points += [(6000 + i, 39.1 + rng.uniform(-0.03, 0.03), -120.3 + rng.uniform(-0.03, 0.03)) for i in range(300)]
    want = {k: next((name for name, xs, ys in rings if ray_inside(x, y, xs, ys)), None) for k, y, x in points}
    index = zone_cells(spark.createDataFrame(rings, "zone_name string, ring_lon array<double>, ring_lat array<double>"))
    df = spark.createDataFrame(points, "k int, lat double, lon double")
    assert {r.k: r.zone for r in zone_column(df, "lat", "lon", index, "zone").collect()} == want
    most = index.select(F.max(F.aggregate("_zones", F.lit(0), lambda n, z: n + F.size(z["edges"])))).first()[0]
    assert most < 500, "no cell holds a whole long ring"


def test_lookups_are_broadcast_by_bytes_as_well_as_rows(spark):
    wide = spark.range(20).selectExpr("id", "array(repeat('x', 1000), null) as a", "map('k', id) as m")
    for size, hinted in ((10_000, False), (100_000, True)):
        plan = broadcast_if_small(wide, 100, size)._jdf.queryExecution().analyzed().toString()
        assert ("strategy=broadcast" in plan) == hinted


def test_a_point_meets_few_edges_of_a_crowded_cell(spark):
    ring = [(-108 + 0.1 * math.cos(2 * math.pi * i / 4000), 39.1 + 0.08 * math.sin(2 * math.pi * i / 4000)) for i in range(4000)]
    ring.append(ring[0])
    zones = spark.createDataFrame([("Round", *map(list, zip(*ring)))], "zone_name string, ring_lon array<double>, ring_lat array<double>")
    index = zone_cells(zones)
    most = index.select(F.max(F.aggregate("_zones", F.lit(0), lambda n, z: F.greatest(
        n, F.array_max(F.transform(z["slabs"], lambda s: F.size(s["edges"]))))))).first()[0]
    assert most < 500
    rng = random.Random(7)
    points = [(i, 39.1 + rng.uniform(-0.1, 0.1), -108 + rng.uniform(-0.12, 0.12)) for i in range(2000)]
    got = zone_column(spark.createDataFrame(points, "k int, lat double, lon double"), "lat", "lon", index, "zone")
    far = {k: math.hypot((lon + 108) / 0.1, (lat - 39.1) / 0.08) for k, lat, lon in points}
    assert all((r.zone == "Round") == (far[r.k] < 1) for r in got.collect() if abs(far[r.k] - 1) > 1e-5)
