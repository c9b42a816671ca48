"""Radar maps against analytic surfaces: bilinear values of a plane are the plane itself."""

from __future__ import annotations

import numpy as np

from cornice.functions import geo
from cornice.operators.radar_maps import PIXEL_M, TILE_M, TILE_PIXELS, campaign_mosaic
from cornice.operators.rasters import decode_float32
from cornice.plans import jobs
from cornice.plans.context import context

STEP = 0.00006


def plane(lat, lon, height):
    return height + 1000 * (lat - 39) + 500 * (lon + 108)


def made_up_scene(file_id, lat0, lon0, lines, samples, height):
    """Grid lines of a scene whose values lie on a plane, with a hole of zeros and one missing value."""
    lat, lon = lat0 - STEP * np.arange(lines)[:, None], lon0 + STEP * np.arange(samples)[None, :]
    values = plane(lat, lon, height)
    values[20:30, 70:90] = 0
    values[100, 64] = np.nan
    rows = [(file_id, 1, n, lines, samples, lat0, lon0, -STEP, STEP, line.tolist()) for n, line in enumerate(values)]
    return rows, (values, lat0, lon0, height)


def test_floats_of_grid_lines(spark):
    values = np.array([1.5, -2.25, 0.0], "<f4").tobytes()
    for given in ([values, values[:8]], [values + b"xy", b"", values[:3]]):
        table = spark.createDataFrame([(i, bytearray(data)) for i, data in enumerate(given)], "i int, data binary").coalesce(1)
        found = [row.v for row in table.select("i", decode_float32("data").alias("v")).orderBy("i").collect()]
        assert found == [np.frombuffer(data[:len(data) // 4 * 4], "<f4").tolist() for data in given]


def test_grids_are_read_without_labelling_text_lines(spark, tmp_path, small_dir):
    folder = tmp_path / "tables"
    folder.symlink_to(small_dir)
    assert jobs.raster_stats(spark, str(folder)).count() > 0
    assert context(spark, str(folder))._corpus is None


def expected(lat, lon, scenes):
    out = np.full(lat.shape, np.nan)
    for values, lat0, lon0, height in scenes:
        r, c = np.floor((lat0 - lat) / STEP).astype(int), np.floor((lon - lon0) / STEP).astype(int)
        lines, samples = values.shape
        inside = (r >= 0) & (r < lines - 1) & (c >= 0) & (c < samples - 1)
        r, c = np.where(inside, r, 0), np.where(inside, c, 0)
        for down, right in ((0, 0), (0, 1), (1, 0), (1, 1)):
            near = values[r + down, c + right]
            inside &= ~np.isnan(near) & (near != 0)
        out = np.where(inside, plane(lat, lon, height), out)
    return out


def test_scenes_merge_on_one_grid_and_the_last_wins(spark):
    first, one = made_up_scene(1, 39.01, -108.01, 200, 193, 10)
    second, two = made_up_scene(2, 39.004, -108.006, 129, 150, 20)
    strips = spark.createDataFrame(
        first + second, "file_id long, band int, row_no int, lines int, samples int, lat0 double, lon0 double, dlat double, dlon double, pixels array<float>")
    bands = spark.createDataFrame(
        [(1, 1, "b.grd", "mesa", "amplitude", 26912), (2, 1, "c.grd", "mesa", "amplitude", 26912)],
        "file_id long, band int, path string, campaign string, type string, srid int")
    got = {(r.tile_x, r.tile_y): r for r in campaign_mosaic(strips, bands).collect()}
    x, y = geo.py_to_utm(39.0, -108.0, 12)
    some = 0
    for tile_x in range(int(x // TILE_M) - 3, int(x // TILE_M) + 4):
        for tile_y in range(int(y // TILE_M) - 3, int(y // TILE_M) + 4):
            steps = (np.arange(TILE_PIXELS) + 0.5) * PIXEL_M
            lat, lon = geo.py_from_utm(tile_x * TILE_M + steps[None, :], (tile_y + 1) * TILE_M - steps[:, None], 12)
            want = expected(lat, lon, [one, two])
            assert ((tile_x, tile_y) in got) == (not np.isnan(want).all())
            if (tile_x, tile_y) in got:
                tile = got.pop((tile_x, tile_y))
                assert (tile.x0, tile.y0) == (tile_x * TILE_M, (tile_y + 1) * TILE_M)
                np.testing.assert_allclose(np.reshape(tile.pixels, want.shape), want, atol=0.001)
                some += 1
    assert not got and some >= 4


def test_maps_of_the_scenes_of_a_corpus(spark, data_root):
    tiles = jobs.campaign_mosaic(spark, f"{data_root}/sf0.01")
    keys = tiles.select("campaign", "type", "tile_x", "tile_y")
    assert tiles.count() == keys.distinct().count() > 0
    assert tiles.where("size(pixels) <> 65536").count() == 0
