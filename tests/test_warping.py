"""Warped bands against an analytic surface: bilinear values of a plane are the plane itself."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np

from cornice.functions import geo
from cornice.operators.warping import reproject_rasters
from cornice.plans import jobs

STEP, LAT0, LON0, LINES, SAMPLES = 0.00006, 39.01, -108.01, 300, 400


def plane(lat, lon):
    return 5 + 1000 * (lat - 39) + 500 * (lon + 108)


def test_a_plane_comes_back_on_every_tile(spark):
    values = plane(LAT0 - STEP * np.arange(LINES)[:, None], LON0 + STEP * np.arange(SAMPLES)[None, :])
    values[100, 64] = np.nan
    place = (LINES, SAMPLES, LAT0, LON0, -STEP, STEP)
    shape = "lines int, samples int, lat0 double, lon0 double, dlat double, dlon double"
    radar = SimpleNamespace(
        grids=spark.createDataFrame([(7, "cor", None, *place)], f"file_id long, component string, invalid_reason string, {shape}"),
        band_strips=spark.createDataFrame([(7, 1, n, *place, line.tolist()) for n, line in enumerate(values)],
                                          f"file_id long, band int, row_no int, {shape}, pixels array<float>"))
    files = spark.createDataFrame([(7, "grmesa_made_up.cor.grd")], "file_id long, name string")
    tiles = reproject_rasters(radar, files).collect()
    assert sorted((t.tile_row, t.tile_col) for t in tiles) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    first = min(tiles, key=lambda t: (t.tile_row, t.tile_col))
    filled = 0
    for t in tiles:
        assert (t.srid, t.dx, t.dy) == (26912, first.dx, -first.dx)
        assert np.isclose(t.x0, first.x0 + t.tile_col * 256 * t.dx) and np.isclose(t.y0, first.y0 + t.tile_row * 256 * t.dy)
        lat, lon = geo.py_from_utm(t.x0 + t.dx * np.arange(t.width)[None, :], t.y0 + t.dy * np.arange(t.height)[:, None], 12)
        row, col = np.floor((LAT0 - lat) / STEP).astype(int), np.floor((lon - LON0) / STEP).astype(int)
        known = (row >= 0) & (row < LINES - 1) & (col >= 0) & (col < SAMPLES - 1)
        known &= ~(np.isin(row, (99, 100)) & np.isin(col, (63, 64)))
        np.testing.assert_allclose(np.reshape(t.pixels, lat.shape), np.where(known, plane(lat, lon), np.nan), atol=0.001)
        filled += known.sum()
    assert filled > 0.8 * sum(t.width * t.height for t in tiles)


def test_every_loaded_band_has_tiles(spark, data_root):
    folder = f"{data_root}/sf0.01"
    tiles = jobs.load_radar_scenes(spark, folder)
    assert tiles.filter("size(pixels) <> width * height or observation_id is null").count() == 0
    counted = jobs.tile_counts(spark, folder).groupBy().sum("n_bands", "n_tiles").first()
    assert tuple(counted) == (tiles.select("file_id", "band").distinct().count(), tiles.count()) and counted[0] > 0
