"""Jobs over the smallest corpus checked against brute-force pandas / NumPy versions and exact round trips."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cornice.plans import jobs


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def survey_files(spark, source_dir):
    return spark.read.parquet(f"{source_dir}/survey_files.parquet").dropDuplicates(["file_id"])


@pytest.fixture(scope="module")
def grids(spark, small_dir) -> pd.DataFrame:
    return to_pandas(jobs.read_radar_grids(spark, small_dir))


def test_mosaic_gives_the_band_back(spark, small_dir, grids):
    mosaic = to_pandas(jobs.mosaic_tiles(spark, small_dir))
    assert len(mosaic) == grids.groupby(["file_id", "band"]).ngroups
    for r in mosaic.itertuples():
        band = grids[(grids.file_id == r.file_id) & (grids.band == r.band)].sort_values(["row_no", "col_no"])
        assert r.height == band.row_no.nunique() and r.width == band.col_no.nunique()
        np.testing.assert_array_equal(np.asarray(r.pixels, dtype=np.float32),
                                      band.value.to_numpy(dtype=np.float32))
        first = band.iloc[0]
        assert r.x0 == pytest.approx(first.lon) and r.y0 == pytest.approx(first.lat)


def test_tiles_are_bounded_and_cover_every_pixel(spark, small_dir, grids):
    tiles = to_pandas(jobs.tile_rasters(spark, small_dir))
    assert (tiles.width <= 256).all() and (tiles.height <= 256).all()
    assert (tiles.pixels.map(len) == tiles.width * tiles.height).all()
    assert tiles.pixels.map(len).sum() == len(grids)
    pts = to_pandas(jobs.pixels_as_points(spark, small_dir))
    pts["row_no"] = pts.tile_row * 256 + pts.py - 1
    pts["col_no"] = pts.tile_col * 256 + pts.px - 1
    m = pts.merge(grids, on=["file_id", "band", "row_no", "col_no"], suffixes=("", "_g"))
    assert len(m) == len(grids)
    assert np.allclose(m.x, m.lon) and np.allclose(m.y, m.lat)
    same = (m.value == m.value_g) | (m.value.isna() & m.value_g.isna())
    assert same.all()


def test_raster_stats_match_numpy(spark, small_dir, grids):
    stats = to_pandas(jobs.raster_stats(spark, small_dir))
    for r in stats.itertuples():
        v = grids[(grids.file_id == r.file_id) & (grids.band == r.band)].value.to_numpy(dtype=np.float64)
        v = v[~np.isnan(v)]
        assert r.n == len(v)
        assert r.mean == pytest.approx(v.mean(), rel=1e-6)
        assert r.min == pytest.approx(v.min()) and r.max == pytest.approx(v.max())
        assert r.std == pytest.approx(v.std(), rel=1e-6, abs=1e-9)


def test_standardize_depth_matches_per_file_rules(spark, small_dir):
    got = to_pandas(jobs.standardize_depth(spark, small_dir))
    files = to_pandas(survey_files(spark, small_dir).select("file_id", "dataset"))
    got = got.merge(files, on="file_id", how="left")
    for fid, g in got.groupby("file_id"):
        d = g.sort_values("line_no").depth
        valid = d.dropna()
        if valid.empty:
            assert g.snow_height.isna().all()
            continue
        dmax, dmin, last = valid.max(), valid.min(), valid.iloc[-1]
        smp = g.dataset.iloc[0] == "smp"
        for r in g.itertuples():
            if pd.isna(r.depth):
                assert pd.isna(r.snow_height) and pd.isna(r.surface_datum)
                continue
            height = abs(r.depth - dmax) if smp else (r.depth + abs(dmin) if last < 0 else r.depth)
            datum = -r.depth if smp else (r.depth - dmax if last >= 0 else r.depth)
            assert r.snow_height == pytest.approx(height) and r.surface_datum == pytest.approx(datum), fid


def test_decimation_matches_block_rule(spark, small_dir):
    got = to_pandas(jobs.decimate_profiles(spark, small_dir))
    labels = jobs.split_header_body(spark, small_dir).filter("kind = 'data'")
    files = survey_files(spark, small_dir).filter("dataset = 'smp'").select("file_id")
    lines = to_pandas(spark.read.parquet(f"{small_dir}/file_lines.parquet").dropDuplicates(["file_id", "line_no"])
                      .join(labels, ["file_id", "line_no"], "left_semi").join(files, "file_id", "left_semi"))
    want = []
    for fid, g in lines.groupby("file_id"):
        g = g.sort_values("line_no").reset_index(drop=True)
        cells = g.text.str.split(",")
        depth = pd.to_numeric(cells.str[0].str.strip(), errors="coerce")
        force = pd.to_numeric(cells.str[1].str.strip(), errors="coerce")
        for blk in range(0, len(g), 100):
            d = depth.iloc[blk:blk + 100]
            key = d.fillna(-math.inf)
            i = int(key.idxmax())
            want.append((fid, i, round(depth[i], 1) if not pd.isna(depth[i]) else None,
                         round(force[i], 3) if not pd.isna(force[i]) else None))
    have = sorted((r.file_id, r.original_index, r.depth_mm, r.force_n) for r in got.itertuples())
    assert have == sorted(want)


def test_within_distance_matches_brute_force(spark, small_dir):
    sites = to_pandas(jobs.merge_site_details(spark, small_dir)).dropna(subset=["latitude", "longitude"])
    want = set()
    rows = list(sites[["site_name", "longitude", "latitude"]].itertuples(index=False))
    for a in rows:
        for b in rows:
            if a.site_name < b.site_name and math.hypot(a.longitude - b.longitude,
                                                       a.latitude - b.latitude) <= jobs.NEAR_DEGREES:
                want.add((a.site_name, b.site_name))
    got = {(r.site_a, r.site_b) for r in jobs.within_distance(spark, small_dir).collect()}
    assert got == want


def test_daily_depth_matches_pandas(spark, small_dir):
    facts = to_pandas(jobs.load_point_files(spark, small_dir).select("type", "instrument", "datetime", "value"))
    depth = facts[facts.type == "depth"].copy()
    depth["date"] = pd.to_datetime(depth.datetime).dt.date
    want = {}
    for (inst, day), g in depth.groupby(["instrument", "date"], dropna=False):
        inst = None if pd.isna(inst) else inst
        day = None if pd.isna(day) else day
        v = g.value.dropna()
        want[(inst, day)] = (len(v), v.mean() if len(v) else None)
    got = {(r.instrument, r.date): (r.n, r.mean_depth) for r in jobs.daily_depth_by_instrument(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, (n, mean) in want.items():
        assert got[k][0] == n
        assert (got[k][1] is None and mean is None) or got[k][1] == pytest.approx(mean)
