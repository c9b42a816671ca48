"""Radar bands warped to the UTM zone of their campaign, tile by tile.

Source grids are cut into small blocks that share a border of one pixel.  A
block goes to the target tiles that it can reach, and a task fills one tile
after the other, so it holds one tile and one batch of blocks, however large
the scene is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geo
from .radar_maps import BLOCK, neighbours, scene_blocks
from .rasters import TILE, Radar, grid_bands, target_epsg

METRES_PER_DEGREE = 111320.0
EARTH_RADIUS_M = 6.37e6

PLACE = ["file_id", "band", "tile_row", "tile_col"]
TILE_FIELDS = ["width", "height", "x0", "y0", "dx", "dy", "srid"]
TILE_SCHEMA = ("file_id bigint, band int, tile_row int, tile_col int, width int, height int, "
               "x0 double, y0 double, dx double, dy double, srid int, nodata float, pixels array<float>")


def target_grids(radar: Radar, files: DataFrame) -> DataFrame:
    """Per valid grid of a known campaign: the square-pixel UTM grid that spans its corners.

    ``xmin`` and ``ymax`` are the grid's outer edges, ``res`` its pixel size
    in metres, equal to the source's spacing in latitude.
    """
    named = files.select("file_id", target_epsg(F.col("name")).alias("srid")).filter("srid is not null")
    grids = radar.grids.filter("invalid_reason is null").join(named, "file_id")
    zone = F.col("srid") - geo.UTM_NORTH_EPSG
    corners = [geo.to_utm(F.col("lat0") + r * F.col("lines") * F.col("dlat"), F.col("lon0") + c * F.col("samples") * F.col("dlon"), zone)
               for r in (0, 1) for c in (0, 1)]
    eastings, northings = zip(*corners)
    placed = grids.select("file_id", "component", "srid", (F.abs("dlat") * METRES_PER_DEGREE).alias("res"),
                          F.least(*eastings).alias("xmin"), F.greatest(*eastings).alias("xmax"),
                          F.least(*northings).alias("ymin"), F.greatest(*northings).alias("ymax"))
    return placed.select("file_id", "component", "srid", "res", "xmin", "ymax",
                         F.ceil((F.col("xmax") - F.col("xmin")) / F.col("res")).cast("int").alias("cols"),
                         F.ceil((F.col("ymax") - F.col("ymin")) / F.col("res")).cast("int").alias("rows"))


def _reached(low: Column, high: Column, size: Column) -> Column:
    """Numbers of the tiles between two distances in metres from the grid's first edge; none outside the grid."""
    # Edges of a block bend between their projected ends by less than length squared over the earth's radius.
    pad = F.col("res") + (BLOCK * F.col("res")) ** 2 / EARTH_RADIUS_M
    tile_m = TILE * F.col("res")
    first = F.greatest(F.floor((low - pad) / tile_m), F.lit(0)).cast("int")
    last = F.least(F.floor((high + pad) / tile_m), F.floor((size - 1) / TILE)).cast("int")
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def fill_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles from rows sorted by tile: blocks of source pixels, and one row without pixels for every tile."""
    schema = pa.schema([
        ("file_id", pa.int64()), ("band", pa.int32()), ("tile_row", pa.int32()), ("tile_col", pa.int32()), ("width", pa.int32()),
        ("height", pa.int32()), ("x0", pa.float64()), ("y0", pa.float64()), ("dx", pa.float64()), ("dy", pa.float64()),
        ("srid", pa.int32()), ("nodata", pa.float32()), ("pixels", pa.list_(pa.float32()))])
    key, head, pixels, lat, lon = None, None, None, None, None

    def finished() -> pa.RecordBatch:
        row = (*key, *head, float("nan"), pixels.ravel())
        return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, schema)], schema=schema)

    for batch in batches:
        values = batch.column("pixels")
        for i, row in enumerate(batch.drop_columns(["pixels"]).to_pylist()):
            found = tuple(row[name] for name in PLACE)
            if found != key:
                if key is not None:
                    yield finished()
                key, head = found, tuple(row[name] for name in TILE_FIELDS)
                x = row["x0"] + np.arange(row["width"]) * row["dx"]
                y = row["y0"] + np.arange(row["height"]) * row["dy"]
                lat, lon = geo.py_from_utm(x[None, :], y[:, None], row["srid"] - geo.UTM_NORTH_EPSG)
                pixels = np.full((row["height"], row["width"]), np.nan, dtype=np.float32)
            if row["block"] is not None:
                inside, corners, shares = neighbours(row["block"], values[i].values.to_numpy(zero_copy_only=False), lat, lon)
                pixels[inside] = (corners * shares).sum(axis=0)
    if key is not None:
        yield finished()


def reproject_rasters(radar: Radar, files: DataFrame) -> DataFrame:
    """Every valid band on its target grid, bilinear, as tiles of 256 x 256 pixels; those at the far edges may be smaller.

    ``x0`` and ``y0`` are the centre of a tile's first pixel, ``dx`` and ``dy``
    the steps to the next column and row.  Pixels without four source
    neighbours are NaN.
    """
    grids = target_grids(radar, files)
    bands = grids.select("*", F.explode(grid_bands(F.col("component"))).alias("band"))
    last_row, last_col = (F.floor((F.col(size) - 1) / TILE).cast("int") for size in ("rows", "cols"))
    tiles = bands.select("*", F.explode(F.sequence(F.lit(0), last_row)).alias("tile_row"))
    tiles = tiles.select("*", F.explode(F.sequence(F.lit(0), last_col)).alias("tile_col"))

    blocks = scene_blocks(radar.band_strips).join(grids, "file_id")
    zone = F.col("srid") - geo.UTM_NORTH_EPSG
    corners = [
        geo.to_utm(F.col("lat0") + (F.col("row0") + r) * F.col("dlat"), F.col("lon0") + (F.col("col0") + c) * F.col("dlon"), zone)
        for r in (F.lit(0), F.col("height") - 1) for c in (F.lit(0), F.col("width") - 1)]
    eastings, northings = zip(*corners)
    block = F.struct("lat0", "lon0", "dlat", "dlon", "row0", "col0", "height", "width").alias("block")
    placed = blocks.select("file_id", "band", "srid", "res", "xmin", "ymax", "rows", "cols", block, "pixels",
                           (F.least(*eastings) - F.col("xmin")).alias("left"), (F.greatest(*eastings) - F.col("xmin")).alias("right"),
                           (F.col("ymax") - F.greatest(*northings)).alias("top"), (F.col("ymax") - F.least(*northings)).alias("bottom"))
    placed = placed.select("*", _reached(F.col("top"), F.col("bottom"), F.col("rows")).alias("tile_row"))
    placed = placed.select("*", _reached(F.col("left"), F.col("right"), F.col("cols")).alias("tile_col"))

    every = tiles.drop("component").unionByName(placed.drop("left", "right", "top", "bottom"), allowMissingColumns=True)
    res = F.col("res")
    rows = every.select(
        *PLACE, F.least(F.lit(TILE), F.col("cols") - F.col("tile_col") * TILE).alias("width"),
        F.least(F.lit(TILE), F.col("rows") - F.col("tile_row") * TILE).alias("height"),
        (F.col("xmin") + (F.col("tile_col") * TILE + 0.5) * res).alias("x0"),
        (F.col("ymax") - (F.col("tile_row") * TILE + 0.5) * res).alias("y0"),
        res.alias("dx"), (-res).alias("dy"), "srid", "block", "pixels")
    return rows.repartition(*PLACE).sortWithinPartitions(*PLACE).mapInArrow(fill_tiles, TILE_SCHEMA)
