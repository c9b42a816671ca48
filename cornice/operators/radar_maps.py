"""Merge radar scenes into one map per campaign and measurement type, kept as tiles of a common grid.

Scenes are cut into small blocks that share a border of one pixel, so every
map pixel finds its four source neighbours in one block.  A block goes only to
the map tiles it can reach, and a task paints its tiles one after the other:
it holds one tile and one batch of blocks, however many scenes overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geo

PIXEL_M = 5
TILE_PIXELS = 256
TILE_M = PIXEL_M * TILE_PIXELS
BLOCK = 64
# Edges of a block bend by less than this between its projected corners.
BEND_M = 5

MAP = ["campaign", "type", "srid", "tile_x", "tile_y"]
MAP_SCHEMA = "campaign string, type string, srid int, tile_x bigint, tile_y bigint, x0 double, y0 double, pixels array<float>"


def scene_blocks(strips: DataFrame) -> DataFrame:
    """Grid lines of bands cut into blocks of 64 x 64 pixels and the neighbours' first line and column.

    ``row0`` and ``col0`` place a block in its band; ``pixels`` goes row by row.
    """
    row = F.col("row_no")
    own = F.floor(row / BLOCK).cast("int")
    owners = F.when((row % BLOCK == 0) & (row > 0), F.array(own, own - 1)).otherwise(F.array(own))
    starts = F.sequence(F.lit(0), F.floor((F.col("samples") - 2) / BLOCK))
    cut = F.transform(starts, lambda c: F.slice("pixels", c.cast("int") * BLOCK + 1, BLOCK + 1))
    place = ["file_id", "band", "lat0", "lon0", "dlat", "dlon"]
    lines = strips.where("samples > 1 and lines > 1").select(
        *place, "row_no", F.explode(owners).alias("block_row"), "pixels", "samples")
    pieces = lines.select(*place, "row_no", "block_row", F.posexplode(cut).alias("block_col", "piece"))
    blocks = pieces.groupBy(*place, "block_row", "block_col").agg(
        F.array_sort(F.collect_list(F.struct("row_no", "piece"))).alias("rows"))
    return blocks.select(
        *place, (F.col("block_row") * BLOCK).alias("row0"), (F.col("block_col") * BLOCK).alias("col0"),
        F.size("rows").alias("height"), F.size(F.col("rows")[0]["piece"]).alias("width"),
        F.flatten(F.transform("rows", lambda r: r["piece"])).alias("pixels"))


def reached_tiles(low: Column, high: Column) -> Column:
    return F.explode(F.sequence(F.floor((low - BEND_M) / TILE_M), F.floor((high + BEND_M) / TILE_M)))


def neighbours(block: dict, values: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which positions lie between four pixels of a block, those pixels' values, and their bilinear shares."""
    values = values.reshape(block["height"], block["width"]).astype(np.float64)
    row = (lat - block["lat0"]) / block["dlat"] - block["row0"]
    col = (lon - block["lon0"]) / block["dlon"] - block["col0"]
    inside = (row >= 0) & (row < block["height"] - 1) & (col >= 0) & (col < block["width"] - 1)
    row, col = row[inside], col[inside]
    r, c = row.astype(np.int64), col.astype(np.int64)
    corners = np.array([values[r, c], values[r, c + 1], values[r + 1, c], values[r + 1, c + 1]])
    down, right = row - r, col - c
    return inside, corners, np.array([(1 - down) * (1 - right), (1 - down) * right, down * (1 - right), down * right])


class MapTile:
    """One tile being painted: where its pixel centres lie, and their values so far."""

    def __init__(self, srid: int, tile_x: int, tile_y: int) -> None:
        self.x0, self.y0 = float(tile_x * TILE_M), float((tile_y + 1) * TILE_M)
        steps = (np.arange(TILE_PIXELS) + 0.5) * PIXEL_M
        self.lat, self.lon = geo.py_from_utm(self.x0 + steps[None, :], self.y0 - steps[:, None], srid - geo.UTM_NORTH_EPSG)
        self.pixels = np.full((TILE_PIXELS, TILE_PIXELS), np.nan, dtype=np.float32)

    def paint(self, block: dict, values: np.ndarray) -> None:
        """Set the pixels whose four neighbours in the block all have a value; NaN and 0 are none."""
        inside, corners, shares = neighbours(block, values, self.lat, self.lon)
        usable = ~(np.isnan(corners) | (corners == 0)).any(axis=0)
        painted = self.pixels[inside]
        painted[usable] = (corners * shares).sum(axis=0)[usable]
        self.pixels[inside] = painted


def paint_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles from blocks sorted by tile, then in painting order; a tile without any value is left out."""
    kinds = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.float32())]
    names = [*MAP, "x0", "y0", "pixels"]
    key, tile = None, None

    def finished() -> Iterator[pa.RecordBatch]:
        if tile is not None and not np.isnan(tile.pixels).all():
            row = (*key, tile.x0, tile.y0, tile.pixels.ravel())
            yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds)], names)

    for batch in batches:
        values = batch.column("pixels")
        for i, block in enumerate(batch.drop_columns(["pixels"]).to_pylist()):
            found = tuple(block[name] for name in MAP)
            if found != key:
                yield from finished()
                key, tile = found, MapTile(*found[2:])
            tile.paint(block, values[i].values.to_numpy(zero_copy_only=False))
    yield from finished()


def campaign_mosaic(strips: DataFrame, bands: DataFrame) -> DataFrame:
    """The map tiles of the chosen bands: ``campaign, type, srid, tile_x, tile_y, x0, y0, pixels``.

    ``bands`` names what to merge: ``file_id, band, path, campaign, type,
    srid``.  Map pixels are 5 m squares, with edges on multiples of 5 m, and
    take the value at their centre, bilinear in longitude and latitude.  Where
    several bands have one, the last in path order wins.
    """
    blocks = scene_blocks(strips.join(bands.select("file_id", "band"), ["file_id", "band"], "left_semi")).join(bands, ["file_id", "band"])
    zone = F.col("srid") - geo.UTM_NORTH_EPSG
    corners = [
        geo.to_utm(F.col("lat0") + (F.col("row0") + r) * F.col("dlat"), F.col("lon0") + (F.col("col0") + c) * F.col("dlon"), zone)
        for r in (F.lit(0), F.col("height") - 1) for c in (F.lit(0), F.col("width") - 1)
    ]
    placed = blocks.select("*", F.array(*[e for e, _ in corners]).alias("eastings"), F.array(*[n for _, n in corners]).alias("northings"))
    reached = placed.select("*", reached_tiles(F.array_min("eastings"), F.array_max("eastings")).alias("tile_x"))
    reached = reached.select("*", reached_tiles(F.array_min("northings"), F.array_max("northings")).alias("tile_y"))
    ordered = reached.drop("eastings", "northings").repartition(*MAP).sortWithinPartitions(*MAP, "path", "file_id")
    return ordered.mapInArrow(paint_tiles, MAP_SCHEMA)
