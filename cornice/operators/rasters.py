"""Airborne radar scenes: annotations, grid decoding, tiles, mosaics, statistics and warping.

Grids arrive as one row of bytes per grid line (``grid_strips``).  Strips are
decoded to float arrays with one Arrow-batched NumPy call (the only Python in
the raster path); everything else works on whole strips or tiles with native
array functions, so a scene is never gathered into one task except where a
whole band is the requested output (:func:`mosaic_tiles`).
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, FloatType

from ..sources.tables import Tables
from .corpus import RADAR_PREFIXES, filename_attributes, pair_rasters

TILE = 256
# Annotation keys (lower case, before the units) that describe a grid.
KEY_LINES = "ground range data latitude lines"
KEY_SAMPLES = "ground range data longitude samples"
KEY_LAT0 = "ground range data starting latitude"
KEY_LON0 = "ground range data starting longitude"
KEY_DLAT = "ground range data latitude spacing"
KEY_DLON = "ground range data longitude spacing"
TIME_KEYS = [
    "start time of acquisition for pass 1", "stop time of acquisition for pass 1",
    "start time of acquisition for pass 2", "stop time of acquisition for pass 2",
]
# Radar products: measurement type per band, and the annotation key of its units.
PRODUCT_UNITS_KEY = {"amp1": "amplitude units", "amp2": "amplitude units", "cor": "correlation units",
                     "int": "interferogram units"}
COMPLEX_PRODUCT = "int"
IMAGE_NAME = "UAVSAR Data"


@arrow_udf(ArrayType(FloatType()))
def decode_float32(data: pa.Array) -> pa.Array:
    """Little-endian 32-bit floats of each byte string (a trailing partial value is dropped).

    The floats are read where the bytes lie, so long grid lines take no memory a second time.
    """
    if any(n is not None and n % 4 for n in pc.binary_length(data).to_pylist()):
        data = pa.array([b if b is None else b[: len(b) - len(b) % 4] for b in data.to_pylist()], data.type)
    _, offsets, content = data.buffers()
    if content is None:
        content = pa.py_buffer(b"")
    starts = np.frombuffer(offsets, "<i4")[data.offset:data.offset + len(data) + 1]
    values = pa.Array.from_buffers(pa.float32(), content.size // 4, [None, content])
    return pa.ListArray.from_arrays(pa.array(starts // 4), values, mask=data.is_null() if data.null_count else None)


def read_annotations(t: Tables) -> DataFrame:
    """One typed value per annotation file and key; the last line of a repeated key wins."""
    ann = t.files.filter(F.col("name").endswith(".ann")).select("file_id")
    lines = t.lines().join(ann, "file_id", "left_semi").groupBy("file_id", "line_no").agg(
        F.first("text").alias("text"))
    text = F.col("text")
    usable = ~F.trim(text).startswith(";") & (F.trim(text) != "") & text.contains("=")
    lines = lines.filter(usable)
    left = F.substring_index(text, "=", 1)
    right = F.expr("substring(text, instr(text, '=') + 1)")
    has_paren = left.contains("(")
    key = F.lower(F.trim(F.when(has_paren, F.substring_index(left, "(", 1)).otherwise(left)))
    units = F.when(has_paren, F.regexp_extract(left, r"\(([^\)]*)\)", 1))
    value = F.trim(F.substring_index(right, ";", 1))
    comment = F.when(right.contains(";"), F.trim(F.expr("substring(substring(text, instr(text, '=') + 1), "
                                                        "instr(substring(text, instr(text, '=') + 1), ';') + 1)")))
    kv = lines.select("file_id", "line_no", key.alias("key"), units.alias("units"), value.alias("value"),
                      comment.alias("comment"))
    best = kv.groupBy("file_id", "key").agg(F.max_by(F.struct("units", "value", "comment"), "line_no").alias("w"))
    v = F.col("w.value")
    vint = F.when(v.rlike(r"^[+-]?\d+$"), v.try_cast("long"))
    vdbl = F.when(v.rlike(r"^[+-]?(\d+\.\d*|\.\d+)$"), v.try_cast("double"))
    vtime = F.when(F.col("key").isin(TIME_KEYS),
                   F.try_to_timestamp(F.regexp_replace(v, r"\s*UTC$", ""), F.lit("d-MMM-yyyy HH:mm:ss")))
    return best.select("file_id", "key", F.col("w.units").alias("units"), v.alias("value"),
                       F.col("w.comment").alias("comment"), vint.alias("value_int"), vdbl.alias("value_double"),
                       vtime.alias("value_time"))


def grid_bands(component: Column) -> Column:
    """The bands of a grid: real and imaginary part of a complex one, else one."""
    return F.when(component == COMPLEX_PRODUCT, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))


class Radar:
    """Radar-scene jobs over one corpus."""

    def __init__(self, tables: Tables):
        self.t = tables

    @cached_property
    def annotations(self) -> DataFrame:
        return read_annotations(self.t)

    @cached_property
    def scene(self) -> DataFrame:
        """Per annotation: grid shape, origin, spacing, times, units and description fields."""
        a = self.annotations

        def pick(key, col="value"):
            return F.max(F.when(F.col("key") == key, F.col(col)))

        return a.groupBy(F.col("file_id").alias("annotation_id")).agg(
            pick(KEY_LINES, "value_int").cast("int").alias("lines"),
            pick(KEY_SAMPLES, "value_int").cast("int").alias("samples"),
            pick(KEY_LAT0, "value").try_cast("double").alias("lat0"),
            pick(KEY_LON0, "value").try_cast("double").alias("lon0"),
            pick(KEY_DLAT, "value").try_cast("double").alias("dlat"),
            pick(KEY_DLON, "value").try_cast("double").alias("dlon"),
            *[pick(k, "value_time").alias(f"t{i}") for i, k in enumerate(TIME_KEYS)],
            F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("ann"),
        )

    @cached_property
    def grids(self) -> DataFrame:
        """Per listed grid: its scene, component, bytes per pixel and validity."""
        pairs = pair_rasters(self.t)
        g = pairs.join(self.scene, "annotation_id", "left")
        bpp = F.when(F.col("product") == COMPLEX_PRODUCT, 8).otherwise(4)
        # Only the lengths of the lines are needed here, so no pixel is shuffled.
        strips = self.t.strips().select("file_id", "row_no", F.length("data").alias("n_bytes"))
        ok = strips.join(g.select("file_id", "lines", "samples", bpp.alias("bpp")), "file_id").filter(
            (F.col("row_no") >= 0) & (F.col("row_no") < F.col("lines"))
            & (F.col("n_bytes") == F.col("samples") * F.col("bpp")))
        counts = ok.groupBy("file_id").agg(F.countDistinct("row_no").alias("good_rows"))
        g = g.join(counts, "file_id", "left").withColumn("bpp", bpp)
        reason = (
            F.when(F.col("annotation_id").isNull(), "no annotation")
            .when(F.col("lines").isNull() | F.col("samples").isNull(), "annotation lacks grid shape")
            .when(F.coalesce("good_rows", F.lit(0)) < F.col("lines"), "missing or short rows")
        )
        return g.select("file_id", "annotation_id", F.col("product").alias("component"), "lines", "samples",
                        "lat0", "lon0", "dlat", "dlon", "bpp", "t0", "t1", "t2", "t3", "ann",
                        reason.alias("invalid_reason"))

    @cached_property
    def decoded_strips(self) -> DataFrame:
        """Grid lines of valid grids as float arrays; complex pixels take two values each."""
        valid = self.grids.filter(F.col("invalid_reason").isNull())
        strips = self.t.strips().groupBy("file_id", "row_no").agg(F.first("data").alias("data"))
        s = strips.join(valid.select("file_id", "component", "lines", "samples", "lat0", "lon0", "dlat", "dlon"),
                        "file_id").filter((F.col("row_no") >= 0) & (F.col("row_no") < F.col("lines")))
        return s.withColumn("vals", decode_float32("data")).drop("data")

    @cached_property
    def band_strips(self) -> DataFrame:
        """Decoded strips of valid grids: one row per file, band and grid line with its float array."""
        s = self.decoded_strips
        n = F.size("vals")
        real = F.filter("vals", lambda x, i: i % 2 == 0)
        imag = F.filter("vals", lambda x, i: i % 2 == 1)
        bands = F.when(F.col("component") == COMPLEX_PRODUCT,
                       F.array(F.struct(F.lit(1).alias("band"), real.alias("pixels")),
                               F.struct(F.lit(2).alias("band"), imag.alias("pixels")))
                       ).otherwise(F.array(F.struct(F.lit(1).alias("band"), F.col("vals").alias("pixels"))))
        out = s.select("file_id", "component", "row_no", "samples", "lines", "lat0", "lon0", "dlat", "dlon",
                       F.explode(bands).alias("b"), n.alias("_n"))
        return out.select("file_id", "component", F.col("b.band").alias("band"), "row_no", "lines", "samples",
                          "lat0", "lon0", "dlat", "dlon", F.col("b.pixels").alias("pixels"))

    @cached_property
    def pixels(self) -> DataFrame:
        """One row per pixel of each valid grid and band, with its position."""
        s = self.band_strips.select("file_id", "component", "band", "row_no", "lat0", "lon0", "dlat", "dlon",
                                    F.posexplode("pixels").alias("col_no", "value"))
        return s.select(
            "file_id", "component", "band", "row_no", F.col("col_no").cast("int").alias("col_no"), "value",
            (F.col("lon0") + F.col("col_no") * F.col("dlon")).alias("lon"),
            (F.col("lat0") + F.col("row_no") * F.col("dlat")).alias("lat"),
        )

    def raster_stats(self) -> DataFrame:
        """Per band over non-NaN pixels: count, mean, min, max and population standard deviation.

        Strip partials (count, sum, sum of squares, min, max) are merged by a
        grouped aggregation, so no band is gathered in one place.
        """
        s = self.band_strips
        good = F.filter("pixels", lambda x: ~F.isnan(x))
        part = s.select("file_id", "band", good.alias("g")).select(
            "file_id", "band", F.size("g").alias("n"),
            F.aggregate("g", F.lit(0.0), lambda acc, x: acc + x.cast("double")).alias("s1"),
            F.aggregate("g", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")).alias("s2"),
            F.array_min("g").alias("mn"), F.array_max("g").alias("mx"))
        g = part.groupBy("file_id", "band").agg(
            F.sum("n").alias("n"), F.sum("s1").alias("s1"), F.sum("s2").alias("s2"),
            F.min("mn").alias("min"), F.max("mx").alias("max"))
        mean = F.col("s1") / F.col("n")
        var = F.greatest(F.col("s2") / F.col("n") - mean * mean, F.lit(0.0))
        return g.select("file_id", "band", F.col("n").cast("long").alias("n"),
                        F.when(F.col("n") > 0, mean).alias("mean"),
                        F.when(F.col("n") > 0, F.col("min").cast("double")).alias("min"),
                        F.when(F.col("n") > 0, F.col("max").cast("double")).alias("max"),
                        F.when(F.col("n") > 0, F.sqrt(var)).alias("std"))

    def raster_bounds(self) -> DataFrame:
        v = self.grids.filter(F.col("invalid_reason").isNull())
        return v.select("file_id", F.col("lon0").alias("west"),
                        (F.col("lon0") + F.col("samples") * F.col("dlon")).alias("east"),
                        (F.col("lat0") + F.col("lines") * F.col("dlat")).alias("south"),
                        F.col("lat0").alias("north"))

    def invalid_grids(self) -> DataFrame:
        return self.grids.filter(F.col("invalid_reason").isNotNull()).select("file_id", "invalid_reason")

    def radar_catalog(self) -> DataFrame:
        """Measurement type, acquisition date, units and flight description of each valid band."""
        v = self.grids.filter(F.col("invalid_reason").isNull())
        b = v.select("*", F.explode(grid_bands(F.col("component"))).alias("band"))
        comp = F.col("component")
        typ = (F.when(comp.isin("amp1", "amp2"), "insar amplitude").when(comp == "cor", "insar correlation")
               .when(comp == COMPLEX_PRODUCT, F.when(F.col("band") == 1, "insar interferogram real")
                     .otherwise("insar interferogram imaginary")))
        date = F.to_date(F.when(comp == "amp1", F.col("t0")).otherwise(F.col("t2")))
        units_key = F.create_map(*[x for k, val in PRODUCT_UNITS_KEY.items() for x in (F.lit(k), F.lit(val))])
        units = F.try_element_at("ann", F.try_element_at(units_key, comp))
        fmt = "yyyy-MM-dd HH:mm:ss"
        desc = F.format_string(
            "Overpass 1 %s to %s UTC, overpass 2 %s to %s UTC; DEM: %s; polarization: %s",
            F.date_format("t0", fmt), F.date_format("t1", fmt), F.date_format("t2", fmt), F.date_format("t3", fmt),
            F.coalesce(F.try_element_at("ann", F.lit("dem used in processing")), F.lit("unknown")),
            F.coalesce(F.try_element_at("ann", F.lit("polarization")), F.lit("unknown")),
        )
        return b.select("file_id", F.col("band").cast("int").alias("band"), typ.alias("type"), date.alias("date"),
                        units.alias("units"), desc.alias("description"))

    # ----------------------------------------------------------------- tiles
    @cached_property
    def tiles(self) -> DataFrame:
        """256 x 256 tiles of every band with georeference; edge tiles may be smaller."""
        s = self.band_strips
        n_cols = F.expr(f"cast(ceil(samples / {TILE}) as int)")
        chunks = s.select(
            "file_id", "band", "row_no", "samples", "lat0", "lon0", "dlat", "dlon",
            F.posexplode(F.transform(F.sequence(F.lit(0), n_cols - 1),
                                     lambda c: F.slice("pixels", c * TILE + 1, TILE))).alias("tile_col", "chunk"))
        chunks = chunks.withColumn("tile_row", (F.col("row_no") / TILE).cast("int"))
        g = chunks.groupBy("file_id", "band", "tile_row", "tile_col").agg(
            F.array_sort(F.collect_list(F.struct("row_no", "chunk"))).alias("parts"),
            F.first("lat0").alias("lat0"), F.first("lon0").alias("lon0"),
            F.first("dlat").alias("dlat"), F.first("dlon").alias("dlon"))
        width = F.size(F.element_at("parts", 1)["chunk"])
        return g.select(
            "file_id", "band", F.col("tile_row").cast("int").alias("tile_row"),
            F.col("tile_col").cast("int").alias("tile_col"),
            width.cast("int").alias("width"), F.size("parts").cast("int").alias("height"),
            (F.col("lon0") + F.col("tile_col") * TILE * F.col("dlon")).alias("x0"),
            (F.col("lat0") + F.col("tile_row") * TILE * F.col("dlat")).alias("y0"),
            F.col("dlon").alias("dx"), F.col("dlat").alias("dy"), F.lit(4326).alias("srid"),
            F.lit(None).cast("float").alias("nodata"),
            F.flatten(F.transform("parts", lambda p: p["chunk"])).alias("pixels"),
        )


def pixels_as_points(tiles: DataFrame) -> DataFrame:
    """Map coordinates of each 1-based pixel of each tile."""
    p = tiles.select("file_id", "band", "tile_row", "tile_col", "width", "x0", "y0", "dx", "dy",
                     F.posexplode("pixels").alias("i", "value"))
    px = (F.col("i") % F.col("width")) + 1
    py = (F.floor(F.col("i") / F.col("width")) + 1).cast("int")
    return p.select("file_id", "band", "tile_row", "tile_col", px.cast("int").alias("px"), py.alias("py"),
                    (F.col("x0") + (px - 1) * F.col("dx")).alias("x"),
                    (F.col("y0") + (py - 1) * F.col("dy")).alias("y"), "value")


def mosaic_tiles(tiles: DataFrame, load_order: Column | None = None) -> DataFrame:
    """Merge the tiles of each band back into one raster (the tile loaded last wins on overlap).

    Tiles are first cut back into grid lines (bounded groups per line), then
    each band's lines are joined in order: the output is one whole band per
    row, which is what a mosaic is.
    """
    order = load_order if load_order is not None else F.lit(0)
    t = tiles.withColumn("_order", order)
    lines = t.select(
        "file_id", "band", "tile_row", "tile_col", "width", "x0", "y0", "dx", "dy", "_order",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.col("height") - 1),
                                 lambda r: F.slice("pixels", r * F.col("width") + 1, F.col("width")))).alias("r", "chunk"))
    lines = lines.withColumn("row_no", F.col("tile_row") * TILE + F.col("r"))
    best = lines.groupBy("file_id", "band", "row_no", "tile_col").agg(
        F.max_by("chunk", "_order").alias("chunk"), F.first("x0").alias("x0"), F.first("y0").alias("y0"),
        F.first("dx").alias("dx"), F.first("dy").alias("dy"), F.first("tile_row").alias("tile_row"))
    row = best.groupBy("file_id", "band", "row_no").agg(
        F.array_sort(F.collect_list(F.struct("tile_col", "chunk", "x0"))).alias("parts"),
        F.first("dy").alias("dy"), F.first("y0").alias("y0"), F.first("tile_row").alias("tile_row"))
    row = row.select("file_id", "band", "row_no", F.flatten(F.transform("parts", lambda p: p["chunk"])).alias("line"),
                     F.element_at("parts", 1)["x0"].alias("x0"),
                     (F.col("y0") - (F.col("tile_row") * TILE) * F.col("dy")).alias("band_y0"))
    band = row.groupBy("file_id", "band").agg(
        F.array_sort(F.collect_list(F.struct("row_no", "line"))).alias("rows"),
        F.min("x0").alias("x0"), F.first("band_y0").alias("y0"))
    return band.select(
        "file_id", F.col("band").cast("int").alias("band"),
        F.size(F.element_at("rows", 1)["line"]).cast("int").alias("width"),
        F.size("rows").cast("int").alias("height"), "x0", "y0",
        F.flatten(F.transform("rows", lambda r: r["line"])).alias("pixels"))


def target_epsg(name: Column) -> Column:
    """UTM EPSG code a radar scene is warped to, from its name prefix (null when unknown)."""
    epsg = F.lit(None).cast("int")
    for prefix, _, code in reversed(RADAR_PREFIXES):
        epsg = F.when(name.startswith(prefix), F.lit(code)).otherwise(epsg)
    return epsg


def values_at_sites(radar: Radar, sites: DataFrame) -> DataFrame:
    """Each band's value at the pixel nearest each site (sites outside a grid give no row).

    Sites meet grids through an equi-join on the 1-degree cells each grid's
    extent covers, then read one element of one decoded line.
    """
    g = radar.grids.filter(F.col("invalid_reason").isNull()).select(
        "file_id", "lines", "samples", "lat0", "lon0", "dlat", "dlon")
    lat1 = F.col("lat0") + F.col("lines") * F.col("dlat")
    lon1 = F.col("lon0") + F.col("samples") * F.col("dlon")
    cells = g.select("*", F.explode(F.sequence(F.floor(F.least("lon0", lon1)).cast("int"),
                                               F.floor(F.greatest("lon0", lon1)).cast("int"))).alias("cx"),
                     F.floor(F.least("lat0", lat1)).cast("int").alias("y0c"),
                     F.floor(F.greatest("lat0", lat1)).cast("int").alias("y1c"))
    cells = cells.select("*", F.explode(F.sequence("y0c", "y1c")).alias("cy")).drop("y0c", "y1c")
    s = sites.select("site_name", "latitude", "longitude",
                     F.floor("longitude").cast("int").alias("cx"), F.floor("latitude").cast("int").alias("cy"))
    j = s.join(cells, ["cx", "cy"])
    col = F.round((F.col("longitude") - F.col("lon0")) / F.col("dlon")).cast("int")
    row = F.round((F.col("latitude") - F.col("lat0")) / F.col("dlat")).cast("int")
    j = j.select("site_name", "file_id", row.alias("row_no"), col.alias("col_no"), "lines", "samples").filter(
        (F.col("row_no") >= 0) & (F.col("row_no") < F.col("lines")) & (F.col("col_no") >= 0)
        & (F.col("col_no") < F.col("samples")))
    strips = radar.band_strips.select("file_id", "band", "row_no", "pixels")
    out = j.join(strips, ["file_id", "row_no"])
    return out.select("site_name", "file_id", F.col("band").cast("int").alias("band"), "row_no", "col_no",
                      F.try_element_at("pixels", F.col("col_no") + 1).alias("value"))


def image_bands(radar: Radar, t: Tables) -> DataFrame:
    """The bands that are loaded as images, each with its observation name and attributes."""
    options = t.options.select("dataset", "instrument", "doi", "observer")
    places = filename_attributes(t).select("file_id", "epsg", F.col("radar_campaign").alias("campaign"))
    bands = radar.radar_catalog().join(t.files.select("file_id", "path", "dataset"), "file_id").join(
        options, "dataset", "left").join(places.filter("epsg is not null"), "file_id")
    return bands.withColumn("name", F.concat_ws("_", F.lit(IMAGE_NAME), "instrument", "type")).select(
        "file_id", "band", "path", "name", "date", "instrument", "doi", "type", "units", "campaign", "observer",
        "description")


def image_observations(bands: DataFrame) -> DataFrame:
    """Observations of loaded bands; where bands of one differ, the first file in path order counts."""
    first = F.min_by(F.struct("type", "units", "campaign", "observer", "description"), F.struct("path", "band"))
    return bands.groupBy("name", "date", "instrument", "doi").agg(
        first.alias("first"), F.count(F.lit(1)).alias("n_bands")).select(
        "name", "date", "instrument", "doi", "first.*", "n_bands")
