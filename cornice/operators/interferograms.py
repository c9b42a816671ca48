"""Phase change between the two flights of a radar scene, averaged over blocks of pixels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rasters import COMPLEX_PRODUCT, Radar

CORRELATION_PRODUCT = "cor"
BLOCK = 8


def interferogram_phase(radar: Radar) -> DataFrame:
    """One row per scene and block of 8 x 8 pixels that holds a usable pixel.

    The phase is the angle of the sum of the block's complex pixels, so values
    on both sides of pi don't cancel out and strong pixels weigh more.  A
    pixel is usable if none of its three values is NaN and it lies inside the
    footprint, where the complex value isn't zero.  Scenes need both an
    interferogram and a correlation grid; ``file_id`` is the interferogram's.
    """
    valid = radar.grids.filter("invalid_reason is null")
    scenes = valid.filter(F.col("component") == COMPLEX_PRODUCT).select(
        "annotation_id", "file_id", "lat0", "lon0", "dlat", "dlon")
    partners = valid.filter(F.col("component") == CORRELATION_PRODUCT).select(
        "annotation_id", F.col("file_id").alias("correlation_id"))
    scenes = scenes.join(partners, "annotation_id").drop("annotation_id")

    lines = radar.decoded_strips
    waves = lines.filter(F.col("component") == COMPLEX_PRODUCT).select("file_id", "row_no", F.col("vals").alias("wave"))
    correlations = lines.filter(F.col("component") == CORRELATION_PRODUCT).select(
        F.col("file_id").alias("correlation_id"), "row_no", F.col("vals").alias("correlations"))
    matched = waves.join(scenes, "file_id").join(correlations, ["correlation_id", "row_no"])
    pixels = F.transform("correlations", lambda c, i: F.struct(
        i.alias("col_no"), F.get("wave", i * 2).cast("double").alias("re"), F.get("wave", i * 2 + 1).cast("double").alias("im"),
        c.cast("double").alias("correlation")))
    each = matched.select("file_id", "row_no", "lat0", "lon0", "dlat", "dlon", F.inline(pixels))
    usable = each.filter("not (isnan(re) or isnan(im) or isnan(correlation)) and (re <> 0 or im <> 0)")
    sums = usable.groupBy(
        "file_id", F.floor(F.col("row_no") / BLOCK).cast("int").alias("block_row"),
        F.floor(F.col("col_no") / BLOCK).cast("int").alias("block_col")).agg(
        F.count(F.lit(1)).alias("n_pixels"), F.atan2(F.sum("im"), F.sum("re")).alias("phase"),
        F.avg("correlation").alias("correlation"),
        F.avg(F.col("lon0") + F.col("col_no") * F.col("dlon")).alias("lon"),
        F.avg(F.col("lat0") + F.col("row_no") * F.col("dlat")).alias("lat"))
    return sums
