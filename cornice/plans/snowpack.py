"""Reports on the snowpack as a whole: the water it holds, and the profiles of a pit side by side."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.profiles import SMP_DATASET, pit_bulk_properties
from .context import context
from .sql_access import define_functions
from .warehouse import warehouse

# A depth takes its density from the nearest pit within the last radius and this many days.
PIT_RADII_M = [500, 2_000, 10_000]
PIT_DAYS = 7
SLICE_CM = 10
MEAN_TYPES = ["density", "liquid_water_content", "snow_temperature", "specific_surface_area"]
TOP_TYPES = ["hand_hardness", "grain_type"]


def estimate_swe(points: DataFrame, sites: DataFrame, bulk: DataFrame,
                 stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The water equivalent of each depth measured without one, by the bulk density of the nearest pit.

    Of equally near pits the one nearest in date counts, then the first by
    name.  Depths without a pit in reach stay, with nulls.  The search starts
    with a small radius, and only depths without a match go on to the next one,
    so dense surveys around a pit are settled among few candidates.
    """
    define_functions(points.sparkSession)
    line = ["file_id", "line_no"]
    weighed = points.filter("type = 'swe' and value is not null").select(*line)
    depths = stage(points.filter("type = 'depth' and value is not null").join(weighed, line, "left_anti").select(
        *line, F.col("value").alias("depth"), "longitude", "latitude", F.to_date("datetime").alias("day")), "bare-depths")
    week = "cast(floor(unix_date({}) / 7) as int)"
    pits = stage(bulk.select("site_name", "bulk_density").join(sites.select(
        "site_name", F.col("longitude").alias("pit_lon"), F.col("latitude").alias("pit_lat"),
        F.to_date("datetime").alias("pit_day")), "site_name").dropna(subset=["pit_lon", "pit_lat", "pit_day"]), "placed-pits")
    left = depths.dropna(subset=["longitude", "latitude", "day"]).drop("depth")
    apart = F.abs(F.datediff("day", "pit_day"))
    matches = None
    for radius in PIT_RADII_M:
        near = pits.withColumn("cells", F.expr(f"cells_around(pit_lon, pit_lat, {radius}, 1)")).withColumn(
            "cell", F.explode("cells")).drop("cells").withColumn("week", F.explode(F.expr(f"sequence({week.format('pit_day')} - 1, {week.format('pit_day')} + 1)")))
        here = left.withColumn("cell", F.expr(f"cells_around(longitude, latitude, {radius}, 0)[0]")).withColumn(
            "week", F.expr(week.format("day")))
        found = here.join(near, ["cell", "week"]).withColumn(
            "distance_m", F.expr("distance_m(longitude, latitude, pit_lon, pit_lat)")).filter(
            (F.col("distance_m") <= radius) & (apart <= PIT_DAYS))
        found = stage(found.groupBy(*line).agg(F.min(F.struct(
            "distance_m", apart.alias("days"), "site_name", "bulk_density")).alias("pit")), f"pits-within-{radius}")
        matches = found if matches is None else matches.unionByName(found)
        left = left.join(found, line, "left_anti")
    return depths.join(matches, line, "left").select(
        *line, "depth", "pit.site_name", "pit.distance_m", F.col("pit.bulk_density").alias("density"),
        (F.col("depth") * F.col("pit.bulk_density") / 100).alias("swe_mm"))


def align_pit_profiles(layers: DataFrame) -> DataFrame:
    """One row per pit and 10 cm of height, with what each kind of profile says there.

    A layer with both borders counts where it holds the middle of a slice, a
    reading at one height in the slice around it.  Numbers are averaged over all
    files and replicates; of texts the uppermost layer's counts, then the first
    by file and line.
    """
    def first_middle(column: str) -> str:
        return f"cast(ceil(({column} - {SLICE_CM / 2}D) / {SLICE_CM}) as int)"

    low, high = first_middle("bottom_depth"), first_middle("depth") + " - 1"
    slices = F.expr(f"""case when bottom_depth is null then array(cast(floor(depth / {SLICE_CM}) as int))
                             when {low} <= {high} then sequence({low}, {high}) end""")
    cut = layers.filter(F.col("type").isin(MEAN_TYPES + TOP_TYPES) & F.col("depth").isNotNull()).withColumn(
        "slice", F.explode(slices))
    means = [F.avg(F.when(F.col("type") == kind, F.col("value_num"))).alias(kind) for kind in MEAN_TYPES]
    order = F.struct(-F.col("depth"), "file_id", "line_no", "sample", "value")
    tops = [F.min_by("value", F.when((F.col("type") == kind) & F.col("value").isNotNull(), order)).alias(kind) for kind in TOP_TYPES]
    return cut.groupBy("site_name", "slice").agg(*means, *tops).dropna(how="all", subset=MEAN_TYPES + TOP_TYPES)


def water_of_depths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Water equivalents estimated for all depths of a corpus that lack a measured one."""
    wh = warehouse(context(spark, source_dir))
    return estimate_swe(wh.load_points(), wh.load_sites(), pit_bulk_properties(wh.load_profiles()), wh._stage)


def aligned_pits(spark: SparkSession, source_dir: str) -> DataFrame:
    """The aligned profiles of all pits of a corpus; penetrometer files are left out."""
    layers = warehouse(context(spark, source_dir)).load_profiles()
    return align_pit_profiles(layers.filter(F.col("dataset") != SMP_DATASET))
