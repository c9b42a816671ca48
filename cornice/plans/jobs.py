"""Named jobs over a corpus folder: each takes (spark, source_dir) and returns a DataFrame.

Loads write the warehouse once per session (see :mod:`cornice.plans.warehouse`)
and the reports read it back, so a report never re-derives the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import leading_int, missing_to_null
from ..functions import geo
from ..operators import corpus as corpus_ops
from ..operators.field_days import field_day_log as days_in_the_field
from ..operators.layouts import detect_header_lines as detected_headers
from ..operators.points import Points, build_observations
from ..operators.profiles import (
    SMP_DATASET, Profiles, link_site_observers, header_angles, pit_bulk_properties as bulk_props, reproject_points as header_positions,
    site_visit_series as visits, timezone_by_site as site_zones,
)
from ..operators.spatial import pairs_within, zone_cells, zone_column
from . import comparisons
from ..session import new_output_dir
from .context import context
from .store import hashed_id
from .warehouse import instruments_of, warehouse

# Planar search radius of the site proximity jobs, in degrees.
NEAR_DEGREES = 0.0005
# Distinct counts are sketched in 2 to the power of this many registers (about 0.5 % of error);
# those below the second number are counted again exactly.
SKETCH_BITS = 15
EXACT_BELOW = 200


def _points(spark, source_dir) -> Points:
    return context(spark, source_dir).job("points", lambda c: Points(c.corpus))


def _profiles(spark, source_dir) -> Profiles:
    return context(spark, source_dir).job("profiles", lambda c: Profiles(c.corpus))


# ------------------------------------------------------------------ corpus
def file_manifest(spark: SparkSession, source_dir: str, ext: str = "csv", pattern: str = "") -> DataFrame:
    return corpus_ops.file_manifest(context(spark, source_dir).tables, ext, pattern)


def select_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    return context(spark, source_dir).corpus.inputs


def filename_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    return corpus_ops.filename_attributes(context(spark, source_dir).tables)


def pair_rasters(spark: SparkSession, source_dir: str) -> DataFrame:
    return corpus_ops.pair_rasters(context(spark, source_dir).tables)


def lidar_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return corpus_ops.lidar_catalog(context(spark, source_dir).tables)


def split_header_body(spark: SparkSession, source_dir: str) -> DataFrame:
    return context(spark, source_dir).corpus.split_header_body


def detect_header_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the table of each CSV file begins and its columns, judged by the text alone."""
    c = context(spark, source_dir).corpus
    return detected_headers(c.csv_files, c.cleaned_lines, c.t.aliases)


def harmonize_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = context(spark, source_dir).corpus.columns.filter(F.col("scope").isNotNull())
    return cols.select("file_id", "position", "raw", "name", "code", "units", "sample", "ignore")


def header_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    return context(spark, source_dir).corpus.header_metadata


def unknown_columns_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return context(spark, source_dir).corpus.unknown_columns_report()


def normalize_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every data cell of point and profile files with missing spellings as null."""
    data = context(spark, source_dir).corpus.data_lines.filter(F.col("sink").isin("points", "layers"))
    cells = data.select("file_id", "line_no", F.posexplode("cells").alias("position", "cell"))
    return cells.select("file_id", "line_no", F.col("position").cast("int").alias("position"),
                        missing_to_null("cell").alias("value"))


def assign_crs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone number and EPSG code of every distinct raw UTM zone text."""
    ctx = context(spark, source_dir)
    hdr = ctx.corpus.header_metadata.filter(F.col("name") == "utm_zone").select(F.trim("value").alias("raw"))
    rows = _points(spark, source_dir).read_points.select(
        F.trim(F.try_element_at("values", F.lit("utm_zone"))).alias("raw"))
    raw = hdr.unionByName(rows).filter(F.col("raw").isNotNull()).distinct()
    zone = leading_int("raw")
    return raw.select("raw", zone.alias("zone"), geo.epsg_of_zone(zone).alias("epsg"))


# ------------------------------------------------------------------ points
def read_points(spark, source_dir):
    return _points(spark, source_dir).read_points


def melt_points(spark, source_dir):
    return _points(spark, source_dir).melt_points


def resolve_location(spark, source_dir):
    return _points(spark, source_dir).resolve_location


def normalize_timestamps(spark, source_dir):
    return _points(spark, source_dir).normalize_timestamps


def single_date_fill(spark, source_dir):
    return _points(spark, source_dir).single_date_fill


def split_by_frequency(spark, source_dir):
    return _points(spark, source_dir).split_by_frequency


def resolve_attributes(spark, source_dir):
    return _points(spark, source_dir).resolve_attributes


def reproject_points(spark, source_dir):
    return header_positions(context(spark, source_dir).corpus)


def add_geometry(spark, source_dir):
    """Point geometry of header positions: lon/lat in EPSG 4326 and UTM WKT with its SRID."""
    pos = header_positions(context(spark, source_dir).corpus)
    wkt = F.when(F.col("epsg").isNotNull(), F.format_string(
        "SRID=%d; POINT(%.6f %.6f)", F.col("epsg"), F.col("easting"), F.col("northing")))
    return pos.select(
        "file_id",
        F.struct(F.col("longitude").alias("x"), F.col("latitude").alias("y"), F.lit(4326).alias("srid")).alias("geom"),
        wkt.alias("wkt"),
    )


def load_point_files(spark, source_dir):
    return warehouse(context(spark, source_dir)).point_facts()


def build_observations_job(spark, source_dir):
    return build_observations(warehouse(context(spark, source_dir)).load_points())


def daily_depth_by_instrument(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean snow depth and sample count per instrument per UTC day."""
    f = warehouse(context(spark, source_dir)).load_points().filter(F.col("type") == "depth")
    return f.groupBy("instrument", F.to_date("datetime").alias("date")).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean_depth"))


def field_day_log(spark, source_dir):
    """Points measured per time zone, local date and instrument, with the first and last local time."""
    ctx = context(spark, source_dir)
    cells = ctx.job("boundary_cells", lambda c: c.corpus.per_file("boundary_cells", zone_cells(c.tables.boundaries)))
    return days_in_the_field(warehouse(ctx).load_points(), cells)


def approx_depth_quantiles(spark, source_dir):
    """Approximate median and 90th percentile of depth per instrument and UTC day."""
    f = warehouse(context(spark, source_dir)).load_points().filter(
        (F.col("type") == "depth") & F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], 10000)
    return f.groupBy("instrument", F.to_date("datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "instrument", "date", "n", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))


def observation_catalog(spark, source_dir):
    f = warehouse(context(spark, source_dir)).load_points().withColumn("date", F.to_date("datetime"))
    return f.groupBy("obs_name", "instrument", "instrument_model", "date", "doi").agg(
        F.first("observation").alias("name"),
        F.count(F.lit(1)).alias("n_points"), F.count("value").alias("n_values"),
        F.min("datetime").alias("first"), F.max("datetime").alias("last"),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"),
    ).select("name", "date", "doi", "n_points", "n_values", "first", "last", "min_lat", "max_lat",
             "min_lon", "max_lon")


def points_flat_view(spark, source_dir):
    """Point facts in the documented flat shape."""
    f = warehouse(context(spark, source_dir)).load_points().withColumn("date", F.to_date("datetime"))
    obs = build_observations(f).select(F.col("name").alias("observation"), "date", "doi",
                                       F.col("observer").alias("observers"))
    j = f.join(
        obs, (f.observation == obs.observation) & (f.date.eqNullSafe(obs.date)) & (f.doi.eqNullSafe(obs.doi)), "left")
    return j.select(
        f.file_id, f.line_no, f.type, f.value, f.units, f.datetime, f.date, f.latitude, f.longitude,
        f.easting, f.northing, f.utm_zone.cast("int").alias("utm_zone"), f.elevation, f.instrument,
        f.instrument_model.alias("equipment"), f.campaign.alias("site_name"),
        F.coalesce(obs.observers, F.lit("unknown")).alias("observers"))


def check_single_valued(spark, source_dir):
    """Observation groups of one file whose DOI, campaign, observer, comments or flags vary."""
    fields = ["doi", "campaign", "observer", "comments", "flags"]
    wh = warehouse(context(spark, source_dir))
    columns = ["file_id", "observation", "datetime", *fields]
    f = wh.load_points().select(*columns).unionByName(wh.load_summaries().select(*columns)).withColumn(
        "date", F.to_date("datetime"))
    g = f.groupBy("file_id", F.col("observation").alias("name"), "date").agg(
        *[F.countDistinct(F.struct(F.col(c))).alias(c) for c in fields])
    long = g.select("file_id", "name", "date", F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("n_values")) for c in fields])).alias("x"))
    return long.select("file_id", "name", "date", "x.field", "x.n_values").filter(F.col("n_values") > 1)


def resolve_fact_keys(spark, source_dir):
    f = warehouse(context(spark, source_dir)).load_points().withColumn("date", F.to_date("datetime"))
    obs = build_observations(f).select(F.col("name").alias("o_name"), F.col("date").alias("o_date"),
                                       F.lit(True).alias("found")).distinct()
    j = f.join(obs, (f.observation == obs.o_name) & f.date.eqNullSafe(obs.o_date), "left")
    return j.select(
        "file_id", "line_no", "type",
        hashed_id("observation", "date", "doi").alias("observation_id"),
        hashed_id("type", "units", F.lit(False)).alias("measurement_type_id"),
        F.when(F.col("instrument").isNotNull(), hashed_id("instrument", "instrument_model")).alias("instrument_id"),
        F.col("found").isNull().alias("orphan"),
    )


def upsert_dimension(spark, source_dir):
    """The instruments dimension: one row per (name, model) with a stable id and first file."""
    points = warehouse(context(spark, source_dir)).load_points()
    return instruments_of(points).select("name", "model", hashed_id("name", "model").alias("id"), "first_file")


# ---------------------------------------------------------------- profiles
def read_profiles(spark, source_dir):
    return _profiles(spark, source_dir).read_profiles


def melt_layers(spark, source_dir):
    return _profiles(spark, source_dir).melt_layers


def compose_comments(spark, source_dir):
    return _profiles(spark, source_dir).compose_comments


def average_replicates(spark, source_dir):
    return _profiles(spark, source_dir).average_replicates


def standardize_depth(spark, source_dir):
    return _profiles(spark, source_dir).standardize_depth


def load_profile_files(spark, source_dir):
    return warehouse(context(spark, source_dir)).layer_facts()


def profile_instruments(spark, source_dir):
    """What each instrument measured in the pits: layers and sites per instrument, model and type."""
    layers = warehouse(context(spark, source_dir)).load_profiles()
    return layers.groupBy("instrument", "instrument_model", "type").agg(
        F.count(F.lit(1)).alias("n_layers"), F.countDistinct("site_name").alias("n_sites"))


def merge_site_details(spark, source_dir):
    from ..operators.profiles import SITE_COLUMNS

    return warehouse(context(spark, source_dir)).load_sites().select(*SITE_COLUMNS)


def link_site_observers_job(spark, source_dir):
    return link_site_observers(warehouse(context(spark, source_dir)).load_sites())


def clean_site_angles(spark, source_dir):
    """Slope, aspect and air temperature of every header that gives one of them."""
    return header_angles(context(spark, source_dir).corpus)


def timezone_by_site(spark, source_dir):
    return site_zones(warehouse(context(spark, source_dir)).load_sites())


def timezone_by_location(spark, source_dir):
    ctx = context(spark, source_dir)
    sites = warehouse(ctx).load_sites().filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return zone_column(sites, "latitude", "longitude", ctx.corpus.zone_index, "zone").select("site_name", "zone")


def site_visit_series(spark, source_dir):
    return visits(warehouse(context(spark, source_dir)).load_sites())


def pit_bulk_properties(spark, source_dir):
    return bulk_props(warehouse(context(spark, source_dir)).load_profiles())


def within_distance(spark, source_dir, d: float = NEAR_DEGREES):
    """Pairs of sites within a planar distance of each other (3x3 cell equi-join)."""
    sites = warehouse(context(spark, source_dir)).load_sites().filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "site_name", F.col("longitude").alias("x"), F.col("latitude").alias("y"))
    pairs = pairs_within(sites, sites, d, "site_name", "site_name")
    return pairs.filter(F.col("left_site_name") < F.col("right_site_name")).select(
        F.col("left_site_name").alias("site_a"), F.col("right_site_name").alias("site_b"), "distance")


def depth_near_sites(spark, source_dir, d: float = NEAR_DEGREES):
    """Per site: count and mean of depth points within a planar distance."""
    wh = warehouse(context(spark, source_dir))
    sites = wh.load_sites().filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "site_name", F.col("longitude").alias("x"), F.col("latitude").alias("y"))
    pts = wh.load_points().filter((F.col("type") == "depth") & F.col("latitude").isNotNull()
                                  & F.col("longitude").isNotNull()).select(
        F.struct("file_id", "line_no", "value").alias("pt"), F.col("longitude").alias("x"),
        F.col("latitude").alias("y"))
    pairs = pairs_within(pts, sites, d, "pt", "site_name")
    agg = pairs.groupBy("site_name").agg(F.count(F.col("pt.value")).alias("n"), F.avg("pt.value").alias("mean_depth"))
    return sites.select("site_name").distinct().join(agg, "site_name", "left").select(
        "site_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_depth")


def measurement_views(spark, source_dir):
    """Layers joined to their site, campaign, DOI and observers."""
    wh = warehouse(context(spark, source_dir))
    lay = wh.load_profiles()
    sites = wh.load_sites().select("site_name", "datetime", "latitude", "longitude", "campaign", "doi",
                                   "observers")
    return lay.join(sites, "site_name", "left").select(
        "file_id", "line_no", "type", "sample", "depth", "value", "site_name", "datetime", "latitude",
        "longitude", "campaign", "doi", "observers")


def filter_measurements(spark, source_dir):
    """Layers of density or hand hardness, sites 'CO...', depth >= 50, sample a or none, January 2021."""
    v = measurement_views(spark, source_dir)
    month = F.date_format(F.to_date("datetime"), "yyyy-MM")
    keep = (
        F.col("type").isin("density", "hand_hardness")
        & F.col("site_name").startswith("CO")
        & (F.col("depth") >= 50)
        & (F.col("sample").isNull() | (F.col("sample") == "a"))
        & (month == "2021-01")
    )
    return v.filter(F.coalesce(keep, F.lit(False))).select(
        "file_id", "line_no", "type", "sample", "site_name", "depth", "value")


def ordered_profile(spark, source_dir):
    from pyspark.sql import Window

    lay = warehouse(context(spark, source_dir)).load_profiles().filter(F.col("type") == "density")
    w = Window.partitionBy("site_name").orderBy("depth", F.col("sample").asc_nulls_first(), "file_id", "line_no")
    return lay.select("file_id", "line_no", "sample", "site_name", "depth", "value",
                      F.row_number().over(w).cast("int").alias("rank"))


def layers_flat_view(spark, source_dir):
    """Layers with replicates side by side and their mean, plus site date, place and observers."""
    wh = warehouse(context(spark, source_dir))
    lay = wh.load_profiles()
    g = lay.groupBy("file_id", "line_no", "type").agg(
        F.first("depth").alias("depth"), F.first("bottom_depth").alias("bottom_depth"),
        F.first("units").alias("units"), F.first("comments").alias("comments"),
        F.first("site_name").alias("site_name"),
        F.max(F.when(F.col("sample").isNull(), F.col("value"))).alias("value"),
        *[F.max(F.when(F.col("sample") == s, F.col("value"))).alias("sample_" + s) for s in "abc"],
        F.max(F.col("sample").isNotNull().cast("int")).alias("replicated"),
        F.avg(F.when(F.col("sample").isNotNull(), F.col("value_num"))).alias("rep_mean"),
        F.max(F.when(F.col("sample").isNull(), F.col("value_num"))).alias("value_num"),
    )
    g = g.withColumn("mean", F.when(F.col("replicated") == 1, F.col("rep_mean")).otherwise(F.col("value_num")))
    sites = wh.load_sites().select("site_name", F.to_date("datetime").alias("date"), "latitude", "longitude",
                                   "observers")
    return g.join(sites, "site_name", "left").select(
        "file_id", "line_no", "type", "depth", "bottom_depth", "units", "comments", "site_name", "value",
        "sample_a", "sample_b", "sample_c", "mean", "date", "latitude", "longitude", "observers")


def campaign_summary(spark, source_dir):
    wh = warehouse(context(spark, source_dir))
    sites = wh.load_sites().select("site_name", "campaign", "datetime")
    pts = wh.load_points().select("campaign", "datetime")
    lay = wh.load_profiles().select("site_name").join(sites, "site_name")
    s = sites.groupBy("campaign").agg(F.count(F.lit(1)).alias("n_sites"), F.min("datetime").alias("s_first"),
                                       F.max("datetime").alias("s_last"))
    p = pts.groupBy("campaign").agg(F.count(F.lit(1)).alias("n_points"), F.min("datetime").alias("p_first"),
                                     F.max("datetime").alias("p_last"))
    lc = lay.groupBy("campaign").agg(F.count(F.lit(1)).alias("n_layers"))
    keys = s.select("campaign").unionByName(p.select("campaign")).distinct()
    j = keys
    for part in (s, p, lc):
        part = part.withColumnRenamed("campaign", "_c")
        j = j.join(part, j.campaign.eqNullSafe(part._c), "left").drop("_c")
    return j.select(
        "campaign", F.coalesce("n_sites", F.lit(0)).cast("long").alias("n_sites"),
        F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
        F.coalesce("n_layers", F.lit(0)).cast("long").alias("n_layers"),
        F.to_date(F.least("s_first", "p_first")).alias("first_date"),
        F.to_date(F.greatest("s_last", "p_last")).alias("last_date"))


# ------------------------------------------------------------- comparisons
def depth_maps(spark, source_dir):
    return comparisons.depth_maps(warehouse(context(spark, source_dir)).load_points())


def validate_radar_depths(spark, source_dir):
    wh = warehouse(context(spark, source_dir))
    return comparisons.validate_radar_depths(wh.load_points(), wh._stage)


def reconcile_pit_summaries(spark, source_dir):
    wh = warehouse(context(spark, source_dir))
    return comparisons.reconcile_pit_summaries(wh.load_summaries(), bulk_props(wh.load_profiles()))


def weather_at_pits(spark, source_dir):
    ctx = context(spark, source_dir)
    wh = warehouse(ctx)
    return comparisons.weather_at_pits(wh.load_sites(), ctx.tables.stations, wh.load_stations())


def force_by_hardness(spark, source_dir):
    """Mean penetrometer force per hand-hardness layer, with the sample depths as the files give them."""
    ctx = context(spark, source_dir)
    layers = warehouse(ctx).load_profiles()
    loaded = layers.filter(F.col("dataset") == SMP_DATASET).select("file_id").distinct()
    profiles = ctx.corpus.csv_files.join(loaded, "file_id", "left_semi")
    samples = _profiles(spark, source_dir).melted.filter(
        (F.col("dataset") == SMP_DATASET) & (F.col("type") == "force"))
    return comparisons.force_by_hardness(layers, profiles, samples)


# ---------------------------------------------------------------- stations
def load_station_series(spark, source_dir):
    """Station readings as points, written with their stations, types and instruments."""
    return warehouse(context(spark, source_dir)).load_stations().select(
        "station", "datetime", "type", "value", "units", "latitude", "longitude", "elevation", "campaign")


def station_daily_means(spark, source_dir):
    from ..operators.stations import station_daily_means as daily

    return daily(load_station_series(spark, source_dir))


# ------------------------------------------------------------------ radar
def _radar(spark, source_dir):
    from ..operators.rasters import Radar

    return context(spark, source_dir).job("radar", lambda c: Radar(c.tables))


def read_annotations(spark, source_dir):
    return _radar(spark, source_dir).annotations


def read_radar_grids(spark, source_dir):
    return _radar(spark, source_dir).pixels.select("file_id", "component", "band", "row_no", "col_no", "value",
                                                   "lon", "lat")


def raster_stats(spark, source_dir):
    return _radar(spark, source_dir).raster_stats()


def raster_bounds(spark, source_dir):
    return _radar(spark, source_dir).raster_bounds()


def radar_catalog(spark, source_dir):
    return _radar(spark, source_dir).radar_catalog()


def tile_rasters(spark, source_dir):
    return _radar(spark, source_dir).tiles


def pixels_as_points(spark, source_dir):
    from ..operators.rasters import pixels_as_points as explode_tiles

    return explode_tiles(_radar(spark, source_dir).tiles)


def mosaic_tiles(spark, source_dir):
    from ..operators.rasters import mosaic_tiles as mosaic

    return mosaic(_radar(spark, source_dir).tiles)


def reproject_rasters(spark, source_dir):
    from ..operators.warping import reproject_rasters as warp

    return warp(_radar(spark, source_dir), context(spark, source_dir).tables.files)


def radar_values_at_pits(spark, source_dir):
    from ..operators.rasters import values_at_sites

    sites = warehouse(context(spark, source_dir)).load_sites().filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return values_at_sites(_radar(spark, source_dir), sites)


# --------------------------------------------------------------- summaries
def _summaries(spark, source_dir):
    from ..operators.summaries import Summaries

    return context(spark, source_dir).job("summaries", lambda c: Summaries(_points(spark, source_dir)))


def read_pit_summary(spark, source_dir):
    return _summaries(spark, source_dir).read_pit_summary


def load_pit_summaries(spark, source_dir):
    return warehouse(context(spark, source_dir)).load_summaries().select(
        "file_id", "line_no", "type", "value", "units", "datetime", "latitude", "longitude", "instrument",
        "campaign", "pit_id", "derived")


# -------------------------------------------------------------- reporting
def build_measurement_types(spark, source_dir):
    """Distinct measurement types with units and derived flag, flagging types given two units in a file."""
    wh = warehouse(context(spark, source_dir))
    parts = [
        wh.load_points().select(F.col("file_id").cast("string").alias("src"), "type", "units", F.lit(False).alias("derived")),
        wh.load_summaries().select(F.col("file_id").cast("string").alias("src"), "type", "units", F.lit(True).alias("derived")),
        wh.load_stations().select(F.concat(F.lit("station:"), "station").alias("src"), "type", "units",
                                  F.lit(False).alias("derived")),
        wh.load_profiles().select(F.col("file_id").cast("string").alias("src"), "type", "units", F.lit(False).alias("derived")),
    ]
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    # Facts are read once: what follows needs only the few combinations that each source has.
    allf = wh._stage(allf.distinct(), "types-by-source")
    per_src = allf.groupBy("src", "type").agg(F.countDistinct(F.struct("units")).alias("n_units"))
    conflict = per_src.groupBy("type").agg(F.max((F.col("n_units") > 1).cast("int")).alias("c"))
    types = allf.select("type", "units", "derived").distinct()
    return types.join(conflict, "type", "left").select(
        F.col("type").alias("name"), "units", "derived", F.coalesce(F.col("c") == 1, F.lit(False)).alias("conflict"))


def approx_distinct_audit(spark, source_dir):
    """Distinct positions and values per point type: sketched, but exact where there are few."""
    wh = warehouse(context(spark, source_dir))
    pos = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                 F.struct("latitude", "longitude"))
    facts = wh.all_points().select("type", pos.alias("positions"), "value")

    def sketch(column):
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS)), F.lit(0)).cast("long")

    sketched = wh._stage(facts.groupBy("type").agg(
        sketch("positions").alias("positions"), sketch("value").alias("values")), "sketched-counts")

    def exact(column, name):
        few = sketched.filter(F.col(name) < EXACT_BELOW).select("type")
        return facts.join(few, "type", "left_semi").groupBy("type").agg(F.countDistinct(column).alias("exact_" + name))

    return sketched.join(exact("positions", "positions"), "type", "left").join(
        exact("value", "values"), "type", "left").select(
        "type", F.coalesce("exact_positions", "positions").alias("positions"),
        F.coalesce("exact_values", "values").alias("values"))


def audit_counts(spark, source_dir):
    """Facts per type, distinct pit positions per type, layers per type, distinct layer values, sites."""
    wh = warehouse(context(spark, source_dir))
    pts = wh.all_points()
    lay = wh.load_profiles()
    pos = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                 F.struct("latitude", "longitude"))
    a = pts.groupBy(F.col("type").alias("group_name")).agg(
        F.count(F.lit(1)).alias("points"), F.countDistinct(pos).alias("point_positions"))
    b = lay.groupBy(F.col("type").alias("group_name")).agg(
        F.count(F.lit(1)).alias("layers"), F.countDistinct("value").alias("distinct_values"))
    sites = wh.load_sites().agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("sites").alias("metric"), F.lit(None).cast("string").alias("group_name"), "n")
    long_a = a.select("group_name", F.explode(F.array(
        F.struct(F.lit("points").alias("metric"), F.col("points").alias("n")),
        F.struct(F.lit("point_positions").alias("metric"), F.col("point_positions").alias("n")))).alias("x"))
    long_b = b.select("group_name", F.explode(F.array(
        F.struct(F.lit("layers").alias("metric"), F.col("layers").alias("n")),
        F.struct(F.lit("distinct_values").alias("metric"), F.col("distinct_values").alias("n")))).alias("x"))
    out = long_a.unionByName(long_b).select(F.col("x.metric").alias("metric"), "group_name",
                                            F.col("x.n").cast("long").alias("n"))
    return out.unionByName(sites.select("metric", "group_name", F.col("n").cast("long").alias("n")))


def load_report(spark, source_dir):
    from . import maintenance

    return maintenance.load_report(warehouse(context(spark, source_dir)).status())


# ------------------------------------------------------------ maintenance
# The delete instance of the published job: density facts in UTM zone 6.
DELETE_TYPES = ["density"]
DELETE_ZONE = 6


def delete_where(spark, source_dir):
    """Dry run, then delete, density facts in UTM zone 6 from a private copy of the warehouse."""
    from . import maintenance
    from .warehouse import Warehouse

    wh = Warehouse(context(spark, source_dir))
    maintenance.delete_where(wh, dry_run=True, types=DELETE_TYPES, utm_zone=DELETE_ZONE)
    return maintenance.delete_where(wh, types=DELETE_TYPES, utm_zone=DELETE_ZONE)


def resume_load(spark, source_dir):
    """Resumable point and profile load: a second run skips every file that has a status."""
    from . import loading
    from .warehouse import Warehouse

    ctx, root = context(spark, source_dir), new_output_dir(spark, "resumed")
    loading.resume_load(Warehouse(ctx, root))
    return loading.resume_load(Warehouse(ctx, root))


# Vocabulary rows laid over the standard ones: radar velocities and water equivalents become measurements.
VOCABULARY = [
    ("point", "avgvelocity", "velocity", "m/ns", False),
    ("point", "swe", "snow_water_equivalent", "mm", False),
]


def load_with_overrides(spark, source_dir, vocabulary=None):
    """Measurement types of the point files as loaded with a caller's vocabulary rows: files and facts per type."""
    from .warehouse import Warehouse

    ctx = context(spark, source_dir)
    rows = spark.createDataFrame(VOCABULARY if vocabulary is None else vocabulary, ctx.tables.raw("column_aliases").schema)
    facts = Warehouse(ctx.with_vocabulary(rows)).load_points()
    return facts.groupBy("type", "units").agg(F.countDistinct("file_id").alias("n_files"), F.count(F.lit(1)).alias("n_facts"))


def load_by_delivery(spark, source_dir):
    """Monthly deliveries loaded one after the other into one warehouse, and what each added."""
    from . import loading
    from .warehouse import Warehouse

    return loading.load_by_delivery(Warehouse(context(spark, source_dir)))


def strict_load(spark, source_dir):
    """Every dataset loaded up to its first failing file, with that file and the reason."""
    from . import loading
    from .warehouse import Warehouse

    return loading.strict_load(Warehouse(context(spark, source_dir)))


def load_all_datasets(spark, source_dir):
    from . import maintenance

    return maintenance.load_all_datasets(warehouse(context(spark, source_dir)))


def decimate_profiles(spark, source_dir):
    """Penetrometer samples kept by decimation: the deepest sample of each block of 100 per profile."""
    from . import maintenance

    return maintenance.decimate_profiles(warehouse(context(spark, source_dir)))


def export_decimated_profiles(spark, source_dir):
    from . import maintenance

    wh = warehouse(context(spark, source_dir))
    return maintenance.export_decimated_profiles(wh, wh.path("exports/decimated"))


def profile_resample_check(spark, source_dir):
    from . import maintenance

    return maintenance.profile_resample_check(warehouse(context(spark, source_dir)))


# Standing requests for data, each a set of filters on points and layers.
DATA_REQUESTS = {
    "cutter_density": {"types": ["density"], "instrument": "Density Cutter"},
    "one_day": {"date": "2021-02-10"},
    "radar_snow": {"types": ["depth", "swe"], "observer": "D. Halvane", "doi": "10.99999/FS-GPR-01"},
    "probes": {"types": ["depth"], "instrument": ["magnaprobe", "mesa"]},
    "no_instrument": {"types": ["specific_surface_area"], "instrument": None},
}


def answer_data_requests(spark, source_dir):
    from . import maintenance

    return maintenance.answer_requests(warehouse(context(spark, source_dir)), DATA_REQUESTS)


# -------------------------------------------------------------- streaming
def stream_station_hourly(spark, source_dir):
    from ..streaming.jobs import stream_station_hourly as run

    return run(spark, source_dir)


def stream_point_load(spark, source_dir):
    from ..streaming.jobs import stream_point_load as run

    return run(spark, source_dir)


def stream_site_updates(spark, source_dir):
    """The sites table, kept current by a stream while pit files arrive."""
    from ..streaming.jobs import stream_site_updates as run

    return run(spark, source_dir)


def interferogram_phase(spark, source_dir):
    """Phase change and correlation of every radar scene per block of 8 x 8 pixels."""
    from ..operators.interferograms import interferogram_phase as phase

    return phase(_radar(spark, source_dir))


def load_radar_scenes(spark, source_dir):
    from . import maintenance

    return maintenance.load_radar_scenes(warehouse(context(spark, source_dir)))


def campaign_mosaic(spark, source_dir):
    """All radar scenes of each campaign merged into one map per measurement type, written as tiles."""
    from ..operators.radar_maps import campaign_mosaic as merged_scenes

    ctx = context(spark, source_dir)
    radar = _radar(spark, source_dir)
    places = corpus_ops.filename_attributes(ctx.tables).where("epsg is not null").select(
        "file_id", F.col("radar_campaign").alias("campaign"), F.col("epsg").alias("srid"))
    bands = radar.radar_catalog().select("file_id", "band", "type").join(places, "file_id").join(
        ctx.tables.files.select("file_id", "path"), "file_id")
    tiles = merged_scenes(radar.band_strips, bands)
    return warehouse(ctx)._write(tiles, "campaign_maps", ["campaign", "type"]).select(tiles.columns)


def image_observations(spark, source_dir):
    """Observations of the loaded radar images, as written with their tiles."""
    from . import maintenance

    wh = warehouse(context(spark, source_dir))
    maintenance.load_radar_scenes(wh)
    return spark.read.parquet(wh.path("observations/images")).drop("id")


def tile_counts(spark, source_dir):
    from . import maintenance

    return maintenance.tile_counts(warehouse(context(spark, source_dir)))
