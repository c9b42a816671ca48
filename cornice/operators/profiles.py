"""Pit profiles, penetrometer traces and pit sites.

As for points, rows are produced in one pass over data lines joined to a
small per-file table; per-file statistics (depth extremes, failures) are
aggregates joined back as per-file tables, and sites are one aggregation
over per-file header records.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geo
from ..functions.angles import angle_value, aspect_value
from ..functions.text import missing_to_null, to_number
from ..functions.times import local_to_utc
from .corpus import Corpus, filename_attributes
from .points import add_map_position, add_map_time, cell_text, get
from .sizing import broadcast_if_small, per_file

SMP_DATASET = "smp"
TS_DATASET = "ts_pits"
SITE_DETAILS_MARK = "siteDetails"
DEPTH_CODES = ["depth", "bottom_depth"]

# Site-id prefixes (state codes) and the time zone of their local times.
SITE_PREFIX_ZONES = {
    "CA": "US/Pacific", "NV": "US/Pacific", "WA": "US/Pacific",
    "CO": "US/Mountain", "ID": "US/Mountain", "NM": "US/Mountain", "UT": "US/Mountain", "MT": "US/Mountain",
}

# Header fields copied to the site as text.
SITE_TEXT_FIELDS = ["precip", "sky_cover", "wind", "ground_condition", "ground_roughness", "ground_vegetation",
                    "vegetation_height", "tree_canopy", "weather_description"]
# Site fields a later header-only file may not change.
SITE_FIXED_FIELDS = ["doi", "campaign", "observers"]
SITE_COLUMNS = ["site_name", "campaign", "datetime", "latitude", "longitude", "slope_angle", "aspect", "air_temp",
                "total_depth", "observers", "doi", "comments"] + SITE_TEXT_FIELDS
# Kept with each site for maintenance jobs (deletes by UTM zone), not part of the published view.
SITE_EXTRA_COLUMNS = ["utm_zone"]


def compose_comment(cell: Column, flags: Column) -> Column:
    """A row comment followed by ' Flags: <flags>' when the header has flags; null when neither."""
    text = F.trim(F.concat_ws(" ", missing_to_null(cell),
                              F.when(flags.isNotNull(), F.concat(F.lit("Flags: "), flags))))
    return F.when(text != "", text)


def site_zone(site_name: Column) -> Column:
    """Time zone chosen by the first two letters of a site id (null when unknown)."""
    zmap = F.create_map(*[x for k, v in SITE_PREFIX_ZONES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(zmap, F.substring(site_name, 1, 2))


class Profiles:
    """Profile-file and site jobs over one corpus."""

    def __init__(self, corpus: Corpus):
        self.c = corpus
        self.t = corpus.t

    @cached_property
    def file_info(self) -> DataFrame:
        """One row per profile file: cell keys, layer types, header site, time and flags."""
        cols = self.c.columns.filter(F.col("scope") == "profile")
        key = F.when(
            F.col("code").isNotNull(),
            F.concat(F.col("code"),
                     F.when(F.col("sample").isNotNull(), F.concat(F.lit("_"), F.col("sample"))).otherwise(F.lit(""))),
        ).otherwise(F.col("name"))
        kept = cols.filter(~F.col("ignore")).withColumn("key", key)
        first = kept.groupBy("file_id", "key").agg(
            F.min("position").alias("pos"), F.first("code").alias("code"), F.first("sample").alias("sample"),
            F.first("units").alias("units"))
        per_file = first.groupBy("file_id").agg(
            F.array_sort(F.collect_list(F.struct("pos", "key"))).alias("spec"),
            F.collect_set("key").alias("keys"),
            F.array_sort(F.collect_list(F.when(
                F.col("code").isNotNull() & ~F.col("code").isin(DEPTH_CODES),
                F.struct(F.col("key"), F.col("code").alias("type"), "sample", "units", (F.col("pos") + 1).alias("at"))))).alias("types"),
            F.struct(*[F.max(F.when(F.col("key") == k, F.col("pos") + 1)).alias(k)
                       for k in [*DEPTH_CODES, "comments"]]).alias("at"),
            F.collect_set(F.when(F.col("sample").isNotNull(), F.col("code"))).alias("replicated"),
        )
        return self.c.per_file("profile_files", self.c.layout.filter(F.col("sink") == "layers").select(
            "file_id", "path", "name", "dataset", F.col("header_line").isNotNull().alias("has_columns")
        ).join(per_file, "file_id", "left").join(self.headers, "file_id", "left"))

    @cached_property
    def headers(self) -> DataFrame:
        """Per layers file: site name, local time, place, flags and the site fields of its header."""
        hw = self.c.header_wide
        fa = filename_attributes(self.t).select("file_id", "smp_id", F.col("instrument").alias("f_instrument"))
        files = self.c.csv_files.filter(F.col("sink") == "layers").select("file_id", "dataset")
        h = files.join(hw, "file_id", "left").join(fa, "file_id", "left")
        h = h.join(broadcast_if_small(self.t.options.select(
            "dataset", "input_zone", F.col("doi").alias("o_doi"), F.col("campaign").alias("o_campaign"),
            F.col("instrument").alias("o_instrument"))),
            "dataset", "left")
        h = add_map_position(h, "header", "p_")
        h = add_map_time(h, "header", "local_ts", "has_time")
        hdr = F.col("header")
        site_name = F.when(F.col("dataset") == SMP_DATASET, F.col("smp_id")).otherwise(
            missing_to_null(get(hdr, "site_name")))
        ts = F.col("local_ts")
        zone = F.when(F.col("dataset") == TS_DATASET, site_zone(site_name)).otherwise(F.col("input_zone"))
        aspect, aspect_err = aspect_value(get(hdr, "aspect"))
        observers = F.filter(F.transform(F.split(get(hdr, "observers"), ","), lambda s: F.trim(s)),
                             lambda s: s != "")
        out = h.select(
            "file_id",
            site_name.alias("site_name"),
            "local_ts",
            local_to_utc(ts, zone).alias("datetime"),
            zone.alias("zone"),
            missing_to_null(get(hdr, "flags")).alias("flags"),
            F.coalesce(get(hdr, "campaign"), F.col("o_campaign")).alias("campaign"),
            F.coalesce(get(hdr, "doi"), F.col("o_doi")).alias("doi"),
            F.col("p_latitude").alias("latitude"), F.col("p_longitude").alias("longitude"),
            F.col("p_utm_zone").alias("utm_zone"),
            angle_value(get(hdr, "slope_angle")).alias("slope_angle"),
            aspect.alias("aspect"), aspect_err.alias("aspect_error"),
            angle_value(get(hdr, "air_temp")).alias("air_temp"),
            to_number(get(hdr, "total_depth")).alias("total_depth"),
            F.when(get(hdr, "observers").isNotNull(), observers).alias("observers"),
            compose_comment(get(hdr, "comments"), missing_to_null(get(hdr, "flags"))).alias("comments"),
            F.nullif(F.coalesce("o_instrument", "f_instrument"), F.lit("")).alias("instrument"),
            missing_to_null(get(hdr, "instrument_model")).alias("instrument_model"),
            *[get(hdr, f).alias(f) for f in SITE_TEXT_FIELDS],
        )
        return self.c.per_file("profile_headers", out)

    # ----------------------------------------------------------------- rows
    def _cells(self, *known: str) -> DataFrame:
        """Data rows of profile files with their cells and what is asked for of their file."""
        data = self.c.data_lines.filter(F.col("sink") == "layers").select("file_id", "line_no", "cells")
        return data.join(per_file(self.file_info.filter("has_columns").select("file_id", *known)), "file_id")

    @cached_property
    def rows(self) -> DataFrame:
        """Data rows of profile files as text maps (read_profiles), one pass."""
        data = self.c.data_lines.filter(F.col("sink") == "layers").drop("dataset", "sink")
        info = self.file_info.filter(F.col("has_columns")).select(
            "file_id", "path", "dataset", "spec", "keys", "types", "replicated", "site_name", "flags",
            "instrument", "instrument_model")
        rows = data.join(per_file(info), "file_id")

        def cell(s):
            v = F.try_element_at(F.col("cells"), s["pos"] + 1)
            text = F.when(s["key"] == "flags", F.replace(v, F.lit(" "), F.lit(""))).otherwise(F.trim(v))
            return F.struct(s["key"].alias("k"), text.alias("v"))

        entries = F.filter(F.transform("spec", cell), lambda e: e["v"].isNotNull())
        return rows.withColumn("values", F.map_from_entries(entries)).drop("cells")

    @cached_property
    def read_profiles(self) -> DataFrame:
        """Profile data rows, plus one empty row for each file with a column line and no data."""
        data = self.rows.select("file_id", "line_no", "values")
        info = self.file_info.filter(F.col("has_columns")).select("file_id")
        empty = info.join(data.select("file_id").distinct(), "file_id", "left_anti").select(
            "file_id", F.lit(None).cast("int").alias("line_no"),
            F.create_map().cast("map<string,string>").alias("values"))
        return data.unionByName(empty)

    @cached_property
    def melted(self) -> DataFrame:
        """One row per data line, layer type and replicate with its text value (null values dropped)."""
        # Cells are read where the file's columns place them, and what all measures of a line share only once.
        r = self._cells("path", "dataset", "site_name", "flags", "types", "at", "instrument", "instrument_model")
        r = r.withColumns({
            "depth": to_number(cell_text(F.col("at.depth"), "depth")),
            "bottom_depth": to_number(cell_text(F.col("at.bottom_depth"), "bottom_depth")),
            "comments": compose_comment(cell_text(F.col("at.comments"), "comments"), F.col("flags")),
        }).select("*", F.explode("types").alias("ty"))
        out = r.select(
            "file_id", "line_no", "path", "dataset", "site_name", "flags", "ty.type", "ty.sample", "ty.units",
            "depth", "bottom_depth", missing_to_null(cell_text(F.col("ty.at"), F.col("ty.key"))).alias("value"), "comments",
            "instrument", "instrument_model",
        )
        return out.filter(F.col("value").isNotNull())

    @cached_property
    def melt_layers(self) -> DataFrame:
        return self.melted.select("file_id", "line_no", "type", "sample", "depth", "bottom_depth", "value")

    @cached_property
    def compose_comments(self) -> DataFrame:
        r = self.rows.filter(F.array_contains("keys", "comments") | F.col("flags").isNotNull())
        return r.select("file_id", "line_no", compose_comment(get("values", "comments"), F.col("flags")).alias("comments"))

    @cached_property
    def average_replicates(self) -> DataFrame:
        """Mean of each line's replicate cells per replicated code (missing and non-numeric skipped)."""
        r = self.rows.filter(F.size("replicated") > 0)
        r = r.select("file_id", "line_no", "values", F.explode("replicated").alias("type"))
        cells = F.transform(
            F.filter(F.map_entries("values"),
                     lambda e: e["key"].rlike("_[abc]$") & (F.regexp_replace(e["key"], "_[abc]$", "") == F.col("type"))),
            lambda e: to_number(e["value"]))
        nums = F.filter(cells, lambda x: x.isNotNull())
        n = F.size(nums)
        total = F.aggregate(nums, F.lit(0.0), lambda acc, x: acc + x)
        return r.select("file_id", "line_no", "type",
                        F.when(n > 0, total / n).alias("mean"), n.cast("int").alias("n"))

    @cached_property
    def standardize_depth(self) -> DataFrame:
        """Each profile depth as height above ground and as depth below the snow surface."""
        r = self.rows.select("file_id", "line_no", "dataset", to_number(get("values", "depth")).alias("depth"))
        stats = r.groupBy("file_id").agg(
            F.max("depth").alias("dmax"), F.min("depth").alias("dmin"),
            F.max_by("depth", F.when(F.col("depth").isNotNull(), F.col("line_no"))).alias("last"))
        j = r.join(stats, "file_id")
        smp = F.col("dataset") == SMP_DATASET
        d = F.col("depth")
        height = F.when(smp, F.abs(d - F.col("dmax"))).when(F.col("last") < 0, d + F.abs(F.col("dmin"))).otherwise(d)
        datum = F.when(smp, -d).when(F.col("last") >= 0, d - F.col("dmax")).otherwise(d)
        return j.select("file_id", "line_no", "depth", height.alias("snow_height"), datum.alias("surface_datum"))

    # ------------------------------------------------------------------ load
    @cached_property
    def load_inputs(self) -> DataFrame:
        """Selected layer files the profile loader reads (site-detail files only feed sites)."""
        return self.c.inputs.filter((F.col("sink") == "layers") & ~F.col("path").contains(SITE_DETAILS_MARK))

    @cached_property
    def layer_rows(self) -> DataFrame:
        """Layers as loaded: penetrometer depths in negative cm, numeric values alongside."""
        m = self.melted
        smp = F.col("dataset") == SMP_DATASET
        return m.select(
            "file_id", "line_no", "path", "dataset", "type", "sample",
            F.when(smp, -F.col("depth") / 10).otherwise(F.col("depth")).alias("depth"),
            F.when(smp, -F.col("bottom_depth") / 10).otherwise(F.col("bottom_depth")).alias("bottom_depth"),
            "value",
            F.when(~F.isnan(F.col("value").try_cast("double")), F.col("value").try_cast("double")).alias("value_num"),
            F.lower("units").alias("units"), "site_name", "comments", "instrument", "instrument_model",
        )

    @cached_property
    def load_status(self) -> DataFrame:
        """Per selected profile file: loaded or failed, with the reason."""
        depth = to_number(cell_text(F.col("at.depth"), "depth"))
        bad_depth = self._cells("at").groupBy("file_id").agg(F.max(depth.isNull().cast("int")).alias("bad_depth"))
        info = self.file_info.select("file_id", "site_name", "local_ts", "has_columns")
        st = self.load_inputs.join(info, "file_id", "left").join(bad_depth, "file_id", "left")
        reason = F.concat_ws(
            "; ",
            F.when(F.col("site_name").isNull(), F.lit("no site name")),
            F.when(F.col("local_ts").isNull(), F.lit("no header date-time")),
            F.when(F.col("bad_depth") == 1, F.lit("a depth does not parse")),
        )
        reason = F.when(reason != "", reason)
        return st.select("file_id", "path", "dataset", reason.alias("reason"),
                         F.when(reason.isNull(), "loaded").otherwise("failed").alias("status"))

    def facts(self, status: DataFrame | None = None) -> DataFrame:
        ok = (status if status is not None else self.load_status).filter(F.col("status") == "loaded")
        return self.layer_rows.join(ok.select("file_id"), "file_id", "left_semi")

    # ----------------------------------------------------------------- sites
    @cached_property
    def site_records(self) -> DataFrame:
        """Header records of selected layer files, ordered header-only first, then by path."""
        sel = self.c.inputs.filter(F.col("sink") == "layers").select("file_id", "path")
        data_files = self.c.data_lines.filter(F.col("sink") == "layers").select("file_id").distinct()
        has_data = data_files.withColumn("has_data", F.lit(True))
        rec = sel.join(self.headers, "file_id").join(has_data, "file_id", "left").filter(
            F.col("site_name").isNotNull())
        header_only = F.col("has_data").isNull()
        return rec.withColumn("header_only", header_only).withColumn(
            "order", F.concat(F.when(header_only, "0").otherwise("1"), F.lit("/"), F.col("path")))

    @cached_property
    def merge_site_details(self) -> DataFrame:
        return merge_sites(self.site_records)


def merge_sites(records: DataFrame) -> DataFrame:
    """One site per site name: the first file creates it, later header-only files fill in details."""
    fields = [c for c in SITE_COLUMNS + SITE_EXTRA_COLUMNS if c != "site_name"]
    aggs = [F.min_by(F.struct(*fields), "order").alias("first")]
    updated = [f for f in fields if f not in SITE_FIXED_FIELDS]
    for f in updated:
        given = F.when(F.col("header_only") & F.col(f).isNotNull(), F.col("order"))
        aggs.append(F.max_by(F.col(f), given).alias("u_" + f))
    latest = {f: F.coalesce("u_" + f, "first." + f) if f in updated else F.col("first." + f) for f in fields}
    return records.groupBy("site_name").agg(*aggs).select("site_name", *[c.alias(f) for f, c in latest.items()])


def link_site_observers(sites: DataFrame) -> DataFrame:
    """Distinct (site, observer) pairs from each site's observer list."""
    return sites.select("site_name", F.explode("observers").alias("observer")).select(
        "site_name", F.trim("observer").alias("observer")).filter(F.col("observer") != "").distinct()


def timezone_by_site(sites: DataFrame) -> DataFrame:
    zone = site_zone(F.col("site_name"))
    return sites.select("site_name", F.substring("site_name", 1, 2).alias("prefix"), zone.alias("zone"),
                        zone.isNull().alias("error"))


def site_visit_series(sites: DataFrame) -> DataFrame:
    """Visits of each site code in time order with the change in total depth since the previous one."""
    from pyspark.sql import Window

    s = sites.select("site_name", "datetime", "total_depth",
                     F.substring_index("site_name", "_", 1).alias("site_code"))
    w = Window.partitionBy("site_code").orderBy(F.col("datetime").asc_nulls_last(), "site_name")
    return s.select(
        "site_code", "site_name", "datetime", "total_depth",
        F.row_number().over(w).cast("int").alias("visit"),
        (F.col("total_depth") - F.lag("total_depth").over(w)).alias("depth_change"),
    )


def pit_bulk_properties(layers: DataFrame) -> DataFrame:
    """Per site: density layer count, thickness, weighted bulk density and SWE."""
    d = layers.filter(F.col("type") == "density").groupBy("file_id", "line_no").agg(
        F.avg("value_num").alias("rho"), F.first("depth").alias("depth"),
        F.first("bottom_depth").alias("bottom_depth"), F.first("site_name").alias("site_name"))
    d = d.withColumn("h", F.col("depth") - F.col("bottom_depth")).filter(
        F.col("rho").isNotNull() & F.col("h").isNotNull())
    return d.groupBy("site_name").agg(
        F.count(F.lit(1)).alias("n_layers"),
        F.sum("h").alias("thickness"),
        F.try_divide(F.sum(F.col("rho") * F.col("h")), F.sum("h")).alias("bulk_density"),
        (F.sum(F.col("rho") * F.col("h")) / 100).alias("swe_mm"),
    )


def header_angles(corpus: Corpus) -> DataFrame:
    """Slope, aspect and air temperature of each file whose header gives one of them, as numbers."""
    given = F.map_filter("header", lambda k, v: k.isin("slope_angle", "aspect", "air_temp"))
    aspect, unreadable = aspect_value(get("header", "aspect"))
    return corpus.header_wide.filter(F.size(given) > 0).select(
        "file_id", angle_value(get("header", "slope_angle")).alias("slope_angle"), aspect.alias("aspect"),
        angle_value(get("header", "air_temp")).alias("air_temp"), unreadable.alias("aspect_error"))


def reproject_points(corpus: Corpus) -> DataFrame:
    """Header positions of every file in both lat/lon and UTM."""
    out = add_map_position(corpus.header_wide, "header", "").select("file_id", *geo.POSITION_FIELDS)
    out = out.filter(F.col("latitude").isNotNull())
    return out.withColumn("epsg", geo.epsg_of_zone(F.col("utm_zone"))).select(
        "file_id", "latitude", "longitude", "easting", "northing", "utm_zone", "epsg")
