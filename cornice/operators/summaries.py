"""Pit summary files (one pit per row) and bulk pit property files as derived point measurements."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import missing_to_null, to_number
from ..functions.times import parse_datetime
from .points import BULK_DATASET, SUMMARY_DATASET, SUMMARY_TYPE_INSTRUMENT, Points, get, lit_map
from .spatial import zone_column
from .sizing import broadcast_if_small

# Columns kept from bulk pit property files, matched by their exact raw names.
BULK_COLUMNS = [
    "Location", "Site", "PitID", "Date/Local Standard Time", "UTM Zone", "Easting (m)", "Northing (m)",
    "Latitude (deg)", "Longitude (deg)", "Density Mean (kg/m^3)", "SWE (mm)", "HS (cm)", "Snow Void (cm)",
    "Flag",
]
# Bulk files carry column names and units in the two lines that end here.
BULK_HEAD_LINES = 34


class Summaries:
    """Summary and bulk pit jobs over one corpus."""

    def __init__(self, points: Points):
        self.p = points
        self.c = points.c
        self.t = points.t

    @cached_property
    def bulk_spec(self) -> DataFrame:
        cols = self.c.columns.filter((F.col("dataset") == BULK_DATASET) & F.col("raw").isin(BULK_COLUMNS))
        measured = broadcast_if_small(
            self.t.aliases.filter((F.col("scope") == "point") & F.col("units").isNotNull())
            .select("code", F.col("units").alias("default_units")).distinct())
        cols = cols.join(measured, "code", "left")
        return cols.groupBy("file_id").agg(
            F.array_sort(F.collect_list(F.struct("position", "raw", "code"))).alias("spec"),
            F.array_sort(F.collect_set(F.when(F.col("default_units").isNotNull(), F.struct(
                F.col("code").alias("type"), F.col("default_units").alias("units"))))).alias("measures"))

    @cached_property
    def bulk_rows(self) -> DataFrame:
        data = self.c.data_lines.filter((F.col("dataset") == BULK_DATASET) & (F.col("line_no") > BULK_HEAD_LINES)).drop("dataset", "sink")
        rows = data.join(self.bulk_spec, "file_id")

        def entry(key):
            def f(s):
                return F.struct(s[key].alias("k"), F.try_element_at(F.col("cells"), s["position"] + 1).alias("v"))
            return f

        raw = F.map_from_entries(F.filter(F.transform("spec", entry("raw")), lambda e: e["v"].isNotNull()))
        coded = F.map_from_entries(F.filter(F.transform(F.filter("spec", lambda s: s["code"].isNotNull()),
                                                        entry("code")), lambda e: e["v"].isNotNull()))
        return rows.select("file_id", "line_no", "measures", raw.alias("raw_values"), coded.alias("values"))

    @cached_property
    def read_pit_summary(self) -> DataFrame:
        return self.bulk_rows.select("file_id", "line_no", F.col("raw_values").alias("values"))

    @cached_property
    def rows(self) -> DataFrame:
        """Derived point measurements of summary and bulk files (null values kept)."""
        bulk = self.bulk_rows.select("file_id", "line_no", F.lit(BULK_DATASET).alias("dataset"), "values",
                                     "measures")
        summ = self.p.named_rows.filter(F.col("dataset") == SUMMARY_DATASET).select(
            "file_id", "line_no", "dataset", "values", "measures")
        r = bulk.unionByName(summ)
        r = r.withColumn("latitude", to_number(get("values", "latitude"))) \
             .withColumn("longitude", to_number(get("values", "longitude")))
        r = zone_column(r, "latitude", "longitude", self.c.zone_index, "zone")
        r = r.withColumn("_dts", missing_to_null(get("values", "datetime")))
        ts = F.to_utc_timestamp(parse_datetime(F.col("_dts")), F.col("zone"))
        r = r.join(self.t.options.select("dataset", "doi", "observer"), "dataset", "left")
        r = r.select("*", F.explode("measures").alias("m"))

        def own_or(code, default):
            """The row's cell where its file has the column, else the dataset's value."""
            return F.when(F.map_contains_key("values", F.lit(code)), missing_to_null(get("values", code))).otherwise(
                F.col(default))

        instrument = F.try_element_at(lit_map(SUMMARY_TYPE_INSTRUMENT), F.col("m.type"))
        return r.select(
            "file_id", "line_no", "dataset", F.col("m.type").alias("type"),
            to_number(F.try_element_at("values", F.col("m.type"))).alias("value"),
            F.col("m.units").alias("units"),
            F.when(F.col("zone").isNotNull(), ts).alias("datetime"),
            "latitude", "longitude",
            instrument.alias("instrument"),
            own_or("doi", "doi").alias("doi"), own_or("observers", "observer").alias("observer"),
            missing_to_null(get("values", "comments")).alias("comments"),
            missing_to_null(get("values", "flags")).alias("flags"),
            F.concat_ws(" ", missing_to_null(get("values", "pit_id")), instrument).alias("observation"),
            missing_to_null(get("values", "campaign")).alias("campaign"),
            missing_to_null(get("values", "pit_id")).alias("pit_id"),
            F.lit(True).alias("derived"),
        )

    @cached_property
    def load_inputs(self) -> DataFrame:
        return self.c.inputs.filter(F.col("dataset").isin(SUMMARY_DATASET, BULK_DATASET))
