"""Point surveys: read, melt, time, place and attribute every point row of the corpus.

Row-level work is one pass: data lines are joined only to small per-file
tables (column positions, header position and time, dataset options), and
every derived column is a projection of that row.  Cells are read where the
file's header places them, so no row is rebuilt under its column names to load it.  Data lines are never
grouped by file, so a single very long transect spreads over many tasks;
per-file results (failures, first-row times) are aggregates with map-side
combining, joined back as per-file tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geo
from ..functions.text import leading_int, missing_to_null, to_number
from ..functions.times import (
    add_clock_micros, add_day_of_year_instant, at_time, parse_date, parse_datetime,
)
from .corpus import Corpus
from .spatial import zone_column
from .sizing import broadcast_if_small, per_file

# Datasets of one-row-per-pit summaries: bulk files have their own reader.
BULK_DATASET = "pit_bulk"
SUMMARY_DATASET = "pit_summary"
SUMMARY_DATASETS = [SUMMARY_DATASET, BULK_DATASET]
# Instrument of a summary measurement when the row names none.
SUMMARY_TYPE_INSTRUMENT = {"depth": "manual", "swe": "manual", "density": "cutter"}
# Probe tool codes of manual depth files.
TOOL_CODES = {"mp": "magnaprobe", "m2": "mesa", "pr": "pit ruler"}
# Ground radar with a frequency column: kept frequencies and the model name.
FREQ_DATASET = "gpr_freq"
KEPT_FREQUENCIES = [800, 1600]
FREQ_MODEL = "Mala %d MHz GPR"

# Columns that place and date a row, and those that describe its measurements.
PLACE_KEYS = ["latitude", "longitude", "easting", "northing", "utm_zone"]
TIME_KEYS = ["datetime", "date", "time", "utcyear", "utcdoy", "utctod"]
ATTRIBUTE_KEYS = ["instrument", "instrument_model", "observers", "campaign", "doi", "name", "pit_id", "comments", "flags",
                  "elevation", "frequency"]

# What rows carry for the checks of their file; it says nothing about a fact.
FILE_CHECKS = ["single_date", "source", "has_unknown", "has_unit_conflict", "unknown_names"]

POINT_FACT_COLUMNS = ["file_id", "line_no", "type", "value", "units", "datetime", "latitude", "longitude",
                      "elevation", "instrument", "instrument_model", "campaign", "doi", "observation"]


def get(map_col, key: str) -> Column:
    """Value of ``key`` in a map column (null when absent)."""
    return F.try_element_at(map_col if isinstance(map_col, Column) else F.col(map_col), F.lit(key))


def lit_map(d: dict) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def add_map_position(df: DataFrame, map_col: str, prefix: str) -> DataFrame:
    """Add ``prefix`` + latitude, longitude, easting, northing, utm_zone from a text map's coordinates."""
    return add_text_position(df, lambda key: get(map_col, key), prefix)


def add_text_position(df: DataFrame, text: Callable[[str], Column], prefix: str) -> DataFrame:
    """The same from any columns: ``text`` gives the one that holds a coordinate."""
    raw = [("_plat", to_number(text("latitude"))), ("_plon", to_number(text("longitude"))),
           ("_pe", to_number(text("easting"))), ("_pn", to_number(text("northing"))),
           ("_pz", leading_int(text("utm_zone")))]
    for name, expr in raw:
        df = df.withColumn(name, expr)
    df = geo.add_position(df, "_plat", "_plon", "_pe", "_pn", "_pz", prefix=prefix)
    return df.drop(*[n for n, _ in raw])


def clock_or_midnight(text: str, clock: str) -> Column:
    """The time of day; midnight where none is given, null where the given text is no time."""
    return F.when(F.col(text).isNull(), F.lit(0)).otherwise(F.col(clock))


def add_map_time(df: DataFrame, map_col: str, out_ts: str, out_has: str) -> DataFrame:
    """Add a naive local timestamp (and whether it has a time) from a map's date-time, or date plus time."""
    for k in ("datetime", "date", "time"):
        df = df.withColumn("_m_" + k, missing_to_null(get(map_col, k)))
    df = add_clock_micros(df, "_m_time", "_m_clock")
    df = df.withColumn("_m_dt", parse_datetime(F.col("_m_datetime")))
    df = df.withColumn(out_ts, F.coalesce(F.col("_m_dt"), at_time(parse_date(F.col("_m_date")),
                                                                 clock_or_midnight("_m_time", "_m_clock"))))
    df = df.withColumn(out_has, F.col("_m_dt").isNotNull() | F.col("_m_clock").isNotNull())
    return df.drop("_m_datetime", "_m_date", "_m_time", "_m_clock", "_m_dt")


def cell_text(position: Column, key: str | Column) -> Column:
    """The text of a row's cell: trimmed, and without any blanks where it holds flags."""
    text = F.try_element_at(F.col("cells"), position)
    if isinstance(key, str):
        return F.replace(text, F.lit(" "), F.lit("")) if key == "flags" else F.trim(text)
    return F.when(key == "flags", F.replace(text, F.lit(" "), F.lit(""))).otherwise(F.trim(text))


class Points:
    """Point-file jobs over one corpus."""

    def __init__(self, corpus: Corpus):
        self.c = corpus
        self.t = corpus.t

    # ------------------------------------------------------------- per file
    @cached_property
    def file_info(self) -> DataFrame:
        """One row per point file: where its cells are, measured codes, header place and time, options, faults."""
        cols = self.c.columns.filter(F.col("scope") == "point")
        key = F.when(
            F.col("code").isNotNull(),
            F.concat(F.col("code"),
                     F.when(F.col("sample").isNotNull(), F.concat(F.lit("_"), F.col("sample"))).otherwise(F.lit(""))),
        ).otherwise(F.col("name"))
        kept = cols.filter(~F.col("ignore")).withColumn("key", key)
        first_pos = kept.groupBy("file_id", "key").agg(
            F.min("position").alias("pos"),
            F.max(F.col("code").isNotNull()).alias("coded"),
            F.countDistinct(F.when(F.col("sample").isNull(), F.col("units"))).alias("n_units"),
        )
        measured = broadcast_if_small(
            self.t.aliases.filter((F.col("scope") == "point") & F.col("units").isNotNull())
            .select(F.col("code").alias("key"), F.col("units").alias("default_units")).distinct()
        )
        keyed = first_pos.join(measured, "key", "left")
        per_file = keyed.groupBy("file_id").agg(
            F.array_sort(F.collect_list(F.struct("pos", "key"))).alias("spec"),
            F.struct(*[F.max(F.when(F.col("key") == k, F.col("pos") + 1)).alias(k)
                       for k in PLACE_KEYS + TIME_KEYS + ATTRIBUTE_KEYS]).alias("at"),
            F.collect_set(F.when(F.col("coded"), F.col("key"))).alias("coded_keys"),
            F.array_sort(F.collect_list(F.when(
                F.col("default_units").isNotNull(),
                F.struct(F.col("key").alias("type"), F.col("default_units").alias("units"),
                         (F.col("pos") + 1).alias("at"))))).alias("measures"),
            F.max((F.col("n_units") > 1).cast("int")).alias("unit_conflict"),
        )
        faults = cols.groupBy("file_id").agg(
            F.array_join(F.array_sort(F.collect_set(F.when(F.col("code").isNull(), F.col("name")))), ", ")
            .alias("unknown_names"))
        hdr = add_map_position(self.c.header_wide, "header", "h_")
        hdr = add_map_time(hdr, "header", "h_ts", "h_has_time")
        hdr = hdr.select(
            "file_id", *["h_" + k for k in geo.POSITION_FIELDS], "h_ts", "h_has_time",
            missing_to_null(get("header", "campaign")).alias("h_campaign"),
        )
        files = self.c.csv_files.select("file_id", "path", "dataset").join(
            broadcast_if_small(self.t.options.select(
                "dataset", "input_zone", "single_date", F.col("instrument").alias("o_instrument"),
                F.col("doi").alias("o_doi"), F.col("observer").alias("o_observer"),
                F.col("campaign").alias("o_campaign"))), "dataset", "left")
        return self.c.per_file("point_files", (
            per_file.join(faults, "file_id", "left").join(hdr, "file_id", "left").join(files, "file_id", "left")
            .withColumn("has_unknown", F.coalesce(F.col("unknown_names") != "", F.lit(False)))
            .withColumn("has_unit_conflict", F.coalesce(F.col("unit_conflict") == 1, F.lit(False)))
            .drop("unit_conflict")
        ))

    # ----------------------------------------------------------------- rows
    @property
    def _data(self) -> DataFrame:
        return self.c.data_lines.filter((F.col("sink") == "points") & (F.col("dataset") != BULK_DATASET))

    @cached_property
    def named_rows(self) -> DataFrame:
        """Every point data row with its cells under their canonical column names, for those who want them all."""
        spec = self.file_info.select("file_id", "spec", "coded_keys", "measures")
        rows = self._data.select("file_id", "line_no", "dataset", "cells").join(per_file(spec), "file_id")
        entries = F.filter(
            F.transform("spec", lambda s: F.struct(s["key"].alias("k"), cell_text(s["pos"] + 1, s["key"]).alias("v"))),
            lambda e: e["v"].isNotNull())
        return rows.select("file_id", "line_no", "dataset", F.map_from_entries(entries).alias("values"), "coded_keys",
                           F.transform("measures", lambda m: F.struct(m["type"].alias("type"), m["units"].alias("units"))).alias("measures"))

    @cached_property
    def rows(self) -> DataFrame:
        """Every point data row with its cells, position and instant, and what is known of its file (one pass).

        Each step copies every column that it passes on. So a row's own place and time are read first,
        then it meets the place and time of its file, and what else is known of the file comes last.
        """
        places = self.file_info.select("file_id", F.struct(*[F.col("at")[k].alias(k) for k in PLACE_KEYS + TIME_KEYS]).alias("at"))
        rows = self._data.select("file_id", "line_no", "cells").join(per_file(places), "file_id")
        rows = rows.select("file_id", "line_no", "cells", *[
            cell_text(F.col("at")[k], k).alias("_t_" + k) for k in PLACE_KEYS + TIME_KEYS])
        rows = add_text_position(rows, lambda key: F.col("_t_" + key), "r_")
        for k in TIME_KEYS:
            rows = rows.withColumn("_s_" + k, missing_to_null("_t_" + k))
        rows = add_clock_micros(rows, "_s_time", "_clock")
        rows = add_day_of_year_instant(rows, "_s_utcyear", "_s_utcdoy", "_s_utctod", "_utc")
        rows = rows.withColumn("_dt", parse_datetime(F.col("_s_datetime"))) \
            .withColumn("_dd", at_time(parse_date(F.col("_s_date")), clock_or_midnight("_s_time", "_clock"))) \
            .withColumn("_dd_time", F.col("_clock").isNotNull())
        rows = rows.select("file_id", "line_no", "cells", *["r_" + k for k in geo.POSITION_FIELDS],
                           "_utc", "_dt", "_dd", "_dd_time")
        header = ["dataset", "input_zone", "h_ts", "h_has_time", *["h_" + k for k in geo.POSITION_FIELDS]]
        rows = rows.join(per_file(self.file_info.select("file_id", *header)), "file_id")

        # Place: the row's own coordinates, else the header's.
        use_row = F.col("r_latitude").isNotNull()
        use_hdr = ~use_row & F.col("h_latitude").isNotNull()
        for k in geo.POSITION_FIELDS:
            rows = rows.withColumn(k, F.when(use_row, F.col("r_" + k)).when(use_hdr, F.col("h_" + k)))
        rows = rows.withColumn("source", F.when(use_row, "row").when(use_hdr, "header"))
        rows = rows.withColumn("epsg", geo.epsg_of_zone(F.col("utm_zone")))

        # Time zone: the dataset's, or for pit summaries the zone polygon holding the row.
        summary = F.col("dataset") == SUMMARY_DATASET
        rows = rows.withColumn("_zlat", F.when(summary, F.col("latitude"))) \
            .withColumn("_zlon", F.when(summary, F.col("longitude")))
        rows = zone_column(rows, "_zlat", "_zlon", self.c.zone_index, "row_zone").drop("_zlat", "_zlon")
        zone = F.when(F.col("dataset") == SUMMARY_DATASET, F.col("row_zone")).otherwise(F.col("input_zone"))

        rows = rows.withColumn("_zone", zone)
        rows = rows.withColumn("_zone", F.when(F.upper("_zone") == "MST", F.lit("-07:00")).otherwise(F.col("_zone")))
        local = F.coalesce(F.col("_dt"), F.col("_dd"))
        ts = F.coalesce(
            F.to_utc_timestamp(local, F.col("_zone")),
            F.col("_utc"),
            F.to_utc_timestamp(F.col("h_ts"), F.col("_zone")),
        )
        has_time = (
            F.when(F.col("_dt").isNotNull(), True)
            .when(F.col("_dd").isNotNull(), F.col("_dd_time"))
            .when(F.col("_utc").isNotNull(), True)
            .when(F.col("h_ts").isNotNull(), F.col("h_has_time"))
        )
        rows = rows.withColumn("datetime", ts).withColumn("has_time", F.coalesce(has_time, F.lit(False)))
        rows = rows.select("file_id", "line_no", "cells", "latitude", "longitude", "easting", "northing", "utm_zone",
                           "epsg", "source", "datetime", "has_time")
        about = self.file_info.select(
            "file_id", "path", "dataset", "single_date", "at", "measures", "o_instrument", "o_doi", "o_observer",
            "o_campaign", "h_campaign", "has_unknown", "has_unit_conflict", "unknown_names")
        return rows.join(per_file(about), "file_id")

    @cached_property
    def read_points(self) -> DataFrame:
        return self.named_rows.select("file_id", "line_no", "values")

    @cached_property
    def resolve_location(self) -> DataFrame:
        return self.rows.select("file_id", "line_no", "latitude", "longitude", "easting", "northing",
                                "utm_zone", "epsg", "source")

    @cached_property
    def normalize_timestamps(self) -> DataFrame:
        return self.rows.select("file_id", "line_no", "datetime", "has_time",
                                F.to_date("datetime").alias("date"))

    @cached_property
    def single_date_fill(self) -> DataFrame:
        """Rows of single-date files with the first data row's instant."""
        single = self.rows.filter(F.col("single_date")).select("file_id", "line_no", "datetime")
        first = single.groupBy("file_id").agg(F.min_by("datetime", "line_no").alias("first_ts"))
        return single.join(first, "file_id").select("file_id", "line_no", F.col("first_ts").alias("datetime"))

    # ----------------------------------------------------------------- melt
    @cached_property
    def melted(self) -> DataFrame:
        """One row per point row and measured code, with every attribute of the fact."""
        def own(code):
            return missing_to_null(cell_text(F.col("at")[code], code))

        def field(code, fallback):
            return F.when(F.col("at")[code].isNotNull(), own(code)).otherwise(missing_to_null(fallback))

        # What all measures of a row share is worked out before the row is repeated for each of them.
        r = self.rows.withColumns({
            "frequency": cell_text(F.col("at")["frequency"], "frequency").try_cast("double").try_cast("int"),
            "raw_instrument": field("instrument", F.col("o_instrument")),
            "raw_model": field("instrument_model", F.lit(None).cast("string")),
            "doi": field("doi", F.col("o_doi")),
            "observer": field("observers", F.col("o_observer")),
            "campaign": field("campaign", F.coalesce("o_campaign", "h_campaign")),
            "row_name": own("name"),
            "pit_id": own("pit_id"),
            "comments": own("comments"),
            "flags": own("flags"),
            "elevation": to_number(cell_text(F.col("at")["elevation"], "elevation")),
            "measured": F.transform("measures", lambda m: F.struct(
                m["type"].alias("type"), m["units"].alias("units"), cell_text(m["at"], m["type"]).alias("text"))),
        }).drop("cells", "at", "measures")
        m = r.select("*", F.explode("measured").alias("m")).drop("measured")
        m = m.withColumn("type", F.col("m.type")).withColumn("units", F.col("m.units"))
        m = m.withColumn("value", to_number(F.col("m.text"))).drop("m")

        raw_instr = F.col("raw_instrument")
        instr = F.coalesce(F.try_element_at(lit_map(TOOL_CODES), F.lower(raw_instr)), raw_instr)
        instr = F.when(instr.isNull() & F.col("dataset").isin(SUMMARY_DATASETS),
                       F.try_element_at(lit_map(SUMMARY_TYPE_INSTRUMENT), F.col("type"))).otherwise(instr)
        model = F.when(F.col("dataset") == FREQ_DATASET, F.format_string(FREQ_MODEL, F.col("frequency"))).otherwise(
            F.col("raw_model"))
        m = (
            m.withColumn("instrument", instr)
            .withColumn("instrument_model", model)
            .withColumn("obs_name", F.coalesce("row_name", "pit_id"))
            .withColumn("observation", F.concat_ws(" ", F.col("obs_name"), F.col("instrument"),
                                                   F.col("instrument_model")))
            .drop("raw_instrument", "raw_model", "row_name")
        )
        return m

    @cached_property
    def melt_points(self) -> DataFrame:
        """One row per point row and measured code, with the row's other known cells as context."""
        measured = F.transform("measures", lambda m: m["type"])
        context = F.transform_values(
            F.map_filter("values", lambda k, v: F.array_contains("coded_keys", k) & ~F.array_contains(measured, k)),
            lambda k, v: missing_to_null(v),
        )
        r = self.named_rows.withColumn("context", context).select("*", F.explode("measures").alias("m"))
        return r.select("file_id", "line_no", F.col("m.type").alias("type"),
                        to_number(F.try_element_at("values", F.col("m.type"))).alias("value"),
                        F.col("m.units").alias("units"), "context")

    @cached_property
    def split_by_frequency(self) -> DataFrame:
        """Radar rows at kept frequencies, depth in cm, with the radar model."""
        m = self.melted.filter((F.col("dataset") == FREQ_DATASET) & F.col("frequency").isin(KEPT_FREQUENCIES))
        return m.select(
            "file_id", "line_no", "type",
            F.when(F.col("type") == "depth", F.col("value") * 100).otherwise(F.col("value")).alias("value"),
            "frequency", "instrument_model",
        )

    @cached_property
    def resolve_attributes(self) -> DataFrame:
        return self.melted.select("file_id", "line_no", "type", "instrument", "instrument_model", "doi",
                                  "observer", "campaign")

    @cached_property
    def load_inputs(self) -> DataFrame:
        """Selected point files the point loader reads (summaries have their own loader)."""
        return self.c.inputs.filter((F.col("sink") == "points") & ~F.col("dataset").isin(SUMMARY_DATASETS))

    @cached_property
    def point_rows(self) -> DataFrame:
        """Melted rows as loaded: frequency rows split and converted (before the failure checks)."""
        m = self.melted
        is_freq = F.col("dataset") == FREQ_DATASET
        m = m.filter(~is_freq | F.col("frequency").isin(KEPT_FREQUENCIES))
        m = m.withColumn("value", F.when(is_freq & (F.col("type") == "depth"), F.col("value") * 100)
                         .otherwise(F.col("value")))
        return m.select(
            "file_id", "line_no", "path", "dataset", "single_date", "type", "value", "units", "datetime",
            "latitude", "longitude", "easting", "northing", "utm_zone", "source", "elevation",
            "instrument", "instrument_model", "campaign", "doi", "observer", "obs_name", "pit_id",
            "comments", "flags", "observation", "has_unknown", "has_unit_conflict", "unknown_names",
        )


def file_outcomes(rows: DataFrame) -> DataFrame:
    """Per file of staged point rows: first-row instant (single-date files) and failure reason."""
    per_file = rows.groupBy("file_id").agg(
        F.min_by("datetime", "line_no").alias("first_ts"),
        F.max(F.col("source").isNull().cast("int")).alias("no_position"),
        F.max(F.col("datetime").isNull().cast("int")).alias("bad_time"),
        F.first("has_unknown").alias("has_unknown"),
        F.first("has_unit_conflict").alias("has_unit_conflict"),
        F.first("unknown_names").alias("unknown_names"),
        F.first("single_date").alias("single_date"),
    )
    bad_time = F.when(F.coalesce("single_date", F.lit(False)), F.col("first_ts").isNull()).otherwise(
        F.col("bad_time") == 1)
    reason = F.concat_ws(
        "; ",
        F.when(F.col("has_unknown"), F.concat(F.lit("unknown columns: "), F.col("unknown_names"))),
        F.when(F.col("has_unit_conflict"), F.lit("a measurement has two units")),
        F.when(F.col("no_position") == 1, F.lit("a row has no position")),
        F.when(bad_time, F.lit("a row time does not parse")),
    )
    return per_file.select("file_id", "single_date", "first_ts", F.when(reason != "", reason).alias("reason"))


def file_status(inputs: DataFrame, file_info: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``file_id, path, dataset, reason`` of every selected point file; reason is null where it loads.

    A file without data rows loads nothing, and fails only for what its column line shows.
    """
    columns = file_info.select("file_id", "has_unknown", "has_unit_conflict", "unknown_names")
    reason = (
        F.when(F.col("has_unknown").isNull(), "no column line")
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("has_unknown"), F.concat(F.lit("unknown columns: "), F.col("unknown_names")))
        .when(F.col("has_unit_conflict"), "a measurement has two units")
    )
    return inputs.join(columns, "file_id", "left").join(outcomes.select("file_id", "reason"), "file_id", "left").select(
        "file_id", "path", "dataset", reason.alias("reason"))


def finalize_points(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Facts of files that load, single-date files taking their first row's instant, without what only the checks need."""
    ok = outcomes.filter(F.col("reason").isNull()).select("file_id", "first_ts")
    f = rows.join(per_file(ok), "file_id")
    return f.withColumn("datetime", F.when(F.coalesce("single_date", F.lit(False)), F.col("first_ts"))
                        .otherwise(F.col("datetime"))).drop("first_ts", *FILE_CHECKS)


def build_observations(facts: DataFrame) -> DataFrame:
    """Named observations: groups of point facts by name, instrument, model, UTC date and DOI."""
    g = facts.withColumn("date", F.to_date("datetime"))
    return g.groupBy("obs_name", "instrument", "instrument_model", "date", "doi").agg(
        F.first("observation").alias("name"),
        F.coalesce(F.min("observer"), F.lit("unknown")).alias("observer"),
        F.min("campaign").alias("campaign"),
        F.coalesce(F.min("comments"), F.min("flags")).alias("description"),
        F.count(F.lit(1)).alias("n_points"),
    ).select("name", "date", "doi", "instrument", "instrument_model", "observer", "campaign",
             "description", "n_points")
