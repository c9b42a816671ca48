"""Loading the warehouse: facts, dimensions, per-file status and quarantine, as Parquet tables.

Layout under one warehouse folder:

* ``points/`` and ``layers/``: facts partitioned by ``dataset`` and ``type``,
  each fact keyed by its source ``file_id`` and ``line_no``.
* ``sites/``, ``site_observers/``, ``observations/``, ``measurement_types/``,
  ``instruments/``, ``campaigns/``, ``dois/``: dimensions with 64-bit ids
  hashed from their natural keys (equal keys give equal ids in every run).
* ``status/``: one row per selected file (loaded or failed, with a reason),
  written only after the facts; ``quarantine/`` holds the failed files.

Staged row tables are written once and then read back, so each step starts
from a lineage-free scan and a lost executor re-runs one step, not the plan.
A reload replaces the facts of the files it loads (never duplicates them):
the new fact set is computed as a DataFrame and written to a fresh version
folder, never over the folder being read.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.points import (
    POINT_FACT_COLUMNS, Points, build_observations, file_outcomes, file_status, finalize_points,
)
from ..operators.profiles import Profiles, link_site_observers
from ..operators.sizing import per_file
from ..operators.stations import load_station_series
from ..operators.summaries import Summaries
from ..session import new_output_dir
from .context import Context
from .store import get_or_create, hashed_id

STATION_DATASET = "station_series"
LAYER_FACT_COLUMNS = ["file_id", "line_no", "type", "sample", "depth", "bottom_depth", "value", "value_num",
                      "units", "site_name", "comments"]


def instruments_of(facts: DataFrame) -> DataFrame:
    """Distinct instruments and models of facts, each with the first file (by path) that brings it."""
    return facts.filter(F.col("instrument").isNotNull()).groupBy(
        F.col("instrument").alias("name"), F.col("instrument_model").alias("model")).agg(F.min("path").alias("first_file"))


def with_counts(reasons: DataFrame, facts: DataFrame, sink: str) -> DataFrame:
    """The status of each file: loaded or failed (with the reason), and the facts that it gave."""
    counts = facts.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_facts"))
    return reasons.join(counts, "file_id", "left").select(
        "file_id", "path", "dataset", F.lit(sink).alias("sink"),
        F.when(F.col("reason").isNull(), "loaded").otherwise("failed").alias("status"),
        "reason", F.coalesce("n_facts", F.lit(0)).cast("long").alias("n_facts"))


class Warehouse:
    """One warehouse folder and the jobs that fill it from a staged corpus."""

    def __init__(self, ctx: Context, root: str | None = None):
        self.ctx = ctx
        self.spark = ctx.spark
        self.root = root or new_output_dir(ctx.spark, "warehouse")
        self._loaded: dict[str, DataFrame] = {}

    @cached_property
    def points(self) -> Points:
        return self.ctx.job("points", lambda c: Points(c.corpus))

    @cached_property
    def profiles(self) -> Profiles:
        return self.ctx.job("profiles", lambda c: Profiles(c.corpus))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        return self._write(df, f"_stage/{name}-{uuid.uuid4().hex[:8]}")

    def upsert(self, dimension: str, rows: DataFrame, key: list[str]) -> DataFrame:
        """Add the keys that a dimension lacks; all loads share one table per dimension. Returns the rows added."""
        return get_or_create(rows, self.path(dimension), key, self.path("_stage/dimensions"))

    def upsert_types_and_instruments(self, facts: DataFrame, derived: bool = False) -> DataFrame:
        """Look up or add the measurement types and instruments of new facts; returns the instruments added."""
        types = facts.select(F.col("type").alias("name"), "units", F.lit(derived).alias("derived")).distinct()
        self.upsert("measurement_types", types, ["name", "units", "derived"])
        return self.upsert("instruments", instruments_of(facts), ["name", "model"])

    def upsert_names(self, dimension: str, names: DataFrame, column: str) -> None:
        """Look up or add the distinct values of a column in a dimension of names."""
        self.upsert(dimension, names.select(F.col(column).alias("name")).filter("name is not null").distinct(), ["name"])

    # --------------------------------------------------------------- points
    def load_points(self) -> DataFrame:
        """Load all point files: facts, observations, dimensions, status and quarantine."""
        if "points" in self._loaded:
            return self._loaded["points"]
        p = self.points
        staged = self._stage(p.point_rows.join(per_file(p.load_inputs.select("file_id")), "file_id", "left_semi"), "point_rows")
        outcomes = self._stage(file_outcomes(staged), "point_outcomes")
        facts = self._write(finalize_points(staged, outcomes), "points", ["dataset", "type"])
        self._write_status(file_status(p.load_inputs, p.file_info, outcomes), facts, "points")
        self._write(build_observations(facts).withColumn("id", hashed_id("name", "date", "doi")), "observations/points")
        self.upsert_types_and_instruments(facts)
        self.upsert_names("campaigns", facts, "campaign")
        self.upsert_names("dois", facts, "doi")
        self._loaded["points"] = facts
        return facts

    def _write_status(self, reasons: DataFrame, facts: DataFrame, sink: str) -> None:
        status = self._write(with_counts(reasons, facts, sink), f"status/{sink}")
        self._write(status.filter(F.col("status") == "failed"), f"quarantine/{sink}")

    def point_facts(self) -> DataFrame:
        return self.load_points().select(*POINT_FACT_COLUMNS)

    # --------------------------------------------------------------- layers
    def load_profiles(self) -> DataFrame:
        """Load all profile files: layers, dimensions, status and quarantine (sites by :meth:`load_sites`)."""
        if "layers" in self._loaded:
            return self._loaded["layers"]
        status = self._stage(self.profiles.load_status, "profile_status")
        loaded = status.filter("reason is null").select("file_id")
        facts = self._write(self.profiles.layer_rows.join(per_file(loaded), "file_id", "left_semi"), "layers", ["dataset", "type"])
        self._write_status(status, facts, "layers")
        self.upsert_types_and_instruments(facts)
        self._loaded["layers"] = facts
        return facts

    def layer_facts(self) -> DataFrame:
        return self.load_profiles().select(*LAYER_FACT_COLUMNS)

    def load_sites(self) -> DataFrame:
        """Sites from all pit headers, their observer bridge, campaigns, observers and DOIs."""
        if "sites" in self._loaded:
            return self._loaded["sites"]
        sites = self._write(self.profiles.merge_site_details, "sites")
        self._write(link_site_observers(sites), "site_observers")
        self.upsert_names("observers", link_site_observers(sites), "observer")
        self.upsert_names("campaigns", sites, "campaign")
        self.upsert_names("dois", sites, "doi")
        self._loaded["sites"] = sites
        return sites

    # ------------------------------------------------------------ summaries
    def load_summaries(self) -> DataFrame:
        """Load pit summary and bulk files as derived points with per-pit observations."""
        if "summaries" in self._loaded:
            return self._loaded["summaries"]
        sm = self.ctx.job("summaries", lambda c: Summaries(self.points))
        inputs = sm.load_inputs
        rows = sm.rows.join(per_file(inputs.select("file_id")), "file_id", "left_semi")
        facts = self._write(rows.join(inputs.select("file_id", "path"), "file_id"), "summary_points",
                            ["dataset", "type"])
        counts = facts.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_facts"))
        status = inputs.join(counts, "file_id", "left").select(
            "file_id", "path", "dataset", F.lit("points").alias("sink"), F.lit("loaded").alias("status"),
            F.lit(None).cast("string").alias("reason"), F.coalesce("n_facts", F.lit(0)).cast("long").alias("n_facts"))
        self._write(status, "status/summaries")
        obs = facts.groupBy("pit_id", "instrument", F.to_date("datetime").alias("date")).agg(
            F.count(F.lit(1)).alias("n_points"), F.min("campaign").alias("campaign"))
        self._write(obs.withColumn("id", hashed_id("pit_id", "instrument", "date")), "observations/summaries")
        self.upsert_types_and_instruments(facts.withColumn("instrument_model", F.lit(None).cast("string")), derived=True)
        self._loaded["summaries"] = facts
        return facts

    def load_stations(self) -> DataFrame:
        """Load weather-station series as points with one observation per station."""
        if "stations" in self._loaded:
            return self._loaded["stations"]
        series = self._write(load_station_series(self.ctx.tables), "station_points", ["type"])
        self._write(series.select("station", "campaign").distinct()
                    .withColumn("id", hashed_id("station")), "observations/stations")
        measured = series.select("type", "units", F.col("type").alias("instrument"), F.lit(None).cast("string").alias(
            "instrument_model"), F.lit(None).cast("string").alias("path"))
        self.upsert_types_and_instruments(measured)
        self._loaded["stations"] = series
        return series

    def status(self) -> DataFrame:
        """One status table for every selected text file (points, summaries and layers)."""
        self.load_points()
        self.load_summaries()
        self.load_profiles()
        return (self.spark.read.parquet(self.path("status/points"))
                .unionByName(self.spark.read.parquet(self.path("status/summaries")))
                .unionByName(self.spark.read.parquet(self.path("status/layers"))))

    def all_points(self) -> DataFrame:
        """Every point fact: survey files, summaries and station series, missing columns null."""
        pts = self.load_points().select(*POINT_FACT_COLUMNS, "dataset", "utm_zone", F.lit(False).alias("derived"))
        summ = self.load_summaries().select("file_id", "line_no", "type", "value", "units", "datetime", "latitude",
                                            "longitude", "instrument", "campaign", "dataset",
                                            F.col("pit_id").alias("observation"), "derived")
        st = self.load_stations().select(
            "type", "value", "units", "datetime", "latitude", "longitude", "elevation", "campaign",
            F.col("station").alias("observation"), F.lit(STATION_DATASET).alias("dataset"),
            F.lit(False).alias("derived"))
        return pts.unionByName(summ, allowMissingColumns=True).unionByName(st, allowMissingColumns=True)


def warehouse(ctx: Context) -> Warehouse:
    """The session's default warehouse over a staged corpus (loaded once, reused by queries)."""
    return ctx.job("warehouse", lambda c: Warehouse(c))
