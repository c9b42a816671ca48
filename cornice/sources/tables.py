"""Fixed-schema readers for the raw input tables.

Raw inputs are read with explicit schemas (never inferred), and rows that are
delivered twice are collapsed on their identity columns, so that every
downstream job sees each file and each line once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "survey_files": "file_id bigint, path string, modified_at timestamp, dataset string, n_bytes bigint",
    "file_lines": "file_id bigint, line_no int, text string",
    "grid_strips": "file_id bigint, row_no int, data binary",
    "station_log": (
        "station string, logged_at string, record bigint, rh_10ft double, bp_kpa_avg double, "
        "airtc_10ft_avg double, wsms_10ft_avg double, winddir_10ft_d1_wvt double, sup_avg double, "
        "sdn_avg double, lupco_avg double, ldnco_avg double, sm_20cm_avg double, tc_20cm_avg double, "
        "panel_temp_avg double"
    ),
    "met_stations": (
        "station string, name string, latitude double, longitude double, elevation double, "
        "utm_zone string, campaign string"
    ),
    "zone_polygons": "zone_name string, ring_lon array<double>, ring_lat array<double>",
    "zone_boundaries": "area_id bigint, zone_name string, ring_lon array<double>, ring_lat array<double>",
    "column_aliases": "scope string, alias string, code string, units string, ignore boolean",
    "dataset_options": (
        "dataset string, sink string, input_zone string, campaign string, instrument string, "
        "doi string, observer string, exclude array<string>, header_sep string, single_date boolean"
    ),
}

# Identity columns of tables that may carry identical repeated rows.
IDENTITY = {
    "survey_files": ["file_id"],
    "file_lines": ["file_id", "line_no"],
    "grid_strips": ["file_id", "row_no"],
    "column_aliases": ["scope", "alias"],
    "zone_boundaries": ["area_id"],
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its fixed schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return df


def layered_vocabulary(standard: DataFrame, caller: DataFrame) -> DataFrame:
    """The vocabulary in which a caller's row replaces the standard one of the same scope and alias, or is added.

    Should the caller give several rows for one alias, the first in order of
    code, units and ignore counts, whatever order they come in.
    """
    columns = standard.columns
    layers = caller.select(*columns, F.lit(0).alias("layer")).unionByName(standard.select(*columns, F.lit(1).alias("layer")))
    chosen = F.min(F.struct("layer", "code", "units", "ignore")).alias("row")
    return layers.groupBy("scope", "alias").agg(chosen).select("scope", "alias", "row.code", "row.units", "row.ignore")


class Tables:
    """The raw tables of one corpus folder, each read once per plan."""

    def __init__(self, spark: SparkSession, source_dir: str, lines: DataFrame | None = None,
                 vocabulary: DataFrame | None = None, listing: DataFrame | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._lines = lines
        self._vocabulary = vocabulary
        self._listing = listing

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @cached_property
    def files(self) -> DataFrame:
        """Distinct listed files (or those given at construction) with their name and extension."""
        listing = self._listing if self._listing is not None else self.raw("survey_files")
        df = listing.dropDuplicates(["file_id"])
        name = F.substring_index("path", "/", -1)
        return df.withColumn("name", name).withColumn(
            "extension",
            F.when(F.instr(name, ".") > 0, F.substring_index(name, ".", -1)),
        )

    @cached_property
    def aliases(self) -> DataFrame:
        """The standard vocabulary, or the caller's rows laid over it."""
        standard = self.raw("column_aliases")
        if self._vocabulary is None:
            return standard.dropDuplicates(["scope", "alias"])
        return layered_vocabulary(standard, self._vocabulary)

    @cached_property
    def options(self) -> DataFrame:
        return self.raw("dataset_options")

    @cached_property
    def zones(self) -> DataFrame:
        return self.raw("zone_polygons")

    @cached_property
    def boundaries(self) -> DataFrame:
        """Detailed time-zone areas with long borders, each area once."""
        return self.raw("zone_boundaries").dropDuplicates(["area_id"])

    @cached_property
    def stations(self) -> DataFrame:
        return self.raw("met_stations")

    def lines(self) -> DataFrame:
        """Raw file lines (or the lines given at construction, e.g. those arrived so far on a stream)."""
        return self._lines if self._lines is not None else self.raw("file_lines")

    def strips(self) -> DataFrame:
        return self.raw("grid_strips")

    def station_log(self) -> DataFrame:
        return self.raw("station_log")
