"""The file corpus as tables: listing, input selection, line layout, columns and headers.

Every CSV file arrives as rows of ``file_lines``.  The layout job labels
each line as metadata, column header or data for all files at once; the
column and header jobs then read the labelled lines.  Work that depends on
line order is done with a blocked prefix scan (per file and block of
``BLOCK`` lines) so that a single very long file never lands in one task.
"""

from __future__ import annotations

import copy
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_line, csv_fields, header_units, standardize, without_quotes
from ..session import uncoalesced_shuffles
from ..sources.tables import Tables
from .sizing import broadcast_if_small, per_file
from .spatial import zone_cells

# Lines per block of the prefix scan; bounds the rows one window task sorts.
BLOCK = 4096

# Fixed line positions of two file families whose column line is not marked:
# penetrometer files carry it unmarked on line 7, bulk pit files on line 33
# with a units line after it.
SMP_HEADER_LINE = 7
BULK_HEADER_LINE = 33
BULK_UNITS_LINE = 34

# Pit-profile file kinds and the instrument each implies.
PIT_DATASETS = ["iop_pits", "alaska_pits", "ts_pits"]
PIT_KIND_INSTRUMENT = {
    "density": "Density Cutter",
    "temperature": "Thermometer",
    "lwc": "A2 Sensor",
    "stratigraphy": "Manual",
}

# Radar scene prefixes: campaign and the UTM EPSG code scenes are warped to.
RADAR_PREFIXES = [
    ("grmesa_", "Grand Mesa", 26912),
    ("lowman_", "idaho", 26911),
    ("silver_", "idaho", 26911),
]

# Lidar raster types measured in metres; all other types have unknown units.
LIDAR_METRE_TYPES = ["dem", "depth", "swe", "canopy_height"]


def _lower_name_ends(name_col, suffix: str):
    return F.lower(name_col).endswith(suffix)


def file_manifest(t: Tables, ext: str = "csv", pattern: str = "") -> DataFrame:
    """Listed files whose name ends in '.ext' and contains ``pattern`` (both case-sensitive)."""
    f = t.files
    keep = F.col("name").endswith("." + ext) & (F.instr("name", pattern) > 0 if pattern else F.lit(True))
    return f.filter(keep).select(
        "file_id", "path", "name", F.substring_index("name", ".", -1).alias("extension"),
        "dataset", F.col("modified_at").alias("file_date"),
    )


def select_inputs(t: Tables) -> DataFrame:
    """Files each dataset loads: its listed files minus excluded products, once each."""
    opts = broadcast_if_small(t.options.select("dataset", "sink", "exclude"))
    f = t.files.join(opts, "dataset", "inner")
    excluded = F.exists(F.coalesce("exclude", F.array().cast("array<string>")),
                        lambda part: F.instr(F.col("name"), part) > 0)
    text_sink = F.col("sink").isin("points", "layers")
    keep = ~excluded & (~text_sink | _lower_name_ends(F.col("name"), ".csv"))
    return f.filter(keep).select("file_id", "path", "dataset", "sink")


def filename_attributes(t: Tables) -> DataFrame:
    """Site id, pit instrument, penetrometer id and radar campaign/EPSG from file names."""
    name = F.col("name")
    tokens = F.split(name, "_")
    n = F.size(tokens)
    site = F.regexp_extract(name, r"^FS_TS_SP_\d{8}_\d{4}_(.+?)_data_", 1)
    kind = F.lower(F.try_element_at(tokens, F.lit(-2)))
    kind_map = F.create_map(*[x for k, v in PIT_KIND_INSTRUMENT.items() for x in (F.lit(k), F.lit(v))])
    instrument = F.when(
        F.col("dataset").isin(PIT_DATASETS),
        F.coalesce(F.try_element_at(kind_map, kind), F.lit("")),
    )
    third = F.try_element_at(tokens, F.lit(-3))
    smp_id = F.when(
        (F.col("dataset") == "smp") & (n >= 3),
        F.concat(F.try_element_at(tokens, F.lit(-2)), F.lit("-"), F.substring(third, -5, 5)),
    )
    campaign = F.lit(None).cast("string")
    epsg = F.lit(None).cast("int")
    for prefix, camp, code in reversed(RADAR_PREFIXES):
        campaign = F.when(name.startswith(prefix), F.lit(camp)).otherwise(campaign)
        epsg = F.when(name.startswith(prefix), F.lit(code)).otherwise(epsg)
    return t.files.select(
        "file_id",
        F.when(site != "", site).alias("site_id"),
        instrument.alias("instrument"),
        smp_id.alias("smp_id"),
        campaign.alias("radar_campaign"),
        epsg.alias("epsg"),
    )


def pair_rasters(t: Tables) -> DataFrame:
    """Match each '.grd' grid to the annotation whose stem prefixes its name (longest stem)."""
    grids = t.files.filter(F.col("name").endswith(".grd")).select(
        "file_id", "name", F.element_at(F.split("name", r"\."), -2).alias("product"))
    anns = t.files.filter(F.col("name").endswith(".ann")).select(
        F.col("file_id").alias("annotation_id"),
        F.expr("substring(name, 1, length(name) - 4)").alias("stem"),
    )
    # Every prefix of a grid name is a candidate stem: an exact equi-join,
    # bounded by name length, instead of a theta join on startswith.
    prefixes = grids.select(
        "file_id", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("k"), "name"
    ).select("file_id", "k", F.expr("substring(name, 1, k)").alias("stem"))
    matched = prefixes.join(anns, "stem").groupBy("file_id").agg(
        F.max_by("annotation_id", "k").alias("annotation_id"))
    return grids.join(matched, "file_id", "left").select("file_id", "annotation_id", "product")


def lidar_catalog(t: Tables) -> DataFrame:
    """Type, date and units of listed lidar rasters, read from their names."""
    f = t.files.filter(F.col("dataset") == "lidar")
    m = r"^ALS_([^_]+)_([^_]+)_(.+)_([^_]+)_3m\.tif$"
    token = F.regexp_extract("name", m, 2)
    typ = F.regexp_extract("name", m, 3)
    date = F.when(token.rlike(r"^\d{8}$"), F.try_to_date(token, "yyyyMMdd"))
    return f.select(
        "file_id",
        F.when(typ != "", typ).alias("type"),
        date.alias("date"),
        F.when(typ.isin(LIDAR_METRE_TYPES), "meters").otherwise("unknown").alias("units"),
        date.isNull().alias("error"),
    )


class Corpus:
    """Derived tables of one corpus: the line layout, columns and headers.

    Each property builds a lazy DataFrame once; nothing is computed until a
    job consumes it.
    """

    def __init__(self, tables: Tables):
        self.t = tables
        self.spark = tables.spark

    def per_file(self, name: str, table: DataFrame) -> DataFrame:
        """A per-file table that several jobs join; a staged corpus writes it once."""
        return table

    def only(self, files: DataFrame) -> "Corpus":
        """The same corpus with the data lines of the given files alone; per-file tables are shared."""
        part = copy.copy(self)
        part.data_lines = self.data_lines.join(per_file(files.select("file_id")), "file_id", "left_semi")
        return part

    # ----------------------------------------------------------------- files
    @cached_property
    def csv_files(self) -> DataFrame:
        """Listed '.csv' files (any case) with their dataset and sink."""
        opts = broadcast_if_small(self.t.options.select("dataset", "sink"))
        return (
            self.t.files.filter(_lower_name_ends(F.col("name"), ".csv"))
            .join(opts, "dataset", "left")
            .select("file_id", "path", "name", "dataset", "sink")
        )

    @cached_property
    def zone_index(self) -> DataFrame:
        """The time-zone polygons by grid cell."""
        return self.per_file("zone_index", zone_cells(self.t.zones))

    @cached_property
    def inputs(self) -> DataFrame:
        return select_inputs(self.t)

    @property
    def cleaned_lines(self) -> DataFrame:
        """Distinct lines of listed CSV files without byte-order marks and carriage returns."""
        return self._lines.select("file_id", "line_no", "text")

    # ---------------------------------------------------------------- layout
    @cached_property
    def _lines(self) -> DataFrame:
        """Distinct lines of listed CSV files, cleaned, with their quote parity before them."""
        raw = self.t.lines().join(per_file(self.csv_files.select("file_id")), "file_id", "left_semi")
        blocked = raw.withColumn("block", F.floor((F.col("line_no") - 1) / BLOCK).cast("int"))
        # One shuffle by (file, block): it serves the copy removal and the scan below.
        dedup = (
            blocked.repartition("file_id", "block")
            .groupBy("file_id", "block", "line_no")
            .agg(F.first("text").alias("text"))
            .withColumn("text", clean_line("text"))
        )
        odd = ((F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))) % 2).cast("int")
        dedup = dedup.withColumn("odd", odd)
        w_in = Window.partitionBy("file_id", "block").orderBy("line_no").rowsBetween(
            Window.unboundedPreceding, -1)
        dedup = dedup.withColumn("odd_in_block", F.coalesce(F.sum("odd").over(w_in), F.lit(0)))
        # The blocks' own parities need no text: only the few lines that open or close a quote are looked at twice.
        quoting = blocked.filter(odd == 1).select("file_id", "block", "line_no").distinct()
        blocks = blocked.select("file_id", "block", F.lit(0).alias("odd")).unionByName(
            quoting.select("file_id", "block", F.lit(1).alias("odd"))).groupBy("file_id", "block").agg(
            F.sum("odd").alias("odd_block"))
        w_blk = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        blocks = blocks.withColumn("odd_before_block", F.coalesce(F.sum("odd_block").over(w_blk), F.lit(0)))
        out = dedup.join(blocks.select("file_id", "block", "odd_before_block"), ["file_id", "block"])
        parity = (F.col("odd_before_block") + F.col("odd_in_block")) % 2
        return out.select(
            "file_id", "line_no", "text",
            F.col("text").startswith("#").alias("is_hash"),
            (parity == 1).alias("open_quote"),
        )

    @cached_property
    def layout(self) -> DataFrame:
        """Per file: the column-name line, the first plain line, and the number of data lines."""
        lines = self._lines
        plain_closed = ~F.col("is_hash") & ~F.col("open_quote")
        first = lines.groupBy("file_id").agg(
            F.min(F.when(plain_closed, F.col("line_no"))).alias("first_plain"),
            F.max(F.when(F.col("is_hash"), F.col("line_no"))).alias("last_hash"),
        )
        files = self.csv_files.join(first, "file_id", "left")
        hashes = lines.filter("is_hash").select("file_id", "line_no", "text")
        # Last '#' line before the first plain line, and the first field of the last '#' line.
        before = hashes.join(files.select("file_id", "first_plain"), "file_id").filter(
            F.col("line_no") < F.col("first_plain")
        ).groupBy("file_id").agg(F.max("line_no").alias("hash_before_plain"))
        last_text = hashes.join(files.select("file_id", "last_hash"), "file_id").filter(
            F.col("line_no") == F.col("last_hash")
        ).select("file_id", F.col("text").alias("last_hash_text"))
        depth_aliases = broadcast_if_small(
            self.t.aliases.filter((F.col("scope") == "profile") & (F.col("code") == "depth"))
            .select(F.col("alias").alias("first_name"), F.lit(True).alias("first_is_depth"))
        )
        last_text = last_text.withColumn(
            "first_name",
            standardize(F.element_at(csv_fields(F.regexp_replace("last_hash_text", "#", "")), 1)),
        ).join(depth_aliases, "first_name", "left")
        files = files.join(before, "file_id", "left").join(
            last_text.select("file_id", "first_is_depth"), "file_id", "left")
        header = (
            F.when(F.col("dataset") == "smp", F.lit(SMP_HEADER_LINE))
            .when(F.col("dataset") == "pit_bulk", F.lit(BULK_HEADER_LINE))
            .when(F.col("first_plain") == 1, F.lit(1))
            .when(F.col("first_plain").isNotNull(), F.col("hash_before_plain"))
            .when(F.coalesce("first_is_depth", F.lit(False)), F.col("last_hash"))
        )
        return files.select(
            "file_id", "path", "name", "dataset", "sink", "first_plain",
            header.cast("int").alias("header_line"),
        )

    @cached_property
    def labelled(self) -> DataFrame:
        """Every distinct line of every listed CSV file with its kind."""
        lay = self.layout.select("file_id", "dataset", "sink", "first_plain", "header_line")
        lines = self._lines.join(per_file(lay), "file_id")
        ln = F.col("line_no")
        kind = (
            F.when(ln == F.col("header_line"), "header")
            .when(F.col("is_hash"), "meta")
            .when((F.col("dataset") == "pit_bulk") & (ln <= BULK_UNITS_LINE), "meta")
            .when(F.col("first_plain").isNull() | (ln < F.col("first_plain")), "meta")
            .otherwise("data")
        )
        return lines.select("file_id", "line_no", "text", "dataset", "sink", kind.alias("kind"))

    # --------------------------------------------------------------- columns
    def _scope(self):
        return F.when(F.col("sink") == "points", "point").when(F.col("sink") == "layers", "profile")

    @cached_property
    def columns(self) -> DataFrame:
        """Every raw column name of every file mapped to code, units and replicate letter."""
        is_header = F.col("kind") == "header"
        hdr = self.labelled.filter(is_header).select(
            "file_id", "dataset", self._scope().alias("scope"),
            # The condition again: Spark may split a line into fields before it filters by kind.
            F.when(is_header, csv_fields(F.regexp_replace("text", "[#\ufeff\r]", ""))).alias("fields"),
        )
        cols = hdr.select("file_id", "dataset", "scope", F.posexplode("fields").alias("position", "raw"))
        cols = cols.withColumn("name", standardize("raw")).withColumn("units", header_units("raw"))
        al = self.t.aliases.select("scope", F.col("alias"), "code", F.col("ignore"))
        direct = broadcast_if_small(al.select("scope", F.col("alias").alias("name"),
                                       F.col("code").alias("code_d"), F.col("ignore").alias("ignore_d")))
        suffixed = broadcast_if_small(al.select("scope", F.col("alias").alias("stem"),
                                         F.col("code").alias("code_s"), F.col("ignore").alias("ignore_s")))
        sample = F.regexp_extract("name", r"^(.+)_([abc])$", 2)
        cols = cols.withColumn("stem", F.when(sample != "", F.regexp_extract("name", r"^(.+)_([abc])$", 1)))
        cols = cols.withColumn("sample_letter", F.when(sample != "", sample))
        cols = cols.join(direct, ["scope", "name"], "left").join(suffixed, ["scope", "stem"], "left")
        code = F.coalesce("code_d", "code_s")
        return cols.select(
            "file_id", "dataset", "scope",
            F.col("position").cast("int").alias("position"), "raw", "name",
            code.alias("code"), "units",
            F.when(F.col("code_d").isNull() & F.col("code_s").isNotNull(), F.col("sample_letter")).alias("sample"),
            F.coalesce(F.when(F.col("code_d").isNotNull(), F.col("ignore_d")), F.col("ignore_s"),
                       F.lit(False)).alias("ignore"),
        )

    @cached_property
    def point_files(self) -> DataFrame:
        """file_id of files whose header maps a column to latitude or easting."""
        return (
            self.columns.filter((F.col("scope") == "point") & F.col("code").isin("latitude", "easting"))
            .select("file_id").distinct()
        )

    @cached_property
    def split_header_body(self) -> DataFrame:
        pts = self.point_files.withColumn("is_point", F.lit(True))
        return self.labelled.join(pts, "file_id", "left").select(
            "file_id", "line_no", "kind", F.coalesce("is_point", F.lit(False)).alias("is_point"))

    # --------------------------------------------------------------- headers
    @cached_property
    def header_metadata(self) -> DataFrame:
        """One named value per file and header field; the last line giving a name wins."""
        meta = self.labelled.filter(F.col("kind") == "meta").select(
            "file_id", "line_no", "text", F.col("text").startswith("#").alias("starts"))
        w = Window.partitionBy("file_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
        meta = meta.withColumn("group_line", F.max(F.when(F.col("starts"), F.col("line_no"))).over(w))
        meta = meta.withColumn("group_line", F.coalesce("group_line", F.col("line_no")))
        logical = meta.groupBy("file_id", "group_line").agg(
            F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
        text = F.array_join(F.transform("parts", lambda p: p["text"]), " ")
        logical = logical.select(
            "file_id", F.col("group_line").alias("line_no"),
            F.regexp_replace(text, "^#", "").alias("body"),
        )
        pos = F.least(
            F.when(F.instr("body", ",") > 0, F.instr("body", ",")),
            F.when(F.instr("body", ":") > 0, F.instr("body", ":")),
        )
        key = F.when(pos.isNotNull(), F.expr("substring(body, 1, least(nullif(instr(body, ','), 0), nullif(instr(body, ':'), 0)) - 1)")).otherwise(F.col("body"))
        value = F.when(pos.isNotNull(), F.expr("substring(body, least(nullif(instr(body, ','), 0), nullif(instr(body, ':'), 0)) + 1)"))
        kv = logical.select("file_id", "line_no", standardize(key).alias("key"), value.alias("value"))
        kv = kv.filter(F.col("key") != "")
        trimmed = without_quotes(F.trim("value"))
        kv = kv.withColumn("value", F.when(trimmed != "", trimmed))
        codes = broadcast_if_small(self.t.aliases.filter(F.col("scope") == "header").select(
            F.col("alias").alias("key"), "code"))
        kv = kv.join(codes, "key", "left").withColumn("name", F.coalesce("code", "key"))
        best = kv.groupBy("file_id", "name").agg(
            F.max_by(F.struct("value", F.col("code").isNotNull().alias("known"), "line_no"), "line_no").alias("w"))
        return best.select("file_id", "name", F.col("w.known").alias("known"),
                           F.col("w.value").alias("value"), F.col("w.line_no").alias("line_no"))

    @cached_property
    def header_wide(self) -> DataFrame:
        """One row per file with a map from header name to value."""
        return self.header_metadata.groupBy("file_id").agg(
            F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("header"))

    # ------------------------------------------------------------------ data
    @cached_property
    def data_lines(self) -> DataFrame:
        """Data lines with their CSV cells (copies removed)."""
        return self.labelled.filter(F.col("kind") == "data").select(
            "file_id", "line_no", "dataset", "sink", csv_fields("text").alias("cells"))

    def unknown_columns_report(self) -> DataFrame:
        """Raw column names the vocabulary does not know, per dataset, for extending it."""
        cols = self.columns.filter(F.col("code").isNull() & F.col("dataset").isNotNull()
                                   & F.col("scope").isNotNull())
        return cols.groupBy("dataset", "name").agg(
            F.countDistinct("file_id").alias("n_files"), F.min("raw").alias("raw_example"))


class StagedCorpus(Corpus):
    """A corpus whose labelled lines, columns and headers are read from written tables.

    Labelling needs a shuffle of every line; writing the result once to the
    shared folder cuts lineage, survives lost executors, and lets every later
    job start from column-pruned Parquet scans.
    """

    def __init__(self, tables: Tables, stage_dir: str, lines_dir: str | None = None):
        super().__init__(tables)
        self.stage_dir = stage_dir
        self.lines_dir = lines_dir or stage_dir

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.stage_dir}/{name}")

    def per_file(self, name: str, table: DataFrame) -> DataFrame:
        path = f"{self.stage_dir}/{name}-{uuid.uuid4().hex[:8]}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    @cached_property
    def _lines(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.lines_dir}/lines")

    @cached_property
    def layout(self) -> DataFrame:
        return self._read("layout")

    @cached_property
    def labelled(self) -> DataFrame:
        return self._read("labelled")

    @cached_property
    def columns(self) -> DataFrame:
        return self._read("columns")

    @cached_property
    def header_metadata(self) -> DataFrame:
        return self._read("header_metadata")

    @cached_property
    def header_wide(self) -> DataFrame:
        return self._read("header_wide")


def stage_corpus(tables: Tables, stage_dir: str, lines_dir: str | None = None) -> StagedCorpus:
    """Label the corpus and write its silver tables under ``stage_dir``.

    ``lines_dir`` names the folder of an earlier staging of the same lines,
    whose cleaned lines are read instead of being made again.
    """
    base = Corpus(tables)
    # Cleaned lines first, then the layout found in them: labelling joins the two as plain scans.
    if lines_dir is None:
        with uncoalesced_shuffles(base.spark):
            base._lines.write.mode("overwrite").parquet(f"{stage_dir}/lines")
    base._lines = base.spark.read.parquet(f"{lines_dir or stage_dir}/lines")
    base.layout.write.mode("overwrite").parquet(f"{stage_dir}/layout")
    base.layout = base.spark.read.parquet(f"{stage_dir}/layout")
    # The labelled lines feed the CPU-heavy cell parsing of every loader, so
    # they keep one file per shuffle partition instead of a few merged ones.
    with uncoalesced_shuffles(base.spark):
        base.labelled.write.mode("overwrite").parquet(f"{stage_dir}/labelled")
    staged = StagedCorpus(tables, stage_dir)
    # Columns and headers are computed from the written lines, not from a second labelling.
    Corpus.columns.func(staged).write.mode("overwrite").parquet(f"{stage_dir}/columns")
    Corpus.header_metadata.func(staged).write.mode("overwrite").parquet(f"{stage_dir}/header_metadata")
    hw = StagedCorpus(tables, stage_dir)
    Corpus.header_wide.func(hw).write.mode("overwrite").parquet(f"{stage_dir}/header_wide")
    return StagedCorpus(tables, stage_dir, lines_dir)
