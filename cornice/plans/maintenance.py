"""Warehouse maintenance: deletes, resumable loads, all-dataset loads and profile exports.

Every job computes its result as a DataFrame and writes it to a folder it
does not read in the same step: partitions are rewritten from a staged copy,
and a resumed load writes facts before status, so a job stopped at any point
can be run again and ends as one uninterrupted run would.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import to_number
from ..operators.corpus import BLOCK
from ..operators.profiles import SMP_DATASET
from ..operators.rasters import Radar, image_bands, image_observations
from ..operators.warping import reproject_rasters
from .store import file_system, hashed_id, rewrite_partitions
from .warehouse import Warehouse

# Penetrometer decimation: one sample kept per block of this many rows.
DECIMATE_EVERY = 100


def _child_names(spark, path: str) -> list[str]:
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


# ------------------------------------------------------ selections, deletes
def fact_filter(types=None, observer=None, date=None, doi=None, utm_zone=None,
                     instrument=..., observer_col="observer", zone_col="utm_zone"):
    """Conjunction of the given filters; for a null field it is null or false, so such a fact is never selected.

    ``instrument`` is one name or a list of them.  ``None`` given explicitly matches facts
    without an instrument; leaving it out applies no instrument filter.  A layer matches
    each observer of its site.
    """
    conds = []
    if types is not None:
        conds.append(F.col("type").isin(list(types)))
    if observer is not None:
        named = F.col(observer_col)
        conds.append(F.array_contains(named, observer) if observer_col == "observers" else named == observer)
    if date is not None:
        conds.append(F.to_date("datetime") == F.lit(date).cast("date"))
    if doi is not None:
        conds.append(F.col("doi") == doi)
    if utm_zone is not None:
        conds.append(F.col(zone_col) == F.lit(utm_zone))
    if instrument is not ...:
        names = [instrument] if isinstance(instrument, str) else instrument
        conds.append(F.col("instrument").isNull() if names is None else F.col("instrument").isin(list(names)))
    pred = F.lit(True)
    for c in conds:
        pred = pred & c
    return pred


def filtered_facts(wh: Warehouse, **filters) -> dict[str, tuple[DataFrame, Column]]:
    """Points and layers (with what filters need of their site), each with the condition of all given filters."""
    sites = wh.load_sites().select("site_name", F.col("utm_zone").alias("site_zone"), "doi", "observers", "datetime")
    return {
        "points": (wh.load_points(), fact_filter(observer_col="observer", **filters)),
        "layers": (wh.load_profiles().join(sites, "site_name", "left"),
                   fact_filter(observer_col="observers", zone_col="site_zone", **filters)),
    }


def matches_by_partition(facts: DataFrame, accepted: Column) -> DataFrame:
    """How many facts each (dataset, type) partition holds that the condition accepts; partitions without any are left out.

    The plain condition lets Spark read only the folders of the types asked for.
    """
    return facts.filter(accepted).groupBy("dataset", "type").agg(F.count(F.lit(1)).alias("n"))


def answer_requests(wh: Warehouse, requests: dict[str, dict]) -> DataFrame:
    """Write the points and layers that each named set of filters selects, and count them by type.

    A request's facts are written under its name; see :func:`fact_filter` for the filters.
    """
    answers = []
    for request, filters in requests.items():
        for table, (facts, accepted) in filtered_facts(wh, **filters).items():
            # The plain condition lets Spark read only the folders of the types asked for.
            found = wh._write(facts.filter(accepted), f"requests/{request}/{table}")
            answers.append(found.groupBy("type").agg(F.count(F.lit(1)).alias("n_facts")).select(
                F.lit(request).alias("request"), F.lit(table).alias("table"), "type", "n_facts"))
    return reduce(DataFrame.unionByName, answers)


def delete_where(wh: Warehouse, dry_run: bool = False, **params) -> DataFrame:
    """Count, then delete, point and layer facts matching all given filters.

    Only the (dataset, type) partitions holding a matched fact are rewritten:
    their kept rows are staged, then written over those partitions with
    dynamic partition overwrite; a partition left empty is removed.
    """
    spark = wh.spark
    rows = []
    for name, (facts, accepted) in filtered_facts(wh, **params).items():
        found = matches_by_partition(facts, accepted).collect()
        matched = sum(part.n for part in found)
        rows.append((name, matched, wh._loaded[name].count() - matched))
        if dry_run or matched == 0:
            continue
        touched = spark.createDataFrame([(part.dataset, part.type) for part in found], "dataset string, type string")
        kept = facts.join(F.broadcast(touched), ["dataset", "type"], "left_semi").filter(~F.coalesce(accepted, F.lit(False)))
        kept = kept.select(*wh._loaded[name].columns)
        rewrite_partitions(kept, wh.path(name), ["dataset", "type"], touched, wh.path("_stage/deleted"))
        wh._loaded[name] = spark.read.schema(kept.schema).parquet(wh.path(name))
    return spark.createDataFrame(rows, "table string, matched bigint, remaining bigint")


# ------------------------------------------------------------ all datasets
def load_radar_scenes(wh: Warehouse) -> DataFrame:
    """Warp radar bands to their scene's UTM zone and write them as tiles, each linked to its observation.

    Grids that cannot be read are written to the quarantine with the reason.
    """
    if "images" in wh._loaded:
        return wh._loaded["images"]
    radar = wh.ctx.job("radar", lambda c: Radar(c.tables))
    wh._write(radar.invalid_grids(), "quarantine/images")
    bands = wh._write(image_bands(radar, wh.ctx.tables), "image_bands")
    ids = bands.select("file_id", "band", hashed_id("name", "date", "instrument", "doi").alias("observation_id"),
                       hashed_id("type", "units", F.lit(False)).alias("measurement_type_id"))
    warped = reproject_rasters(radar, wh.ctx.tables.files)
    tiles = wh._write(warped.join(ids, ["file_id", "band"], "left"), "images", ["file_id"])
    observations = image_observations(bands)
    wh._write(observations.withColumn("id", hashed_id("name", "date", "instrument", "doi")), "observations/images")
    for table, column in (("campaigns", "campaign"), ("observers", "observer"), ("dois", "doi")):
        wh.upsert_names(table, bands, column)
    no_model = F.lit(None).cast("string")
    wh.upsert_types_and_instruments(bands.withColumns({"instrument_model": no_model, "path": no_model}))
    wh._loaded["images"] = tiles
    return tiles


def tile_counts(wh: Warehouse) -> DataFrame:
    """Loaded radar bands and their tiles per measurement type and observer."""
    tiles = load_radar_scenes(wh).groupBy("file_id", "band").agg(F.count(F.lit(1)).alias("n"))
    bands = wh.spark.read.parquet(wh.path("image_bands"))
    return bands.join(tiles, ["file_id", "band"]).groupBy("type", "observer").agg(
        F.count(F.lit(1)).alias("n_bands"), F.sum("n").alias("n_tiles"))


def load_report(status: DataFrame) -> DataFrame:
    """Files attempted, loaded and failed, with errors, per dataset and in total."""
    err = F.when(F.col("status") == "failed", F.concat(F.col("path"), F.lit(": "), F.col("reason")))
    return status.rollup("dataset").agg(
        F.countDistinct("file_id").alias("attempted"),
        F.countDistinct(F.when(F.col("status") == "loaded", F.col("file_id"))).alias("loaded"),
        F.countDistinct(F.when(F.col("status") == "failed", F.col("file_id"))).alias("failed"),
        F.array_sort(F.collect_set(err)).alias("errors"))


def load_all_datasets(wh: Warehouse) -> DataFrame:
    """Load every dataset into the shared fact tables and count what each contributed."""
    points = wh.all_points()
    layers = wh.load_profiles()
    load_radar_scenes(wh)
    wh._write(load_report(wh._write(wh.status(), "status/all")), "load_report")
    p = points.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("points").alias("sink"), "dataset", "n_rows")
    lay = layers.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("layers").alias("sink"), "dataset", "n_rows")
    return p.unionByName(lay)


# ---------------------------------------------------------------- exports
def sample_blocks(wh: Warehouse) -> DataFrame:
    """Penetrometer samples numbered in file order, in blocks of 100: each block's size and deepest sample.

    The first sample wins a tie; one without a readable depth is never kept.
    Sample numbers come from a blocked prefix count (per file and block of
    lines), so no single window spans a whole long file.
    """
    c = wh.ctx.corpus
    data = c.data_lines.filter(F.col("dataset") == SMP_DATASET).select(
        "file_id", "line_no", F.try_element_at("cells", F.lit(1)).alias("d"), F.try_element_at("cells", F.lit(2)).alias("f"))
    data = data.withColumn("block", F.floor((F.col("line_no") - 1) / BLOCK).cast("int"))
    w = Window.partitionBy("file_id", "block").orderBy("line_no")
    data = data.withColumn("rn", F.row_number().over(w))
    blocks = data.groupBy("file_id", "block").agg(F.count(F.lit(1)).alias("n"))
    wb = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("n").over(wb), F.lit(0)))
    idx = data.join(blocks.select("file_id", "block", "offset"), ["file_id", "block"]).select(
        "file_id", (F.col("offset") + F.col("rn") - 1).cast("int").alias("original_index"),
        to_number("d").alias("depth"), to_number("f").alias("force"))
    rank = F.when(F.col("depth").isNotNull(), F.struct("depth", -F.col("original_index")))
    return idx.groupBy("file_id", (F.col("original_index") / DECIMATE_EVERY).cast("int").alias("sample_block")).agg(
        F.count(F.lit(1)).alias("n"), F.max_by(F.struct("original_index", "depth", "force"), rank).alias("kept"))


def decimate_profiles(wh: Warehouse) -> DataFrame:
    """Penetrometer samples kept by decimation: the deepest one of each block of 100."""
    return sample_blocks(wh).filter("kept is not null").select(
        "file_id", F.col("kept.original_index").alias("original_index"),
        F.bround("kept.depth", 1).alias("depth_mm"), F.bround("kept.force", 3).alias("force_n"))


def profile_resample_check(wh: Warehouse) -> DataFrame:
    """Per decimated profile: samples before and after, the depth range kept, and whether every block kept one."""
    return sample_blocks(wh).groupBy("file_id").agg(
        F.sum("n").alias("n_original"), F.count("kept").alias("n_kept"),
        F.min("kept.depth").alias("min_depth_mm"), F.max("kept.depth").alias("max_depth_mm"),
        F.bool_and(F.col("kept").isNotNull()).alias("complete"))


def export_decimated_profiles(wh: Warehouse, out_dir: str) -> DataFrame:
    """Write each decimated penetrometer profile as a CSV file named like its input.

    Profiles that ``out_dir`` already holds are skipped.  Files are written
    aside and then moved in, so a stopped export leaves no partial file; of
    several inputs with one name, all but the first get their id in front.
    """
    spark = wh.spark
    c = wh.ctx.corpus
    kept = wh._stage(decimate_profiles(wh), "decimated")
    same_name = Window.partitionBy("name").orderBy("path", "file_id")
    names = c.csv_files.filter(F.col("dataset") == SMP_DATASET).join(
        kept.select("file_id").distinct(), "file_id", "left_semi").select("file_id", F.when(
            F.row_number().over(same_name) == 1, F.col("name")).otherwise(F.concat_ws("-", "file_id", "name")).alias("name"))
    existing = spark.createDataFrame([(n,) for n in _child_names(spark, out_dir)], "name string")
    todo = wh._stage(names.join(existing, "name", "left_anti"), "export-names")
    lines = c.labelled.filter(F.col("dataset") == SMP_DATASET).join(todo, "file_id", "left_semi")
    meta = lines.filter("kind = 'meta'").select("file_id", F.lit(0).alias("section"), F.col("line_no").alias("number"), "text")
    totals = lines.filter("kind = 'data'").groupBy("file_id").agg(F.count(F.lit(1)).cast("string").alias("total"))
    head = totals.select("file_id", F.lit(1).alias("section"), F.posexplode(F.array(
        F.concat(F.lit("# Original Total Samples: "), "total"),
        F.lit(f"# Data Subsampled To: Every {DECIMATE_EVERY}th"),
        F.lit("# Original Index,Depth (mm),Force (N)"))).alias("number", "text"))
    body = kept.join(todo, "file_id", "left_semi").select(
        "file_id", F.lit(2).alias("section"), F.col("original_index").alias("number"),
        F.concat_ws(",", "original_index", "depth_mm", F.coalesce(F.col("force_n").cast("string"), F.lit(""))).alias("text"))
    written = wh.path(f"_stage/export-{uuid.uuid4().hex[:8]}")
    meta.unionByName(head).unionByName(body).repartition("file_id").sortWithinPartitions(
        "file_id", "section", "number").select("file_id", "text").write.partitionBy("file_id").text(written)
    fs, target = file_system(spark, out_dir)
    fs.mkdirs(target)
    for row in todo.toLocalIterator():
        folder = f"{written}/file_id={row.file_id}"
        part = next(n for n in _child_names(spark, folder) if n.startswith("part-"))
        fs.rename(file_system(spark, f"{folder}/{part}")[1], file_system(spark, f"{out_dir}/{row.name}")[1])
    return kept
