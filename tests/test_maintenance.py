"""Deletes, resumed loads and streams keep every fact that they should not touch."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from cornice.functions.text import csv_fields
from cornice.plans import maintenance
from cornice.plans.context import context
from cornice.plans.store import hashed_id
from cornice.plans.warehouse import Warehouse
from cornice.streaming.jobs import station_hourly_stream


def test_long_quoted_cells(spark):
    comment = 'said ""wet"", ' * 20_000  # made up for the test
    row = spark.createDataFrame([(f'1,"{comment}",,x',)], "line string").select(csv_fields("line").alias("c")).first()
    assert row.c == ["1", comment.replace('""', '"'), "", "x"]


def test_equal_keys_have_equal_ids_under_any_name(spark):
    row = spark.createDataFrame([("a", None, "a", None)], "x string, y string, name string, model string")
    ids = row.select(hashed_id("x", "y").alias("a"), hashed_id("name", "model").alias("b"), hashed_id("y", "x").alias("c"))
    assert ids.first().a == ids.first().b != ids.first().c


def test_deleting_whole_partitions(spark, small_dir):
    wh = Warehouse(context(spark, small_dir))
    types = {r["type"]: r["count"] for r in wh.load_profiles().groupBy("type").count().collect()}
    gone = next(iter(sorted(types)))
    before = {r["table"]: (r.matched, r.remaining) for r in maintenance.delete_where(wh, types=[gone]).collect()}
    assert before["layers"] == (types[gone], sum(types.values()) - types[gone])
    after = {r["table"]: (r.matched, r.remaining) for r in maintenance.delete_where(wh, types=[gone]).collect()}
    assert after["layers"] == (0, before["layers"][1])


def test_late_row_keeps_the_other_station(spark, small_dir, tmp_path):
    folder, stations = str(tmp_path / "corpus"), ["NORTH", "SOUTH"]
    place = spark.read.parquet(f"{small_dir}/met_stations.parquet").limit(1)
    both = place.withColumn("station", F.explode(F.lit(stations)))
    both.write.parquet(f"{folder}/met_stations.parquet")
    spark.read.parquet(f"{small_dir}/column_aliases.parquet").write.parquet(f"{folder}/column_aliases.parquet")
    log = spark.read.parquet(f"{small_dir}/station_log.parquet")
    arrived, root = tmp_path / "arrived", str(tmp_path / "stream")
    sample = log.orderBy("logged_at").limit(1)

    def deliver(part, rows):
        made = [sample.withColumn("station", F.lit(s)).withColumn("logged_at", F.lit(t)) for s, t in rows]
        both = made[0] if len(made) == 1 else made[0].union(made[1])
        both.write.parquet(str(arrived / part))
        source = spark.readStream.schema(log.schema).option("recursiveFileLookup", "true").parquet(str(arrived))
        query, result = station_hourly_stream(spark, folder, root, source)
        query.awaitTermination()
        return {(r.station, r.hour) for r in spark.read.parquet(result).collect()}

    deliver("1", [(stations[0], "2021-01-05 08:00:00"), (stations[1], "2021-01-05 09:00:00")])
    hours = deliver("2", [(stations[0], "2021-01-05 10:00:00")])
    day = datetime.datetime(2021, 1, 5)
    assert hours == {(stations[0], day.replace(hour=15)), (stations[1], day.replace(hour=16)), (stations[0], day.replace(hour=17))}


def test_more_filters_never_select_more(spark, small_dir):
    wh = Warehouse(context(spark, small_dir))
    some = {"types": ["depth", "density"]}
    requests = {"wide": some, "narrow": {**some, "instrument": ["magnaprobe", "Density Cutter"]}, "none": {**some, "doi": "-"}}
    counts = {(r.request, r.table, r.type): r.n_facts for r in maintenance.answer_requests(wh, requests).collect()}
    assert counts["wide", "points", "depth"] >= counts["narrow", "points", "depth"] > 0
    assert not any(request == "none" for request, _, _ in counts)
    written = spark.read.parquet(wh.path("requests/narrow/points"))
    assert written.count() == counts["narrow", "points", "depth"]
    assert {r.instrument for r in written.select("instrument").distinct().collect()} == {"magnaprobe"}


def test_exports_are_named_like_their_input_and_not_repeated(spark, small_dir, tmp_path):
    wh = Warehouse(context(spark, small_dir))
    kept = maintenance.export_decimated_profiles(wh, str(tmp_path / "out"))
    files = {p.name: p for p in (tmp_path / "out").iterdir() if not p.name.startswith(".")}
    names = wh.ctx.corpus.csv_files.join(kept.select("file_id").distinct(), "file_id").collect()
    assert set(files) == {r.name for r in names}
    one = names[0]
    lines = files[one.name].read_text().splitlines()
    head = lines.index("# Original Index,Depth (mm),Force (N)")
    assert all(line.startswith("#") for line in lines[:head])
    indexes = [int(line.split(",")[0]) for line in lines[head + 1:]]
    assert indexes == sorted(r.original_index for r in kept.collect() if r.file_id == one.file_id)
    files[one.name].write_text("kept")
    maintenance.export_decimated_profiles(wh, str(tmp_path / "out"))
    assert files[one.name].read_text() == "kept"
