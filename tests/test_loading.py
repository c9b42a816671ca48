"""Loads of chosen files: values worked out by hand, and the laws of deliveries, reloads, strict loads and vocabularies."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cornice.operators.points import FILE_CHECKS, Points
from cornice.operators.profiles import Profiles
from cornice.plans import jobs, maintenance
from cornice.plans.context import context
from cornice.plans.store import get_or_create, replace_by_file
from cornice.plans.warehouse import Warehouse

from .survey import write_survey


@pytest.fixture(scope="module")
def survey(spark, small_dir, tmp_path_factory):
    return write_survey(spark, str(tmp_path_factory.mktemp("survey")), small_dir)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_loaded_values(spark, survey):
    points = jobs.load_point_files(spark, survey)
    assert rows(points, "line_no", "type", "value", "units", "datetime", "instrument", "campaign") == rows_sorted([
        (2, "depth", 111.0, "cm", datetime(2021, 3, 3, 17, 7), "magnaprobe", "Silver Plateau"),
        (3, "depth", None, "cm", datetime(2021, 3, 4, 6, 30), "pit ruler", "Silver Plateau"),
        (2, "depth", 70.0, "cm", datetime(2021, 3, 4, 17, 7), "mesa", "Silver Plateau"),
    ])
    layers = jobs.load_profile_files(spark, survey)
    assert rows(layers, "line_no", "sample", "depth", "bottom_depth", "value_num", "site_name") == rows_sorted([
        (9, "a", 30.0, 20.0, 178.6, "COSPN1_20210111"), (10, "a", 20.0, 10.0, 200.0, "COSPN1_20210111"),
        (10, "b", 20.0, 10.0, 210.0, "COSPN1_20210111")])
    site = jobs.merge_site_details(spark, survey).where("site_name = 'COSPN1_20210111'").first()
    # The header-only file comes first in order, so it creates the site.
    assert (site.campaign, site.slope_angle, site.observers, site.datetime) == (
        "Elsewhere", 12.0, ["B. Flint"], datetime(2021, 1, 11, 17, 30))
    header = {r.name: r.value for r in jobs.header_metadata(spark, survey).where("file_id = 1").collect()}
    assert header["sky_cover"] == '""Blue"" mostly' and header["observers"] == "A. Stone"


def rows_sorted(values):
    return sorted(values, key=repr)


def contents(wh):
    """All facts and sites of a warehouse, as its files hold them."""
    read = {name: wh.spark.read.parquet(wh.path(name)) for name in ("points", "layers", "sites")}
    return {name: rows(df, *sorted(df.columns)) for name, df in read.items()}


def test_caller_vocabulary(spark, survey):
    vocabulary = [("point", "mood", "mood", "points", False), ("point", "mood", "zeal", "points", False)]
    found = rows(jobs.load_with_overrides(spark, survey, vocabulary), "type", "units", "n_files", "n_facts")
    assert found == [("depth", "cm", 3, 4), ("mood", "points", 1, 1)]
    assert found == rows(jobs.load_with_overrides(spark, survey, vocabulary[::-1]), "type", "units", "n_files", "n_facts")
    assert rows(jobs.load_with_overrides(spark, survey, []), "type", "n_files", "n_facts") == [("depth", 2, 3)]


def test_replacing_leaves_no_old_fact(spark, tmp_path):
    def facts(*values):
        return spark.createDataFrame(values, "file_id long, value double, dataset string, type string")

    path, stage, keys = str(tmp_path / "points"), str(tmp_path / "stage"), ["dataset", "type"]
    replace_by_file(facts((1, 1.0, "probes", "depth"), (2, 2.0, "radar", "depth")), path, facts((1, 0.0, "", ""), (2, 0.0, "", "")), keys, stage)
    for new, file_id, left in [
        (facts((1, 9.0, "probes", "swe")), 1, [(1, 9.0, "swe"), (2, 2.0, "depth")]),
        (facts(), 2, [(1, 9.0, "swe")]), (facts(), 1, []), (facts((3, 3.0, "a/b", "x y")), 3, [(3, 3.0, "x y")]), (facts(), 3, []),
    ]:
        table = replace_by_file(new, path, facts((file_id, 0.0, "", "")), keys, stage)
        assert rows(table, "file_id", "value", "type") == left


def test_replacing_adds_to_partitions_that_lose_nothing(spark, tmp_path):
    def facts(*values):
        return spark.createDataFrame(values, "file_id long, value double, dataset string, type string")

    path, stage, keys = str(tmp_path / "points"), str(tmp_path / "stage"), ["dataset", "type"]
    replace_by_file(facts((1, 1.0, "probes", "depth")), path, facts((1, 0.0, "", "")), keys, stage)
    first = set((tmp_path / "points").rglob("part-*"))
    table = replace_by_file(facts((2, 2.0, "probes", "depth"), (2, 3.0, None, "depth")), path, facts((2, 0.0, "", "")), keys, stage)
    assert first <= set((tmp_path / "points").rglob("part-*"))
    assert table.count() == 3
    table = replace_by_file(facts((2, 4.0, None, "depth")), path, facts((2, 0.0, "", "")), keys, stage)
    assert rows(table, "file_id", "value") == [(1, 1.0), (2, 4.0)]


def test_wide_file_facts_join_finished_rows(spark, survey):
    plan = str(context(spark, survey).job("points", lambda c: Points(c.corpus)).rows._jdf.queryExecution().optimizedPlan().toJSON())
    steps = [node for node in json.loads(plan) if node["class"].endswith(".Project")]
    wide = [node for node in steps if "unknown_names" in json.dumps(node["projectList"])]
    assert len(wide) < len(steps) / 2


def test_loading_does_not_rebuild_rows_under_their_column_names(spark, survey):
    points = context(spark, survey).job("points", lambda c: Points(c.corpus))
    assert "map_from_entries" not in points.point_rows._jdf.queryExecution().optimizedPlan().toString()
    probes = rows(points.point_rows.filter("type = 'depth'"), "path", "line_no", "instrument", "longitude", "value")
    named = rows(points.melt_points.filter("type = 'depth'"), "line_no", "value")
    assert sorted(map(repr, named)) == sorted(repr((line, value)) for _, line, _, _, value in probes)
    assert ("points/probes_c.csv", 2, "mesa", -106.5, 70.0) in probes


def test_loading_layers_reads_cells_where_the_header_places_them(spark, survey):
    profiles = context(spark, survey).job("profiles", lambda c: Profiles(c.corpus))
    for step in (profiles.layer_rows, profiles.load_status):
        assert "map_from_entries" not in step._jdf.queryExecution().optimizedPlan().toString()
    named = {(r.file_id, r.line_no): r["values"] for r in profiles.read_profiles.filter("line_no is not null").collect()}
    layers = profiles.melt_layers.collect()
    assert len(layers) == 4
    for r in layers:
        cells = named[r.file_id, r.line_no]
        assert (r.depth, r.bottom_depth, r.value) == (
            float(cells["depth"]), float(cells["bottom_depth"]), cells[f"{r.type}_{r.sample}"])


def test_facts_leave_out_what_only_the_checks_need(spark, survey):
    assert not set(FILE_CHECKS) & set(Warehouse(context(spark, survey)).load_points().columns)


def test_deletes_count_matches_in_the_folders_of_their_types(spark, survey):
    facts, accepted = maintenance.filtered_facts(Warehouse(context(spark, survey)), types=["depth"])["points"]
    plan = maintenance.matches_by_partition(facts, accepted)._jdf.queryExecution().executedPlan().toString()
    assert "depth" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_measurement_types_come_from_one_reading_of_the_facts(spark, small_dir):
    types = jobs.build_measurement_types(spark, small_dir)
    assert types.inputFiles() and all("types-by-source" in path for path in types.inputFiles())


def test_requests_read_only_the_types_asked_for(spark, survey):
    facts, accepted = maintenance.filtered_facts(Warehouse(context(spark, survey)), types=["depth"])["points"]
    plan = facts.filter(accepted)._jdf.queryExecution().executedPlan().toString()
    assert "depth" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_known_dimension_rows_keep_their_columns(spark, tmp_path):
    path, stage = str(tmp_path / "instruments"), str(tmp_path / "stage")

    def add(*values):
        table = spark.createDataFrame(values, "name string, model string, first_file string")
        return rows(get_or_create(table, path, ["name", "model"], stage), "name", "model")

    assert add(("probe", None, "a")) == [("probe", None)]
    assert add(("probe", None, "b"), ("probe", "x", "b"), ("Probe", None, "b")) == [("Probe", None), ("probe", "x")]
    assert add(("probe", "x", "c")) == []
    table = spark.read.parquet(path)
    assert table.where(F.col("model").isNull() & (F.col("name") == "probe")).first().first_file == "a"
    assert table.select("id").distinct().count() == table.count() == 3
