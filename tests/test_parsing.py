"""How lines and cells are read: odd spellings, and lines moved between tasks only once."""

from __future__ import annotations

from pyspark.sql import functions as F

from cornice.functions.text import csv_fields, missing_to_null, to_number
from cornice.operators.corpus import Corpus
from cornice.operators.points import finalize_points
from cornice.sources.tables import Tables

from .survey import write_survey


def test_texts_that_read_as_missing_numbers(spark):
    texts = {"-9999": None, "-9999.000": None, "-9.999e3": None, "\t-9999": None, "-0x1.3878p13": None, " NaN ": None, "-nan": "-nan",
             "+NaN": None, "-99": "-99", "9999": "9999", "10.99999/FS-GPR-01": "10.99999/FS-GPR-01", "Brennan": "Brennan"}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.value for r in rows.select("text", missing_to_null("text").alias("value")).collect()} == texts
    assert [r.n for r in rows.filter("text in ('-99', ' NaN ')").select(to_number("text").alias("n")).orderBy("n").collect()] == [None, -99.0]


def test_fields_of_lines_with_and_without_quotes(spark):
    lines = {"": [""], ",": ["", ""], "a,b,,": ["a", "b", "", ""], '"a,b",c': ["a,b", "c"], 'x,"say ""hi"""': ["x", 'say "hi"']}
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: r.fields for r in rows.select("line", csv_fields("line").alias("fields")).collect()} == lines


def test_lines_are_dealt_to_tasks_once(spark, data_root, tmp_path):
    survey = write_survey(spark, str(tmp_path / "corpus"), f"{data_root}/sf0.001")
    lines = Corpus(Tables(spark, survey))._lines
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1
    assert lines.filter(F.col("open_quote")).count() == 0


def test_rows_of_a_long_file_stay_where_they_are(spark):
    rows = spark.range(10).selectExpr("1L AS file_id", "id AS line_no", "false AS single_date", "current_timestamp() AS datetime")
    outcomes = spark.range(300_000).selectExpr("id AS file_id", "current_timestamp() AS first_ts", "CAST(NULL AS string) AS reason")
    facts = finalize_points(rows, outcomes)
    assert "strategy=broadcast" in facts._jdf.queryExecution().optimizedPlan().toString()
    assert facts.count() == 10
