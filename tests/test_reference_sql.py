"""Jobs with a reference SQL statement return exactly what the SQL returns."""

from __future__ import annotations

import pytest

from cornice.plans import jobs, reference_sql

from .helpers import assert_same


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_job_matches_reference_sql(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert_same(df, reference_sql.QUERIES[name], small_dir)


@pytest.mark.parametrize("name", ["select_inputs", "load_station_series", "station_daily_means"])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same(getattr(jobs, name)(spark, odd), reference_sql.QUERIES[name], odd)
