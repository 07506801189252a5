"""Media-lake queries agree with their expected-result SQL on the scale tables and
on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from lakekit.plans.media import media_sql
from lakekit.plans.media import queries as q
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["media_dim_cast", "media_fact"])
def test_media_matches_sql_on_odd_rows(spark, odd, name):
    sql = getattr(media_sql, name.upper() + "_SQL")
    assert_same(getattr(q, name)(spark, odd), odd, sql)


JOBS = ["media_land_raw_feeds", "media_raw_to_trusted_job", "media_refined_job", "media_daily_run", "media_star_checks"]


@pytest.mark.parametrize("name", JOBS)
def test_media_jobs_report_what_sql_counts(spark, sf001, name):
    sql = getattr(media_sql, name.upper() + "_SQL")
    assert_same(getattr(q, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", ["media_land_raw_feeds", "media_raw_to_trusted_job"])
def test_media_jobs_on_odd_rows(spark, odd, name):
    sql = getattr(media_sql, name.upper() + "_SQL")
    assert_same(getattr(q, name)(spark, odd), odd, sql)


def test_equal_titles_are_merged_before_they_are_parsed(spark, sf0001):
    plan = q.media_trusted_csv_titles(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2
