"""Dates are replaced together: a stop at any point leaves the old rows or the new ones."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from lakekit.plans import api_feed
from lakekit.plans.media import jobs
from lakekit.sources import sinks
from lakekit.sources.tables import read_table

SCHEMA = "v int, kind string, day string"
OLD = [(1, "a", "2024-01-01"), (2, "a", "2024-01-02"), (3, "b", "2024-01-02"), (4, "b", "2024-01-03")]
#: Replaces the second day: kind a has other rows, kind b none any more.
NEW = [(5, "a", "2024-01-02"), (6, "c", "2024-01-02")]


def land(spark, path: str, rows: list[tuple], dates: list[str]) -> None:
    sinks.land_raw(spark.createDataFrame(rows, SCHEMA), path, "parquet", ["kind", "day"], dates)


def landed(spark, path: str) -> list[tuple]:
    return sorted((r["v"], r["kind"], str(r["day"])) for r in spark.read.schema(SCHEMA).parquet(path).collect())


def test_rerun_replaces_all_kinds_of_a_date(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="dated-"), "zone")
    land(spark, path, OLD, [])
    land(spark, path, NEW, ["2024-01-02"])
    assert landed(spark, path) == sorted([OLD[0], OLD[3], *NEW])
    land(spark, path, [], ["2024-01-01", "2024-01-02"])
    assert landed(spark, path) == [OLD[3]]
    land(spark, path, [], [])
    assert landed(spark, path) == [OLD[3]]


def test_null_dates_and_replacing_everything(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="dated-"), "zone")
    land(spark, path, [*OLD, (9, None, None)], [])
    assert (9, None, "None") in [(r["v"], r["kind"], str(r["day"])) for r in spark.read.schema(SCHEMA).parquet(path).collect()]
    rows = spark.createDataFrame([(7, "2024-02-01")], "v int, day string")
    flat = os.path.join(tempfile.mkdtemp(prefix="dated-"), "zone")
    sinks.write_by_ingest_date(spark.createDataFrame([(1, "2024-01-01")], "v int, day string"), flat, "day")
    sinks.write_by_ingest_date(rows, flat, "day", replace_all=True)
    assert [r["v"] for r in spark.read.parquet(flat).collect()] == [7]


def test_chunked_landing_forgets_a_kind_without_records(spark):
    columns = "id bigint, imdb string, name string, release date, vote_count bigint, vote_average double, source_file string, kind string"
    details = spark.createDataFrame([(1, "t", "n", None, 1, 1.0, "f", "movie"), (2, "t", "n", None, 1, 1.0, "f", "series")], columns)
    path = os.path.join(tempfile.mkdtemp(prefix="dated-"), "zone")
    assert api_feed.land_chunked(spark, details, path).count() == 2
    assert [tuple(r) for r in api_feed.land_chunked(spark, details.where("kind = 'movie'"), path).collect()] == [("movie", 1)]


def test_landing_keeps_undated_rows_apart_and_empties_dates(spark, odd):
    lake = tempfile.mkdtemp(prefix="dated-")
    feeds = {name: read_table(spark, odd, name) for name in jobs.FEEDS}
    undated = feeds["api_title_docs"].limit(3).withColumn("source_file", F.lit("raw/api/json/movies/unknown.json"))
    report = jobs.land_raw_feeds(spark, feeds | {"api_title_docs": feeds["api_title_docs"].union(undated)}, lake).collect()
    assert spark.read.parquet(f"{lake}/rejected/undated/api_title_docs").count() == 3
    day = report[0]["ingest_date"]
    assert jobs.land_raw_feeds(spark, {name: df.limit(0) for name, df in feeds.items()}, lake, [day]).count() == 0
    left = sum(df.count() for df in jobs.read_raw_feeds(spark, lake))
    assert left == sum(r["row_count"] for r in report if r["ingest_date"] != day)
