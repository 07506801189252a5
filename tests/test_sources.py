"""Readers and writers round-trip small tables built here (values made up
for the test), including quotes, nulls, empty text and ragged lines."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import date

from pyspark.sql import functions as F

from lakekit.plans.exercises import best_scores
from lakekit.sources import sinks


def _dir() -> str:
    return tempfile.mkdtemp(prefix="lakekit-src-")


def test_best_scores_of_ragged_lines(spark):
    path = _dir()
    with open(f"{path}/scores.txt", "w", encoding="utf-8") as fh:
        fh.write("ana,9,1,8,7\nbob,-1.5,,x\ncid\n")
    got = {r["key"]: (r["best"], r["mean"]) for r in best_scores(spark, path).collect()}
    assert got == {"ana": ([9.0, 8.0, 7.0], 8.0), "bob": ([-1.5], -0.5), "cid": ([], 0.0)}


def test_dated_writes_replace_only_present_dates(spark):
    path = os.path.join(_dir(), "t")
    first = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], "v int, d string").withColumn(
        "ingest_date", F.to_date("d")).drop("d")
    sinks.write_by_ingest_date(first, path)
    second = spark.createDataFrame([(3, "2024-01-02")], "v int, d string").withColumn(
        "ingest_date", F.to_date("d")).drop("d")
    sinks.write_by_ingest_date(second, path)
    back = sorted((r["v"], str(r["ingest_date"])) for r in spark.read.parquet(path).collect())
    assert back == [(1, "2024-01-01"), (3, "2024-01-02")]


def test_chunked_json_and_sql_over_files(spark):
    path = os.path.join(_dir(), "chunks")
    sinks.write_json_chunked(spark.range(250).coalesce(1), path, max_rows=100)
    sizes = sorted(sum(1 for _ in open(f, encoding="utf-8")) for f in glob.glob(f"{path}/*.json"))
    assert sizes == [50, 100, 100]
    csv = os.path.join(_dir(), "rooms")
    sinks.write_delimited(spark.createDataFrame([("a", "3"), ("b", "0")], "n string, s string").coalesce(1), csv, ";")
    out = os.path.join(_dir(), "result")
    res = sinks.query_file(spark, csv, ";", "SELECT count_if(s <> '0') AS n FROM rooms", "rooms", out)
    assert res.collect()[0]["n"] == 1 and glob.glob(f"{out}/*.json")


def test_load_table_inserts_by_column_list(spark):
    loc = os.path.join(_dir(), "tb")
    df = spark.createDataFrame([("Ana", 1), ("Bia", 2)], "name string, id int")
    t = sinks.load_table(spark, df, "tb_people_test", "id int, name string", loc)
    assert sorted(map(tuple, t.collect())) == [(1, "Ana"), (2, "Bia")]
    spark.sql("DROP TABLE tb_people_test")
