"""Streaming jobs on files written here (all values made up for the test):
one file's lines split over batches, restarts from the checkpoint, a batch
with nothing new, and a document that arrives twice."""

from __future__ import annotations

import json
import os
import tempfile

from lakekit.plans.media.jobs import API_DOC_SCHEMA
from lakekit.plans.media.trusted import api_titles
from lakekit.plans.sales import daily_reports
from lakekit.streaming.media import incremental_trusted_titles
from lakekit.streaming.sales import LINE_SCHEMA, incremental_sales_report

HEADER = "source_file,line_no,id,produto,quantidade,preco,data\n"


def _write(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(HEADER + "".join(line + "\n" for line in lines))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_sales_report_merges_batches_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="stream-sales-")
    landed, out, ck = f"{base}/landed", f"{base}/out", f"{base}/ck"
    a = "vendas/loja_00001/2024/05/30/dados_de_vendas.csv"
    b = "vendas/loja_00002/2024/05/31/dados_de_vendas.csv"
    first = [f"{a},2,1,x,1,1.0,01/02/2023", f"{a},3,2,y,1,2.0,31/02/2023", f"{a},4,2,y,1,2.0,"]
    second = [f"{a},5,3,z,2,3.0,15/12/2022", f"{b},2,1,x,1,1.0,9/1/2024"]
    _write(f"{landed}/one", "part-1.csv", first)
    got1 = incremental_sales_report(spark, landed, out, ck)
    assert [(r["source_file"], r["row_count"]) for r in got1.collect()] == [(a, 3)]
    _write(f"{landed}/two", "part-2.csv", second)
    got2 = incremental_sales_report(spark, landed, out, ck)
    everything = spark.read.schema(LINE_SCHEMA).option("header", True).csv(f"{landed}/*")
    assert _rows(got2) == _rows(daily_reports(everything))
    report = {r["source_file"]: r for r in got2.collect()}
    assert (report[a]["first_sale"], report[a]["last_sale"], report[a]["row_count"]) == ("15/12/2022", "01/02/2023", 4)
    assert report[b]["report_stamp"] == "2024/05/31 15:27"
    # A batch stores the files it touched and no others.
    _write(f"{landed}/three", "part-3.csv", [f"{b},3,2,x,1,1.0,"])
    got2 = incremental_sales_report(spark, landed, out, ck)
    batches = spark.read.parquet(f"{out}/report").groupBy("batch_id").agg({"source_file": "collect_set"}).orderBy("batch_id")
    assert [sorted(r[1]) for r in batches.collect()] == [[a], [a, b], [b]]
    assert {r["source_file"]: r["row_count"] for r in got2.collect()} == {a: 4, b: 2}
    got3 = incremental_sales_report(spark, landed, out, ck)
    assert _rows(got3) == _rows(got2)


def test_trusted_titles_stream_deduplicates_repeats(spark):
    base = tempfile.mkdtemp(prefix="stream-docs-")
    landed, sink, ck = f"{base}/landed", f"{base}/sink", f"{base}/ck"
    doc = {
        "source_file": "raw/api/json/movies/2024/03/01/movies_01.json", "kind": "movie", "id": 1, "imdb_id": "tt1",
        "title": "Um", "original_title": "One", "release_date": "2001-02-03", "popularity": 1.0,
        "vote_average": 7.0, "vote_count": 10, "adult": False,
        "genres": [{"id": 80, "name": "Crime"}],
        "credits": {"cast": [{"name": "Ana", "character": "X", "gender": 1}]},
    }
    later = dict(doc, source_file="raw/api/json/movies/2024/03/02/movies_01.json", vote_count=12)
    os.makedirs(f"{landed}/a")
    with open(f"{landed}/a/d.json", "w", encoding="utf-8") as fh:
        fh.write(json.dumps(doc) + "\n" + json.dumps(doc) + "\n")
    incremental_trusted_titles(spark, landed, sink, ck)
    os.makedirs(f"{landed}/b")
    with open(f"{landed}/b/d.json", "w", encoding="utf-8") as fh:
        fh.write(json.dumps(doc) + "\n" + json.dumps(later) + "\n")
    got = incremental_trusted_titles(spark, landed, sink, ck)
    batch = api_titles(spark.read.schema(API_DOC_SCHEMA).json(f"{landed}/*"))
    assert _rows(got) == _rows(batch.select(*got.columns))
    assert got.count() == 2
    again = incremental_trusted_titles(spark, landed, sink, ck)
    assert _rows(again) == _rows(got)


def test_trusted_titles_stream_without_documents_and_with_known_ones(spark):
    """Made-up documents: none at first, then one that arrives twice."""
    base = tempfile.mkdtemp(prefix="stream-docs-")
    landed, sink, ck = f"{base}/landed", f"{base}/sink", f"{base}/ck"
    os.makedirs(landed)
    assert incremental_trusted_titles(spark, landed, sink, ck).count() == 0
    doc = {
        "source_file": "raw/api/json/movies/2024/03/01/movies_01.json", "kind": "movie", "id": 1, "imdb_id": "tt1",
        "title": "Um", "original_title": "One", "release_date": "2001-02-03", "popularity": 1.0, "vote_average": 7.0, "vote_count": 10,
        "genres": [{"id": 80, "name": "Crime"}], "credits": {"cast": [{"name": "Ana", "character": "X", "gender": 1}]},
    }
    files = []
    for arrival in ("a", "b"):
        with open(f"{landed}/{arrival}.json", "w", encoding="utf-8") as fh:
            fh.write(json.dumps(doc) + "\n")
        assert incremental_trusted_titles(spark, landed, sink, ck).count() == 1
        files.append({name: os.path.getmtime(os.path.join(sink, "ingest_date=2024-03-01", name)) for name in os.listdir(f"{sink}/ingest_date=2024-03-01")})
    assert files[0] == files[1]
