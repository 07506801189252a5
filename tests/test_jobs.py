"""Jobs that write: layout, idempotent reruns, date-scoped replacement,
file limits and round trips, on small tables built here (values made up
for the test) and on the scale tables."""

from __future__ import annotations

import datetime
import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakekit.plans import api_feed, names, rental, rooms, sales
from lakekit.plans.media import jobs
from lakekit.plans.media import queries as mq
from lakekit.sources.tables import read_table


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="lakekit-job-")


def test_land_raw_replaces_only_rerun_dates(spark, sf001):
    lake = _fresh()
    feeds = {n: read_table(spark, sf001, n) for n in jobs.FEEDS}
    first = jobs.land_raw_feeds(spark, feeds, lake)
    total = sum(r["row_count"] for r in first.collect())
    dated = sum(df.where(F.regexp_extract("source_file", "/[0-9]{4}/[0-9]{2}/[0-9]{2}/", 0) != "").count() for df in feeds.values())
    assert total == dated
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{lake}/raw/local/csv/*/*/*.csv")}
    day = sorted(r["ingest_date"] for r in first.collect())[0]
    again = jobs.land_raw_feeds(spark, feeds, lake, [day])
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{lake}/raw/local/csv/*/*/*.csv")}
    untouched = [p for p in before if f"ingest_date={day}" not in p]
    assert all(p in after and after[p] == before[p] for p in untouched)
    landed = spark.read.option("header", True).csv(f"{lake}/raw/local/csv")
    assert landed.count() == feeds["title_artist_feed"].count()
    assert again.count() >= 1


def test_trusted_and_refined_reruns_are_identical(spark, sf0001):
    lake = _fresh()
    feeds = {n: read_table(spark, sf0001, n) for n in jobs.FEEDS}
    jobs.land_raw_feeds(spark, feeds, lake)
    r1 = sorted(map(tuple, jobs.raw_to_trusted_job(spark, lake).collect()), key=str)
    f1 = jobs.refined_job(spark, lake)
    dims1 = {n: sorted(map(tuple, df.collect()), key=str) for n, df in jobs.read_refined(spark, lake).items()}
    r2 = sorted(map(tuple, jobs.raw_to_trusted_job(spark, lake).collect()), key=str)
    jobs.refined_job(spark, lake)
    dims2 = {n: sorted(map(tuple, df.collect()), key=str) for n, df in jobs.read_refined(spark, lake).items()}
    assert r1 == r2 and dims1 == dims2 and f1.count() == 6
    assert jobs.star_checks(jobs.read_refined(spark, lake)).count() == 0


def test_daily_runs_in_any_order_equal_whole_input(spark, sf0001):
    feeds = {n: read_table(spark, sf0001, n) for n in jobs.FEEDS}
    dates = mq.landing_dates(feeds)
    whole = _fresh()
    jobs.daily_run(spark, feeds, whole, dates)
    parts = _fresh()
    half = len(dates) // 2
    jobs.daily_run(spark, feeds, parts, dates[half:])
    jobs.daily_run(spark, feeds, parts, dates[:half])
    jobs.daily_run(spark, feeds, parts, dates[:1])  # a repeated date, as after a restart
    for name in jobs.REFINED_TABLES:
        a = sorted(map(tuple, spark.read.parquet(f"{whole}/refined/{name}").collect()), key=str)
        b = sorted(map(tuple, spark.read.parquet(f"{parts}/refined/{name}").collect()), key=str)
        assert a == b, name


def test_daily_run_with_one_feed_and_with_documents_that_no_longer_qualify(spark, sf0001):
    feeds = {n: read_table(spark, sf0001, n) for n in jobs.FEEDS}
    docs = feeds["api_title_docs"]
    day = jobs.tr.api_titles(docs).select("ingest_date").first()[0]
    lake = _fresh()

    def stored() -> int:
        return jobs.read_trusted(spark, lake)["api_titles"].where(F.col("ingest_date") == F.lit(day)).count()

    jobs.daily_run(spark, feeds | {"api_title_docs": docs.limit(0)}, lake, [day])
    assert stored() == 0
    jobs.daily_run(spark, feeds, lake, [day])
    assert stored() > 0
    jobs.daily_run(spark, feeds | {"api_title_docs": docs.withColumn("genres", F.lit(None).cast(docs.schema["genres"].dataType))}, lake, [day])
    assert stored() == 0


def test_chunked_landing_limits_records(spark, sf001):
    path = os.path.join(_fresh(), "details")
    details = api_feed.title_details(read_table(spark, sf001, "api_discover_pages"), read_table(spark, sf001, "api_title_docs"))
    report = {r["kind"]: r["records"] for r in api_feed.land_chunked(spark, details, path, max_rows=7).collect()}
    files = glob.glob(f"{path}/kind=*/run_date=*/*.json")
    assert files
    for f in files:
        with open(f, encoding="utf-8") as fh:
            assert sum(1 for _ in fh) <= 7
    assert sum(report.values()) == details.count()
    api_feed.land_chunked(spark, details, path, max_rows=7)
    assert {r["kind"]: r["records"] for r in api_feed.land_chunked(spark, details, path).collect()} == report


def test_names_export_round_trip(spark):
    # made-up rows for the test: accents, a null year, a repeated row
    rows = [("ana", "F", 5, 2000, 1), ("ana", "F", 5, 2000, 1), ("joão", "M", 7, None, 2), ("zé", None, 1, 1990, 3)]
    df = spark.createDataFrame(rows, "nome string, sexo string, total bigint, ano int, cartorio_id bigint")
    path = os.path.join(_fresh(), "export")
    back = sorted(map(tuple, names.export_partitioned(spark, df, path).collect()), key=str)
    assert back == sorted([("ANA", 5, 1, "F", 2000), ("ANA", 5, 1, "F", 2000), ("JOÃO", 7, 2, "M", None),
                           ("ZÉ", 1, 3, None, 1990)], key=str)
    with pytest.raises(ValueError):
        names.profile_job(spark, df.drop("sexo"), _fresh())


def test_rooms_export_equals_summary(spark, sf001):
    out = _fresh()
    cleaned = rooms.rooms_clean(spark, sf001)
    exported = rooms.export_and_summarize(spark, cleaned, out)
    assert exported.collect() == rooms.summarize_rooms(cleaned).collect()
    text = glob.glob(f"{out}/rooms_csv/*.csv")[0]
    with open(text, encoding="utf-8") as fh:
        assert fh.readline().startswith("registro_sala;nome_sala;")
    with open(glob.glob(f"{out}/summary_json/*.json")[0], encoding="utf-8") as fh:
        assert set(json.loads(fh.readline())) == {"total_rooms", "large_accessible", "over_31_years", "long_names"}


def test_rooms_summary_counts_zero_on_empty(spark):
    empty = spark.createDataFrame([], rooms.clean_rooms(spark.createDataFrame(
        [("1", "x", "s", "1/1/2000", "1/1/2000", "10", "1", "2", "1/1/2000", "SP", "m")],
        "registro_sala string, nome_sala string, situacao_sala string, data_situacao_sala string, "
        "data_inicio_funcionamento_sala string, assentos_sala string, assentos_cadeirantes string, "
        "registro_complexo string, data_situacao_complexo string, uf string, municipio string")).schema)
    assert tuple(rooms.summarize_rooms(empty).collect()[0]) == (0, 0, 0, 0)


def test_rental_job_refuses_to_write_on_violations(spark, sf001):
    out = _fresh()
    wide = read_table(spark, sf001, "rental_wide")
    assert all(r["written"] for r in rental.normalize_job(spark, wide.limit(1), out).collect())
    assert sorted(os.listdir(f"{out}/tables")) == sorted(rental.TABLES)
    report = rental.normalize_job(spark, wide, out).collect()
    assert {r["table_name"] for r in report} == set(rental.TABLES) and not any(r["written"] for r in report)
    tables = rental.normalize(wide)
    stored = spark.read.parquet(f"{out}/violations")
    assert stored.count() == rental.check_keys(tables).count() + rental.check_references(tables).count() > 0
    assert spark.read.parquet(f"{out}/tables/links").count() == 1
    with pytest.raises(rental.KeyViolationError):
        rental.scheduled_normalize(spark, wide, out)


def test_rental_star_rerun_replaces_its_tables(spark, sf0001):
    wide = read_table(spark, sf0001, "rental_wide")
    out = _fresh()
    first = sorted(map(tuple, rental.star_job(spark, wide, out, "star_test").collect()), key=str)
    assert sorted(map(tuple, rental.star_job(spark, wide, out, "star_test").collect()), key=str) == first
    assert sum(r[3] for r in first) == rental.fact(rental.normalize(wide)).count() == spark.table("star_test.fact_rentals").count()
    assert {t.name for t in spark.catalog.listTables("star_test")} >= {*rental.TABLES, *rental.STAR_VIEWS}


def test_sales_backup_round_trip(spark, sf001):
    path = os.path.join(_fresh(), "backup")
    lines = read_table(spark, sf001, "shop_sale_files")
    report = {r["run_date"]: r["row_count"] for r in sales.backup(spark, lines, path).collect()}
    assert sum(report.values()) == lines.count()
    assert glob.glob(f"{path}/run_date=*/*.csv.gz")
    day = sorted(d for d in report if d is not None)[0]
    stored = spark.read.option("header", True).csv(f"{path}/run_date={day}")
    want = lines.where(F.col("source_file").contains(day.strftime("/%Y/%m/%d/"))).count()
    assert stored.count() == want == report[day]


def test_discover_ranking_is_paged(spark, sf001):
    out = api_feed.discover_crime_titles(spark, sf001).collect()
    for r in out:
        assert r["page"] == (r["rank"] - 1) // 20 + 1 and r["rank"] <= 3000
    assert datetime.date(2024, 5, 31) == api_feed.AS_OF


def test_sales_text_reports_are_replaced_and_join_to_the_consolidated_one(spark, tmp_path):
    """Sales lines made up for the test: two files, one of them without a date in its path."""
    from lakekit.plans import sales

    dated = "vendas/loja_00001/2024/05/30/dados_de_vendas.csv"
    rows = [("undated.csv", 2, "9", "z", "1", "2.0", None), (dated, 3, "2", "y, w", None, "1", "31/02/2023"), (dated, 2, "1", "x", "1", "1.5", "01/02/2023")]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, id string, produto string, quantidade string, preco string, data string")
    want = ["2024/05/30 15:27", "01/02/2023", "01/02/2023", "2", sales.PREVIEW_HEADER, "1,x,1,1.5,01/02/2023", "2,y, w,,1,31/02/2023",
            "", "", "", "1", sales.PREVIEW_HEADER, "9,z,1,2.0,"]
    for _ in range(2):
        got = sales.report_job(spark, lines, str(tmp_path)).orderBy("seq").collect()
        assert [(r["seq"], r["line"]) for r in got] == list(enumerate(want, 1))
        parts = sorted((tmp_path / "consolidated").glob("part-*"))
        assert "".join(p.read_text() for p in parts).splitlines() == want
        assert len(list((tmp_path / "reports").glob("source_file=*/part-*"))) == 2
