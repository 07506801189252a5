"""Landed movie-API pages and documents: unnesting, discovery ranking,
detail lookup, lead cast and chunked landing.

Discover pages list titles of a genre; detail documents describe one title
version each; person records give birth dates and genders. These replace the
HTTP crawler: every step runs over landed data as joins and aggregates.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.columns import date_from_path
from lakekit.operators.analyze import page_numbers, top_n_in_rounds
from lakekit.session import job_dir
from lakekit.sources import sinks
from lakekit.operators.nested import attach_details, first_elements
from lakekit.sources.files import read_result_pages
from lakekit.sources.tables import read_table

CRIME_GENRE = 80
AS_OF = datetime.date(2024, 5, 31)
PAGE_SIZE = 20
PAGES = 150
LEAD_CAST = 3
CREDIT_FIELDS = ["id", "name", "character"]
CHUNK_RECORDS = 100
RUN_DATE = datetime.date(2024, 5, 31)

# Discover listing kind → detail document kind.
DOC_KIND = {"movie": "movie", "tv": "series"}

PAGE_COLUMNS = ["source_file", "kind", "page", "fetched_at"]
RESULT_COLUMNS = ["id", "title", "release_date", "overview", "vote_count", "vote_average"]


def page_results(pages: DataFrame) -> DataFrame:
    """One row per listed title of every page, with its place on the page."""
    rows = read_result_pages(pages, PAGE_COLUMNS)
    return rows.select(*PAGE_COLUMNS, "position", *RESULT_COLUMNS)


def _iso_date(c: Column) -> Column:
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def discover_titles(
    pages: DataFrame,
    genre: int = CRIME_GENRE,
    as_of: datetime.date = AS_OF,
    pages_kept: int = PAGES,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Rebuild the discover listing: one candidate per (kind, id) from its
    latest occurrence, non-adult non-video titles of ``genre`` released by
    ``as_of``, ranked by votes and cut into pages."""
    rows = read_result_pages(pages, PAGE_COLUMNS)
    # The largest recency wins: latest fetch, then largest file name, then
    # largest page, then smallest position; a missing value ranks lowest.
    recency = F.struct(
        F.col("fetched_at").isNotNull().alias("has_fetched_at"), F.col("fetched_at"),
        F.col("source_file").isNotNull().alias("has_source_file"), F.col("source_file"),
        F.col("page").isNotNull().alias("has_page"), F.col("page"),
        (-F.col("position")).alias("earlier_position"),
    )
    occ = rows.select(
        "kind", "id", "title", "vote_count", "adult", "video", "genre_ids", "release_date", recency.alias("_recency"),
    )
    best = occ.groupBy("kind", "id").agg(
        F.max_by(F.struct("title", "vote_count", "adult", "video", "genre_ids", "release_date"), "_recency").alias("c")
    )
    cand = best.select("kind", "id", "c.*")
    released = _iso_date(F.col("release_date"))
    keep = (
        (F.col("adult") == F.lit(False))
        & (F.col("video") == F.lit(False))
        & F.array_contains("genre_ids", genre)
        & (released <= F.lit(as_of))
    )
    kept = cand.where(keep)
    order = [F.col("vote_count").desc_nulls_last(), F.col("id").asc()]
    ranked = top_n_in_rounds(kept, ["kind"], order, pages_kept * page_size, spread=["id"])
    return ranked.select("kind", "rank", page_numbers(F.col("rank"), page_size).alias("page"), "id", "title", "vote_count")


def title_details(pages: DataFrame, docs: DataFrame, credits: int = 0) -> DataFrame:
    """Each listed title replaced by its chosen detail document: latest
    landing date, then most votes, then smallest file. Titles without a
    document are dropped. With ``credits``, so many of the first ones come along as ``cast``."""
    kind_map = F.when(F.col("kind") == "movie", "movie").when(F.col("kind") == "tv", "series")
    listed = pages.select(kind_map.alias("kind"), F.explode("results.id").alias("id")).distinct()
    # Taken field by field, so that only these fields of a credit are read from storage.
    fields = F.arrays_zip(*[F.col(f"credits.cast.{name}").alias(name) for name in CREDIT_FIELDS])
    cast = [F.slice(fields, 1, credits).alias("cast")] if credits else []
    d = docs.select(
        "kind", "id",
        F.when(F.col("kind") == "movie", F.col("imdb_id")).otherwise(F.col("external_ids.imdb_id")).alias("imdb"),
        F.when(F.col("kind") == "movie", F.col("title")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("kind") == "movie", F.col("release_date")).otherwise(F.col("first_air_date")).alias("release"),
        "vote_count", "vote_average", "source_file",
        date_from_path(F.col("source_file")).alias("_landed"),
        *cast,
    )
    d = attach_details(listed, d, ["kind", "id"])
    landed = F.col("_landed")
    order = F.struct(
        landed.isNull(), -F.unix_date(landed), F.col("vote_count").isNull(), -F.col("vote_count"), F.col("source_file")
    )
    keep = F.struct(*[c for c in d.columns if c not in ("kind", "id", "_landed")])
    chosen = d.groupBy("kind", "id").agg(F.min_by(keep, order).alias("c"))
    return chosen.select("kind", "id", "c.*")


DETAIL_COLUMNS = ["kind", "id", "imdb", "name", "release", "vote_count", "vote_average", "source_file"]


def lead_cast(details: DataFrame, people: DataFrame, n: int = LEAD_CAST) -> DataFrame:
    """Each detailed title with its first ``n`` credits, each carrying the
    performer's birth date and gender from the person records."""
    firsts = first_elements(details, ["kind", "id"], "cast", n).withColumnRenamed("element", "c")
    persons = people.select(
        F.col("id").alias("_pid"),
        F.when(F.col("birthday").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("birthday", "yyyy-MM-dd")).alias("birthday"),
        F.col("gender").alias("_gender"),
    )
    joined = firsts.join(persons, F.col("c.id") == F.col("_pid"), "left")
    elements = joined.select(
        "kind", "id",
        F.struct(
            F.col("position"),
            F.col("c.id").alias("person_id"),
            F.col("c.name").alias("name"),
            F.col("c.character").alias("character"),
            F.col("birthday"),
            F.col("_gender").alias("gender"),
        ).alias("e"),
    )
    nested = elements.groupBy("kind", "id").agg(F.array_sort(F.collect_list("e")).alias("lead_cast"))
    empty = F.array().cast(nested.schema["lead_cast"].dataType)
    out = details.select("kind", "id").join(nested, ["kind", "id"], "left")
    return out.select("kind", "id", F.coalesce("lead_cast", empty).alias("lead_cast"))


def land_chunked(spark: SparkSession, details: DataFrame, path: str, run_date=RUN_DATE, max_rows: int = CHUNK_RECORDS) -> DataFrame:
    """Write detail records as JSON lines under kind=/run_date=, at most
    ``max_rows`` per file; a rerun replaces that run date's folders, also of a
    kind that has no records any more.
    Returns the records written per kind."""
    rows = details.select(*DETAIL_COLUMNS).withColumn("run_date", F.lit(run_date).cast("date"))
    sinks.write_json_chunked(rows, path, max_rows, by=["kind", "run_date"], dates=[run_date])
    schema = "id bigint, imdb string, name string, release date, vote_count bigint, vote_average double, source_file string"
    back = spark.read.schema(schema + ", kind string, run_date date").json(path)
    back = back.where(F.col("run_date") == F.lit(run_date).cast("date"))
    return sinks.frozen_report(back.groupBy("kind").agg(F.count(F.lit(1)).alias("records")))


def _pages(spark, root):
    return read_table(spark, root, "api_discover_pages")


def _details(spark, root, credits=0):
    return title_details(_pages(spark, root), read_table(spark, root, "api_title_docs"), credits)


def api_page_results(spark: SparkSession, root: str) -> DataFrame:
    return page_results(_pages(spark, root))


def discover_crime_titles(spark: SparkSession, root: str) -> DataFrame:
    return discover_titles(_pages(spark, root))


def api_title_details(spark: SparkSession, root: str) -> DataFrame:
    return _details(spark, root).select(*DETAIL_COLUMNS)


def api_lead_cast(spark: SparkSession, root: str) -> DataFrame:
    return lead_cast(_details(spark, root, LEAD_CAST), read_table(spark, root, "api_people"))


def api_land_chunked(spark: SparkSession, root: str) -> DataFrame:
    path = job_dir(spark, "api_land_chunked", root) + "/details"
    return land_chunked(spark, _details(spark, root), path)


API_PAGE_RESULTS_SQL = """
SELECT source_file, kind, page, fetched_at, (u.pos)::INTEGER AS position, u.r.id, u.r.title, u.r.release_date,
       u.r.overview, u.r.vote_count, u.r.vote_average
FROM (
  SELECT source_file, kind, page, fetched_at,
         unnest(results) AS r, unnest(generate_series(1, len(results))) AS pos
  FROM api_discover_pages WHERE len(results) > 0
) u
"""

DISCOVER_CRIME_TITLES_SQL = """
WITH occ AS (
  SELECT p.source_file, p.kind, p.page, p.fetched_at, u.pos, u.r FROM api_discover_pages p,
  LATERAL (SELECT unnest(p.results) AS r, unnest(generate_series(1, len(p.results))) AS pos) u
  WHERE len(p.results) > 0
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY kind, r.id ORDER BY fetched_at DESC NULLS LAST,
         source_file DESC NULLS LAST, page DESC NULLS LAST, pos) AS rn FROM occ
),
cand AS (
  SELECT kind, r.id AS id, r.title AS title, r.vote_count AS vote_count FROM best
  WHERE rn = 1 AND r.adult = false AND r.video = false AND list_contains(r.genre_ids, 80)
    AND regexp_full_match(r.release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(r.release_date, '%Y-%m-%d')::DATE <= DATE '2024-05-31'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY vote_count DESC NULLS LAST, id)::INTEGER AS rank FROM cand
)
SELECT kind, rank, ((rank - 1) // 20 + 1)::INTEGER AS page, id, title, vote_count FROM ranked WHERE rank <= 3000
"""

_DETAILS_CTE = """
listed AS (
  SELECT DISTINCT CASE p.kind WHEN 'movie' THEN 'movie' WHEN 'tv' THEN 'series' END AS kind, r.id AS id
  FROM (SELECT kind, unnest(results) AS r FROM api_discover_pages WHERE len(results) > 0) p
),
docs AS (
  SELECT d.*, try_strptime(regexp_extract(d.source_file, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d')::DATE AS landed
  FROM api_title_docs d JOIN listed l ON l.kind = d.kind AND l.id = d.id
),
chosen AS (
  SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY landed DESC NULLS LAST, vote_count DESC NULLS LAST,
         source_file) AS rn FROM docs
)"""

API_TITLE_DETAILS_SQL = f"""
WITH {_DETAILS_CTE}
SELECT kind, id, CASE WHEN kind = 'movie' THEN imdb_id ELSE external_ids.imdb_id END AS imdb,
       CASE WHEN kind = 'movie' THEN title ELSE name END AS name,
       CASE WHEN kind = 'movie' THEN release_date ELSE first_air_date END AS release,
       vote_count, vote_average, source_file
FROM chosen WHERE rn = 1
"""

API_LAND_CHUNKED_SQL = f"""
WITH {_DETAILS_CTE}
SELECT kind, count(*)::BIGINT AS records FROM chosen WHERE rn = 1 GROUP BY kind
"""

API_LEAD_CAST_SQL = f"""
WITH {_DETAILS_CTE},
c AS (SELECT * FROM chosen WHERE rn = 1),
firsts AS (
  SELECT c.kind, c.id, u.pos, u.e FROM c,
  LATERAL (SELECT unnest(c.credits."cast"[1:3]) AS e, unnest(generate_series(1, len(c.credits."cast"[1:3]))) AS pos) u
),
elems AS (
  SELECT f.kind, f.id, f.pos,
    {{'position': f.pos::INTEGER, 'person_id': f.e.id, 'name': f.e.name, 'character': f.e."character",
      'birthday': CASE WHEN regexp_full_match(p.birthday, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN try_strptime(p.birthday, '%Y-%m-%d')::DATE END,
      'gender': p.gender}} AS e
  FROM firsts f LEFT JOIN api_people p ON p.id = f.e.id
)
SELECT c.kind, c.id, coalesce((SELECT list(e ORDER BY pos) FROM elems x WHERE x.kind = c.kind AND x.id = c.id), []) AS lead_cast
FROM c
"""
