"""Media-lake queries over a folder of source tables.

Each function takes a session and the folder holding the source tables
(``title_artist_feed`` and ``api_title_docs`` as Parquet) and returns one
DataFrame. Jobs that write (landing, trusted, refined, daily run) write under
a stable folder inside the session's shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.columns import date_from_path
from lakekit.plans.media import history, jobs
from lakekit.plans.media import star as st
from lakekit.plans.media import trusted as tr
from lakekit.session import job_dir
from lakekit.sources.tables import read_table


def _feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in jobs.FEEDS}


def _trusted(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    feeds = _feeds(spark, root)
    return tr.build_trusted(feeds["title_artist_feed"], feeds["api_title_docs"])


def _star(spark: SparkSession, root: str, keep=None) -> st.Star:
    return st.build_star(_trusted(spark, root), keep)


def media_trusted_csv_titles(spark: SparkSession, root: str) -> DataFrame:
    return tr.csv_titles(read_table(spark, root, "title_artist_feed"))


def media_trusted_csv_cast(spark: SparkSession, root: str) -> DataFrame:
    return tr.csv_cast(read_table(spark, root, "title_artist_feed"))


def media_trusted_api_titles(spark: SparkSession, root: str) -> DataFrame:
    return tr.api_titles(read_table(spark, root, "api_title_docs"))


def media_trusted_api_cast(spark: SparkSession, root: str) -> DataFrame:
    return tr.api_cast(read_table(spark, root, "api_title_docs"))


def media_trusted_api_genres(spark: SparkSession, root: str) -> DataFrame:
    return tr.api_genres(read_table(spark, root, "api_title_docs"))


def _lead_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    docs = spark.read.schema(tr.FIRST_LAYOUT_SCHEMA).parquet(f"{root.rstrip('/')}/api_lead_docs.parquet")
    return jobs.lead_job(spark, docs, job_dir(spark, "media_lead", root))


def media_trusted_lead_titles(spark: SparkSession, root: str) -> DataFrame:
    return _lead_tables(spark, root)["lead_titles"]


def media_trusted_lead_cast(spark: SparkSession, root: str) -> DataFrame:
    return _lead_tables(spark, root)["lead_cast"]


def media_trusted_rejects(spark: SparkSession, root: str) -> DataFrame:
    feeds = _feeds(spark, root)
    return jobs.quarantine_job(spark, feeds["title_artist_feed"], feeds["api_title_docs"], job_dir(spark, "media_rejects", root))


def media_title_history(spark: SparkSession, root: str) -> DataFrame:
    """Load all landing dates but the last two, then the newest one, then the late one before it."""
    docs = read_table(spark, root, "api_title_docs")
    dates = landing_dates({"api_title_docs": docs})
    path = f"{job_dir(spark, 'media_history', root)}/{uuid.uuid4().hex}"
    for arrived in (dates[:-2], dates[-1:], dates[-2:-1]):
        history.update_history(spark, docs, path, arrived)
    return history.read_history(spark, path)


def media_conform_titles(spark: SparkSession, root: str) -> DataFrame:
    t = _trusted(spark, root)
    return st.conform_titles(t["csv_titles"], t["api_titles"])


def media_conform_credits(spark: SparkSession, root: str) -> DataFrame:
    t = _trusted(spark, root)
    return st.conform_credits(t["csv_cast"], t["api_cast"])


def media_conform_genres(spark: SparkSession, root: str) -> DataFrame:
    t = _trusted(spark, root)
    return st.conform_genres(t["csv_titles"], t["api_genres"])


def media_dim_movies(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root)["dim_movies"]


def media_dim_series(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root)["dim_series"]


def media_dim_time(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root)["dim_time"]


def media_dim_cast(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root)["dim_cast"]


def media_dim_genres(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root)["dim_genres"]


def media_fact(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root, st.materialize)["fact_table"]


def media_wide(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root, st.materialize)
    rows = st.fact_rows(star["titles"], star["cast_keyed"], star["genres_keyed"], star["dim_time"], star["names"])
    return st.media_wide(rows)


def _trusted_zone(spark: SparkSession, root: str) -> str:
    """Write the trusted zone straight from the source tables, which already
    hold the landed rows, and return the lake folder."""
    lake = job_dir(spark, "media_refined", root)
    jobs.write_trusted(_trusted(spark, root), lake, replace_all=True)
    return lake


def media_star_checks(spark: SparkSession, root: str) -> DataFrame:
    """Key checks over the six refined tables written by the refined job."""
    lake = _trusted_zone(spark, root)
    jobs.refined_job(spark, lake)
    return jobs.star_checks(jobs.read_refined(spark, lake))


def media_land_raw_feeds(spark: SparkSession, root: str) -> DataFrame:
    lake = job_dir(spark, "media_lake", root)
    return jobs.land_raw_feeds(spark, _feeds(spark, root), lake)


def media_raw_to_trusted_job(spark: SparkSession, root: str) -> DataFrame:
    lake = job_dir(spark, "media_lake", root)
    jobs.land_raw_feeds(spark, _feeds(spark, root), lake)
    return jobs.raw_to_trusted_job(spark, lake)


def media_refined_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.refined_job(spark, _trusted_zone(spark, root))


def landing_dates(feeds: dict[str, DataFrame]) -> list:
    """Distinct landing dates of the feeds (a short list: one per day)."""
    dates = None
    for df in feeds.values():
        files = df.select("source_file").distinct()
        d = files.select(date_from_path(F.col("source_file")).alias("d")).where(F.col("d").isNotNull()).distinct()
        dates = d if dates is None else dates.union(d)
    return sorted(r["d"] for r in dates.distinct().collect())


def media_daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily entry point over every landing date present."""
    feeds = _feeds(spark, root)
    lake = job_dir(spark, "media_daily", root)
    return jobs.daily_run(spark, feeds, lake, landing_dates(feeds))
