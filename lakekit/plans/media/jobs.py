"""Lake jobs of the crime-media workload: land, trust, refine, answer.

Each job reads whole zones by prefix, writes with overwrite semantics and
returns a small report DataFrame. Dated outputs are written with dynamic
partition overwrite, so a job touching some landing dates replaces exactly
those dates and leaves the others in place. Every step is a deterministic
function of its inputs, so a run stopped part-way and started again ends in
the same state as one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.columns import date_from_path
from lakekit.operators.model import audit_keys
from lakekit.plans.media import answers as ans
from lakekit.plans.media import star as st
from lakekit.plans.media import trusted as tr
from lakekit.sources import files, sinks
from lakekit.sources.dated import settle

# Declared layout of a landed API title document. Undeclared fields in the
# landed JSON are ignored when reading.
API_DOC_SCHEMA = (
    "source_file string, kind string, id bigint, imdb_id string, title string, original_title string, "
    "release_date date, name string, original_name string, first_air_date date, origin_country string, "
    "external_ids struct<imdb_id:string, tvdb_id:bigint, wikidata_id:string>, adult boolean, "
    "popularity double, vote_average double, vote_count bigint, "
    "genres array<struct<id:int, name:string>>, "
    "credits struct<cast:array<struct<adult:boolean, gender:int, id:bigint, known_for_department:string, "
    "name:string, original_name:string, popularity:double, profile_path:string, character:string, "
    "credit_id:string, `order`:int>>>"
)

# Columns of the delimited feed, all text.
FEED_SCHEMA = (
    "source_file string, line_no string, id string, tituloPincipal string, tituloOriginal string, "
    "anoLancamento string, tempoMinutos string, genero string, notaMedia string, numeroVotos string, "
    "generoArtista string, personagem string, nomeArtista string, anoNascimento string, "
    "anoFalecimento string, profissao string, titulosMaisConhecidos string"
)

# The two raw feeds: (origin, format) of each.
FEEDS = {"title_artist_feed": ("local", "csv"), "api_title_docs": ("api", "json")}

TRUSTED_TABLES = ["csv_titles", "csv_cast", "api_titles", "api_cast", "api_genres"]
DATED_TABLES = ["api_titles", "api_cast", "api_genres"]
REFINED_TABLES = ["dim_movies", "dim_series", "dim_time", "dim_cast", "dim_genres", "fact_table"]


def _with_landing_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("dataset", tr.kind_folder(F.col("source_file"))).withColumn(
        "ingest_date", date_from_path(F.col("source_file"))
    )


def _landed_on(run_dates: list | None) -> Column:
    day = F.col("ingest_date")
    return day.isNotNull() if run_dates is None else day.isin([F.lit(d).cast("date") for d in run_dates])


def land_raw_feeds(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    lake_root: str,
    run_dates: Iterable | None = None,
) -> DataFrame:
    """Store each feed unchanged under raw/<origin>/<format>/dataset=/ingest_date=.

    Only rows whose path carries a date are landed; the others are stored
    under rejected/undated/<feed>, so none goes unnoticed. With ``run_dates``
    only those landing dates are written and replaced, also where a date has
    no rows any more. Returns one row per (origin, dataset, ingest_date) with
    the rows landed there.
    """
    reports, writes = [], {}
    run_dates = None if run_dates is None else list(run_dates)
    for name, df in feeds.items():
        origin, fmt = FEEDS[name]
        undated = df.where(date_from_path(F.col("source_file")).isNull())
        writes[f"undated {name}"] = lambda rows=undated, name=name: sinks.write_parquet(rows, f"{lake_root}/rejected/undated/{name}")
        keyed = _with_landing_keys(df).where(_landed_on(run_dates))
        path = f"{lake_root}/raw/{origin}/{fmt}"
        writes[name] = lambda keyed=keyed, path=path, fmt=fmt: sinks.land_raw(keyed, path, fmt, ["dataset", "ingest_date"], dates=run_dates or ())
        # Rows are counted per landed file first, so each path is parsed once.
        files_landed = _with_landing_keys(df.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))).where(_landed_on(run_dates))
        reports.append(
            files_landed.groupBy("dataset", "ingest_date")
            .agg(F.sum("n").alias("row_count"))
            .select(F.lit(origin).alias("origin"), F.lit(fmt).alias("fmt"), "dataset", "ingest_date", "row_count")
        )
    sinks.write_all(writes)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return sinks.frozen_report(out)


def read_raw_feeds(spark: SparkSession, lake_root: str) -> tuple[DataFrame, DataFrame]:
    """Read both raw feeds back from the raw zone with their declared
    layouts; a feed that has landed nothing yet is empty. A landing that was
    interrupted is finished first."""
    for origin, fmt in FEEDS.values():
        settle(spark, f"{lake_root}/raw/{origin}/{fmt}")
    feed = files.read_csv_typed(spark, f"{lake_root}/raw/local/csv", FEED_SCHEMA, header=True, null_value=sinks.RAW_NULL)
    docs = files.read_json_nested(spark, f"{lake_root}/raw/api/json", API_DOC_SCHEMA)
    return feed, docs


def write_trusted(
    trusted: dict[str, DataFrame], lake_root: str, replace_all: bool = False, run_dates: Iterable = ()
) -> None:
    """Undated tables (movies and series, one folder per kind) are replaced
    whole; dated ones only on the dates present and on ``run_dates``, which
    may have no rows left, or whole with ``replace_all`` (a rebuild from the
    whole input)."""
    run_dates = list(run_dates)

    def writer(name: str):
        path = f"{lake_root}/trusted/{name}"
        if name in DATED_TABLES:
            return lambda: sinks.write_by_ingest_date(trusted[name], path, replace_all=replace_all, dates=run_dates)
        # Two folders only: rows needn't be moved together once more for them.
        return lambda: sinks.write_parquet(trusted[name], path, ["kind"], gather=False)

    sinks.write_all({name: writer(name) for name in TRUSTED_TABLES})


def read_trusted(spark: SparkSession, lake_root: str) -> dict[str, DataFrame]:
    """The stored trusted tables; one without any rows yet is empty."""
    for name in DATED_TABLES:
        settle(spark, f"{lake_root}/trusted/{name}")
    layout = tr.build_trusted(spark.createDataFrame([], FEED_SCHEMA), spark.createDataFrame([], API_DOC_SCHEMA))
    return {name: spark.read.schema(layout[name].schema).parquet(f"{lake_root}/trusted/{name}") for name in TRUSTED_TABLES}


def trusted_report(trusted: dict[str, DataFrame], dates: Iterable | None = None) -> DataFrame:
    """Rows per (table_name, ingest_date); null date for undated tables."""
    parts = []
    for name in TRUSTED_TABLES:
        df = trusted[name]
        if name in DATED_TABLES:
            if dates is not None:
                df = df.where(F.col("ingest_date").isin([F.lit(d).cast("date") for d in dates]))
            g = df.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("row_count"))
        else:
            g = df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("ingest_date", F.lit(None).cast("date"))
        parts.append(g.select(F.lit(name).alias("table_name"), "ingest_date", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_to_trusted_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Build all trusted tables from the raw zone, write them, and report
    the written rows per table and landing date."""
    feed, docs = read_raw_feeds(spark, lake_root)
    trusted = tr.build_trusted(feed, docs)
    write_trusted(trusted, lake_root)
    written = read_trusted(spark, lake_root)
    return sinks.frozen_report(trusted_report(written))


def refined_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Build the five dimensions from the trusted zone, write them, then
    build the fact from the written dimensions so every fact key is a key
    stored in its dimension. Returns rows written per table."""
    trusted = read_trusted(spark, lake_root)
    star = st.build_star(trusted)
    refined = f"{lake_root}/refined"
    dims = {name: star[name] for name in REFINED_TABLES[:-1]}
    sinks.write_all({name: (lambda df=df, name=name: sinks.write_parquet(df, f"{refined}/{name}")) for name, df in dims.items()})
    dims = {name: spark.read.parquet(f"{refined}/{name}") for name in REFINED_TABLES[:-1]}
    fact = st.star_from_dims(star["titles"], dims)["fact_table"]
    sinks.write_parquet(fact, f"{refined}/fact_table")
    return refined_report(spark, lake_root)


def read_refined(spark: SparkSession, lake_root: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{lake_root}/refined/{name}") for name in REFINED_TABLES}


def refined_report(spark: SparkSession, lake_root: str) -> DataFrame:
    refined = read_refined(spark, lake_root)
    parts = [
        refined[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in REFINED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return sinks.frozen_report(out)


def answers_job(spark: SparkSession, lake_root: str) -> dict[str, str]:
    """Write the dashboard's answer tables computed from the trusted zone
    and the written dimensions. Returns table name → path."""
    trusted = read_trusted(spark, lake_root)
    titles = st.conform_titles(trusted["csv_titles"], trusted["api_titles"])
    refined = read_refined(spark, lake_root)
    star = {
        "titles": titles,
        "names": st.title_names(refined["dim_movies"], refined["dim_series"]),
        "credits": st.with_title_key(refined["dim_cast"]),
        "genres": st.with_title_key(refined["dim_genres"]),
    }
    answers = ans.all_answers(star)
    paths = {name: f"{lake_root}/answers/{name}" for name in answers}
    sinks.write_all({name: (lambda df=df, p=paths[name]: sinks.write_parquet(df, p)) for name, df in answers.items()})
    return paths


def daily_run(spark: SparkSession, feeds: dict[str, DataFrame], lake_root: str, run_dates: Iterable) -> DataFrame:
    """The media lake's daily entry point for one or more landing dates.

    Lands the dates' raw files, replaces those dates in the dated trusted
    tables and rewrites the undated ones, rebuilds the refined star and
    writes the answer tables. Returns rows written per table.
    """
    run_dates = list(run_dates)
    land_raw_feeds(spark, feeds, lake_root, run_dates)
    feed, docs = read_raw_feeds(spark, lake_root)
    docs_today = docs.where(date_from_path(F.col("source_file")).isin([F.lit(d).cast("date") for d in run_dates]))
    trusted = {
        "csv_titles": tr.csv_titles(feed),
        "csv_cast": tr.csv_cast(feed),
        "api_titles": tr.api_titles(docs_today),
        "api_cast": tr.api_cast(docs_today),
        "api_genres": tr.api_genres(docs_today),
    }
    write_trusted(trusted, lake_root, run_dates=run_dates)
    refined_job(spark, lake_root)
    paths = answers_job(spark, lake_root)
    written = read_trusted(spark, lake_root)
    trusted_counts = [
        written[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in TRUSTED_TABLES
    ]
    reports = [
        *trusted_counts,
        refined_report(spark, lake_root),
        *[
            spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
            for n, p in paths.items()
        ],
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return sinks.frozen_report(out)


def lead_job(spark: SparkSession, docs: DataFrame, lake_root: str) -> dict[str, DataFrame]:
    """Trusted titles and credits from documents in the earlier layout.

    Both tables are stored by landing date; a rerun replaces the dates it
    read, also where they give no rows any more. Returns the stored tables.
    """
    dates = docs.select(date_from_path(F.col("source_file")).alias("day")).distinct().where("day is not null")
    read = [row["day"] for row in dates.collect()]
    out = {}
    for name, df in {"lead_titles": tr.lead_titles(docs), "lead_cast": tr.lead_cast(docs)}.items():
        sinks.write_by_ingest_date(df, f"{lake_root}/trusted/{name}", dates=read)
        out[name] = spark.read.schema(df.schema).parquet(f"{lake_root}/trusted/{name}").select(*df.columns)
    return out


def quarantine_job(spark: SparkSession, feed: DataFrame, docs: DataFrame, lake_root: str) -> DataFrame:
    """Store every crime line and document that yields no trusted title, unchanged and with what it is ``missing``.

    Returns one row per rejected record: feed, source_file, record and missing.
    """
    judged = {"csv": (tr.judged_csv(feed), "line_no"), "api": (tr.judged_api(docs), "id")}
    lists = []
    for name, (rows, record) in judged.items():
        rejected = rows.where(F.size("missing") > 0).drop("title")
        path = f"{lake_root}/rejected/titles/{name}"
        sinks.write_parquet(rejected, path)
        stored = spark.read.schema(rejected.schema).parquet(path)
        lists.append(stored.select(F.lit(name).alias("feed"), "source_file", F.col(record).cast("long").alias("record"), "missing"))
    return lists[0].unionByName(lists[1]).distinct()


def star_checks(star: dict[str, DataFrame]) -> DataFrame:
    """Duplicate or null dimension keys and fact keys without a dimension row.

    Columns: table_name, key_column, key_value, problem, n. A correct star
    yields no rows. A title's versions repeat the same keys in the fact, so
    its rows are counted per combination of keys before the audit.
    """
    keys = {
        "dim_movies": "movie_id",
        "dim_series": "serie_id",
        "dim_time": "unique_time_id",
        "dim_cast": "unique_cast_id",
        "dim_genres": "unique_genre_id",
    }
    used = star["fact_table"].groupBy(*keys.values()).agg(F.count(F.lit(1)).alias("held_by"))
    return audit_keys(
        {table: (star[table], key) for table, key in keys.items()},
        {"fact_table": (used, {key: table for table, key in keys.items()})},
        counted="held_by",
    )
