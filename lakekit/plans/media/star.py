"""Trusted → Refined: conform both feeds and build the star schema.

Conforming aligns the two feeds (titles, credits, genre combinations). The
star has movie, series, time, cast and genre dimensions and a fact with one
row per title version × credit × genre combination.

Surrogate keys are dense and follow a total order of the natural key, so
they depend only on the data: a rerun, or a run on a different number of
executors, gives identical keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.functions.columns import popularity, year_of
from lakekit.operators.analyze import sorted_string_agg
from lakekit.operators.keys import sequence_key
from lakekit.operators.model import expand_join, lookup_join
from lakekit.session import shared_dir

# Text codes of performer gender in the conformed credits.
GENDER_CODES = {"actress": "1", "actor": "2"}


def conform_titles(csv_titles: DataFrame, api_titles: DataFrame) -> DataFrame:
    """Both feeds' title versions in one shape, stacked without merging."""
    csv = csv_titles.select(
        "kind", "title_id", "name", "vote_average", F.col("vote_count").cast("bigint").alias("vote_count"), "release_year"
    ).distinct()
    api = api_titles.select(
        "kind", "title_id", "name", "vote_average", "vote_count", year_of("release_date").alias("release_year")
    ).distinct()
    return csv.withColumn("feed", F.lit("csv")).unionByName(api.withColumn("feed", F.lit("api")))


def conform_credits(csv_cast: DataFrame, api_cast: DataFrame) -> DataFrame:
    """Distinct credits of both feeds with gender as text codes."""
    g = F.col("cast_gender")
    code = F.when(g == "actress", F.lit(GENDER_CODES["actress"])).when(g == "actor", F.lit(GENDER_CODES["actor"])).otherwise(g)
    csv = csv_cast.select(
        "kind", "title_id", F.col("cast_name").alias("name"), F.col("cast_character").alias("character"), code.alias("gender")
    )
    api = api_cast.select(
        "kind",
        "title_id",
        F.col("cast_name").alias("name"),
        F.col("cast_character").alias("character"),
        F.col("cast_gender").cast("string").alias("gender"),
    )
    return csv.unionByName(api).distinct()


def conform_genres(csv_titles: DataFrame, api_genres: DataFrame) -> DataFrame:
    """One genre-combination text per title and feed.

    The delimited feed keeps its text as written; API genres are the title's
    distinct (id, name) pairs with the names sorted and comma-joined. A
    title's genre list is bounded by the genre vocabulary, so collecting it
    per title is safe.
    """
    csv = csv_titles.select("kind", "title_id", "genres")
    pairs = api_genres.select("kind", "title_id", "genre_id", "genre_name").distinct()
    api = sorted_string_agg(pairs, ["kind", "title_id"], "genre_name", ",", "genres")
    return csv.unionByName(api).distinct()


def _title_names(titles: DataFrame, kind: str, id_col: str) -> DataFrame:
    """One name per title: from the delimited feed when it has one, the
    smallest in binary order among the eligible names."""
    rows = titles.where(F.col("kind") == kind)
    feed_rank = F.when(F.col("feed") == "csv", 0).otherwise(1)
    best = F.min(F.struct(feed_rank.alias("r"), F.col("name").alias("name")))
    return rows.groupBy(F.col("title_id").alias(id_col)).agg(best.getField("name").alias("name"))


def dim_movies(titles: DataFrame) -> DataFrame:
    return _title_names(titles, "movie", "movie_id")


def dim_series(titles: DataFrame) -> DataFrame:
    return _title_names(titles, "series", "serie_id")


def dim_time(titles: DataFrame) -> DataFrame:
    """One row per release year with a dense key in year order."""
    years = titles.where(F.col("release_year").isNotNull()).select(F.col("release_year").alias("release_date")).distinct()
    return sequence_key(years, ["release_date"], "unique_time_id").select("unique_time_id", "release_date")


def _split_ids(df: DataFrame) -> list:
    return [
        F.when(F.col("kind") == "movie", F.col("title_id")).alias("movie_id"),
        F.when(F.col("kind") == "series", F.col("title_id")).alias("serie_id"),
    ]


def keyed_cast(credits: DataFrame) -> DataFrame:
    """Conformed credits numbered in (name, character, gender, kind, title_id) order."""
    return sequence_key(credits, ["name", "character", "gender", "kind", "title_id"], "unique_cast_id")


def keyed_genres(genres: DataFrame) -> DataFrame:
    """Conformed genre combinations numbered in (kind, title_id, genres) order."""
    return sequence_key(genres, ["kind", "title_id", "genres"], "unique_genre_id")


def dim_cast(keyed: DataFrame) -> DataFrame:
    return keyed.select("unique_cast_id", *_split_ids(keyed), "name", "character", "gender")


def dim_genres(keyed: DataFrame) -> DataFrame:
    return keyed.select("unique_genre_id", *_split_ids(keyed), "genres")


def with_title_key(dim: DataFrame) -> DataFrame:
    """Recover (kind, title_id) from a dimension's movie/series id pair."""
    kind = F.when(F.col("movie_id").isNotNull(), F.lit("movie")).otherwise(F.lit("series"))
    return dim.withColumn("kind", kind).withColumn("title_id", F.coalesce("movie_id", "serie_id"))


def fact_rows(
    titles: DataFrame,
    cast_keyed: DataFrame,
    genres_keyed: DataFrame,
    time_dim: DataFrame,
    names: DataFrame | None = None,
) -> DataFrame:
    """Every title version × its genre combinations (or one null) × its
    credits (or one null), carrying the credit and genre attributes with the
    keys so the wide table needs no second join.

    Everything attached per title (popularity, time key, name, genre combinations) is
    computed or joined while the rows are still one per version and combination; the
    credits expansion, which multiplies the rows, comes last so its output
    is never shuffled again.
    """
    on = ["kind", "title_id"]
    t = titles.select(
        "kind", "title_id", "release_year", "vote_average", "vote_count", popularity("vote_average", "vote_count").alias("popularity")
    )
    times = time_dim.select(F.col("release_date").alias("release_year"), "unique_time_id")
    t = lookup_join(t, times, "release_year")
    if names is not None:
        t = lookup_join(t, names, on)
    combos = genres_keyed.select(*on, "unique_genre_id", "genres")
    credits = cast_keyed.select(*on, "unique_cast_id", F.col("name").alias("cast_name"), "character", "gender")
    return expand_join(t.join(combos, on, "left"), credits, on)


def media_fact(rows: DataFrame) -> DataFrame:
    return rows.select(
        *_split_ids(rows), "unique_time_id", "unique_cast_id", "unique_genre_id", "vote_average", "vote_count"
    )


def title_names(movies: DataFrame, series: DataFrame) -> DataFrame:
    """Movie and series names under one (kind, title_id) key."""
    m = movies.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("title_id"), F.col("name").alias("title_name"))
    s = series.select(F.lit("series").alias("kind"), F.col("serie_id").alias("title_id"), F.col("name").alias("title_name"))
    return m.unionByName(s)


def media_wide(rows: DataFrame) -> DataFrame:
    """The fact flattened with its dimensions and the popularity;
    ``rows`` come from :func:`fact_rows` called with the title names."""
    return rows.select(
        "kind",
        "title_id",
        "title_name",
        "release_year",
        "cast_name",
        "character",
        "gender",
        "genres",
        "vote_average",
        "vote_count",
        "popularity",
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder and
    cut its lineage. Used for tables that feed many branches of one plan,
    such as keyed dimensions, whose key column Spark cannot share between
    branches."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Star:
    """The conformed tables, dimensions and fact of one trusted zone.

    Each table is built on first access, so a query that needs only the
    conformed titles does not pay for analysing the fact's plan. ``keep``
    (for example :func:`materialize`) is applied to the conformed titles and
    the keyed cast and genre tables, which the fact reads several times.
    """

    def __init__(self, trusted: dict[str, DataFrame], keep=None):
        self._trusted = trusted
        self._keep = keep or (lambda df: df)
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = getattr(self, "_" + name)()
        return self._built[name]

    def _titles(self):
        return self._keep(conform_titles(self._trusted["csv_titles"], self._trusted["api_titles"]))

    def _credits(self):
        return conform_credits(self._trusted["csv_cast"], self._trusted["api_cast"])

    def _genres(self):
        return conform_genres(self._trusted["csv_titles"], self._trusted["api_genres"])

    def _cast_keyed(self):
        return self._keep(keyed_cast(self["credits"]))

    def _genres_keyed(self):
        return self._keep(keyed_genres(self["genres"]))

    def _dim_time(self):
        return dim_time(self["titles"])

    def _dim_movies(self):
        return dim_movies(self["titles"])

    def _dim_series(self):
        return dim_series(self["titles"])

    def _dim_cast(self):
        return dim_cast(self["cast_keyed"])

    def _dim_genres(self):
        return dim_genres(self["genres_keyed"])

    def _fact_rows(self):
        return fact_rows(self["titles"], self["cast_keyed"], self["genres_keyed"], self["dim_time"])

    def _fact_table(self):
        return media_fact(self["fact_rows"])

    def _names(self):
        return title_names(self["dim_movies"], self["dim_series"])


def build_star(trusted: dict[str, DataFrame], keep=None) -> Star:
    """Conformed tables, the five dimensions and the fact, built on demand."""
    return Star(trusted, keep)


def star_from_dims(titles: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Fact rows rebuilt from already written dimensions, so the fact's keys
    are exactly the keys stored in those dimensions."""
    cast_k = with_title_key(dims["dim_cast"])
    genres_k = with_title_key(dims["dim_genres"])
    rows = fact_rows(titles, cast_k, genres_k, dims["dim_time"])
    return {"fact_rows": rows, "fact_table": media_fact(rows)}
