"""Raw → Trusted for the crime-media lake.

Two feeds arrive in the raw zone:

* a delimited title feed, one line per title and performer, every value as
  text with ``\\N`` for null;
* landed API detail documents, one nested record per title version.

The trusted stage types and filters them into five tables: titles and cast
of the delimited feed (crime titles only), and titles, cast and genres of the
API feed keyed by the external title id and dated by landing date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.functions.columns import date_from_path, nullify_token, parse_double, parse_int, present
from lakekit.operators.clean import drop_incomplete, nullify_tokens
from lakekit.operators.nested import explode_children

NULL_TOKEN = "\\N"  # whole-cell null marker of the delimited feed
EMPTY_QUOTES = '""'  # two quote characters the API uses for an empty text
CRIME = "Crime"

# Folder name in a landed path → title kind.
KIND_FOLDERS = {"movies": "movie", "series": "series"}

DATED_FOLDER = r"([^/]+)/[0-9]{4}/[0-9]{2}/[0-9]{2}/"


def kind_folder(path: Column) -> Column:
    """The dataset folder right before the first /YYYY/MM/DD/ of a path."""
    folder = F.regexp_extract(path, DATED_FOLDER, 1)
    return F.when(folder != "", folder)


def kind_from_path(path: Column) -> Column:
    """Title kind from the dataset folder; the path is parsed once per row."""
    kinds = F.create_map(*[F.lit(x) for pair in KIND_FOLDERS.items() for x in pair])
    return F.try_element_at(kinds, F.regexp_extract(path, DATED_FOLDER, 1))


def _judged(rows: DataFrame, titles: dict[str, Column], lacking: list[Column] = ()) -> DataFrame:
    """The rows unchanged, with the trusted ``title`` each would give and, sorted, what it is ``missing``."""
    # A title is typed once; what it lacks is read off the result.
    typed = rows.withColumn("title", F.struct(*[value.alias(name) for name, value in titles.items()]))
    null = [F.when(F.col(f"title.{name}").isNull(), F.lit(name)) for name in titles]
    return typed.withColumn("missing", F.array_sort(F.array_distinct(F.array_compact(F.array(*null, *lacking)))))


def accepted(judged: DataFrame) -> DataFrame:
    """The distinct trusted titles among judged rows."""
    return judged.where(F.size("missing") == 0).select("title.*").distinct()


def judged_csv(feed: DataFrame, genre: str = CRIME) -> DataFrame:
    """All lines of crime titles in the delimited feed, judged."""
    value = lambda column: nullify_token(F.col(column), NULL_TOKEN)
    titles = {
        "kind": kind_from_path(F.col("source_file")),
        "title_id": value("id"),
        "name": value("tituloPincipal"),
        "original_name": value("tituloOriginal"),
        "genres": value("genero"),
        "release_year": parse_int(value("anoLancamento")),
        "vote_average": parse_double(value("notaMedia")),
        "vote_count": parse_int(value("numeroVotos")),
    }
    return _judged(feed.where(F.col("genero").contains(genre)), titles)


def csv_titles(feed: DataFrame, genre: str = CRIME) -> DataFrame:
    """Typed crime titles of the delimited feed, one row per distinct version.

    The feed repeats a title on the line of each of its performers, so equal
    titles are merged before they are parsed.
    """
    cols = ["source_file", "id", "tituloPincipal", "tituloOriginal", "genero", "anoLancamento", "notaMedia", "numeroVotos"]
    return accepted(judged_csv(feed.select(*cols).distinct(), genre))


def csv_cast(feed: DataFrame, genre: str = CRIME) -> DataFrame:
    """Credits of crime titles in the delimited feed, complete rows only."""
    crime = feed.where(F.col("genero").contains(genre))
    cols = ["source_file", "id", "nomeArtista", "personagem", "anoNascimento", "generoArtista"]
    clean = nullify_tokens(crime.select(*cols), [NULL_TOKEN], cols[1:])
    typed = clean.select(
        kind_from_path(F.col("source_file")).alias("kind"),
        F.col("id").alias("title_id"),
        F.col("nomeArtista").alias("cast_name"),
        F.col("personagem").alias("cast_character"),
        parse_int("anoNascimento").alias("cast_birth_year"),
        F.col("generoArtista").alias("cast_gender"),
    )
    return drop_incomplete(typed).distinct()


def _usable_docs(docs: DataFrame) -> DataFrame:
    """Documents with at least one genre and one cast member."""
    return docs.where((F.size("genres") > 0) & (F.size(F.col("credits.cast")) > 0))


def by_kind(movie: str, series: str) -> Column:
    return F.when(F.col("kind") == "movie", F.col(movie)).otherwise(F.col(series))


def _title_id() -> Column:
    return F.when(F.col("kind") == "movie", F.col("imdb_id")).otherwise(F.col("external_ids.imdb_id"))


def _no_quotes(c: Column) -> Column:
    return F.when(c != EMPTY_QUOTES, c)


def judged_api(docs: DataFrame) -> DataFrame:
    """All landed documents, judged; one without a genre or without a cast member gives no title."""
    titles = {
        "kind": _no_quotes(F.col("kind")),
        "title_id": _no_quotes(_title_id()),
        "name": _no_quotes(by_kind("title", "name")),
        "original_name": _no_quotes(by_kind("original_title", "original_name")),
        "release_date": by_kind("release_date", "first_air_date"),
        "popularity": F.col("popularity"),
        "vote_average": F.col("vote_average"),
        "vote_count": F.col("vote_count"),
        "ingest_date": date_from_path(F.col("source_file")),
    }
    lacking = [
        F.when(_title_id() == "", F.lit("title_id")),
        F.when(F.coalesce(F.size("genres"), F.lit(0)) <= 0, F.lit("genres")),
        F.when(F.coalesce(F.size(F.col("credits.cast")), F.lit(0)) <= 0, F.lit("cast")),
    ]
    return _judged(docs, titles, lacking)


def api_titles(docs: DataFrame) -> DataFrame:
    """Trusted API titles per landing date and version, complete rows only."""
    return accepted(judged_api(docs))


def api_cast(docs: DataFrame) -> DataFrame:
    """Trusted API credits: female or male performers with a character."""
    keyed = _usable_docs(docs).select(
        "kind",
        _title_id().alias("title_id"),
        date_from_path(F.col("source_file")).alias("ingest_date"),
        F.col("credits.cast").alias("cast"),
    )
    usable = explode_children(keyed, ["kind", "title_id", "ingest_date"], "cast", "c")
    rows = usable.select(
        "kind",
        "title_id",
        "ingest_date",
        F.col("c.name").alias("cast_name"),
        _no_quotes(F.col("c.character")).alias("cast_character"),
        F.col("c.gender").alias("cast_gender"),
    )
    keep = present("title_id") & present("cast_character") & F.col("cast_gender").isin(1, 2) & F.col("cast_name").isNotNull()
    return rows.where(keep).distinct()


def api_genres(docs: DataFrame) -> DataFrame:
    """Trusted API genres: one row per title, landing date and genre."""
    keyed = _usable_docs(docs).select(
        "kind",
        _title_id().alias("title_id"),
        date_from_path(F.col("source_file")).alias("ingest_date"),
        "genres",
    )
    usable = explode_children(keyed, ["kind", "title_id", "ingest_date"], "genres", "g")
    rows = usable.select(
        "kind", "title_id", "ingest_date", F.col("g.id").alias("genre_id"), F.col("g.name").alias("genre_name")
    )
    return drop_incomplete(rows.where(present("title_id"))).distinct()


def build_trusted(feed: DataFrame, docs: DataFrame) -> dict[str, DataFrame]:
    """All five trusted tables, keyed by their short table names."""
    return {
        "csv_titles": csv_titles(feed),
        "csv_cast": csv_cast(feed),
        "api_titles": api_titles(docs),
        "api_cast": api_cast(docs),
        "api_genres": api_genres(docs),
    }


# Declared layout of the earlier API document format: lead cast nested in the
# title with Portuguese field names, genre ids as text.
FIRST_LAYOUT_SCHEMA = (
    "source_file string, kind string, id bigint, title string, original_title string, release_date date, "
    "name string, original_name string, first_air_date date, origin_country string, genre_ids string, "
    "popularity double, vote_average double, vote_count bigint, "
    "cast array<struct<id:bigint, nome:string, personagem:string, data_nascimento:date, sexo_ator:int>>"
)


def lead_titles(docs: DataFrame) -> DataFrame:
    """Trusted titles from documents in the earlier layout, keyed by the API's
    integer id; complete rows only, though a movie has no country. A title
    without cast gives no row."""
    titles = docs.where(F.size("cast") > 0).select(
        "kind",
        F.col("id").alias("title_id"),
        by_kind("title", "name").alias("name"),
        by_kind("original_title", "original_name").alias("original_name"),
        F.when(F.col("kind") != "movie", F.col("origin_country")).alias("origin_country"),
        "genre_ids",
        by_kind("release_date", "first_air_date").alias("release_date"),
        "popularity",
        "vote_average",
        "vote_count",
        date_from_path(F.col("source_file")).alias("ingest_date"),
    )
    complete = drop_incomplete(titles, [c for c in titles.columns if c != "origin_country"])
    return complete.where((F.col("kind") == "movie") | F.col("origin_country").isNotNull()).distinct()


def lead_cast(docs: DataFrame) -> DataFrame:
    """Trusted lead credits from documents in the earlier layout: female or
    male performers, complete rows only. A credit doesn't need its title."""
    credits = explode_children(docs, ["kind", "id", "source_file"], "cast", "c").select(
        "kind",
        F.col("id").alias("title_id"),
        date_from_path(F.col("source_file")).alias("ingest_date"),
        F.col("c.id").alias("cast_id"),
        F.col("c.nome").alias("cast_name"),
        F.col("c.personagem").alias("cast_character"),
        F.col("c.data_nascimento").alias("cast_birthdate"),
        F.col("c.sexo_ator").alias("cast_gender"),
    )
    return drop_incomplete(credits.where(F.col("cast_gender").isin(1, 2))).distinct()
