"""Expected-result SQL (DuckDB dialect) for the media-lake queries.

Each constant states in plain SQL what the matching query returns, over the
source tables ``title_artist_feed`` and ``api_title_docs`` registered as
views. Tests run both and compare. The SQL computes the answers the direct
way, over the exploded fact, so it also checks the per-title arithmetic the
Spark answers use.
"""

_PATH_DATE = r"""try_strptime(regexp_extract({c}, '/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1), '%Y/%m/%d')::DATE"""


def _path_date(c: str) -> str:
    return _PATH_DATE.format(c=c)


_KIND = r"""CASE regexp_extract(source_file, '([^/]+)/[0-9]{4}/[0-9]{2}/[0-9]{2}/', 1)
    WHEN 'movies' THEN 'movie' WHEN 'series' THEN 'series' END"""


def _nz(c: str) -> str:
    return f"CASE WHEN {c} = '\\N' THEN NULL ELSE {c} END"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({c}) AS INTEGER) END"


def _dbl(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    )


MEDIA_TRUSTED_CSV_TITLES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {_KIND} AS kind, {_nz('id')} AS title_id, {_nz('tituloPincipal')} AS name,
         {_nz('tituloOriginal')} AS original_name, {_nz('genero')} AS genres,
         {_int(_nz('anoLancamento'))} AS release_year, {_dbl(_nz('notaMedia'))} AS vote_average,
         {_int(_nz('numeroVotos'))} AS vote_count
  FROM title_artist_feed WHERE contains(genero, 'Crime')
) t
WHERE kind IS NOT NULL AND title_id IS NOT NULL AND name IS NOT NULL AND original_name IS NOT NULL
  AND genres IS NOT NULL AND release_year IS NOT NULL AND vote_average IS NOT NULL AND vote_count IS NOT NULL
"""

MEDIA_TRUSTED_CSV_CAST_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {_KIND} AS kind, {_nz('id')} AS title_id, {_nz('nomeArtista')} AS cast_name,
         {_nz('personagem')} AS cast_character, {_int(_nz('anoNascimento'))} AS cast_birth_year,
         {_nz('generoArtista')} AS cast_gender
  FROM title_artist_feed WHERE contains(genero, 'Crime')
) t
WHERE kind IS NOT NULL AND title_id IS NOT NULL AND cast_name IS NOT NULL AND cast_character IS NOT NULL
  AND cast_birth_year IS NOT NULL AND cast_gender IS NOT NULL
"""

_USABLE = "coalesce(len(genres), 0) > 0 AND coalesce(len(credits.\"cast\"), 0) > 0"
_TITLE_ID = "CASE WHEN kind = 'movie' THEN imdb_id ELSE external_ids.imdb_id END"


def _nq(c: str) -> str:
    return f"CASE WHEN {c} = '\"\"' THEN NULL ELSE {c} END"


MEDIA_TRUSTED_API_TITLES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {_nq('kind')} AS kind, {_nq(_TITLE_ID)} AS title_id,
         {_nq("CASE WHEN kind = 'movie' THEN title ELSE name END")} AS name,
         {_nq("CASE WHEN kind = 'movie' THEN original_title ELSE original_name END")} AS original_name,
         CASE WHEN kind = 'movie' THEN release_date ELSE first_air_date END AS release_date,
         popularity, vote_average, vote_count, {_path_date('source_file')} AS ingest_date
  FROM api_title_docs WHERE {_USABLE}
) t
WHERE title_id <> '' AND kind IS NOT NULL AND title_id IS NOT NULL AND name IS NOT NULL
  AND original_name IS NOT NULL AND release_date IS NOT NULL AND popularity IS NOT NULL
  AND vote_average IS NOT NULL AND vote_count IS NOT NULL AND ingest_date IS NOT NULL
"""

MEDIA_TRUSTED_API_CAST_SQL = f"""
SELECT DISTINCT kind, title_id, ingest_date, c.name AS cast_name,
       CASE WHEN c."character" = '""' THEN NULL ELSE c."character" END AS cast_character,
       c.gender AS cast_gender
FROM (
  SELECT kind, {_TITLE_ID} AS title_id, {_path_date('source_file')} AS ingest_date, unnest(credits."cast") AS c
  FROM api_title_docs WHERE {_USABLE}
) t
WHERE title_id IS NOT NULL AND title_id <> '' AND c."character" IS NOT NULL AND c."character" <> ''
  AND c."character" <> '""' AND c.gender IN (1, 2) AND c.name IS NOT NULL
"""

MEDIA_TRUSTED_API_GENRES_SQL = f"""
SELECT DISTINCT kind, title_id, ingest_date, g.id AS genre_id, g.name AS genre_name
FROM (
  SELECT kind, {_TITLE_ID} AS title_id, {_path_date('source_file')} AS ingest_date, unnest(genres) AS g
  FROM api_title_docs WHERE {_USABLE}
) t
WHERE title_id IS NOT NULL AND title_id <> '' AND kind IS NOT NULL AND ingest_date IS NOT NULL
  AND g.id IS NOT NULL AND g.name IS NOT NULL
"""

_TRUSTED_CTES = f"""
csv_titles AS ({MEDIA_TRUSTED_CSV_TITLES_SQL}),
csv_cast AS ({MEDIA_TRUSTED_CSV_CAST_SQL}),
api_titles AS ({MEDIA_TRUSTED_API_TITLES_SQL}),
api_cast AS ({MEDIA_TRUSTED_API_CAST_SQL}),
api_genres AS ({MEDIA_TRUSTED_API_GENRES_SQL})
"""

_CONFORM_CTES = f"""{_TRUSTED_CTES},
titles AS (
  SELECT *, 'csv' AS feed FROM (SELECT DISTINCT kind, title_id, name, vote_average, vote_count::BIGINT AS vote_count,
         release_year FROM csv_titles)
  UNION ALL
  SELECT *, 'api' AS feed FROM (SELECT DISTINCT kind, title_id, name, vote_average, vote_count,
         year(release_date)::INTEGER AS release_year FROM api_titles)
),
credits AS (
  SELECT kind, title_id, cast_name AS name, cast_character AS "character",
         CASE cast_gender WHEN 'actress' THEN '1' WHEN 'actor' THEN '2' ELSE cast_gender END AS gender FROM csv_cast
  UNION
  SELECT kind, title_id, cast_name, cast_character, cast_gender::VARCHAR FROM api_cast
),
genre_combos AS (
  SELECT kind, title_id, genres FROM csv_titles
  UNION
  SELECT kind, title_id, array_to_string(list_sort(list(genre_name)), ',') FROM (
    SELECT DISTINCT kind, title_id, genre_id, genre_name FROM api_genres) GROUP BY kind, title_id
)"""

MEDIA_CONFORM_TITLES_SQL = f"WITH {_CONFORM_CTES} SELECT * FROM titles"
MEDIA_CONFORM_CREDITS_SQL = f"WITH {_CONFORM_CTES} SELECT * FROM credits"
MEDIA_CONFORM_GENRES_SQL = f"WITH {_CONFORM_CTES} SELECT * FROM genre_combos"

_STAR_CTES = f"""{_CONFORM_CTES},
dim_movies AS (
  SELECT title_id AS movie_id, min(name) FILTER (WHERE feed = 'csv') AS c, min(name) AS a FROM titles
  WHERE kind = 'movie' GROUP BY title_id
),
dim_series AS (
  SELECT title_id AS serie_id, min(name) FILTER (WHERE feed = 'csv') AS c, min(name) AS a FROM titles
  WHERE kind = 'series' GROUP BY title_id
),
dim_time AS (
  SELECT row_number() OVER (ORDER BY release_year)::BIGINT AS unique_time_id, release_year AS release_date
  FROM (SELECT DISTINCT release_year FROM titles WHERE release_year IS NOT NULL)
),
cast_keyed AS (
  SELECT row_number() OVER (ORDER BY name, "character", gender, kind, title_id)::BIGINT AS unique_cast_id, *
  FROM credits
),
genre_keyed AS (
  SELECT row_number() OVER (ORDER BY kind, title_id, genres)::BIGINT AS unique_genre_id, * FROM genre_combos
),
wide AS (
  SELECT t.kind, t.title_id, coalesce(m.c, m.a, s.c, s.a) AS title_name, d.release_date AS release_year,
         d.unique_time_id, c.unique_cast_id, c.name AS cast_name, c."character", c.gender,
         g.unique_genre_id, g.genres, t.vote_average, t.vote_count,
         CASE WHEN t.vote_count > 0 AND t.vote_average IS NOT NULL THEN t.vote_average * log10(t.vote_count) END
           AS popularity
  FROM titles t
  LEFT JOIN cast_keyed c ON c.kind = t.kind AND c.title_id = t.title_id
  LEFT JOIN genre_keyed g ON g.kind = t.kind AND g.title_id = t.title_id
  LEFT JOIN dim_time d ON d.release_date = t.release_year
  LEFT JOIN dim_movies m ON t.kind = 'movie' AND m.movie_id = t.title_id
  LEFT JOIN dim_series s ON t.kind = 'series' AND s.serie_id = t.title_id
)"""

MEDIA_DIM_MOVIES_SQL = f"WITH {_STAR_CTES} SELECT movie_id, coalesce(c, a) AS name FROM dim_movies"
MEDIA_DIM_SERIES_SQL = f"WITH {_STAR_CTES} SELECT serie_id, coalesce(c, a) AS name FROM dim_series"
MEDIA_DIM_TIME_SQL = f"WITH {_STAR_CTES} SELECT * FROM dim_time"
MEDIA_DIM_CAST_SQL = f"""WITH {_STAR_CTES}
SELECT unique_cast_id, CASE WHEN kind = 'movie' THEN title_id END AS movie_id,
       CASE WHEN kind = 'series' THEN title_id END AS serie_id, name, "character", gender FROM cast_keyed"""
MEDIA_DIM_GENRES_SQL = f"""WITH {_STAR_CTES}
SELECT unique_genre_id, CASE WHEN kind = 'movie' THEN title_id END AS movie_id,
       CASE WHEN kind = 'series' THEN title_id END AS serie_id, genres FROM genre_keyed"""
MEDIA_FACT_SQL = f"""WITH {_STAR_CTES}
SELECT CASE WHEN kind = 'movie' THEN title_id END AS movie_id, CASE WHEN kind = 'series' THEN title_id END AS serie_id,
       unique_time_id, unique_cast_id, unique_genre_id, vote_average, vote_count FROM wide"""
MEDIA_WIDE_SQL = f"""WITH {_STAR_CTES}
SELECT kind, title_id, title_name, release_year, cast_name, "character", gender, genres, vote_average, vote_count,
       popularity FROM wide"""

POPULARITY_BY_YEAR_SQL = f"""WITH {_STAR_CTES}
SELECT release_year, avg(popularity) AS mean_popularity, count(*)::BIGINT AS fact_rows FROM wide GROUP BY release_year"""

POPULARITY_BY_YEAR_TITLES_SQL = f"""WITH {_STAR_CTES},
picked AS (
  SELECT *, row_number() OVER (PARTITION BY kind, title_id ORDER BY vote_count DESC, vote_average DESC,
         CASE feed WHEN 'csv' THEN 0 ELSE 1 END, name, release_year) AS rn FROM titles
)
SELECT release_year,
       avg(CASE WHEN vote_count > 0 AND vote_average IS NOT NULL THEN vote_average * log10(vote_count) END)
         AS mean_popularity,
       count(*)::BIGINT AS titles
FROM picked WHERE rn = 1 GROUP BY release_year"""

TOP_TITLES_BY_POPULARITY_SQL = f"""WITH {_STAR_CTES},
best AS (
  SELECT kind, title_id, any_value(title_name) AS name, max(popularity) AS max_popularity FROM wide
  GROUP BY kind, title_id HAVING max(popularity) IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY max_popularity DESC, title_id)::INTEGER AS rank FROM best
)
SELECT kind, rank, title_id, name, max_popularity FROM ranked WHERE rank <= 10"""

TOP_PERFORMERS_SQL = f"""WITH {_STAR_CTES},
counts AS (SELECT cast_name, count(*)::BIGINT AS appearances FROM wide WHERE cast_name IS NOT NULL GROUP BY cast_name),
ranked AS (SELECT *, row_number() OVER (ORDER BY appearances DESC, cast_name)::INTEGER AS rank FROM counts)
SELECT rank, cast_name, appearances FROM ranked WHERE rank <= 10"""

GENDER_SHARE_BY_ERA_SQL = f"""WITH {_STAR_CTES},
rows_ AS (
  SELECT kind, CASE WHEN release_year < 2000 THEN 'before_2000' ELSE 'from_2000' END AS era,
         CASE gender WHEN '1' THEN 'actress' ELSE 'actor' END AS gender_label
  FROM wide WHERE gender IN ('1', '2') AND release_year IS NOT NULL
),
counts AS (
  SELECT kind, era, gender_label, count(*)::BIGINT AS appearances FROM rows_ GROUP BY ALL
),
shares AS (
  SELECT *, appearances / sum(appearances) OVER (PARTITION BY kind, era) AS share FROM counts
),
eras AS (SELECT DISTINCT kind, era FROM counts),
gap AS (
  SELECT e.era, l.gender_label,
         CASE WHEN bool_or(e.kind = 'series') AND bool_or(e.kind = 'movie') THEN
           coalesce(max(CASE WHEN s.kind = 'series' THEN s.share END), 0)
           - coalesce(max(CASE WHEN s.kind = 'movie' THEN s.share END), 0) END AS series_minus_movie
  FROM eras e JOIN (SELECT DISTINCT era, gender_label FROM counts) l ON l.era = e.era
  LEFT JOIN shares s ON s.kind = e.kind AND s.era = e.era AND s.gender_label = l.gender_label
  GROUP BY e.era, l.gender_label
)
SELECT s.kind, s.era, s.gender_label, s.appearances, s.share, g.series_minus_movie
FROM shares s JOIN gap g ON g.era = s.era AND g.gender_label = s.gender_label"""

GENRE_COMBO_POPULARITY_SQL = f"""WITH {_STAR_CTES}
SELECT kind, genres, avg(popularity) AS mean_popularity, count(*)::BIGINT AS appearances
FROM wide WHERE genres IS NOT NULL GROUP BY kind, genres"""

_DATASET = r"""regexp_extract(source_file, '([^/]+)/[0-9]{4}/[0-9]{2}/[0-9]{2}/', 1)"""

MEDIA_LAND_RAW_FEEDS_SQL = f"""
SELECT 'local' AS origin, 'csv' AS fmt, {_DATASET} AS dataset, {_path_date('source_file')} AS ingest_date,
       count(*)::BIGINT AS row_count
FROM title_artist_feed WHERE {_path_date('source_file')} IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'api', 'json', {_DATASET}, {_path_date('source_file')}, count(*)::BIGINT
FROM api_title_docs WHERE {_path_date('source_file')} IS NOT NULL GROUP BY ALL
"""

MEDIA_RAW_TO_TRUSTED_JOB_SQL = f"""WITH {_TRUSTED_CTES}
SELECT 'csv_titles' AS table_name, NULL::DATE AS ingest_date, count(*)::BIGINT AS row_count FROM csv_titles
UNION ALL SELECT 'csv_cast', NULL::DATE, count(*)::BIGINT FROM csv_cast
UNION ALL SELECT 'api_titles', ingest_date, count(*)::BIGINT FROM api_titles GROUP BY ingest_date
UNION ALL SELECT 'api_cast', ingest_date, count(*)::BIGINT FROM api_cast GROUP BY ingest_date
UNION ALL SELECT 'api_genres', ingest_date, count(*)::BIGINT FROM api_genres GROUP BY ingest_date
"""

_REFINED_COUNTS = """
SELECT 'dim_movies' AS table_name, count(*)::BIGINT AS row_count FROM dim_movies
UNION ALL SELECT 'dim_series', count(*)::BIGINT FROM dim_series
UNION ALL SELECT 'dim_time', count(*)::BIGINT FROM dim_time
UNION ALL SELECT 'dim_cast', count(*)::BIGINT FROM cast_keyed
UNION ALL SELECT 'dim_genres', count(*)::BIGINT FROM genre_keyed
UNION ALL SELECT 'fact_table', count(*)::BIGINT FROM wide"""

MEDIA_REFINED_JOB_SQL = f"WITH {_STAR_CTES} {_REFINED_COUNTS}"

MEDIA_DAILY_RUN_SQL = f"""{_REFINED_COUNTS}
UNION ALL SELECT 'csv_titles', count(*)::BIGINT FROM csv_titles
UNION ALL SELECT 'csv_cast', count(*)::BIGINT FROM csv_cast
UNION ALL SELECT 'api_titles', count(*)::BIGINT FROM api_titles
UNION ALL SELECT 'api_cast', count(*)::BIGINT FROM api_cast
UNION ALL SELECT 'api_genres', count(*)::BIGINT FROM api_genres
UNION ALL SELECT 'popularity_by_year', count(*)::BIGINT FROM ({POPULARITY_BY_YEAR_SQL})
UNION ALL SELECT 'top_titles_by_popularity', count(*)::BIGINT FROM ({TOP_TITLES_BY_POPULARITY_SQL})
UNION ALL SELECT 'top_performers', count(*)::BIGINT FROM ({TOP_PERFORMERS_SQL})
UNION ALL SELECT 'gender_share_by_era', count(*)::BIGINT FROM ({GENDER_SHARE_BY_ERA_SQL})
UNION ALL SELECT 'genre_combo_popularity', count(*)::BIGINT FROM ({GENRE_COMBO_POPULARITY_SQL})
"""
MEDIA_DAILY_RUN_SQL = f"WITH {_STAR_CTES} {MEDIA_DAILY_RUN_SQL}"

MEDIA_STAR_CHECKS_SQL = """
SELECT NULL::VARCHAR AS table_name, NULL::VARCHAR AS key_column, NULL::VARCHAR AS key_value,
       NULL::VARCHAR AS problem, NULL::BIGINT AS n
WHERE false
"""

_PICKED = """
picked AS (
  SELECT kind, title_id, release_year,
         CASE WHEN vote_count > 0 AND vote_average IS NOT NULL THEN vote_average * log10(vote_count) END AS popularity
  FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, title_id ORDER BY vote_count DESC, vote_average DESC,
           CASE feed WHEN 'csv' THEN 0 ELSE 1 END, name, release_year) AS rn FROM titles
  ) WHERE rn = 1
)"""

TOP_PERFORMERS_TITLES_SQL = f"""WITH {_CONFORM_CTES},
counts AS (
  SELECT name AS cast_name, count(*)::BIGINT AS titles FROM (
    SELECT DISTINCT c.kind, c.title_id, c.name FROM credits c
    WHERE EXISTS (SELECT 1 FROM titles t WHERE t.kind = c.kind AND t.title_id = c.title_id)
  ) WHERE name IS NOT NULL GROUP BY name
),
ranked AS (SELECT *, row_number() OVER (ORDER BY titles DESC, cast_name)::INTEGER AS rank FROM counts)
SELECT rank, cast_name, titles FROM ranked WHERE rank <= 10"""

GENDER_SHARE_BY_ERA_TITLES_SQL = f"""WITH {_CONFORM_CTES}, {_PICKED},
counts AS (
  SELECT c.kind, CASE WHEN p.release_year < 2000 THEN 'before_2000' ELSE 'from_2000' END AS era,
         CASE c.gender WHEN '1' THEN 'actress' ELSE 'actor' END AS gender_label, count(*)::BIGINT AS appearances
  FROM credits c JOIN picked p ON p.kind = c.kind AND p.title_id = c.title_id
  WHERE c.gender IN ('1', '2') AND p.release_year IS NOT NULL GROUP BY ALL
),
shares AS (SELECT *, appearances / sum(appearances) OVER (PARTITION BY kind, era) AS share FROM counts),
eras AS (SELECT DISTINCT kind, era FROM counts),
gap AS (
  SELECT e.era, l.gender_label,
         CASE WHEN bool_or(e.kind = 'series') AND bool_or(e.kind = 'movie') THEN
           coalesce(max(CASE WHEN s.kind = 'series' THEN s.share END), 0)
           - coalesce(max(CASE WHEN s.kind = 'movie' THEN s.share END), 0) END AS series_minus_movie
  FROM eras e JOIN (SELECT DISTINCT era, gender_label FROM counts) l ON l.era = e.era
  LEFT JOIN shares s ON s.kind = e.kind AND s.era = e.era AND s.gender_label = l.gender_label
  GROUP BY e.era, l.gender_label
)
SELECT s.kind, s.era, s.gender_label, s.appearances, s.share, g.series_minus_movie
FROM shares s JOIN gap g ON g.era = s.era AND g.gender_label = s.gender_label"""

GENRE_COMBO_POPULARITY_TITLES_SQL = f"""WITH {_CONFORM_CTES}, {_PICKED}
SELECT g.kind, g.genres, avg(p.popularity) AS mean_popularity, count(*)::BIGINT AS titles
FROM genre_combos g JOIN picked p ON p.kind = g.kind AND p.title_id = g.title_id
WHERE g.genres IS NOT NULL GROUP BY g.kind, g.genres"""

_LEAD_NAME = "CASE WHEN kind = 'movie' THEN {} ELSE {} END"
MEDIA_TRUSTED_LEAD_TITLES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT kind, id AS title_id, {_LEAD_NAME.format('title', 'name')} AS name,
         {_LEAD_NAME.format('original_title', 'original_name')} AS original_name,
         CASE WHEN kind <> 'movie' THEN origin_country END AS origin_country, genre_ids,
         {_LEAD_NAME.format('release_date', 'first_air_date')} AS release_date, popularity, vote_average, vote_count,
         {_path_date('source_file')} AS ingest_date
  FROM api_lead_docs WHERE len("cast") > 0
) t
WHERE title_id IS NOT NULL AND name IS NOT NULL AND original_name IS NOT NULL AND (kind = 'movie' OR origin_country IS NOT NULL)
  AND genre_ids IS NOT NULL AND release_date IS NOT NULL AND popularity IS NOT NULL AND vote_average IS NOT NULL
  AND vote_count IS NOT NULL AND ingest_date IS NOT NULL
"""

MEDIA_TRUSTED_LEAD_CAST_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT kind, id AS title_id, {_path_date('source_file')} AS ingest_date, c.id AS cast_id, c.nome AS cast_name,
         c.personagem AS cast_character, c.data_nascimento AS cast_birthdate, c.sexo_ator AS cast_gender
  FROM (SELECT *, unnest("cast") AS c FROM api_lead_docs)
) t
WHERE cast_gender IN (1, 2) AND ingest_date IS NOT NULL AND cast_id IS NOT NULL AND cast_name IS NOT NULL
  AND cast_character IS NOT NULL AND cast_birthdate IS NOT NULL
"""


def _lacks(columns: dict[str, str]) -> str:
    cases = ", ".join(f"CASE WHEN {condition} THEN '{name}' END" for name, condition in columns.items())
    return f"list_sort(list_filter([{cases}], lambda x: x IS NOT NULL))"


_CSV_LACKS = {
    "kind": f"({_KIND}) IS NULL",
    "title_id": f"({_nz('id')}) IS NULL",
    "name": f"({_nz('tituloPincipal')}) IS NULL",
    "original_name": f"({_nz('tituloOriginal')}) IS NULL",
    "release_year": f"({_int(_nz('anoLancamento'))}) IS NULL",
    "vote_average": f"({_dbl(_nz('notaMedia'))}) IS NULL",
    "vote_count": f"({_int(_nz('numeroVotos'))}) IS NULL",
}
_API_LACKS = {
    "title_id": f"coalesce({_TITLE_ID}, '') IN ('', '\"\"')",
    "name": f"({_nq(_LEAD_NAME.format('title', 'name'))}) IS NULL",
    "original_name": f"({_nq(_LEAD_NAME.format('original_title', 'original_name'))}) IS NULL",
    "release_date": f"({_LEAD_NAME.format('release_date', 'first_air_date')}) IS NULL",
    "popularity": "popularity IS NULL",
    "vote_average": "vote_average IS NULL",
    "vote_count": "vote_count IS NULL",
    "ingest_date": f"({_path_date('source_file')}) IS NULL",
    "genres": "coalesce(len(genres), 0) = 0",
    "cast": 'coalesce(len(credits."cast"), 0) = 0',
}
MEDIA_TRUSTED_REJECTS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'csv' AS feed, source_file, line_no AS record, {_lacks(_CSV_LACKS)} AS missing
  FROM title_artist_feed WHERE contains(genero, 'Crime')
  UNION ALL
  SELECT 'api', source_file, id, {_lacks(_API_LACKS)} FROM api_title_docs
) WHERE len(missing) > 0
"""

MEDIA_TITLE_CATALOG_SQL = f"""WITH {_CONFORM_CTES},
best AS (
  SELECT * FROM titles QUALIFY row_number() OVER (PARTITION BY kind, title_id ORDER BY vote_count DESC, vote_average DESC,
         CASE feed WHEN 'csv' THEN 0 ELSE 1 END, name, release_year) = 1
)
SELECT kind, title_id, name, release_year, vote_average, vote_count,
       CASE WHEN vote_count > 0 THEN vote_average * log10(vote_count) END AS popularity,
       coalesce((SELECT list_sort(list(DISTINCT g)) FROM (
         SELECT unnest(string_split(genres, ',')) AS g FROM genre_combos c WHERE c.kind = b.kind AND c.title_id = b.title_id
       ) WHERE g <> ''), []) AS genres,
       (SELECT count(DISTINCT name) FROM credits c WHERE c.kind = b.kind AND c.title_id = b.title_id)::BIGINT AS performers,
       EXISTS (SELECT 1 FROM titles t WHERE t.kind = b.kind AND t.title_id = b.title_id AND feed = 'csv') AS in_csv,
       EXISTS (SELECT 1 FROM titles t WHERE t.kind = b.kind AND t.title_id = b.title_id AND feed = 'api') AS in_api
FROM best b"""

PERFORMER_AGE_BANDS_SQL = f"""
WITH people AS (SELECT DISTINCT kind, title_id, cast_name, cast_birth_year FROM ({MEDIA_TRUSTED_CSV_CAST_SQL})
                WHERE cast_gender IN ('actress', 'actor')),
released AS (SELECT kind, title_id, min(release_year) AS release_year FROM ({MEDIA_TRUSTED_CSV_TITLES_SQL}) GROUP BY ALL),
aged AS (SELECT kind, release_year, release_year - cast_birth_year AS age FROM people JOIN released USING (kind, title_id)),
bands AS (
  SELECT kind, release_year, age_band, count(*) FILTER (age >= low AND age < high) AS appearances, count(*) AS everyone
  FROM aged, (VALUES ('young', 0, 30), ('adult', 30, 60), ('elderly', 60, 100000)) b(age_band, low, high) WHERE age >= 0 GROUP BY ALL
)
SELECT b.kind, b.release_year, b.age_band, b.appearances::BIGINT AS appearances, b.appearances / b.everyone AS share,
       s.appearances / s.everyone - m.appearances / m.everyone AS series_minus_movie
FROM bands b LEFT JOIN bands s ON s.kind = 'series' AND s.release_year = b.release_year AND s.age_band = b.age_band
LEFT JOIN bands m ON m.kind = 'movie' AND m.release_year = b.release_year AND m.age_band = b.age_band"""

MEDIA_TITLE_HISTORY_SQL = f"""
WITH dated AS (
  SELECT kind, id, {_path_date('source_file')} AS day, source_file, CASE WHEN kind = 'movie' THEN title ELSE name END AS name,
         CASE WHEN kind = 'movie' THEN release_date ELSE first_air_date END AS release_date, vote_average, vote_count
  FROM api_title_docs
),
versions AS (
  SELECT * EXCLUDE (source_file) FROM dated WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY kind, id, day ORDER BY vote_count DESC NULLS LAST, source_file) = 1
),
starts AS (
  SELECT * FROM versions WINDOW t AS (PARTITION BY kind, id ORDER BY day)
  QUALIFY row_number() OVER t = 1 OR name IS DISTINCT FROM lag(name) OVER t OR release_date IS DISTINCT FROM lag(release_date) OVER t
       OR vote_average IS DISTINCT FROM lag(vote_average) OVER t OR vote_count IS DISTINCT FROM lag(vote_count) OVER t
)
SELECT kind, id, day AS valid_from, lead(day) OVER t AS valid_to, name, release_date, vote_average, vote_count,
       vote_count - lag(vote_count) OVER t AS votes_gained
FROM starts WINDOW t AS (PARTITION BY kind, id ORDER BY day)"""
