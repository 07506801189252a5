"""People register: cohort counts and a reproducible synthetic generator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.draws import uniform_index, uniform_int, weighted_label
from lakekit.operators.clean import bucket_ranges
from lakekit.operators.keys import sequence_key
from lakekit.sources.tables import read_table

# Generation labels and their inclusive birth-year bounds.
GENERATIONS = [
    (1944, 1964, "Baby Boomers"),
    (1965, 1979, "Geração X"),
    (1980, 1994, "Millennials"),
    (1995, 2015, "Geração Z"),
]

# Education levels and the cumulative weights of the draw (3/9, 4/9, 2/9).
EDUCATION = ["Fundamental", "Medio", "Superior"]
EDUCATION_CUMULATIVE = [3 / 9, 7 / 9, 1.0]

GENERATE_ROWS = 10_000_000
GENERATE_SEED = 40
FIRST_YEAR, LAST_YEAR = 1945, 2010

# Pools up to this many rows are broadcast to the generated rows; larger
# pools are joined with a shuffle.
BROADCAST_POOL_ROWS = 1_000_000


def _people(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "people_register")


def people_born_after_2000(spark: SparkSession, root: str) -> DataFrame:
    return _people(spark, root).agg(F.count_if(F.col("ano_nascimento") > 2000).cast("bigint").alias("born_after_2000"))


def people_millennials(spark: SparkSession, root: str) -> DataFrame:
    born = F.col("ano_nascimento").between(1980, 1994)
    return _people(spark, root).agg(F.count_if(born).cast("bigint").alias("millennials"))


def generation_counts(people: DataFrame) -> DataFrame:
    gen = bucket_ranges("ano_nascimento", GENERATIONS)
    return people.groupBy("pais", gen.alias("generation")).agg(F.count(F.lit(1)).alias("quantity"))


def people_generation_counts(spark: SparkSession, root: str) -> DataFrame:
    return generation_counts(_people(spark, root))


def _pool(values: DataFrame, col: str, idx: str) -> tuple[DataFrame, int]:
    """Distinct values in ascending binary order, numbered from 0."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    keyed = sequence_key(distinct, [col], idx, start=0)
    return keyed, keyed.count()


def _attach(rows: DataFrame, pool: DataFrame, size: int, idx: str) -> DataFrame:
    side = F.broadcast(pool) if size <= BROADCAST_POOL_ROWS else pool
    return rows.join(side, idx, "left")


def generate_people(people: DataFrame, n: int = GENERATE_ROWS, seed: int = GENERATE_SEED) -> DataFrame:
    """``n`` people drawn reproducibly: a name from the register's distinct
    names, a weighted education level, a country from its distinct countries
    and a birth year in 1945..2010. Each draw hashes (seed, column, row id),
    so the table is the same on any cluster size."""
    spark = people.sparkSession
    names, n_names = _pool(people, "nome", "_name_idx")
    countries, n_countries = _pool(people, "pais", "_country_idx")
    rows = spark.range(n).select(
        F.col("id"),
        uniform_index("id", "nome", seed, n_names).alias("_name_idx"),
        weighted_label("id", "escolaridade", seed, EDUCATION, EDUCATION_CUMULATIVE).alias("escolaridade"),
        uniform_index("id", "pais", seed, n_countries).alias("_country_idx"),
        uniform_int("id", "ano_nascimento", seed, FIRST_YEAR, LAST_YEAR).alias("ano_nascimento"),
    )
    rows = _attach(rows, names, n_names, "_name_idx")
    rows = _attach(rows, countries, n_countries, "_country_idx")
    return rows.select("id", "nome", "escolaridade", "pais", "ano_nascimento")


def people_generate(spark: SparkSession, root: str) -> DataFrame:
    return generate_people(_people(spark, root))


PEOPLE_BORN_AFTER_2000_SQL = "SELECT count(*) FILTER (WHERE ano_nascimento > 2000)::BIGINT AS born_after_2000 FROM people_register"
PEOPLE_MILLENNIALS_SQL = (
    "SELECT count(*) FILTER (WHERE ano_nascimento BETWEEN 1980 AND 1994)::BIGINT AS millennials FROM people_register"
)
PEOPLE_GENERATION_COUNTS_SQL = """
SELECT pais,
  CASE WHEN ano_nascimento BETWEEN 1944 AND 1964 THEN 'Baby Boomers'
       WHEN ano_nascimento BETWEEN 1965 AND 1979 THEN 'Geração X'
       WHEN ano_nascimento BETWEEN 1980 AND 1994 THEN 'Millennials'
       WHEN ano_nascimento BETWEEN 1995 AND 2015 THEN 'Geração Z' END AS generation,
  count(*)::BIGINT AS quantity
FROM people_register GROUP BY ALL
"""

PEOPLE_GENERATE_SQL = """
WITH names AS (
  SELECT nome, row_number() OVER (ORDER BY nome) - 1 AS i
  FROM (SELECT DISTINCT nome FROM people_register WHERE nome IS NOT NULL)
),
countries AS (
  SELECT pais, row_number() OVER (ORDER BY pais) - 1 AS i
  FROM (SELECT DISTINCT pais FROM people_register WHERE pais IS NOT NULL)
),
draws AS (
  SELECT r.range AS id,
    ('0x' || substr(md5('40:nome:' || r.range), 1, 8))::BIGINT / 4294967296.0 AS u_nome,
    ('0x' || substr(md5('40:escolaridade:' || r.range), 1, 8))::BIGINT / 4294967296.0 AS u_esc,
    ('0x' || substr(md5('40:pais:' || r.range), 1, 8))::BIGINT / 4294967296.0 AS u_pais,
    ('0x' || substr(md5('40:ano_nascimento:' || r.range), 1, 8))::BIGINT / 4294967296.0 AS u_ano
  FROM range(10000000) r
)
SELECT d.id::BIGINT AS id, n.nome,
  CASE WHEN u_esc < 3/9 THEN 'Fundamental' WHEN u_esc < 7/9 THEN 'Medio' ELSE 'Superior' END AS escolaridade,
  c.pais, (1945 + floor(u_ano * 66))::INTEGER AS ano_nascimento
FROM draws d
LEFT JOIN names n ON n.i = floor(d.u_nome * (SELECT count(*) FROM names))
LEFT JOIN countries c ON c.i = floor(d.u_pais * (SELECT count(*) FROM countries))
"""
