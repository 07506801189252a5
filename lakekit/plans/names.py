"""Registered births by name: decade leaders, counts, profile and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.columns import decade, upper_case
from lakekit.operators.analyze import group_count, top_k, top_n_per_group
from lakekit.operators.clean import require_columns
from lakekit.session import job_dir
from lakekit.sources import sinks
from lakekit.sources.tables import read_table

FROM_YEAR = 1950
SEXES = ["F", "M"]


def top_per_decade(names: DataFrame, n: int = 3, from_year: int = FROM_YEAR) -> DataFrame:
    """The ``n`` (name, sex) pairs with the most births per decade from ``from_year``."""
    recent = names.where(F.col("ano") >= from_year)
    sums = recent.groupBy(decade("ano").alias("decade"), "nome", "sexo").agg(
        F.sum("total").cast("bigint").alias("total_per_decade")
    )
    sums = sums.where(F.col("total_per_decade").isNotNull())
    order = [F.col("total_per_decade").desc(), F.col("nome").asc(), F.col("sexo").asc()]
    ranked = top_n_per_group(sums, ["decade"], order, n, rank="position")
    return ranked.select("decade", "position", "nome", "sexo", "total_per_decade")


def top_per_sex(names: DataFrame) -> DataFrame:
    """Per sex, the row with the largest total (ties by name, year, office)."""
    rows = names.where(F.col("sexo").isin(SEXES) & F.col("total").isNotNull())
    best = F.min_by(
        F.struct("nome", "total", "ano", "cartorio_id"),
        F.struct(-F.col("total"), F.col("nome"), F.col("ano"), F.col("cartorio_id")),
    ).alias("b")
    return rows.groupBy("sexo").agg(best).select(
        "sexo", upper_case("b.nome").alias("nome"), "b.total", "b.ano", "b.cartorio_id"
    )


def first_by_year(names: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("ano").asc_nulls_last(), F.col("nome"), F.col("sexo"), F.col("cartorio_id"), F.col("total")]
    top = top_k(names, order, n, rank="position")
    return top.select("position", upper_case("nome").alias("nome"), "sexo", "total", "ano", "cartorio_id")


def export_partitioned(spark: SparkSession, names: DataFrame, path: str) -> DataFrame:
    """Write every row as JSON lines under sexo=/ano= folders (names
    upper-cased) and read the export back with the folder values restored."""
    out = names.select(upper_case("nome").alias("nome"), "total", "cartorio_id", "sexo", "ano")
    sinks.write_json_partitioned(out, path, ["sexo", "ano"])
    return _restore_partitions(spark, path)


def _restore_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read the export with folder values kept as written text, then type them."""
    prev = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        df = spark.read.schema("nome string, total bigint, cartorio_id bigint, sexo string, ano string").json(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", prev)
    return df.select("nome", "total", "cartorio_id", "sexo", F.col("ano").cast("int").alias("ano"))


def _names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "birth_names")


def names_top_per_decade(spark: SparkSession, root: str) -> DataFrame:
    return top_per_decade(_names(spark, root))


def names_counts_by_year_sex(spark: SparkSession, root: str) -> DataFrame:
    return group_count(_names(spark, root), ["ano", "sexo"])


def names_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return group_count(_names(spark, root), ["ano"])


def names_top_per_sex(spark: SparkSession, root: str) -> DataFrame:
    return top_per_sex(_names(spark, root))


def names_first_by_year(spark: SparkSession, root: str) -> DataFrame:
    return first_by_year(_names(spark, root))


def names_export_partitioned(spark: SparkSession, root: str) -> DataFrame:
    return export_partitioned(spark, _names(spark, root), job_dir(spark, "names_export", root) + "/json")


def profile_job(spark: SparkSession, names: DataFrame, out_dir: str) -> DataFrame:
    """Check required columns, run the profile queries, write them and the
    partitioned export; return the input row count."""
    require_columns(names, ["ano", "sexo"])
    outputs = {
        "counts_by_year_sex": group_count(names, ["ano", "sexo"]),
        "counts_by_year": group_count(names, ["ano"]),
        "top_per_sex": top_per_sex(names),
        "first_by_year": first_by_year(names),
    }
    for name, df in outputs.items():
        sinks.write_parquet(df, f"{out_dir}/{name}")
    export_partitioned(spark, names, f"{out_dir}/export_json")
    return sinks.frozen_report(names.agg(F.count(F.lit(1)).alias("row_count")))


def names_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_job(spark, _names(spark, root), job_dir(spark, "names_profile", root))


NAMES_TOP_PER_DECADE_SQL = """
WITH sums AS (
  SELECT (ano // 10 * 10)::INTEGER AS decade, nome, sexo, sum(total)::BIGINT AS total_per_decade
  FROM birth_names WHERE ano >= 1950 GROUP BY ALL HAVING sum(total) IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY total_per_decade DESC, nome, sexo)::INTEGER AS position
  FROM sums
)
SELECT decade, position, nome, sexo, total_per_decade FROM ranked WHERE position <= 3
"""

NAMES_COUNTS_BY_YEAR_SEX_SQL = "SELECT ano, sexo, count(*)::BIGINT AS n FROM birth_names GROUP BY ano, sexo"
NAMES_COUNTS_BY_YEAR_SQL = "SELECT ano, count(*)::BIGINT AS n FROM birth_names GROUP BY ano"

NAMES_TOP_PER_SEX_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sexo ORDER BY total DESC, nome, ano, cartorio_id) AS rn
  FROM birth_names WHERE sexo IN ('F', 'M') AND total IS NOT NULL
)
SELECT sexo, upper(nome) AS nome, total, ano, cartorio_id FROM ranked WHERE rn = 1
"""

NAMES_FIRST_BY_YEAR_SQL = """
SELECT row_number() OVER (ORDER BY ano NULLS LAST, nome, sexo, cartorio_id, total)::INTEGER AS position,
       upper(nome) AS nome, sexo, total, ano, cartorio_id
FROM birth_names ORDER BY ano NULLS LAST, nome, sexo, cartorio_id, total LIMIT 10
"""

NAMES_EXPORT_PARTITIONED_SQL = "SELECT upper(nome) AS nome, total, cartorio_id, sexo, ano FROM birth_names"

NAMES_PROFILE_JOB_SQL = "SELECT count(*)::BIGINT AS row_count FROM birth_names"
