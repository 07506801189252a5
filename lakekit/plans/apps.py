"""App-store listing export: cleaning and nine analyses.

The export is all text. Cleaning removes repeated listings, keeps rated apps
(rating at most 5) and parses installs, price, reviews and size; the analyses
rank, share and describe the cleaned listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.columns import affix_label, parse_double, parse_long, parse_number
from lakekit.operators.analyze import keep_top_groups, numbered, top_k, top_k_distinct, value_shares
from lakekit.operators.quantiles import box_stats, exact_quantiles
from lakekit.sources.tables import read_table

MATURE = "Mature 17+"
CLEAN_COLUMNS = [
    "row_no", "app", "category", "rating", "reviews", "size_mb", "installs", "app_type", "price",
    "content_rating", "genres", "last_updated", "current_ver", "android_ver",
]


def clean_listings(raw: DataFrame) -> DataFrame:
    """Distinct listings (smallest row_no kept), rating ≤ 5, parsed numbers."""
    text_cols = [c for c in raw.columns if c != "row_no"]
    firsts = raw.groupBy(*text_cols).agg(F.min("row_no").alias("row_no"))
    typed = firsts.select(
        "row_no", "app", "category",
        parse_double("rating").alias("rating"),
        parse_long("reviews").alias("reviews"),
        parse_number("size", "M").alias("size_mb"),
        parse_long(F.translate(F.col("installs"), ",+", "")).alias("installs"),
        "app_type",
        parse_number("price", "$").alias("price"),
        "content_rating", "genres", "last_updated", "current_ver", "android_ver",
    )
    return typed.where(F.col("rating") <= 5).select(*CLEAN_COLUMNS)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_listings(read_table(spark, root, "app_listings"))


def apps_clean(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root)


def apps_top_installs(spark: SparkSession, root: str) -> DataFrame:
    apps = _clean(spark, root).where(F.col("installs").isNotNull())
    top = top_k(apps, [F.col("installs").desc(), F.col("row_no").asc()], 5)
    return top.select("rank", "row_no", "app", "installs")


def apps_category_shares(spark: SparkSession, root: str) -> DataFrame:
    return value_shares(_clean(spark, root), "category")


def apps_most_expensive(spark: SparkSession, root: str) -> DataFrame:
    apps = _clean(spark, root).where(F.col("price").isNotNull())
    top = top_k(apps, [F.col("price").desc(), F.col("row_no").asc()], 1, rank=None)
    return top.select("app", affix_label("price", prefix="$").alias("price_label"))


def apps_mature_count(spark: SparkSession, root: str) -> DataFrame:
    apps = _clean(spark, root)
    return apps.agg(F.count_if(F.col("content_rating") == MATURE).cast("bigint").alias("mature_count"))


def apps_top_reviews(spark: SparkSession, root: str) -> DataFrame:
    order = [F.col("reviews").desc_nulls_last(), F.col("row_no").asc()]
    top = top_k_distinct(_clean(spark, root), ["app"], ["row_no"], order, 10)
    return top.where(F.col("reviews").isNotNull()).select("rank", "app", "reviews")


def apps_largest(spark: SparkSession, root: str) -> DataFrame:
    apps = _clean(spark, root).where(F.col("size_mb").isNotNull())
    top = top_k(apps, [F.col("size_mb").desc(), F.col("row_no").asc()], 1, rank=None)
    return top.select("app", affix_label("size_mb", suffix=" Mb").alias("size_label"))


def apps_top_mature(spark: SparkSession, root: str) -> DataFrame:
    mature = _clean(spark, root).where(F.col("content_rating") == MATURE)
    best = top_k(mature, [F.col("rating").desc(), F.col("row_no").asc()], 10, rank=None)
    return numbered(best, ["app", "row_no"]).select("position", "app", "rating")


def apps_reviews_by_rating(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root).groupBy("rating").agg(F.avg("reviews").alias("mean_reviews"))


def apps_installs_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Total and exact median installs per category; every listing counts."""
    apps = _clean(spark, root).where(F.col("category").isNotNull())
    totals = apps.groupBy("category").agg(F.sum("installs").cast("bigint").alias("total_installs"))
    medians = exact_quantiles(apps, "category", "installs", {"median_installs": 0.5}).drop("n")
    return totals.join(medians, "category", "left")


def apps_rating_spread(spark: SparkSession, root: str) -> DataFrame:
    top = keep_top_groups(_clean(spark, root), "category", 10)
    return box_stats(top, "category", "rating").select(
        "category", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


_NUM = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"
_INT = r"'\s*[+-]?[0-9]+\s*'"

APPS_CLEAN_SQL = f"""
WITH firsts AS (
  SELECT min(row_no) AS row_no, app, category, rating, reviews, size, installs, app_type, price, content_rating,
         genres, last_updated, current_ver, android_ver
  FROM app_listings GROUP BY ALL
),
typed AS (
  SELECT row_no, app, category,
    CASE WHEN regexp_full_match(rating, {_NUM}) THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(reviews, {_INT}) THEN TRY_CAST(trim(reviews) AS BIGINT) END AS reviews,
    CASE WHEN regexp_full_match(replace(size, 'M', ''), {_NUM}) THEN TRY_CAST(trim(replace(size, 'M', '')) AS DOUBLE) END
      AS size_mb,
    CASE WHEN regexp_full_match(replace(replace(installs, ',', ''), '+', ''), {_INT})
      THEN TRY_CAST(trim(replace(replace(installs, ',', ''), '+', '')) AS BIGINT) END AS installs,
    app_type,
    CASE WHEN regexp_full_match(replace(price, '$', ''), {_NUM}) THEN TRY_CAST(trim(replace(price, '$', '')) AS DOUBLE) END
      AS price,
    content_rating, genres, last_updated, current_ver, android_ver
  FROM firsts
)
SELECT * FROM typed WHERE rating <= 5
"""

APPS_TOP_INSTALLS_SQL = f"""
SELECT row_number() OVER (ORDER BY installs DESC, row_no)::INTEGER AS rank, row_no, app, installs
FROM ({APPS_CLEAN_SQL}) WHERE installs IS NOT NULL ORDER BY installs DESC, row_no LIMIT 5
"""

APPS_CATEGORY_SHARES_SQL = f"""
SELECT category, count(*)::BIGINT AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM ({APPS_CLEAN_SQL}) WHERE category IS NOT NULL GROUP BY category
"""

APPS_MOST_EXPENSIVE_SQL = f"""
SELECT app, '$' || price::VARCHAR AS price_label
FROM ({APPS_CLEAN_SQL}) WHERE price IS NOT NULL ORDER BY price DESC, row_no LIMIT 1
"""

APPS_MATURE_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE content_rating = 'Mature 17+')::BIGINT AS mature_count FROM ({APPS_CLEAN_SQL})
"""

APPS_TOP_REVIEWS_SQL = f"""
WITH c AS ({APPS_CLEAN_SQL}),
firsts AS (SELECT *, row_number() OVER (PARTITION BY app ORDER BY row_no) AS rn FROM c)
SELECT row_number() OVER (ORDER BY reviews DESC, row_no)::INTEGER AS rank, app, reviews
FROM firsts WHERE rn = 1 AND reviews IS NOT NULL ORDER BY reviews DESC, row_no LIMIT 10
"""

APPS_LARGEST_SQL = f"""
SELECT app, size_mb::VARCHAR || ' Mb' AS size_label
FROM ({APPS_CLEAN_SQL}) WHERE size_mb IS NOT NULL ORDER BY size_mb DESC, row_no LIMIT 1
"""

APPS_TOP_MATURE_SQL = f"""
WITH best AS (
  SELECT * FROM ({APPS_CLEAN_SQL}) WHERE content_rating = 'Mature 17+' ORDER BY rating DESC, row_no LIMIT 10
)
SELECT row_number() OVER (ORDER BY app, row_no)::INTEGER AS position, app, rating FROM best
"""

APPS_REVIEWS_BY_RATING_SQL = f"""
SELECT rating, avg(reviews) AS mean_reviews FROM ({APPS_CLEAN_SQL}) GROUP BY rating
"""

APPS_RATING_SPREAD_SQL = f"""
WITH c AS ({APPS_CLEAN_SQL}),
top AS (
  SELECT category FROM c WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category LIMIT 10
),
q AS (
  SELECT category, count(*)::BIGINT AS n, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
         quantile_cont(rating, 0.75) AS q3
  FROM c WHERE category IN (SELECT category FROM top) AND rating IS NOT NULL GROUP BY category
)
SELECT q.category, q.n, q.q1, q.median, q.q3,
  min(c.rating) FILTER (WHERE c.rating >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(c.rating) FILTER (WHERE c.rating <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE c.rating < q.q1 - 1.5 * (q.q3 - q.q1) OR c.rating > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT
    AS outliers
FROM q JOIN c ON c.category = q.category AND c.rating IS NOT NULL
GROUP BY q.category, q.n, q.q1, q.median, q.q3
"""

APPS_INSTALLS_BY_CATEGORY_SQL = f"""
SELECT category, sum(installs)::BIGINT AS total_installs, median(installs)::DOUBLE AS median_installs
FROM ({APPS_CLEAN_SQL}) WHERE category IS NOT NULL GROUP BY category
"""
