"""What the delimited feeds hold, before their schemas are declared."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.profile import profile_text
from lakekit.sources.tables import read_table

FEEDS = ["title_artist_feed", "shop_sale_files", "app_listings", "cinema_rooms"]


def raw_feeds_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing, distinct and non-numeric values of every text column in all delimited feeds."""
    profiles = [profile_text(read_table(spark, root, name)).select(F.lit(name).alias("table_name"), "*") for name in FEEDS]
    return reduce(DataFrame.unionByName, profiles)


_CELLS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, column_name, value FROM (SELECT * EXCLUDE ({number}) FROM {table}) "
    "UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))"
    if number else
    f"SELECT '{table}' AS table_name, column_name, value FROM {table} UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))"
    for table, number in zip(FEEDS, ["line_no", "line_no", "row_no", ""], strict=True)
)
RAW_FEEDS_PROFILE_SQL = rf"""
WITH cells AS ({_CELLS}),
kinds AS (
  SELECT *, value IS NOT NULL AND value NOT IN ('', '\N', 'NaN') AS present,
         coalesce(regexp_full_match(value, '-?[0-9]+'), false) AS whole, coalesce(regexp_full_match(value, '-?[0-9]+\.[0-9]+'), false) AS point
  FROM cells
)
SELECT table_name, column_name, count(*)::BIGINT AS row_count, count(*) FILTER (NOT present)::BIGINT AS missing,
       count(DISTINCT value) FILTER (present)::BIGINT AS distinct_values,
       count(*) FILTER (present AND NOT whole AND NOT point)::BIGINT AS not_numeric,
       CASE WHEN count(*) FILTER (present AND NOT whole AND NOT point) > 0 OR NOT bool_or(present) THEN 'text'
            WHEN bool_or(point) THEN 'decimal' ELSE 'integer' END AS inferred_type
FROM kinds GROUP BY ALL"""
