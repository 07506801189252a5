"""Exact order statistics per group, found by rank.

Spark's exact percentile aggregate keeps every distinct value of a group in
one buffer. Here the distinct values, counted first, are dealt over ranges of
(group, value). The rows in earlier ranges of a group and those before a value
in its own range give its rank, so a large group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.session import shared_dir


def _dealt_values(df: DataFrame, by: str, col: str) -> DataFrame:
    """Distinct values per group with their ``_copies``, and the ``_range`` each lies in."""
    spark = df.sparkSession
    shared_dir(spark)  # names the checkpoint folder
    known = df.where(F.col(by).isNotNull() & F.col(col).isNotNull())
    counts = known.groupBy(by, F.col(col).alias("_value")).agg(F.count(F.lit(1)).alias("_copies"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample, so the ranges are stored and not found twice.
    return counts.repartitionByRange(ranges, by, "_value").withColumn("_range", F.spark_partition_id()).checkpoint()


def _from_ranks(dealt: DataFrame, by: str, quantiles: Mapping[str, float]) -> DataFrame:
    parts = dealt.groupBy(by, "_range").agg(F.sum("_copies").alias("_size"))
    group = Window.partitionBy(by)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(by, "_range", F.sum("_size").over(earlier).alias("_before"), F.sum("_size").over(group).alias("n"))
    smaller = Window.partitionBy("_range", by).orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = dealt.withColumn("_smaller", F.sum("_copies").over(smaller)).join(parts, ["_range", by])
    first = F.coalesce("_before", F.lit(0)) + F.coalesce("_smaller", F.lit(0))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((first <= rank) & (rank < first + F.col("_copies")), F.col("_value").cast("double")))

    place = {name: F.lit(float(p)) * (F.col("n") - 1) for name, p in quantiles.items()}
    ends = [value_at(end(at)).alias(f"_{side}_{name}") for name, at in place.items() for side, end in (("low", F.floor), ("high", F.ceil))]
    found = ranked.groupBy(by).agg(F.max("n").alias("n"), *ends)

    def between(name: str) -> Column:
        low, high, at = F.col(f"_low_{name}"), F.col(f"_high_{name}"), place[name]
        return F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high).alias(name)

    return found.select(by, "n", *map(between, quantiles))


def exact_quantiles(df: DataFrame, by: str, col: str, quantiles: Mapping[str, float]) -> DataFrame:
    """Per group: ``n`` values and the named quantiles, linear between neighbouring values.

    Rows without a group or a value don't count; a group without any value has no row.
    """
    return _from_ranks(_dealt_values(df, by, col), by, quantiles)


def box_stats(df: DataFrame, by: str, col: str) -> DataFrame:
    """Per group: ``n``, quartiles, whiskers within 1.5 interquartile ranges, and how many values lie outside.

    Rows without a group or a value don't count.
    """
    dealt = _dealt_values(df, by, col)
    quartiles = _from_ranks(dealt, by, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    bounds = quartiles.select(by, (F.col("q1") - reach).alias("_low"), (F.col("q3") + reach).alias("_high"))
    # Bounds go to every range of their group, so that the values stay dealt out.
    bounds = dealt.select(by, "_range").distinct().join(bounds, by)
    value = F.col("_value")
    inside = value.between(F.col("_low"), F.col("_high"))
    whiskers = dealt.join(bounds, ["_range", by]).groupBy(by).agg(
        F.min(F.when(inside, value)).alias("lower_whisker"),
        F.max(F.when(inside, value)).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(F.col("_copies"))).cast("bigint").alias("outliers"),
    )
    return quartiles.join(whiskers, by)
