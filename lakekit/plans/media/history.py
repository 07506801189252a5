"""History of API titles: which name, release date, rating and votes held from when to when.

Consecutive landing dates on which a title looks the same form one state. A
state is stored with the dates on which it was seen, so a date that lands late
can still be fitted in, and one that lands again is replaced, without the documents of
the others. States are stored by the date on which they ended. A new date
therefore reads and rewrites only the open states, one per title, and a late date
those that ended on it or later.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.functions.columns import date_from_path
from lakekit.plans.media.trusted import by_kind
from lakekit.sources import sinks
from lakekit.sources.dated import Folders, settle

STATE = ["name", "release_date", "vote_average", "vote_count"]
STORED_SCHEMA = (
    "kind string, id bigint, valid_from date, name string, release_date date, vote_average double, "
    "vote_count bigint, votes_gained bigint, seen array<date>, valid_to date"
)
COLUMNS = ["kind", "id", "valid_from", "valid_to", *STATE, "votes_gained"]
NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows without a date


def daily_versions(docs: DataFrame) -> DataFrame:
    """One version per title and landing date: the most-voted document, then the first by file name.

    Documents without a landing date don't count.
    """
    rows = docs.select(
        "kind",
        "id",
        date_from_path(F.col("source_file")).alias("day"),
        F.struct(
            by_kind("title", "name").alias("name"),
            by_kind("release_date", "first_air_date").alias("release_date"),
            "vote_average",
            "vote_count",
        ).alias("state"),
        F.struct(F.col("vote_count").isNull(), -F.col("vote_count"), "source_file").alias("rank"),
    )
    # The state itself settles what is left, so that repeated runs agree.
    best = F.min_by("state", F.struct("rank", "state")).alias("state")
    return rows.where("day is not null").groupBy("kind", "id", "day").agg(best)


def _pieces(stored: DataFrame, dates: list[date]) -> DataFrame:
    """Stored states cut at ``dates``, which are taken out of them."""
    bounds = [F.lit(day.isoformat()).cast("date") for day in (date.min, *dates, date.max)]
    gaps = F.array(*[F.struct(a.alias("after"), b.alias("before")) for a, b in zip(bounds, bounds[1:])])
    between = lambda gap: F.filter("seen", lambda day: (day > gap["after"]) & (day < gap["before"]))
    cut = stored.select("kind", "id", F.struct(*STATE).alias("state"), "votes_gained", F.explode(F.transform(gaps, between)).alias("seen"))
    return cut.where(F.size("seen") > 0)


def fit_in(stored: DataFrame, versions: DataFrame, dates: Iterable[date]) -> DataFrame:
    """States after the ``versions`` of ``dates`` have taken the place of what was held of those dates.

    Of each title, ``stored`` needs only the states that ended on the first of
    ``dates`` or later, and the open one.
    """
    dates = sorted(set(dates))
    landed = versions.select("kind", "id", "state", F.lit(None).cast("long").alias("votes_gained"), F.array("day").alias("seen"))
    title = Window.partitionBy("kind", "id")
    by_day = title.orderBy(F.col("seen")[0])
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(by_day))
    parts = _pieces(stored, dates).unionByName(landed).withColumn("changed", changed.cast("int"))
    numbered = parts.withColumn("number", F.sum("changed").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    states = numbered.groupBy("kind", "id", "number").agg(
        F.min_by(F.struct("state", "votes_gained"), F.col("seen")[0]).alias("first"),
        F.flatten(F.array_sort(F.collect_list("seen"))).alias("seen"),
    )
    states = states.select("kind", "id", "number", F.col("seen")[0].alias("valid_from"), "first.state.*", "first.votes_gained", "seen")
    in_order = title.orderBy("number")
    # The state before the first one read isn't at hand; what was gained on it can't have changed.
    kept = F.when(F.col("valid_from") < F.lit(dates[0]), F.col("votes_gained"))
    gained = F.when(F.col("number") == 1, kept).otherwise(F.col("vote_count") - F.lag("vote_count").over(in_order))
    ended = states.withColumn("valid_to", F.lead("valid_from").over(in_order)).withColumn("votes_gained", gained)
    return ended.drop("number")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    settle(spark, path)
    if not Folders(spark, path).exists(""):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history, one row per state; empty if nothing was stored yet."""
    return _stored(spark, path).select(*COLUMNS)


def update_history(spark: SparkSession, docs: DataFrame, path: str, dates: Iterable[date]) -> None:
    """Bring the history stored at ``path`` up to date with all documents landed on ``dates``.

    The order in which dates arrive doesn't matter. A date that was applied before is
    replaced, and so leaves the history if it has no documents any more.
    """
    dates = sorted(set(dates))
    if not dates:
        return
    stored = _stored(spark, path).where(F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(dates[0])))
    landed = docs.where(date_from_path(F.col("source_file")).isin(dates))
    # At most one end per landing date.
    ends = [row["valid_to"] or NO_DATE for row in stored.select("valid_to").distinct().collect()]
    sinks.write_by_ingest_date(fit_in(stored, daily_versions(landed), dates), path, "valid_to", dates=ends)
