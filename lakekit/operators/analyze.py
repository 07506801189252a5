"""Aggregations, rankings, shares and distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.operators.keys import sequence_key


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_count(df: DataFrame, by: Sequence, name: str = "n") -> DataFrame:
    """Row count per key; null keys form their own groups."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def value_shares(df: DataFrame, col: str, n: str = "n", pct: str = "pct") -> DataFrame:
    """Rows and percentage of all non-null rows per value of ``col``."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(n))
    total = counts.select(F.sum(n)).scalar()
    return counts.withColumn(pct, F.lit(100.0) * F.col(n) / total)


def shares_within(df: DataFrame, by: Sequence[str], col: str, n: str = "n", share: str = "share") -> DataFrame:
    """Count per (by, col) and its share inside each ``by`` group."""
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias(n))
    return counts.withColumn(share, F.col(n) / F.sum(n).over(Window.partitionBy(*by)))


def date_span(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Earliest and latest date of ``col`` (per ``by``)."""
    return df.groupBy(*by).agg(F.min(col).alias("first"), F.max(col).alias("last"))


def conditional_counts(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Several counters in one pass; each is 0, not null, on empty input."""
    return df.agg(*[F.count_if(cond).cast("bigint").alias(name) for name, cond in conditions.items()])


def sorted_string_agg(df: DataFrame, by: Sequence[str], col: str, sep: str = ",", name: str | None = None) -> DataFrame:
    """Sorted, joined list of ``col`` per key; duplicates stay, nulls go.

    Use on groups whose value count is bounded (a title's genres), never on
    an unbounded group.
    """
    return df.groupBy(*by).agg(F.concat_ws(sep, F.array_sort(F.collect_list(col))).alias(name or col))


def ledger_balance(df: DataFrame, amount: str, kind: str, credit, debit, by: Sequence[str] = ()) -> DataFrame:
    """Credits minus debits per key; other kinds and null amounts count 0."""
    signed = F.when(F.col(kind) == credit, F.col(amount)).when(F.col(kind) == debit, -F.col(amount))
    return df.groupBy(*by).agg(F.coalesce(F.sum(signed), F.lit(0.0)).cast("double").alias("balance"))


def word_count(df: DataFrame, col: str, pattern: str = "[ \n]") -> DataFrame:
    """Occurrences of each token after splitting on ``pattern``; empty tokens
    between adjacent separators count too, and null text adds nothing."""
    words = df.where(F.col(col).isNotNull()).select(F.explode(F.split(F.col(col), pattern, -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def keep_top_groups(df: DataFrame, col: str, n: int, name: str = "_n") -> DataFrame:
    """Rows whose non-null ``col`` is one of the ``n`` most frequent values
    (ties by value ascending). The kept value list has at most ``n`` rows,
    so broadcasting it is bounded."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
    top = counts.orderBy(F.col(name).desc(), F.col(col).asc()).limit(n).select(col)
    return df.join(F.broadcast(top), col, "left_semi")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``; optionally numbered 1..k.

    Planned as a per-partition top-k followed by a merge of at most ``k``
    rows per partition.
    """
    top = df.orderBy(*order).limit(k)
    if rank is None:
        return top
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_distinct(df: DataFrame, key: Sequence[str], prefer: Sequence, order: Sequence[Column], k: int,
                   rank: str = "rank") -> DataFrame:
    """Keep each key's first row by ``prefer`` (not its best row), then the
    first ``k`` of those rows in ``order``."""
    from lakekit.operators.clean import dedup_by_key

    return top_k(dedup_by_key(df, key, prefer), order, k, rank)


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """At most ``n`` rows per group in ``order``, numbered 1..n.

    The filter sits right above the window so Spark plans a partial
    per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n)


def top_n_in_rounds(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, spread: Sequence[str], rank: str = "rank") -> DataFrame:
    """Like :func:`top_n_per_group`, for few large groups and an ``n`` in the thousands.

    Spark cuts groups before the shuffle only for small ``n``. Here each group is
    dealt over all tasks by the hash of its ``spread`` columns and cut there;
    rounds with ever fewer tasks cut what is left, a few dozen lists at a time.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while tasks > 1:
        share = Window.partitionBy(*by, F.pmod(F.xxhash64(*spread), F.lit(tasks))).orderBy(*order)
        df = df.withColumn(rank, F.row_number().over(share)).where(F.col(rank) <= n)
        tasks //= 32
    return top_n_per_group(df, by, order, n, rank)


def numbered(df: DataFrame, order: Sequence, name: str = "position") -> DataFrame:
    """Number all rows 1..N in ``order`` without a single-partition window."""
    return sequence_key(df, order, name).withColumn(name, F.col(name).cast("int"))


def above_average(df: DataFrame, col: str, order: Sequence, name: str = "position") -> DataFrame:
    """Rows with ``col`` strictly above its mean over non-null values,
    numbered in ``order``. The mean is a scalar subquery, not a join."""
    mean = df.select(F.avg(col)).scalar()
    return numbered(df.where(F.col(col) > mean), order, name)


def top_k_sum(values: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` largest values (duplicates kept) as a descending array, and their sum."""
    top = values.where(F.col(col).isNotNull()).orderBy(F.col(col).desc()).limit(k)
    return top.agg(
        F.coalesce(F.sort_array(F.collect_list(col), asc=False), F.array().cast(f"array<{values.schema[col].dataType.simpleString()}>")).alias("top_values"),
        F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias("total"),
    )


def page_numbers(rank: Column, page_size: int) -> Column:
    """Page of a 1-based rank with ``page_size`` entries per page."""
    return (F.floor((rank - 1) / page_size) + 1).cast("int")
