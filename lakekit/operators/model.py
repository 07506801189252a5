"""Relational modelling: lookups, key checks, latest state, unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from math import isqrt
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def lookup_join(df: DataFrame, dim: DataFrame, on: Sequence[str] | str, how: str = "left") -> DataFrame:
    """Left equi-join of ``df`` to ``dim`` on equally named columns; both are read once.

    Rows whose join key is null can never match, yet a hash shuffle would
    send all of them to one task. A further key, zero wherever a match is
    possible, scatters them over all tasks.
    """
    on = [on] if isinstance(on, str) else list(on)
    if how != "left":
        return df.join(dim, on, how)
    no_key = reduce(or_, [F.col(c).isNull() for c in on])
    rest = [c for c in df.columns if c not in on] or on
    scattered = df.withColumn("_scatter", F.when(no_key, F.xxhash64(*rest)).otherwise(F.lit(0).cast("long")))
    # The optimizer would drop a plain zero from the join's keys.
    still = dim.withColumn("_scatter", F.pmod(F.xxhash64(*on), F.lit(1).cast("long")))
    return scattered.join(still, [*on, "_scatter"], "left").drop("_scatter").select(*df.columns, *[c for c in dim.columns if c not in on])


def either_key_join(df: DataFrame, dim: DataFrame, keys: Sequence[str], kind: str = "kind", key: str = "title_id") -> DataFrame:
    """Left join on "equal first key or equal second key" where every row
    sets exactly one of the ``keys`` (for example a movie id or a series id).

    Under that precondition the disjunction equals an equi-join on
    (which key is set, its value), which Spark can hash-partition; a literal
    OR condition would force a nested-loop join.
    """
    keys = list(keys)

    def tag(frame: DataFrame) -> DataFrame:
        which = None
        for k in keys:
            which = F.when(F.col(k).isNotNull(), F.lit(k)) if which is None else which.when(F.col(k).isNotNull(), F.lit(k))
        return frame.withColumn(kind, which).withColumn(key, F.coalesce(*[F.col(k) for k in keys]))

    right = tag(dim).drop(*keys)
    return lookup_join(tag(df), right, [kind, key]).drop(kind, key)


def audit_keys(
    keys: Mapping[str, tuple[DataFrame, str]], references: Mapping[str, tuple[DataFrame, Mapping[str, str]]], counted: str | None = None
) -> DataFrame:
    """Check primary and foreign keys of several tables in one aggregation; each table is read once for either.

    ``keys`` gives per table its rows and key column, ``references`` per
    referring table its rows and, per column, the table referred to. Columns:
    table_name, key_column, key_value (text), problem and n, the rows involved.
    ``duplicate``: a key held by several rows. ``null``: rows without a key, one
    row per table. ``orphan``: a value that the table referred to lacks.
    Referring tables whose rows repeat may come with equal rows merged; ``counted``
    then names their column that says how many rows each stands for.
    """

    roles = [(table, table, key, True) for table, (_, key) in keys.items()]
    roles += [(parent, table, column, False) for table, (_, columns) in references.items() for column, parent in columns.items()]

    def stacked(table: str, df: DataFrame, is_key: bool) -> DataFrame:
        """One narrow row per value, with the number of its role; whole numbers aren't turned into text yet."""
        values = []
        for role, (_, owner, column, own) in enumerate(roles):
            if (owner, own) == (table, is_key):
                whole = isinstance(df.schema[column].dataType, IntegralType)
                number, text = (F.col(column), F.lit(None)) if whole else (F.lit(None), F.col(column))
                rows = F.lit(1) if is_key or counted is None else F.col(counted)
                values.append(F.struct(
                    F.lit(role).alias("role"), number.cast("long").alias("number"), text.cast("string").alias("text"), rows.cast("long").alias("rows")
                ))
        return df.select(F.inline(F.array(*values)))

    held = [stacked(table, df, True) for table, (df, _) in keys.items()]
    used = [stacked(table, df, False).where("number is not null or text is not null") for table, (df, _) in references.items()]
    counts = reduce(DataFrame.unionByName, held + used).groupBy("role", "number", "text").agg(F.sum("rows").alias("n"))
    named = F.array(*[
        F.struct(F.lit(p).alias("parent"), F.lit(t).alias("table_name"), F.lit(c).alias("key_column"), F.lit(k).alias("is_key")) for p, t, c, k in roles
    ])
    counts = counts.select(named[F.col("role")].alias("r"), F.coalesce(F.col("number").cast("string"), "text").alias("key_value"), "n")
    counts = counts.select("r.*", "key_value", "n")
    # Per value at most one entry for the key and one per referring column.
    entry = F.struct("is_key", "table_name", "key_column", "n")
    found = counts.groupBy("parent", "key_value").agg(F.collect_list(entry).alias("entries"), F.max("is_key").alias("known"))
    found = found.select("key_value", "known", F.inline("entries"))
    problem = F.when(~F.col("is_key"), F.when(~F.col("known"), "orphan")).when(F.col("key_value").isNull(), "null").when(F.col("n") > 1, "duplicate")
    return found.select("table_name", "key_column", "key_value", problem.alias("problem"), "n").where(F.col("problem").isNotNull())


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per non-null ``key``: the first row in ``order``.

    ``order`` is a list of columns whose ascending tuple order picks the
    winner; wrap a column as ``-x`` or use a flag column to prefer large values.
    Computed as a partial aggregate so hot keys stay spread out.
    """
    others = [c for c in df.columns if c != key]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*order)).alias("_best")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best)
        .select(key, *[F.col(f"_best.{c}").alias(c) for c in others])
        .select(*df.columns)
    )


def expand_join(left: DataFrame, right: DataFrame, on: Sequence[str], max_pairs: int = 1_000_000) -> DataFrame:
    """Left one-to-many join that stays balanced when one key multiplies.

    A key matching ``a`` left rows and ``b`` right rows emits ``a × b`` rows
    from a single task, and adaptive skew handling cannot see it, because
    the inputs are small and only the output is large. Such a key's pairs form a
    grid: its left rows are dealt to rows of the grid and its right rows to columns,
    so that each cell holds about ``max_pairs`` pairs, however large either side is.
    Both sides are copied once per cell of their row or column. Left rows without a
    match are kept with null right-side columns. Rows that are equal in all
    columns share a cell. The number of tasks is fixed: adaptive execution
    would merge cells by the size of their input, which says nothing about their output.
    """
    on = list(on)
    side = max(1, isqrt(max_pairs))
    n_left = left.groupBy(*on).agg(F.count(F.lit(1)).alias("_nl"))
    n_right = right.groupBy(*on).agg(F.count(F.lit(1)).alias("_nr"))
    # A short side needs no cut, so the other one's parts may be longer.
    rows = F.ceil(F.col("_nl") / F.greatest(F.lit(side), F.floor(F.lit(max_pairs) / F.col("_nr"))))
    columns = F.ceil(F.col("_nr") / F.greatest(F.lit(side), F.floor(F.lit(max_pairs) / F.col("_nl"))))
    # Left rows that match nothing are dealt out too.
    alone = F.col("_nr").isNull()
    grids = n_left.join(n_right, on, "left").where(F.col("_nl") * F.coalesce("_nr", F.lit(1)) > max_pairs)
    grids = grids.select(
        *on,
        F.when(alone, F.ceil(F.col("_nl") / side)).otherwise(rows).cast("int").alias("_rows"),
        F.coalesce(columns, F.lit(1)).cast("int").alias("_columns"),
        alone.alias("_alone"),
    )
    no_key = reduce(or_, [F.col(c).isNull() for c in on])
    tasks = max(int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * left.sparkSession.sparkContext.defaultParallelism)
    cell = [*on, "_row", "_column"]

    def part(df: DataFrame, parts: str) -> Column:
        dealt = F.coalesce(F.col(parts), F.when(no_key, F.lit(side)), F.lit(1))
        return F.pmod(F.xxhash64(*df.columns), dealt).cast("int")

    def copies(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.coalesce(F.col(parts), F.lit(1)) - 1))

    dealt_left = left.join(grids, on, "left").withColumn("_row", part(left, "_rows")).withColumn("_column", copies("_columns"))
    dealt_right = right.join(grids, on, "left").withColumn("_column", part(right, "_columns")).withColumn("_row", copies("_rows"))
    dealt_right = dealt_right.drop("_rows", "_columns", "_alone").withColumn("_match", F.lit(True))
    joined = dealt_left.repartition(tasks, *cell).join(dealt_right.repartition(tasks, *cell), cell, "left")
    # A key with a grid has matches, though not in every cell.
    joined = joined.where(F.col("_match") | F.col("_rows").isNull() | F.col("_alone"))
    return joined.select(*left.columns, *[c for c in right.columns if c not in on])
