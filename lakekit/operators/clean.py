"""Projection, filtering and cleaning operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions.columns import nullify_token


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def nullify_tokens(df: DataFrame, tokens: Iterable[str], cols: Iterable[str] | None = None) -> DataFrame:
    """Whole-cell sentinels (such as ``\\N``) become null in top-level text columns."""
    cols = list(cols) if cols is not None else string_columns(df)
    tokens = list(tokens)

    def clean(c: str) -> Column:
        expr = F.col(c)
        for tok in tokens:
            expr = nullify_token(expr, tok)
        return expr

    return df.withColumns({c: clean(c) for c in cols})


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop every row with a null in any (listed) column."""
    return df.na.drop("any", subset=list(subset) if subset is not None else None)


def drop_blank_keys(df: DataFrame, subset: Iterable[str]) -> DataFrame:
    """Drop a row only when all listed columns are null."""
    return df.na.drop("all", subset=list(subset))


def fill_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """Fill nulls in every column, text included, with ``value``."""
    filled = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            filled[f.name] = F.coalesce(F.col(f.name), F.lit(str(value)))
        elif isinstance(f.dataType, T.NumericType):
            filled[f.name] = F.coalesce(F.col(f.name), F.lit(value).cast(f.dataType))
    return df.withColumns(filled)


def bucket_ranges(col, ranges: Iterable[tuple], default=None) -> Column:
    """Label closed ranges ``(lo, hi, label)``; the first match wins, otherwise
    ``default`` (null)."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for lo, hi, label in ranges:
        cond = c.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def require_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Raise a clear error when a required column is missing; else return ``df``."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required column(s) {missing}; it has {df.columns}")
    return df


def dedup_by_key(df: DataFrame, key: Iterable[str], prefer: Iterable) -> DataFrame:
    """One row per key: the row with the smallest ``prefer`` tuple.

    Runs as an aggregate with map-side partial aggregation, so a key holding
    a large share of the rows does not land whole in one task.
    """
    key = list(key)
    others = [c for c in df.columns if c not in key]
    prefer_cols = [F.col(p) if isinstance(p, str) else p for p in prefer]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*prefer_cols)).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in others]).select(*df.columns)
