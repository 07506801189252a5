"""Reproducible pseudo-random draws as native column expressions.

A draw for row ``i`` and column ``c`` is the first eight hexadecimal digits of
``md5("<seed>:<c>:<i>")`` read as an integer and divided by 16^8. It depends
only on the seed, the column name and the row id, so results do not change
with partitioning or with the number of executors, and any SQL engine with an
MD5 function can reproduce them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(key, name: str, seed: int) -> Column:
    """A draw in [0, 1) for row ``key`` and column ``name``."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(name), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def uniform_index(key, name: str, seed: int, size) -> Column:
    """A uniform index in 0..size-1."""
    size = F.lit(size) if isinstance(size, int) else size
    return F.floor(uniform(key, name, seed) * size).cast("bigint")


def uniform_int(key, name: str, seed: int, lo: int, hi: int) -> Column:
    """A uniform integer in lo..hi inclusive."""
    return (F.lit(lo) + F.floor(uniform(key, name, seed) * (hi - lo + 1))).cast("int")


def weighted_label(key, name: str, seed: int, labels: list[str], cumulative: list[float]) -> Column:
    """The first label whose cumulative weight exceeds the draw."""
    u = uniform(key, name, seed)
    expr = None
    for label, bound in zip(labels[:-1], cumulative[:-1]):
        expr = F.when(u < bound, label) if expr is None else expr.when(u < bound, label)
    return expr.otherwise(labels[-1]) if expr is not None else F.lit(labels[-1])


def uniform_pick(key, name: str, seed: int, values: list[str]) -> Column:
    """A uniform choice from a short literal list."""
    idx = uniform_index(key, name, seed, len(values))
    return F.element_at(F.array(*[F.lit(v) for v in values]), (idx + 1).cast("int"))
