"""Nested records: unnest arrays, lift fields, attach details and lead credits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_children(df: DataFrame, keep: Sequence[str], array: str | Column, alias: str = "child",
                     keep_empty: bool = False) -> DataFrame:
    """One row per element of ``array`` with the ``keep`` columns.

    A null or empty array gives no row, or one row with a null element when
    ``keep_empty`` is set. Unnest one array at a time: exploding two arrays
    of the same record multiplies them.
    """
    arr = F.col(array) if isinstance(array, str) else array
    gen = F.explode_outer(arr) if keep_empty else F.explode(arr)
    return df.select(*keep, gen.alias(alias))


def attach_details(ids: DataFrame, details: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace each listed id by its detail record; ids without details drop out."""
    return details.join(ids.select(*key).distinct(), list(key), "left_semi")


def first_elements(df: DataFrame, keep: Sequence[str], array: str, n: int) -> DataFrame:
    """The first ``n`` elements of ``array`` with their 1-based ``position``."""
    return df.select(*keep, F.posexplode(F.slice(array, 1, n)).alias("_p", "element")).select(
        *keep, (F.col("_p") + 1).cast("int").alias("position"), "element"
    )
