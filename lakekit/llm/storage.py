"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.session import shared_dir


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new path under the shared folder; nothing exists there yet."""
    return f"{shared_dir(spark).rstrip('/')}/lakekit-llm/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once and read it back: later steps neither recompute it nor lose it with an executor."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame) -> tuple[DataFrame, str]:
    """A stored copy of the rows with a unique integer key, and the name of its column.

    Identifiers may be missing or repeated. The key is written down, as it could
    differ each time it is computed.
    """
    key = "_row"
    while key in map(str.lower, df.columns):
        key += "_"
    return stored(df.withColumn(key, F.monotonically_increasing_id()), "rows"), key
