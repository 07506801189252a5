"""Access to the Parquet tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
