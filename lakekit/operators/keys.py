"""Surrogate keys that depend only on the data.

A global ``row_number()`` without a partition clause moves every row into a
single task. ``sequence_key`` instead range-partitions the rows on the order
columns, numbers them inside each range, and adds the row count of all
earlier ranges. The offsets table has one row per range, so it is broadcast
with a size bound fixed by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.session import shared_dir

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _order_columns(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def sequence_key(df: DataFrame, order, name: str, start: int = 1, ranges: int | None = None) -> DataFrame:
    """Add column ``name`` numbering the rows ``start, start+1, ...`` without
    gaps in the total order given by ``order``.

    When ``order`` does not decide between two rows, their relative numbers
    are arbitrary; pass a total order for keys that must be stable.
    """
    cols = _order_columns(order)
    spark = df.sparkSession
    n = ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shared_dir(spark)  # names the checkpoint folder
    # Range bounds come from a sample, so a second evaluation could cut the
    # ranges elsewhere: the numbered rows are stored once and read twice.
    tagged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_seq_id", F.monotonically_increasing_id())
        .withColumn("_seq_part", F.shiftright(F.col("_seq_id"), _PART_BITS))
        .checkpoint()
    )
    counts = tagged.groupBy("_seq_part").agg(F.count(F.lit(1)).alias("_seq_n"))
    earlier = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_seq_part", F.coalesce(F.sum("_seq_n").over(earlier), F.lit(0)).alias("_seq_off"))
    local = F.col("_seq_id") - F.shiftleft(F.col("_seq_part"), _PART_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_seq_part")
        .withColumn(name, (F.lit(start) + F.col("_seq_off") + local).cast("bigint"))
        .drop("_seq_id", "_seq_part", "_seq_off")
    )
