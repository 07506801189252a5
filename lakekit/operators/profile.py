"""Profile of text columns, to declare a delimited feed's schema from what it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts that stand for a missing value.
MISSING = ["", r"\N", "NaN"]
INTEGER = r"^-?[0-9]+\z"
DECIMAL = r"^-?[0-9]+\.[0-9]+\z"


def profile_text(df: DataFrame) -> DataFrame:
    """One row per string column: rows, missing, distinct and non-numeric values, and the type that fits.

    The table is read once. Rows are counted per column and value first, so a
    frequent value is one row by the time its column is summed up. A table
    without rows gives its columns with zeros.
    """
    names = [f.name for f in df.schema if f.dataType.typeName() == "string"]
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("value")) for n in names])).alias("c"))
    values = cells.select("c.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    present = value.isNotNull() & ~value.isin(MISSING)
    decimal = value.rlike(DECIMAL)
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(~present, F.col("n"))).alias("missing"),
        F.count_if(present).alias("distinct_values"),
        F.sum(F.when(present & ~decimal & ~value.rlike(INTEGER), F.col("n"))).alias("not_numeric"),
        F.count_if(present & decimal).alias("decimals"),
    )
    columns = df.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    counts = ["row_count", "missing", "distinct_values", "not_numeric"]
    whole = columns.join(found, "column_name", "left").fillna(0, [*counts, "decimals"])
    text = (F.col("not_numeric") > 0) | (F.col("distinct_values") == 0)
    fits = F.when(text, "text").when(F.col("decimals") > 0, "decimal").otherwise("integer")
    return whole.select("column_name", *counts, fits.alias("inferred_type"))
