"""Exact deduplication by a tree merge of sorted digest runs.

Every document belongs to one of R runs. A run lists each distinct text once,
by digest, with the identifier to keep and the number of copies. In each round
``fan_in`` neighbouring runs exchange their lists by digest and merge them, so
after log(R) rounds one list remains. The answer then travels down the same
tree to the documents. A text that makes up a third of all rows is counted
inside its runs first: no merge sees more than ``fan_in`` rows for a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.storage import stored, with_row_key
from lakekit.sources.tables import read_table

#: What makes two texts equal: SHA-256 and, as a check on it, the number of bytes.
_TEXT = ["text_sha256", "n_bytes"]


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "max", fan_in: int = 4
) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical without any change; a null text equals the
    empty text. ``keep`` names the aggregate that picks the identifier to keep
    (``max`` or ``min``); a missing one is kept only if the group has no other.
    One row of each group is kept, also where rows repeat an id. An empty table
    gives an empty result; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    return _grouped_rows(rows, keep, fan_in).select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), F.col("n").alias("group_size"), "kept", "text_sha256"
    )


def _grouped_rows(rows: DataFrame, keep: str, fan_in: int = 4) -> DataFrame:
    """The rows (``id``, ``text`` and a unique ``row``) with their group's size ``n``, the row to ``keep``, and whether they are it."""
    if keep not in ("max", "min"):
        raise ValueError("keep must be max or min")
    pick, last = (F.max, F.col("id").isNotNull()) if keep == "max" else (F.min, F.col("id").isNull())
    runs = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    digests = stored(
        rows.select(
            "id",
            "row",
            F.pmod(F.xxhash64("row"), F.lit(runs)).alias("run"),
            F.sha2(text, 256).alias("text_sha256"),
            F.octet_length(text).alias("n_bytes"),
        ),
        "digests",
    )
    own = F.struct(last.alias("last"), "id", "row")
    levels = [stored(digests.groupBy("run", *_TEXT).agg(pick(own).alias("keep"), F.count("*").alias("n")), "runs")]
    while runs > 1:
        runs = -(-runs // fan_in)
        parent = F.floor(F.col("run") / fan_in).alias("run")
        merged = levels[-1].groupBy(parent, *_TEXT).agg(pick("keep").alias("keep"), F.sum("n").alias("n"))
        levels.append(stored(merged, "runs"))
    answer = levels.pop()
    for level in reversed(levels):
        up = answer.withColumnRenamed("run", "parent")
        own = level.select("run", F.floor(F.col("run") / fan_in).alias("parent"), *_TEXT)
        answer = own.join(up, ["parent", *_TEXT]).drop("parent")
    return digests.join(answer, ["run", *_TEXT]).withColumn("kept", F.col("row") == F.col("keep.row"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "max") -> DataFrame:
    """The documents whose text occurs once, and one document of every group of equal texts, all columns kept."""
    keyed, key = with_row_key(docs)
    rows = keyed.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(key).alias("row"))
    gone = _grouped_rows(rows, keep).where(~F.col("kept")).select(F.col("row").alias(key))
    return keyed.join(gone, key, "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents by identical text; the largest id of a group stays."""
    return exact_groups(read_table(spark, sf_dir, "documents"))
