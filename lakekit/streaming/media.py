"""Streaming trusted API titles: process newly landed documents as they arrive.

Landed documents are read as a JSON file stream with the declared document
schema. Each micro-batch appends those of its trusted title rows that the sink
doesn't hold yet, looking only at the landing dates it touches. Nothing stored is
rewritten, so a stop can't lose rows; a document that arrives again and a replayed
batch add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.plans.media.jobs import API_DOC_SCHEMA
from lakekit.plans.media.trusted import api_titles

TITLE_SCHEMA = (
    "kind string, title_id string, name string, original_name string, release_date date, popularity double, "
    "vote_average double, vote_count bigint, ingest_date date"
)


def _stored(spark: SparkSession, sink: str) -> DataFrame:
    columns = [c.split()[0] for c in TITLE_SCHEMA.split(", ")]
    return spark.read.schema(TITLE_SCHEMA).parquet(sink).select(*columns)


def _append(rows: DataFrame, sink: str) -> None:
    rows.write.mode("append").partitionBy("ingest_date").parquet(sink)


def _update(spark: SparkSession, sink: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        titles = api_titles(batch)
        # A batch has few landing dates; as literals they limit what is read of the sink.
        dates = [row["ingest_date"] for row in titles.select("ingest_date").distinct().collect()]
        if dates:
            stored = _stored(spark, sink).where(F.col("ingest_date").isin(dates))
            fresh = titles.join(stored, stored.columns, "left_anti")
            if not fresh.isEmpty():
                _append(fresh.select(*stored.columns), sink)

    return handle


def incremental_trusted_titles(spark: SparkSession, landed: str, sink: str, checkpoint: str) -> DataFrame:
    """Process documents landed under ``landed`` (JSON lines, any folder
    depth) that the checkpoint has not seen; return the trusted titles sink,
    which is empty if nothing has qualified yet."""
    _append(spark.createDataFrame([], TITLE_SCHEMA), sink)
    stream = spark.readStream.schema(API_DOC_SCHEMA).option("recursiveFileLookup", True).json(landed)
    query = (
        stream.writeStream.foreachBatch(_update(spark, sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _stored(spark, sink)
