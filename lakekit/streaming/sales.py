"""Streaming sales report: report on newly landed sales files as they arrive.

The landed folder is read as a file stream, and the stream's keyed state holds
each file's running totals: earliest date, latest date and line count. A batch
reads its own lines and the state of the files they belong to, whatever was
processed before, and stores the new report lines of those files under its
batch id; a replayed batch overwrites its own. The latest line of a file counts.
The checkpoint records processed files and state, so a restart neither loses
nor repeats a file, even one whose lines arrive in several batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.plans.sales import REPORT_COLUMNS, RUN_TIME, file_totals, format_reports
from lakekit.sources.sinks import RAW_NULL

LINE_SCHEMA = "source_file string, line_no bigint, id string, produto string, quantidade string, preco string, data string"

REPORT_SCHEMA = (
    "source_file string, run_date date, report_stamp string, first_sale string, last_sale string, row_count long, batch_id long"
)


def _store(out: str, run_time: str):
    def handle(touched: DataFrame, batch_id: int) -> None:
        report = format_reports(touched, run_time).withColumn("batch_id", F.lit(batch_id))
        report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out}/report")

    return handle


def incremental_sales_report(
    spark: SparkSession, landed: str, out: str, checkpoint: str, run_time: str = RUN_TIME, files_per_batch: int | None = None
) -> DataFrame:
    """Process every sales file landed under ``landed`` (headed CSV) that the
    checkpoint has not seen, update the report under ``out`` and return it."""
    spark.createDataFrame([], REPORT_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(f"{out}/report")
    reader = spark.readStream.schema(LINE_SCHEMA).option("header", True).option("escape", '"')
    reader = reader.option("multiLine", True).option("nullValue", RAW_NULL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.option("recursiveFileLookup", True).csv(landed)
    query = (
        file_totals(lines).writeStream.outputMode("update").foreachBatch(_store(out, run_time))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_report(spark, out)


def read_report(spark: SparkSession, out: str) -> DataFrame:
    """The latest report line of every file; without any landed file there is none."""
    stored = spark.read.schema(REPORT_SCHEMA).parquet(f"{out}/report")
    latest = stored.groupBy("source_file").agg(F.max_by(F.struct(*REPORT_COLUMNS[1:]), "batch_id").alias("report"))
    return latest.select("source_file", "report.*")
