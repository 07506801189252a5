"""Store sales files: daily report, preview, consolidated report, backup.

Each landed sales file (one per store and run date) gets a report line with
its run stamp, the first and last valid sale date and its line count. All
reports are aggregates keyed by file, computed in one pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.columns import date_from_path, format_date, parse_dmy
from lakekit.operators.analyze import numbered, top_n_per_group
from lakekit.operators.keys import sequence_key
from lakekit.session import job_dir
from lakekit.sources import files, sinks
from lakekit.sources.tables import read_table

RUN_TIME = "15:27"
PREVIEW_LINES = 9
LINE_COLUMNS = ["id", "produto", "quantidade", "preco", "data"]
PREVIEW_HEADER = "id,produto,quantidade,preço,data"
REPORT_COLUMNS = ["source_file", "run_date", "report_stamp", "first_sale", "last_sale", "row_count"]
BACKUP_SCHEMA = (
    "source_file string, line_no bigint, id string, produto string, quantidade string, preco string, data string, run_date date"
)


def file_totals(lines: DataFrame) -> DataFrame:
    """Per file: earliest and latest valid sale date and line count. Lines may also be a stream."""
    return lines.groupBy("source_file").agg(
        F.min(parse_dmy("data")).alias("first_date"),
        F.max(parse_dmy("data")).alias("last_date"),
        F.count(F.lit(1)).alias("row_count"),
    )


def format_reports(totals: DataFrame, run_time: str = RUN_TIME) -> DataFrame:
    """The report line of each file's totals."""
    run_date = date_from_path(F.col("source_file"))
    return totals.select(
        "source_file",
        run_date.alias("run_date"),
        F.concat(format_date(run_date, "yyyy/MM/dd"), F.lit(" " + run_time)).alias("report_stamp"),
        format_date("first_date", "dd/MM/yyyy").alias("first_sale"),
        format_date("last_date", "dd/MM/yyyy").alias("last_sale"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def daily_reports(lines: DataFrame, run_time: str = RUN_TIME) -> DataFrame:
    return format_reports(file_totals(lines), run_time)


def previews(lines: DataFrame, n: int = PREVIEW_LINES) -> DataFrame:
    """The first ``n`` lines of each file in line order."""
    ranked = top_n_per_group(lines, ["source_file"], [F.col("line_no").asc()], n, rank="position")
    return ranked.select("source_file", "position", *LINE_COLUMNS)


def consolidate(spark: SparkSession, reports: DataFrame, path: str) -> DataFrame:
    """Number all report lines in (run_date, source_file) order and replace
    the consolidated report at ``path``."""
    ordered = numbered(reports, ["run_date", "source_file"], "seq")
    sinks.write_parquet(ordered.select("seq", *[c for c in REPORT_COLUMNS if c != "row_count"], "row_count"), path)
    return spark.read.parquet(path).select("seq", "run_date", "source_file", "report_stamp", "first_sale", "last_sale", "row_count")


def revenue_by_product(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per sale month and product; what can't be read adds nothing, but its line counts."""
    quantity = F.when(F.col("quantidade").rlike(r"^-?[0-9]+\z"), F.col("quantidade").try_cast("bigint"))
    price = F.when(F.col("preco").rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), F.col("preco").try_cast("double"))
    month = F.trunc(parse_dmy("data"), "month")
    return lines.groupBy(month.alias("month"), F.col("produto").alias("product")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum(quantity), F.lit(0)).alias("units"),
        F.coalesce(F.sum(quantity * price), F.lit(0.0)).alias("revenue"),
    )


def backup(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Gzip-compressed copy of every line under run_date=<date>; a rerun
    replaces only the dates present. Returns lines stored per run date."""
    dated = lines.withColumn("run_date", date_from_path(F.col("source_file")))
    sinks.snapshot_compressed(dated, path, "run_date")
    stored = restore(spark, path)
    return sinks.frozen_report(stored.groupBy("run_date").agg(F.count(F.lit(1)).alias("row_count")))


def report_text(lines: DataFrame) -> DataFrame:
    """The lines of every file's text report, in order of ``position``: its figures, a header and its first sales."""
    text = lambda *columns: [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    figures = F.array(*text("report_stamp", "first_sale", "last_sale", "row_count"), F.lit(PREVIEW_HEADER))
    head = daily_reports(lines).select("source_file", F.posexplode(figures).alias("position", "line"))
    first = previews(lines).select("source_file", (F.col("position") + 4).alias("position"), F.concat_ws(",", *text(*LINE_COLUMNS)).alias("line"))
    return head.union(first).select(date_from_path(F.col("source_file")).alias("run_date"), "source_file", "position", "line")


def report_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The scheduled run: back up the lines, write a text report per file, and all of them as the consolidated report.

    Reports go to ``reports``, one folder per sales file, and to ``consolidated``,
    whose part files follow each other by run date and file. A rerun replaces both.
    Returns the consolidated report's lines, numbered.
    """
    backup(spark, lines, f"{out_dir}/backup")
    order = [F.col("run_date").asc_nulls_last(), "source_file", "position"]
    numbered_lines = sequence_key(report_text(lines), order, "seq")
    # A report has few lines, so one row holds it whole.
    reports = numbered_lines.groupBy("run_date", "source_file").agg(F.array_sort(F.collect_list(F.struct("seq", "line"))).alias("lines"))
    reports = reports.select("run_date", "source_file", F.concat_ws("\n", "lines.line").alias("value"))
    writer = lambda df: df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer(reports.select("source_file", "value")).partitionBy("source_file").text(f"{out_dir}/reports")
    writer(reports.orderBy(*order[:2]).select("value")).text(f"{out_dir}/consolidated")
    return numbered_lines.select("seq", "run_date", "source_file", "line")


def restore(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a backup as they were, with the run date of their folder."""
    return files.read_csv_typed(spark, path, BACKUP_SCHEMA, header=True, null_value=sinks.RAW_NULL)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_sale_files")


def sales_daily_report(spark: SparkSession, root: str) -> DataFrame:
    return daily_reports(_lines(spark, root))


def sales_report_preview(spark: SparkSession, root: str) -> DataFrame:
    return previews(_lines(spark, root))


def sales_report_job(spark: SparkSession, root: str) -> DataFrame:
    return report_job(spark, _lines(spark, root), job_dir(spark, "sales_report", root))


def sales_revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_product(_lines(spark, root))


def sales_consolidated_report(spark: SparkSession, root: str) -> DataFrame:
    path = job_dir(spark, "sales_consolidated", root) + "/report"
    return consolidate(spark, daily_reports(_lines(spark, root)), path)


def sales_snapshot_backup(spark: SparkSession, root: str) -> DataFrame:
    path = job_dir(spark, "sales_backup", root) + "/backup"
    return backup(spark, _lines(spark, root), path)


def sales_backup_restore(spark: SparkSession, root: str) -> DataFrame:
    """Back up all sales lines, then return what the backup holds."""
    path = job_dir(spark, "sales_backup_restore", root) + "/backup"
    backup(spark, _lines(spark, root), path)
    return restore(spark, path)


_DMY = r"""CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(data, '%d/%m/%Y')::DATE END"""
_RUN = r"""try_strptime(regexp_extract(source_file, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d')::DATE"""

SALES_DAILY_REPORT_SQL = f"""
SELECT source_file, {_RUN} AS run_date, strftime({_RUN}, '%Y/%m/%d') || ' 15:27' AS report_stamp,
       strftime(min({_DMY}), '%d/%m/%Y') AS first_sale, strftime(max({_DMY}), '%d/%m/%Y') AS last_sale,
       count(*)::BIGINT AS row_count
FROM shop_sale_files GROUP BY source_file
"""

SALES_REPORT_PREVIEW_SQL = """
SELECT source_file, position, id, produto, quantidade, preco, data FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no)::INTEGER AS position FROM shop_sale_files
) WHERE position <= 9
"""

SALES_CONSOLIDATED_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY run_date, source_file)::INTEGER AS seq, run_date, source_file, report_stamp,
       first_sale, last_sale, row_count
FROM ({SALES_DAILY_REPORT_SQL})
"""

SALES_REPORT_JOB_SQL = f"""
WITH reports AS ({SALES_DAILY_REPORT_SQL}),
lines AS (
  SELECT source_file, unnest([1, 2, 3, 4, 5]) AS place,
         unnest([coalesce(report_stamp, ''), coalesce(first_sale, ''), coalesce(last_sale, ''), row_count::VARCHAR,
                 'id,produto,quantidade,preço,data']) AS line
  FROM reports
  UNION ALL
  SELECT source_file, 5 + position, coalesce(id, '') || ',' || coalesce(produto, '') || ',' || coalesce(quantidade, '') || ',' ||
         coalesce(preco, '') || ',' || coalesce(data, '')
  FROM ({SALES_REPORT_PREVIEW_SQL})
)
SELECT row_number() OVER (ORDER BY {_RUN} NULLS LAST, source_file NULLS FIRST, place) AS seq, {_RUN} AS run_date, source_file, line FROM lines
"""

SALES_REVENUE_BY_PRODUCT_SQL = f"""
SELECT date_trunc('month', {_DMY})::DATE AS month, produto AS product, count(*)::BIGINT AS line_count,
       coalesce(sum(q), 0)::BIGINT AS units, coalesce(sum(q * p), 0)::DOUBLE AS revenue
FROM (SELECT *, CASE WHEN regexp_full_match(quantidade, '-?[0-9]+') THEN TRY_CAST(quantidade AS BIGINT) END AS q,
             CASE WHEN regexp_full_match(preco, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(preco AS DOUBLE) END AS p
      FROM shop_sale_files)
GROUP BY ALL
"""

SALES_SNAPSHOT_BACKUP_SQL = f"""
SELECT {_RUN} AS run_date, count(*)::BIGINT AS row_count FROM shop_sale_files GROUP BY 1
"""

SALES_BACKUP_RESTORE_SQL = f"""
SELECT source_file, line_no, id, produto, quantidade, preco, data, {_RUN} AS run_date FROM shop_sale_files
"""
