"""Writers: lake zones, dated partitions, chunked JSON, delimited exports, SQL."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakekit.sources.dated import ALL, replace_dates

# Marks a null cell in landed delimited files, so that null and empty text
# stay distinct when the files are read back (U+2400, SYMBOL FOR NULL).
RAW_NULL = "\u2400"

# Delimited cells keep their outer blanks. A cell may hold line breaks, so a
# file is read by one task; the record limit keeps that task small.
CSV_WRITE = {
    "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
}


def land_raw(df: DataFrame, path: str, fmt: str, partition_by: Iterable[str], dates: Iterable = ()) -> None:
    """Store rows untransformed under Hive-style partition folders, the last of which is the date.

    Folders present in ``df`` are replaced, and those of ``dates`` also when
    ``df`` has no rows for them; others stay as they were. Delimited files mark nulls with
    ``RAW_NULL`` and write empty text as a quoted empty field. Documents repeat their
    field names in every record and are stored compressed.
    """
    by = list(partition_by)
    options = {**CSV_WRITE, "nullValue": RAW_NULL} if fmt == "csv" else {"compression": "gzip"}
    replace_dates(df, path, by, lambda rows, to: _grouped(rows, by).write.partitionBy(*by).options(**options).format(fmt).save(to), dates)


def _grouped(df: DataFrame, by: list[str]) -> DataFrame:
    """Bring each partition value's rows together before a partitioned write.

    The rebalance hint lets adaptive execution merge small partitions and
    split a skewed one (a date holding a large share of rows) over several
    tasks, so a write yields few files per folder without a hot task.
    """
    return df.hint("rebalance", *by) if by else df


def write_parquet(df: DataFrame, path: str, partition_by: Iterable[str] = (), gather: bool = True) -> None:
    """Replace a dataset, optionally with one folder per value of
    ``partition_by``. Without ``gather``, which suits a handful of values, each
    task writes its own rows to every folder and nothing is shuffled."""
    by = list(partition_by)
    writer = _grouped(df, by if gather else []).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


def write_by_ingest_date(
    df: DataFrame, path: str, column: str = "ingest_date", replace_all: bool = False, dates: Iterable[date] = ()
) -> None:
    """Write Parquet partitioned by landing date.

    A rerun replaces the dates present in ``df`` and those of ``dates``, which may
    have no rows any more, or the whole dataset with ``replace_all``.
    """
    write = lambda rows, to: _grouped(rows, [column]).write.partitionBy(column).parquet(to)
    replace_dates(df, path, [column], write, ALL if replace_all else dates)


def write_json_partitioned(df: DataFrame, path: str, by: Iterable[str]) -> None:
    """JSON Lines under ``col=value`` folders; those columns leave the records."""
    by = list(by)
    _grouped(df, by).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).json(path)


def write_json_chunked(df: DataFrame, path: str, max_rows: int = 100, by: Iterable[str] = (), dates: Iterable = ()) -> None:
    """JSON Lines files of at most ``max_rows`` records each.

    With ``by``, whose last column is the date, only the folders present in ``df`` and
    those of ``dates`` are replaced.
    """
    by = list(by)
    if by:
        write = lambda rows, to: _grouped(rows, by).write.option("maxRecordsPerFile", max_rows).partitionBy(*by).json(to)
        replace_dates(df, path, by, write, dates)
    else:
        df.write.mode("overwrite").option("maxRecordsPerFile", max_rows).json(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", null_value: str = "") -> None:
    """Headed delimited export; quotes inside quoted values are doubled and
    nulls are written as ``null_value`` (empty fields by default)."""
    (
        df.write.mode("overwrite").options(**CSV_WRITE).option("sep", sep)
        .option("nullValue", null_value).csv(path)
    )


def snapshot_compressed(df: DataFrame, path: str, by: str = "run_date") -> None:
    """Dated, gzip-compressed backup; a rerun replaces only the dates present.
    Nulls are marked with ``RAW_NULL``."""
    (
        _grouped(df, [by]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .options(**CSV_WRITE)
        .option("nullValue", RAW_NULL)
        .partitionBy(by)
        .csv(path)
    )


def load_table(spark: SparkSession, df: DataFrame, name: str, ddl: str, location: str) -> DataFrame:
    """Create a Parquet table with declared columns at ``location`` (if it
    does not exist) and fill it from ``df`` by column list, replacing its rows."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{location}'")
    cols = ", ".join(df.columns)
    spark.sql(f"INSERT OVERWRITE TABLE {name} ({cols}) SELECT {cols} FROM {{rows}}", rows=df)
    return spark.table(name)


def sql_view(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Name DataFrames as temporary views and run a Spark SQL query over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def query_file(spark: SparkSession, path: str, sep: str, sql: str, view: str, out: str | None = None) -> DataFrame:
    """SQL over a headed delimited file, optionally written as JSON Lines."""
    from lakekit.sources.files import read_delimited

    result = sql_view(spark, {view: read_delimited(spark, path, sep)}, sql)
    if out is not None:
        result.write.mode("overwrite").json(out)
    return result


def frozen_report(df: DataFrame) -> DataFrame:
    """Materialize a job's small report (one row per table, date or kind)
    so it keeps its values after a later run replaces the files it counted."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def write_all(writes: Mapping[str, Callable[[], None]], parallel: int = 4) -> None:
    """Run independent writes as concurrent Spark jobs.

    Each entry writes one table. Spark schedules jobs submitted from
    different threads side by side, so small stages of one table do not
    leave the cluster idle while another table waits its turn. The first
    failure is raised after all writes have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(fn) for name, fn in writes.items()}
    for name, fut in futures.items():
        err = fut.exception()
        if err is not None:
            raise RuntimeError(f"writing {name} failed") from err
