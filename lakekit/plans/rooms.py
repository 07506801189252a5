"""Cinema room register: cleaning, a four-counter summary, and its export.

The register is all text. Cleaning drops rows lacking both id and name,
removes duplicates, fills nulls with the text 0 and parses three
day/month/year dates. The summary counts open rooms in one pass.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.columns import NUMBER_PATTERN, parse_dmy, parse_double, text_length, years_since
from lakekit.operators.analyze import conditional_counts
from lakekit.operators.clean import drop_blank_keys, fill_nulls
from lakekit.session import job_dir
from lakekit.sources import sinks
from lakekit.sources.tables import read_table

DATE_COLUMNS = ["data_situacao_sala", "data_inicio_funcionamento_sala", "data_situacao_complexo"]
AS_OF = datetime.date(2024, 6, 1)
MIN_YEARS = 31
LARGE_SEATS = 200
LONG_NAME = 25


def clean_rooms(raw: DataFrame) -> DataFrame:
    """In order: drop rows lacking id and name, distinct, fill 0, parse dates."""
    kept = drop_blank_keys(raw, ["registro_sala", "nome_sala"]).distinct()
    filled = fill_nulls(kept, 0)
    return filled.withColumns({c: parse_dmy(c) for c in DATE_COLUMNS}).select(*raw.columns)


def summarize_rooms(rooms: DataFrame, as_of: datetime.date = AS_OF, min_years: int = MIN_YEARS) -> DataFrame:
    """Open rooms (opening date present, non-zero seats): total, large with
    wheelchair seats, older than ``min_years`` and long names."""
    seats = parse_double("assentos_sala")
    wheel = parse_double("assentos_cadeirantes")
    open_rooms = rooms.where(F.col("data_inicio_funcionamento_sala").isNotNull() & (seats != 0))
    return conditional_counts(
        open_rooms,
        {
            "total_rooms": F.lit(True),
            "large_accessible": (wheel >= 1) & (seats > LARGE_SEATS),
            "over_31_years": years_since("data_inicio_funcionamento_sala", as_of) > min_years,
            "long_names": text_length("nome_sala") > LONG_NAME,
        },
    )


def rooms_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_rooms(read_table(spark, root, "cinema_rooms"))


def rooms_summary(spark: SparkSession, root: str) -> DataFrame:
    return summarize_rooms(rooms_clean(spark, root))


# The summary as Spark SQL over the exported text.
TEXT_SUMMARY = f"""
SELECT count(*) AS total_rooms,
       count_if(wheelchair_seats >= 1 AND seats > {LARGE_SEATS}) AS large_accessible,
       count_if(timestampdiff(YEAR, opened, DATE '{AS_OF}') > {MIN_YEARS}) AS over_31_years,
       count_if(char_length(nome_sala) > {LONG_NAME}) AS long_names
FROM (SELECT nome_sala, try_to_date(data_inicio_funcionamento_sala, 'dd/MM/yyyy') AS opened,
             CASE WHEN assentos_sala RLIKE r'{NUMBER_PATTERN}' THEN try_cast(trim(assentos_sala) AS DOUBLE) END AS seats,
             CASE WHEN assentos_cadeirantes RLIKE r'{NUMBER_PATTERN}' THEN try_cast(trim(assentos_cadeirantes) AS DOUBLE) END AS wheelchair_seats
      FROM rooms)
WHERE opened IS NOT NULL AND seats <> 0"""


def export_and_summarize(spark: SparkSession, rooms: DataFrame, out_dir: str) -> DataFrame:
    """Write cleaned rooms as headed semicolon text (dates as dd/MM/yyyy,
    nulls as empty fields), run the summary's SQL over the written file, and
    write the result as JSON lines."""
    text, summary = f"{out_dir}/rooms_csv", f"{out_dir}/summary_json"
    dated = rooms.withColumns({c: F.date_format(c, "dd/MM/yyyy") for c in DATE_COLUMNS})
    sinks.write_delimited(dated, text, sep=";")
    result = sinks.query_file(spark, text, ";", TEXT_SUMMARY, "rooms", summary)
    return sinks.frozen_report(spark.read.schema(result.schema).json(summary))


def rooms_summary_export(spark: SparkSession, root: str) -> DataFrame:
    return export_and_summarize(spark, rooms_clean(spark, root), job_dir(spark, "rooms_summary_export", root))


_DMY = r"""CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({c}, '%d/%m/%Y')::DATE END"""

ROOMS_CLEAN_SQL = f"""
WITH kept AS (
  SELECT DISTINCT * FROM cinema_rooms WHERE NOT (registro_sala IS NULL AND nome_sala IS NULL)
),
filled AS (
  SELECT coalesce(registro_sala, '0') AS registro_sala, coalesce(nome_sala, '0') AS nome_sala,
         coalesce(situacao_sala, '0') AS situacao_sala, coalesce(data_situacao_sala, '0') AS data_situacao_sala,
         coalesce(data_inicio_funcionamento_sala, '0') AS data_inicio_funcionamento_sala,
         coalesce(assentos_sala, '0') AS assentos_sala, coalesce(assentos_cadeirantes, '0') AS assentos_cadeirantes,
         coalesce(registro_complexo, '0') AS registro_complexo,
         coalesce(data_situacao_complexo, '0') AS data_situacao_complexo, coalesce(uf, '0') AS uf,
         coalesce(municipio, '0') AS municipio
  FROM kept
)
SELECT registro_sala, nome_sala, situacao_sala, {_DMY.format(c='data_situacao_sala')} AS data_situacao_sala,
       {_DMY.format(c='data_inicio_funcionamento_sala')} AS data_inicio_funcionamento_sala,
       assentos_sala, assentos_cadeirantes, registro_complexo,
       {_DMY.format(c='data_situacao_complexo')} AS data_situacao_complexo, uf, municipio
FROM filled
"""

_NUM = r"""CASE WHEN regexp_full_match({c}, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim({c}) AS DOUBLE) END"""

ROOMS_SUMMARY_SQL = f"""
WITH r AS (
  SELECT *, {_NUM.format(c='assentos_sala')} AS seats, {_NUM.format(c='assentos_cadeirantes')} AS wheel
  FROM ({ROOMS_CLEAN_SQL}) WHERE data_inicio_funcionamento_sala IS NOT NULL
)
SELECT count(*)::BIGINT AS total_rooms,
       count(*) FILTER (WHERE wheel >= 1 AND seats > 200)::BIGINT AS large_accessible,
       count(*) FILTER (WHERE date_sub('year', data_inicio_funcionamento_sala, DATE '2024-06-01') > 31)::BIGINT
         AS over_31_years,
       count(*) FILTER (WHERE length(nome_sala) > 25)::BIGINT AS long_names
FROM r WHERE seats <> 0
"""
