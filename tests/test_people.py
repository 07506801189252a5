"""The people generator reproduces its draws exactly: compared with the same
draws computed by DuckDB over a smaller row count."""

from __future__ import annotations

import duckdb

from lakekit.plans import people
from lakekit.sources.tables import read_table


def test_generated_rows_match_sql_draws(spark, sf001):
    n = 5000
    got = sorted(map(tuple, people.generate_people(read_table(spark, sf001, "people_register"), n=n).collect()))
    con = duckdb.connect()
    con.sql(f"CREATE VIEW people_register AS SELECT * FROM read_parquet('{sf001}/people_register.parquet')")
    sql = people.PEOPLE_GENERATE_SQL.replace("range(10000000)", f"range({n})")
    want = sorted(con.sql(sql).fetchall())
    assert got == want
    assert len({r[0] for r in got}) == n


def test_generation_labels_cover_bounds(spark):
    df = spark.createDataFrame([("X", y) for y in [1943, 1944, 1964, 1965, 1979, 1980, 1994, 1995, 2015, 2016, None]],
                               "pais string, ano_nascimento int")
    got = {r["generation"]: r["quantity"] for r in people.generation_counts(df).collect()}
    assert got == {None: 3, "Baby Boomers": 2, "Geração X": 2, "Millennials": 2, "Geração Z": 2}
