"""Operators on small hand-built tables, checked against brute force.

Rows include nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from lakekit.functions import columns as C
from lakekit.functions.draws import uniform
from lakekit.operators import analyze, quantiles
from lakekit.operators.clean import dedup_by_key, fill_nulls, nullify_tokens
from lakekit.operators.keys import sequence_key
from lakekit.operators.model import audit_keys, expand_join, latest_per_key, lookup_join


def test_sequence_key_matches_sorted_position(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None, "é", "Z"]), rng.randint(0, 30)) for _ in range(500)]
    rows = sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    df = spark.createDataFrame(rows, "s string, n int").repartition(7)
    keyed = sequence_key(df, ["s", "n"], "k").collect()
    got = {(r["s"], r["n"]): r["k"] for r in keyed}
    want = {}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode("utf-8"), r[1]))
    for i, r in enumerate(ordered, start=1):
        want[r] = i
    assert got == want


def test_sequence_key_ignores_partitioning(spark):
    df = spark.range(0, 3000).select((F.col("id") * 37 % 1009).alias("v"), (F.col("id") % 3).alias("g"))
    a = {(r.v, r.g, r.k) for r in sequence_key(df.repartition(3), ["v", "g"], "k", ranges=5).collect()}
    b = {(r.v, r.g, r.k) for r in sequence_key(df.repartition(11), ["v", "g"], "k", ranges=2).collect()}
    assert a == b


def test_expand_join_equals_plain_left_join(spark):
    left = [("t", i) for i in range(30)] + [("u", 1), ("v", 2), (None, 3), ("t", 0)]
    right = [("t", f"c{j}") for j in range(200)] + [("u", "x"), ("u", "x"), (None, "n")]
    ldf = spark.createDataFrame(left, "k string, a int")
    rdf = spark.createDataFrame(right, "k string, b string")
    got = sorted(map(tuple, expand_join(ldf, rdf, ["k"], max_pairs=100).collect()), key=str)
    want = sorted(map(tuple, ldf.join(rdf, "k", "left").collect()), key=str)
    assert got == want


def test_expansion_of_one_small_key_is_spread_over_tasks(spark):
    left = spark.range(300).select(F.when(F.col("id") < 200, "hot").when(F.col("id") < 299, "alone").alias("k"), F.col("id").alias("a"))
    right = spark.range(200).select(F.lit("hot").alias("k"), F.col("id").alias("b"))
    out = expand_join(left, right, ["k"], max_pairs=100).withColumn("task", F.spark_partition_id())
    assert out.count() == 200 * 200 + 100 and out.where("b is null").count() == 100
    assert out.where("k = 'hot'").select("task").distinct().count() > 4


def test_lookup_join_keeps_null_keys(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (2, "c")], "k int, x string")
    dim = spark.createDataFrame([(1, "one"), (1, "uno"), (3, "three")], "k int, name string")
    got = sorted(map(tuple, lookup_join(df, dim, "k").collect()), key=str)
    assert got == sorted([(1, "a", "one"), (1, "a", "uno"), (None, "b", None), (2, "c", None), (2, "c", None)], key=str)


def test_audit_of_keys_and_references(spark):
    child = spark.createDataFrame([(1, "a"), (2, "a"), (2, "x"), (None, None), (9, "a")], "p int, q string")
    parent = spark.createDataFrame([(1,), (1,), (None,), (None,), (4,)], "p int")
    other = spark.createDataFrame([("a",)], "q string")
    found = audit_keys({"parent": (parent, "p"), "other": (other, "q")}, {"child": (child, {"p": "parent", "q": "other"})})
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("parent", "p", "1", "duplicate", 2), ("parent", "p", None, "null", 2),
        ("child", "p", "2", "orphan", 2), ("child", "p", "9", "orphan", 1), ("child", "q", "x", "orphan", 1),
    ], key=str)


def test_a_path_is_searched_once_for_its_date(spark):
    assert str(C.date_from_path("p")).count("regexp_extract") == 1


def test_audit_takes_merged_rows_with_their_counts(spark):
    child = spark.createDataFrame([(1, 5), (2, 3), (2, 1), (None, 7)], "p int, n int")
    parent = spark.createDataFrame([(1,)], "p int")
    found = audit_keys({"parent": (parent, "p")}, {"child": (child, {"p": "parent"})}, counted="n")
    assert [tuple(r) for r in found.collect()] == [("child", "p", "2", "orphan", 4)]


def test_joins_read_each_side_once(spark):
    df = spark.range(100).select("id", F.when(F.col("id") % 2 == 0, F.col("id")).alias("k"))
    joined = lookup_join(df, spark.range(5).select(F.col("id").alias("k"), F.lit("x").alias("name")), "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Range (") == 2 and "_scatter" in plan.split("hashpartitioning(")[1].split(")")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_latest_and_dedup(spark):
    df = spark.createDataFrame(
        [(1, 10, 5), (1, 30, 7), (1, 30, 6), (1, None, 1), (2, None, 4), (None, 99, 1)], "car int, km int, rid int"
    )
    got = latest_per_key(df, "car", [F.col("km").isNull(), -F.col("km"), F.col("rid")]).collect()
    assert sorted(map(tuple, got)) == [(1, 30, 6), (2, None, 4)]
    first = dedup_by_key(df.where("car is not null"), ["car"], ["rid"]).collect()
    assert sorted(map(tuple, first)) == [(1, None, 1), (2, None, 4)]


def test_cleaning_helpers(spark):
    df = spark.createDataFrame([("\\N", None, 3), ("a", "\\N", None)], "x string, y string, n int")
    out = fill_nulls(nullify_tokens(df, ["\\N"]), 0).collect()
    assert [tuple(r) for r in out] == [("0", "0", 3), ("a", "0", 0)]


def test_number_and_text_functions(spark):
    rows = [("12",), (" 7 ",), ("1.5",), ("NaN",), ("12d",), ("3.0M",), ("",), (None,), ("1e3",)]
    df = spark.createDataFrame(rows, "t string")
    got = [tuple(r) for r in df.select(C.parse_double("t"), C.parse_long("t")).collect()]
    assert got == [(12.0, 12), (7.0, 7), (1.5, None), (None, None), (None, None), (None, None), (None, None),
                   (None, None), (1000.0, None)]
    labels = spark.createDataFrame([(400.0,), (399.99,), (0.1,), (12345678.9,), (100.0,)], "v double")
    assert [r[0] for r in labels.select(C.shortest_decimal("v")).collect()] == [
        "400.0", "399.99", "0.1", "12345678.9", "100.0"]
    v = spark.createDataFrame([("Aeiouã",), (None,), ("",)], "t string").select(C.count_vowels("t")).collect()
    assert [r[0] for r in v] == [4, None, 0]
    m = spark.createDataFrame([("abc",), (None,)], "t string").select(C.mask_text("t")).collect()
    assert [r[0] for r in m] == [hashlib.sha1(b"abc").hexdigest(), None]


def test_dates_and_times(spark):
    texts = [("1/2/2020",), ("31/02/2023",), ("01/12/1999",), ("0",), (None,), ("1/2/20",)]
    df = spark.createDataFrame(texts, "t string")
    assert [r[0] for r in df.select(C.parse_dmy("t")).collect()] == [
        datetime.date(2020, 2, 1), None, datetime.date(1999, 12, 1), None, None, None]
    times = spark.createDataFrame([("9:05",), ("23:59",), ("24:00",), ("7:5",), (None,)], "t string")
    assert [r[0] for r in times.select(C.normalize_time("t")).collect()] == ["09:05:00", "23:59:00", None, None, None]
    days = [datetime.date(1990, 1, 1) + datetime.timedelta(days=i) for i in range(0, 15000, 7)]
    ddf = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in ddf.select(C.calendar_parts("d")[2]).collect()]
    assert got == [d.strftime("%W") for d in days]
    paths = spark.createDataFrame([("raw/x/2024/03/05/f.csv",), ("raw/x/f.csv",)], "p string")
    assert [r[0] for r in paths.select(C.date_from_path("p")).collect()] == [datetime.date(2024, 3, 5), None]


def test_arithmetic_and_top_mean(spark):
    df = spark.createDataFrame(
        [("+", 3.0, 6.0), ("-", -7.0, 4.9), ("*", 8.0, -8.0), ("/", 10.0, 2.0), ("%", -7.0, 3.0), ("/", 1.0, 0.0)],
        "op string, a double, b double",
    )
    got = [r[0] for r in df.select(C.apply_operator("op", "a", "b")).collect()]
    assert got[0] == 9.0 and abs(got[1] + 11.9) < 1e-9 and got[2] == -64.0 and got[3] == 5.0
    assert got[4] == 2.0 and got[5] is None
    arr = spark.createDataFrame([([9.0, 1.0, 8.0, 7.0],), ([9.0, 3.0],), ([],), ([None, 6.0],)], "a array<double>")
    assert [r[0] for r in arr.select(C.top_n_mean("a")).collect()] == [8.0, 4.0, 0.0, 2.0]


def test_draws_are_reproducible(spark):
    df = spark.range(5).select(uniform("id", "nome", 40).alias("u"))
    got = [r[0] for r in df.collect()]
    want = [int(hashlib.md5(f"40:nome:{i}".encode()).hexdigest()[:8], 16) / 16**8 for i in range(5)]
    assert got == want


def test_analysis_operators(spark):
    words = spark.createDataFrame([("a  A",), (None,), ("a\nb ",)], "t string")
    counts = {r["word"]: r["n"] for r in analyze.word_count(words, "t").collect()}
    assert counts == {"a": 2, "": 2, "A": 1, "b": 1}
    ev = spark.createDataFrame(
        [(1, "C", 300.0), (1, "D", 200.0), (1, "C", 100.0), (2, "X", 5.0), (None, "C", 1.0), (1, "C", None)],
        "u int, kind string, amount double",
    )
    bal = {r["u"]: r["balance"] for r in analyze.ledger_balance(ev, "amount", "kind", "C", "D", ["u"]).collect()}
    assert bal == {1: 200.0, 2: 0.0, None: 1.0}
    vals = spark.createDataFrame([(i,) for i in [1, 12, 4, 12, 10, 8, 6, 2, None]], "n int")
    top = analyze.top_k_sum(vals.where("n % 2 = 0"), "n", 5).collect()[0]
    assert list(top["top_values"]) == [12, 12, 10, 8, 6] and top["total"] == 48
    prices = spark.createDataFrame([(4.99,), (3.49,), (2.99,), (3.29,), (1.99,), (None,)], "p double")
    above = analyze.above_average(prices, "p", ["p"]).orderBy("position").collect()
    assert [(r["position"], r["p"]) for r in above] == [(1, 3.49), (2, 4.99)]


def test_box_stats_match_linear_quantiles(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 40.0, None]
    df = spark.createDataFrame([("c", v) for v in vals], "g string, v double")
    r = quantiles.box_stats(df, "g", "v").collect()[0]
    assert (r["n"], r["q1"], r["median"], r["q3"]) == (7, 2.0, 3.0, 4.5)
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (1.0, 5.0, 1)


def test_quantiles_match_sorted_values_when_one_group_is_large(spark):
    rows = [("hot", float((i * 37) % 1009)) for i in range(3000)] + [("two", 1.0), ("two", 4.0), ("none", None), (None, 3.0), ("one", -2.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n"], r["low"], r["mid"]) for r in quantiles.exact_quantiles(df, "g", "v", {"low": 0.1, "mid": 0.5}).collect()}
    hot = [v for g, v in rows if g == "hot"]
    assert got == {"hot": (3000, *np.quantile(hot, [0.1, 0.5])), "two": (2, 1.3, 2.5), "one": (1, -2.5, -2.5)}
    assert quantiles.box_stats(df.limit(0), "g", "v").count() == 0


def test_top_n_in_rounds_equals_one_sort_per_group(spark):
    rows = [("a", (i * 7919) % 500, i) for i in range(4000)] + [("b", None, 1), ("b", 3, 2), (None, 1, 5)]
    df = spark.createDataFrame(rows, "g string, v int, i int")
    order = [F.col("v").desc_nulls_last(), F.col("i")]
    got = {(r["g"], r["rank"]): r["i"] for r in analyze.top_n_in_rounds(df, ["g"], order, 1500, spread=["i"]).collect()}
    a = sorted((r for r in rows if r[0] == "a"), key=lambda r: (-r[1], r[2]))[:1500]
    assert got == {("a", k + 1): r[2] for k, r in enumerate(a)} | {("b", 1): 2, ("b", 2): 1, (None, 1): 5}


def test_either_key_join_equals_or_condition(spark):
    from lakekit.operators.model import either_key_join

    fact = spark.createDataFrame(
        [("m1", None, 1), (None, "s1", 2), ("x", None, 3), (None, "m1", 4)], "movie_id string, serie_id string, v int"
    )
    dim = spark.createDataFrame([("m1", None, "a"), (None, "s1", "b"), (None, "m1", "c"), (None, "s1", "d")],
                                "movie_id string, serie_id string, name string")
    got = sorted(map(tuple, either_key_join(fact, dim, ["movie_id", "serie_id"]).collect()), key=str)
    want = [("m1", None, 1, "a"), (None, "s1", 2, "b"), (None, "s1", 2, "d"), ("x", None, 3, None), (None, "m1", 4, "c")]
    assert got == sorted(want, key=str)


def test_top_k_distinct_keeps_first_row_per_key(spark):
    from lakekit.operators.analyze import top_k_distinct

    df = spark.createDataFrame([(1, "a", 5), (2, "a", 50), (3, "b", 7), (4, "c", None)], "row_no int, app string, r int")
    got = top_k_distinct(df, ["app"], ["row_no"], [F.col("r").desc_nulls_last(), F.col("row_no")], 2).collect()
    assert [(x["rank"], x["app"], x["r"]) for x in got] == [(1, "b", 7), (2, "a", 5)]


def test_hot_key_expansion_is_spread_over_tasks(spark):
    # one key holds most rows on both sides
    left = spark.createDataFrame([("h", i) for i in range(50)] + [(f"k{i}", i) for i in range(20)], "k string, a int")
    right = spark.createDataFrame([("h", j) for j in range(400)] + [(f"k{i}", i) for i in range(20)], "k string, b int")
    out = expand_join(left, right, ["k"], max_pairs=2000)
    hot = out.where("k = 'h'")
    assert hot.count() == 50 * 400
    # as on large inputs: no broadcast and no merging of small partitions
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        tasks = hot.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert tasks > 1


def test_row_choice_per_key_aggregates_partially(spark):
    df = spark.createDataFrame([(1, 5, 1), (1, 7, 2), (2, 1, 3)], "k int, v int, r int")
    plan = latest_per_key(df, "k", [-F.col("v"), F.col("r")])._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan
    plan = dedup_by_key(df, ["k"], ["r"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan


def test_sequence_key_with_a_dominant_leading_value(spark):
    # a third of the rows share the first order column
    rows = [("same", i) for i in range(700)] + [(f"v{i:04d}", i) for i in range(1400)]
    df = spark.createDataFrame(rows, "a string, b int").repartition(5)
    keyed = sorted((r["k"], r["a"], r["b"]) for r in sequence_key(df, ["a", "b"], "k", ranges=6).collect())
    ordered = sorted(rows, key=lambda r: (r[0].encode("utf-8"), r[1]))
    assert [(a, b) for _, a, b in keyed] == ordered and [k for k, _, _ in keyed] == list(range(1, len(rows) + 1))


def test_text_length_and_completed_years(spark):
    df = spark.createDataFrame(
        [("ação", datetime.date(1992, 6, 1)), ("x" * 26, datetime.date(1992, 6, 2)), (None, None)], "t string, d date"
    )
    got = [tuple(r) for r in df.select(C.text_length("t"), C.years_since("d", datetime.date(2024, 6, 1))).collect()]
    assert got == [(4, 32), (26, 31), (None, None)]
    dec = spark.createDataFrame([(1959,), (1960,), (2024,)], "y int").select(C.decade("y")).collect()
    assert [r[0] for r in dec] == [1950, 1960, 2020]
    pop = spark.createDataFrame([(8.0, 100), (8.0, 0), (None, 10), (5.0, None)], "a double, v bigint")
    assert [r[0] for r in pop.select(C.popularity("a", "v")).collect()] == [16.0, None, None, None]


def test_sequence_key_with_columns_outside_the_order(spark):
    df = spark.range(40_000).select((F.xxhash64("id") % 1_000_003).alias("v"), F.col("id"), F.lit("x").alias("other"))
    exchange_reuse = spark.conf.get("spark.sql.exchange.reuse")
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        rows = sequence_key(df.repartition(7), ["v", "id"], "k", ranges=9).select("k", "v", "id").collect()
        assert [r["k"] for r in sorted(rows, key=lambda r: (r["v"], r["id"]))] == list(range(1, 40_001))
    spark.conf.set("spark.sql.exchange.reuse", exchange_reuse)


def test_shortest_decimal_spells_out_all_magnitudes(spark):
    values = {1e20: "100000000000000000000.0", 1.5e-20: "0.000000000000000000015", 1.2345678e7: "12345678.0", -2.5e8: "-250000000.0",
              1.23456789e-4: "0.000123456789", 0.0: "0.0", 400.0: "400.0", 1.234567890123e9: "1234567890.123"}
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", C.shortest_decimal("v").alias("t")).collect()
    assert {r["v"]: r["t"] for r in got} == values


def test_profile_of_text_columns(spark):
    from lakekit.operators.profile import profile_text

    df = spark.createDataFrame([("1", "2.5", " 1", 1), ("-3", "7", None, 2), ("", "NaN", "\\N", 3), ("1", "7", "x", 4)], "a string, `b.c` string, d string, n int")
    got = {r[0]: tuple(r)[1:] for r in profile_text(df).collect()}
    assert got == {"a": (4, 1, 2, 0, "integer"), "b.c": (4, 1, 2, 0, "decimal"), "d": (4, 2, 2, 2, "text")}
    assert {tuple(r)[1:] for r in profile_text(df.limit(0)).collect()} == {(0, 0, 0, 0, "text")}
