"""Small operators over the shared tables: ledgers, arithmetic, ranking,
masking and text counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.columns import apply_operator, count_vowels, mask_text
from lakekit.operators import analyze
from lakekit.operators.analyze import above_average, top_k_sum, top_n_per_group
from lakekit.sources.files import read_ragged
from lakekit.sources.tables import read_table

# Operator applied to a line by its line number modulo 5.
OPERATOR_BY_REMAINDER = {1: "+", 2: "-", 3: "*", 4: "/", 0: "%"}


def ledger_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per user: purchases count as credits, errors as debits, others 0."""
    events = read_table(spark, root, "events")
    return analyze.ledger_balance(events, "value", "event_type", "purchase", "error", ["user_id"])


def max_row_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Apply each line's operator (by line number mod 5) to quantity and
    discount, and return the largest result."""
    lines = read_table(spark, root, "lineitem")
    rem = F.col("l_linenumber") % 5
    op = None
    for r, sym in OPERATOR_BY_REMAINDER.items():
        op = F.when(rem == r, F.lit(sym)) if op is None else op.when(rem == r, F.lit(sym))
    result = apply_operator(op, F.col("l_quantity"), F.col("l_discount"))
    return lines.agg(F.max(result).alias("max_result"))


def above_average_prices(spark: SparkSession, root: str) -> DataFrame:
    part = read_table(spark, root, "part")
    ranked = above_average(part, "p_retailprice", ["p_retailprice", "p_partkey"], "position")
    return ranked.select("position", "p_partkey", "p_name", "p_retailprice")


def top3_score_mean(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Per order, the sum of its ``n`` largest quantities divided by ``n``,
    rounded to two decimals; an order without quantities gives 0.

    Only the ``n`` best lines of each order cross the shuffle, so an order
    holding a large share of the lines stays cheap.
    """
    lines = read_table(spark, root, "lineitem").select("l_orderkey", "l_quantity")
    best = top_n_per_group(
        lines.where(F.col("l_quantity").isNotNull()), ["l_orderkey"], [F.col("l_quantity").desc()], n, rank="_r"
    )
    sums = best.groupBy("l_orderkey").agg(F.sum("l_quantity").alias("_s"))
    keys = lines.select("l_orderkey").distinct()
    joined = keys.join(sums, "l_orderkey", "left")
    return joined.select("l_orderkey", F.round(F.coalesce("_s", F.lit(0.0)) / F.lit(float(n)), 2).alias("top3_mean"))


def best_scores(spark: SparkSession, path: str, n: int = 3) -> DataFrame:
    """Per text line ``key,score,score,...``: its ``n`` largest scores and their sum divided by ``n``.

    Lines may hold any number of scores; what isn't a number doesn't count.
    """
    lines = read_ragged(spark, path)
    best = F.slice(F.sort_array(F.array_compact("values"), asc=False), 1, n)
    total = F.aggregate("best", F.lit(0.0), lambda sum_, score: sum_ + score)
    return lines.select("key", best.alias("best")).withColumn("mean", total / n)


def top5_even_sum(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    orders = read_table(spark, root, "orders")
    even = orders.where((F.col("o_custkey") % 2) == 0).select("o_custkey")
    return top_k_sum(even, "o_custkey", k)


def vowel_counts(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", count_vowels("text").alias("n_vowels"))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every piece of text between blanks and newlines."""
    return analyze.word_count(read_table(spark, root, "documents"), "text", "[ \n]")


def mask_columns(spark: SparkSession, root: str, cols: tuple[str, ...] = ("c_name",)) -> DataFrame:
    customer = read_table(spark, root, "customer")
    masked = customer.withColumns({c: mask_text(c) for c in cols})
    return masked.select("c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment")


LEDGER_BALANCE_SQL = """
SELECT user_id, coalesce(sum(CASE WHEN event_type = 'purchase' THEN value WHEN event_type = 'error' THEN -value END), 0)
  AS balance
FROM events GROUP BY user_id
"""

MAX_ROW_ARITHMETIC_SQL = """
SELECT max(CASE l_linenumber % 5
  WHEN 1 THEN l_quantity + l_discount
  WHEN 2 THEN l_quantity - l_discount
  WHEN 3 THEN l_quantity * l_discount
  WHEN 4 THEN CASE WHEN l_discount <> 0 THEN l_quantity / l_discount END
  WHEN 0 THEN CASE WHEN l_discount <> 0 THEN l_quantity - l_discount * floor(l_quantity / l_discount) END
END) AS max_result FROM lineitem
"""

ABOVE_AVERAGE_PRICES_SQL = """
SELECT row_number() OVER (ORDER BY p_retailprice, p_partkey)::INTEGER AS position, p_partkey, p_name, p_retailprice
FROM part WHERE p_retailprice > (SELECT avg(p_retailprice) FROM part)
"""

TOP3_SCORE_MEAN_SQL = """
WITH r AS (
  SELECT l_orderkey, l_quantity, row_number() OVER (PARTITION BY l_orderkey ORDER BY l_quantity DESC) AS rn
  FROM lineitem WHERE l_quantity IS NOT NULL
)
SELECT k.l_orderkey, round(coalesce(s.s, 0) / 3.0, 2) AS top3_mean
FROM (SELECT DISTINCT l_orderkey FROM lineitem) k
LEFT JOIN (SELECT l_orderkey, sum(l_quantity) AS s FROM r WHERE rn <= 3 GROUP BY l_orderkey) s USING (l_orderkey)
"""

TOP5_EVEN_SUM_SQL = """
WITH t AS (SELECT o_custkey FROM orders WHERE o_custkey % 2 = 0 ORDER BY o_custkey DESC LIMIT 5)
SELECT coalesce(list(o_custkey ORDER BY o_custkey DESC), []::BIGINT[]) AS top_values,
       coalesce(sum(o_custkey), 0)::BIGINT AS total FROM t
"""

VOWEL_COUNTS_SQL = """
SELECT doc_id, CASE WHEN text IS NOT NULL THEN length(regexp_replace(text, '[^aeiou]', '', 'g')) END::BIGINT AS n_vowels
FROM documents
"""

WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS n FROM (
  SELECT unnest(regexp_split_to_array(text, '[ \n]')) AS word FROM documents WHERE text IS NOT NULL
) GROUP BY word
"""

MASK_COLUMNS_SQL = """
SELECT c_custkey, sha1(c_name) AS c_name, c_nationkey, c_acctbal, c_mktsegment FROM customer
"""
