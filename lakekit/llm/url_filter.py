"""URL allow and block lists, matched by hashed host-suffix and path-prefix expressions.

A URL is expanded into every combination of a host suffix and a path prefix
that a rule could state. Expressions and rules meet in an equi-join on a short
hash prefix; the full digest then confirms a match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.sources.tables import read_table

#: host, path, verdict.
DEFAULT_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Hex digits of the short hash: 32 bits.
SHORT = 8
#: Copies of each rule, so that a rule which fits a third of all URLs meets them in many tasks.
SALTS = 16


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://((?s:.*))$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Distinct URLs with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the URL's path starts with the rule's. The longest rule
    wins; of one expression with both verdicts, block wins. A URL that no rule
    fits gets a null rule and the ``default`` verdict.
    """
    host, path = url_parts(F.col(url_col))
    parts = urls.select(F.col(url_col).alias("url")).distinct().select("url", host.alias("host"), path.alias("path"))
    rules = rules.select(F.concat("host", "path").alias("rule"), F.length("path").alias("size"), "verdict").where("rule is not null")
    # One row per distinct length of a rule's path: as many as a path has characters at most.
    sizes = [r["size"] for r in rules.select("size").distinct().collect()]
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(
        F.filter(F.lit(sizes).cast("array<int>"), lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n)
    )
    expanded = (
        parts.where("host != ''")
        .select("url", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("url", F.explode("prefixes").alias("prefix"), "suffix")
        .select("url", F.sha2(F.concat("suffix", "prefix"), 256).alias("digest"), F.pmod(F.xxhash64("url"), F.lit(SALTS)).alias("salt"))
        .withColumn("short", F.substring("digest", 1, SHORT))
    )
    listed = rules.select(
        "rule", "verdict", F.sha2("rule", 256).alias("full"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt")
    ).withColumn("short", F.substring("full", 1, SHORT))
    best = (
        expanded.join(listed, ["short", "salt"])
        .where(F.col("digest") == F.col("full"))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("size"), "verdict", "rule")).alias("best"))
    )
    return parts.join(best, "url", "left").select(
        "url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the URL of every page against the default rules."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string"))
    return pages.join(judged.withColumnRenamed("url", "judged"), F.col("url").eqNullSafe(F.col("judged")), "left").select(
        "page_id", "host", "path", "rule", "verdict"
    )
