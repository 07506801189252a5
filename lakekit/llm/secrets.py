"""Secret scanning with a ledger of what has been scanned.

Every version of a file is addressed by the hash of its content. The ledger
holds, for each content, the rule versions it was scanned with and what they
found. A run scans only the pairs of content and rule version that the ledger
lacks, appends them, and joins the findings back to every path that ever held
the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.storage import fresh_folder
from lakekit.sources.tables import read_table

SPAN = "struct<start:int,end:int,rule:string>"
LEDGER = f"blob string, rules array<string>, findings array<{SPAN}>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and the least length of the group that holds the secret."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: A private key up to its END line; where that is missing, all lines of base64.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s:,-]{0,20000}?-----END [A-Z ]{0,30}PRIVATE KEY-----"
    r"|(?:\s{0,4}[A-Za-z0-9+/=]{40,}+){0,400})"
)
#: Reported in this order where two findings start together. The first three are the base rules.
RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("private_key", PRIVATE_KEY, 0, 1, version=2),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 1),
]
BASE = ["assign", "access", "hex"]


def rule_spans(text: Column, rule: Rule) -> Column:
    """Spans of one rule's leftmost non-overlapping matches, in code points.

    Spark returns the matched strings and the text between them; their lengths
    give the positions.
    """
    pattern = F.lit(rule.pattern)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    held = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    matches = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), held.alias("held"))
    empty = F.expr(f"cast(array() as array<{SPAN}>)")
    walked = F.aggregate(
        matches,
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda state, m: F.struct(
            (state["at"] + m["gap"] + F.coalesce(m["whole"], F.lit(0))).alias("at"),
            F.when(
                m["held"] >= rule.least,
                F.concat(
                    state["spans"],
                    F.array(
                        F.struct(
                            (state["at"] + m["gap"]).alias("start"),
                            (state["at"] + m["gap"] + m["whole"]).alias("end"),
                            F.lit(rule.key).alias("rule"),
                        )
                    ),
                ),
            )
            .otherwise(state["spans"])
            .alias("spans"),
        ),
        lambda state: state["spans"],
    )
    return F.when(text.rlike(rule.pattern), walked).otherwise(empty)


def scan_versions(
    versions: DataFrame, ledger: str, rules: list[Rule] = RULES, path_col: str = "path", text_col: str = "text"
) -> DataFrame:
    """Findings of every row: its path, ``blob`` (content hash) and ``findings``, sorted by start and rule.

    ``ledger`` is a folder that successive runs share; it is created when
    missing. A null text is empty. Rows may repeat a path, as versions of a
    file do; each row is returned. Raise a rule's version to scan anew.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = versions.select(F.col(path_col).alias("path"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    keys = F.array(*[F.lit(r.key) for r in rules])
    known = (
        spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("scanned"))
    )
    pending = (
        rows.groupBy("blob").agg(F.min(F.struct(F.xxhash64("path"), "path")).alias("one"))
        .join(known, "blob", "left")
        .select("blob", F.col("one.path").alias("path"), F.array_except(keys, F.coalesce("scanned", F.array())).alias("rules"))
        .where(F.size("rules") > 0)
    )
    # The small side is hashed, so the texts pass by unsorted.
    todo = pending.select(F.col("blob").alias("one_blob"), F.col("path").alias("one_path"), "rules").hint("shuffle_hash")
    one = (F.col("blob") == F.col("one_blob")) & F.col("path").eqNullSafe(F.col("one_path"))
    unseen = rows.join(todo, one).select("blob", "rules", "text")
    spans = [
        F.when(F.array_contains("rules", r.key), rule_spans(F.col("text"), r)).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))
        for r in rules
    ]
    unseen.select("blob", "rules", F.concat(*spans).alias("findings")).write.mode("append").parquet(ledger)
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    # Findings of other rules or versions stay in the ledger; the sort order is that of the rules.
    named = lambda f: F.struct(
        f["start"], F.array_position(keys, f["rule"]).alias("rank"), f["end"], F.element_at(kinds, F.array_position(keys, f["rule"]).cast("int")).alias("kind")
    )
    found = (
        spark.read.schema(LEDGER).parquet(ledger)
        .groupBy("blob")
        .agg(F.array_distinct(F.flatten(F.collect_list("findings"))).alias("findings"))
        .select("blob", F.array_sort(F.transform(F.filter("findings", lambda f: F.array_contains(keys, f["rule"])), named)).alias("findings"))
    )
    return rows.select("path", "blob").join(found, "blob").select(F.col("path").alias(path_col), "blob", "findings")


def span_list(findings: Column) -> Column:
    """Findings as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan all documents with a new ledger and count the base findings of each."""
    found = scan_versions(read_table(spark, sf_dir, "documents"), fresh_folder(spark, "secret-ledger"), path_col="doc_id")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("findings", lambda f: f["kind"].isin(BASE))
    return found.select(
        "doc_id", *[count(k) for k in BASE], F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("findings")).alias("spans")
    )
