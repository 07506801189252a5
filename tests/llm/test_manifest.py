"""The dataset manifest against trees built level by level."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lakekit.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, tree long"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and, per node, the digests beside its way up."""
    at, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 8 * 8
            beside[i] += nodes[run:place] + nodes[place + 1 : run + 8]
            at[i] = place // 8
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], beside


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def expected(rows: list[tuple]) -> set[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    trees = [sorted(groups[k], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for k in sorted(groups, key=lambda k: (k is not None, (k or "").encode()))]
    found = [tree([leaf(r) for r in rows]) for rows in trees]
    root, above = tree([subroot for subroot, _ in found])
    return {
        (r[0], leaf(r), subroot, root, digest("".join(b + up)))
        for rows, (subroot, beside), up in zip(trees, found, above, strict=True)
        for r, b in zip(rows, beside, strict=True)
    }


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_match_trees_built_level_by_level(spark, monkeypatch, levels):
    """Many groups, one of them large, with missing and repeated ids, odd texts and columns named like the operator's own."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(i, "web", "en", 3, f"Text {i}", None, 7) for i in range(600)]
    rows += [(i, None, f"l{i % 11}", None, "É\x00" * i, "x", None) for i in range(40)]
    rows += [(5, "a", None, 1, None, None, 0), (5, "a", None, 1, "", None, 0), (None, None, None, None, None, None, 0), (6, "a", "de", 1, "x" * 100_000, None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.audit_rows(docs, now={}).collect()
    assert len(found) == len(rows)
    assert {tuple(r)[:5] for r in found} == expected(rows)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in found)


def test_changed_rows_are_found(spark):
    rows = [(i, "web", "en" if i % 3 else None, 3, f"Text {i}", None, 7) for i in range(50)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("seen", F.when(F.col("doc_id") % 10 == 0, F.lit("other")).otherwise(F.col("text")))
    found = manifest.audit_rows(docs, now={"text": "seen"}).collect()
    assert {r["doc_id"] for r in found if not r["verified"]} == {0, 10, 20, 30, 40}


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, None, "en", 3, "only", None, 7)], SCHEMA)
    [row] = manifest.audit_rows(docs, now={}).collect()
    assert row["leaf"] == row["subroot"] == row["root"] and row["verified"]
    assert manifest.audit_rows(docs.limit(0), now={}).count() == 0
