"""Exact copies, similar documents and repeated strings, each against a brute-force version."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakekit.llm import exact_dedup, jaccard_join, suffix_dedup
from tests.llm.texts import ODD, SCHEMA, corpus, rows


@pytest.mark.parametrize("keep", ["max", "min"])
def test_exact_groups(spark, keep):
    texts = ODD + corpus(1, 60) + ["same"] * 40
    found = exact_dedup.exact_groups(spark.createDataFrame(rows(texts), SCHEMA), keep=keep, fan_in=2).collect()
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    pick = max if keep == "max" else min
    expected = {
        (i, pick(g), len(g), i == pick(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }
    assert len(found) == len(texts)
    assert {tuple(r) for r in found} == expected


def test_copies_of_an_empty_table_and_dropped_copies(spark):
    docs = spark.createDataFrame(rows(["a", "b", "a", None, ""]), SCHEMA)
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]


@pytest.mark.parametrize("keep", ["max", "min"])
def test_one_row_stays_of_repeated_and_missing_ids(spark, keep):
    texts = [(7, "same"), (7, "same"), (7, "unique"), (9 if keep == "max" else 5, "same"), (None, "same"), (None, "lost"), (None, "lost"), (3, "twice"), (3, "twice")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    best = 9 if keep == "max" else 5
    expected = sorted([(7, "unique"), (best, "same"), (None, "lost"), (3, "twice")], key=str)
    assert sorted((tuple(r) for r in exact_dedup.drop_copies(docs, keep=keep).collect()), key=str) == expected
    groups = exact_dedup.exact_groups(docs, keep=keep).collect()
    assert len(groups) == len(texts) and sum(r["kept"] for r in groups) == 4


def test_near_copies_with_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(200))
    texts = [(None, text), (8, f"{text} a"), (4, f"{text} b"), (4, f"{text} c"), (4, "some other text"), (None, "yet another one"), (None, "yet another one")]
    kept = jaccard_join.drop_near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["text"][:4]) for r in kept) == [("4", "some"), ("4", "w0 w"), ("None", "yet ")]


def shingles(text: str | None, width: int) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < width:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def expected_components(texts: list, percent: int, width: int) -> dict[int, tuple[int, int]]:
    sets = [shingles(t, width) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("percent", "width", "block"), [(90, 3, 4_000_000), (80, 5, 300)])
def test_similar_components(spark, monkeypatch, percent, width, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(jaccard_join, "SLICE_TEXT", 30 * block)
    monkeypatch.setattr(jaccard_join, "BUCKET_TEXT", 20 * block)
    texts = ODD + corpus(2, 150) + ["the one and only text of many copies here"] * 20
    found = jaccard_join.similar_components(spark.createDataFrame(rows(texts), SCHEMA), percent=percent, width=width).collect()
    assert len(found) == len(texts)
    assert {r[0]: (r[1], r[2]) for r in found} == expected_components(texts, percent, width)


@pytest.mark.parametrize("percent", [80, 90])
def test_split_regions_keep_similar_sets_together(percent):
    """Sets that share a common passage part, similar ones never do."""
    random = np.random.default_rng(5)
    passage = np.arange(30)
    sets = []
    for _ in range(20):
        own = np.concatenate([passage, random.integers(100, 100_000, random.integers(10, 60))])
        for changed in (0, 2, 5, 8):
            copy = own.copy()
            copy[30 : 30 + changed] = random.integers(100, 100_000, len(copy[30 : 30 + changed]))
            sets.append(np.unique(copy).astype(np.uint64))
    part_of = {int(i): n for n, part in enumerate(jaccard_join.split_region(sets, percent)) for i in part}
    assert len(set(part_of.values())) > 10
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
                assert part_of[i] == part_of[j]


@pytest.mark.parametrize("percent", [30, 50, 74, 80, 90])
def test_similar_sets_share_a_rare_shingle(percent):
    """Sets of all sizes, each within a larger one that is just similar enough."""
    rng = np.random.default_rng(4)
    for size in range(1, 200):
        whole = rng.permutation(100 * size // percent).astype(np.uint64)
        keys, owners = np.concatenate([whole[:size], whole]), np.repeat([0, 1], [size, len(whole)])
        counts = rng.integers(2, 6, len(whole)).astype(np.uint8)
        found = jaccard_join.rare_shared(np.array([size, len(whole)]), owners, keys, counts[keys.astype(int)], percent)
        assert set(keys[found][owners[found] == 0]) & set(keys[found][owners[found] == 1]), size


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_cells_connect_all_similar_sets(monkeypatch, percent):
    """Some groups hang together by chains of small steps; others are all alike."""
    monkeypatch.setattr(jaccard_join, "SMALL_CELL", 6)
    rng = np.random.default_rng(6)
    sets = []
    for group in range(12):
        own = rng.integers(1000 * group, 1000 * group + 400, 80)
        for _ in range(rng.integers(1, 40)):
            own = own.copy()
            own[rng.integers(0, 80, 3 if group % 2 else 0)] = rng.integers(0, 20_000)
            sets.append(np.unique(own).astype(np.uint64))
    group = np.arange(len(sets))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
                group[group == group[i]] = group[j]
    linked = np.arange(len(sets))
    for a, b in jaccard_join.join_by_cells(np.arange(len(sets)), sets, percent):
        assert 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))
        linked[linked == linked[a]] = linked[b]
    assert len(set(zip(group.tolist(), linked.tolist(), strict=True))) == len(set(group.tolist())) == len(set(linked.tolist()))


def expected_removal(texts: list, length: int) -> dict[int, tuple]:
    raw = [(t or "").encode() for t in texts]
    count = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = {}
    for name, r in enumerate(raw):
        gone = [False] * (len(r) + 1)
        for i in range(len(r) - length + 1):
            if count[r[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[name] = (len(r), sum(gone), spans, bytes(b for b, g in zip(r, gone, strict=False) if not g))
    return out


@pytest.mark.parametrize("stretches", [1000, 2])
def test_removed_repeats(spark, monkeypatch, stretches):
    monkeypatch.setattr(suffix_dedup, "SHARD_STRETCHES", stretches)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 2000)
    passage = " a passage that very many of the texts have in common, with other words on both of its sides each time;"
    texts = [*ODD, *corpus(4, 80), *(f"{'b' * i} {i * i}{passage} {i}" for i in range(30)), "ab" * 200]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows(texts), SCHEMA), length=90).collect()
    assert len(found) == len(texts)
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in found} == expected_removal(texts, 90)


def test_repeats_of_rows_without_ids_of_their_own(spark):
    shared = "these words stand in two of the texts and are long enough to go from both"
    texts = [(1, shared), (1, f"only here {shared}"), (None, "a text of its own, with the id of none and no repeats at all"), (None, None)]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(texts, "doc_id int, text string"), length=70).collect()
    assert sorted((str(r[0]), r[2], bytes(r[4]).decode()) for r in found) == [
        ("1", len(shared), ""), ("1", len(shared), "only here "), ("None", 0, ""), ("None", 0, texts[2][1])
    ]


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(5)
    for letters in (1, 2, 4):
        data = rng.integers(97, 97 + letters, 700).astype(np.uint8)
        raw = data.tobytes()
        order = suffix_dedup.sort_suffixes(data)
        assert order.tolist() == sorted(range(700), key=lambda i: raw[i:])
        shared = suffix_dedup.common_prefixes(data, order, np.array([0, 300, 700]), 50)
        for a, b in zip(order[:-1], order[1:], strict=True):
            same = next((i for i, (x, y) in enumerate(zip(raw[a:], raw[b:], strict=False)) if x != y), 700 - max(a, b))
            assert min(same, 50) == shared[b]
