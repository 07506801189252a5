"""Exact self-join of documents by the Jaccard similarity of their word shingles.

Jaccard distance is a metric. Pivots divide the documents of a region into
Voronoi cells; by the triangle inequality, a document similar to one of a cell is at
most twice the allowed distance nearer to its own pivot than to that cell's. Those
documents are replicated to the cell, and every cell is joined by itself, again through
pivots while it is large.

Unrelated documents all lie at distance one from each other, and pivots would
separate nothing. Regions are therefore formed first from the shingles. These are
counted over all documents and ordered from rare to frequent: similar sets
share one of their first ones. Documents that hang together through such rare shingles
form a region; passages that many documents share join none of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.arrow_text import PrefixHash, mix, runs_of, text_slices
from lakekit.llm.storage import stored, with_row_key
from lakekit.sources.tables import read_table

SHINGLE = 3
#: Least similarity of two linked documents, in percent.
PERCENT = 90
#: Shingles of a region that one block holds; two blocks meet in a task.
BLOCK_SHINGLES = 4_000_000
#: Voronoi cells into which a region is divided at once, and the most documents that need no further division.
CELLS = 8
SMALL_CELL = 64
#: Earlier pivots whose distances are held against a new one.
PIVOT_DISTANCES = 8
#: Bytes of text whose shingles a task sends to be counted at once, and per bucket that counts them.
SLICE_TEXT = 8 << 20
BUCKET_TEXT = 12 << 20
#: Shingles in at least so many documents count as equally frequent.
FREQUENT = 255

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Words are separated by white space of the ASCII range.
_IN_WORD = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted within the text, and where each text's begin.

    A text of fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    start, end = runs_of(_IN_WORD[data], offsets)
    words = PrefixHash(_LOWER[data]).of(start, end)
    first = np.searchsorted(start, offsets)
    count = np.diff(first)
    n = np.where(count >= width, count - width + 1, (count > 0).astype(np.int64))
    text = np.repeat(np.arange(len(count)), n)
    at = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + first[text]
    stop = first[text + 1]
    key = np.zeros(len(at), np.uint64)
    for i in range(width):
        own = np.where(at + i < stop, words[np.minimum(at + i, len(words) - 1)] if len(words) else 0, np.uint64(0))
        key = mix(key + own + np.uint64(i))
    order = np.lexsort((key, text))
    key, text = key[order], text[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    return key[fresh], np.searchsorted(text[fresh], np.arange(len(count) + 1))


def _frequency_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """What a shingle is counted under: its bucket and 32 bits of its hash. Two that share both are counted together."""
    return (keys >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def _slice_sets(texts: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of one slice, by id: ids, set sizes, the smallest id with the same set, and the shingles and owners of those ids."""
    texts = texts.take(np.argsort(texts["id"].to_numpy(), kind="stable")).combine_chunks()
    ids, sizes, twins, kept, owners = texts["id"].to_numpy(), [], [], [], []
    first_with: dict[bytes, int] = {}
    column = texts["text"].chunk(0) if len(texts) else pa.array([], pa.string())
    for row, end, data, offsets in text_slices(column):
        keys, first = shingle_sets(data, offsets, width)
        for i in range(row, end):
            own = keys[first[i - row] : first[i - row + 1]]
            twin = first_with.setdefault(sha256(own.tobytes()).digest(), i) if len(own) else i
            twins.append(twin)
            sizes.append(len(own))
            if twin == i and len(own):
                kept.append(own.copy())
                owners.append(np.full(len(own), i))
    none = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    return ids, np.array(sizes, np.int64), ids[twins], np.concatenate(kept or none[0]), np.concatenate(owners or none[1])


def rare_shared(sizes: np.ndarray, owners: np.ndarray, keys: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Positions of the shingles by which a set can meet a similar one.

    With all shingles ordered from rare to frequent, two similar sets share one of
    their first ones: as many as a set can lack in common with a similar one, and
    one more. Of these, one that no other set holds leads nowhere.
    """
    order = np.lexsort((keys, counts, owners))
    held = np.bincount(owners, minlength=len(sizes))
    nth = np.arange(len(owners)) - np.repeat(np.cumsum(held) - held, held)
    first = nth <= (sizes * (100 - percent) // 100)[owners[order]]
    return order[first & (counts[order] > 1)]


def _sketch(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Per document: set size, the smallest id in its slice that has the same set, and, for that one, its rare shared shingles.

    Slices of documents send their shingles to buckets, where they are counted
    over all documents, and get the counts back in the same order.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices, buckets = 1 + total // SLICE_TEXT, 1 + total // BUCKET_TEXT
    sliced = docs.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)))

    def send(texts: pa.Table) -> pa.Table:
        *_, keys, _ = _slice_sets(texts, width)
        found, counts = np.unique(_frequency_keys(keys, buckets), return_counts=True)
        bucket, first = np.unique(found >> np.uint64(32), return_index=True)
        ends = np.append(first[1:], len(found))
        return pa.table({
            "bucket": pa.array(bucket.astype(np.int64)),
            "slice": pa.array(np.full(len(bucket), texts["slice"][0].as_py() if len(texts) else 0, np.int64)),
            "shingles": pa.array([found[a:b].astype(np.uint32).tobytes() for a, b in zip(first, ends, strict=True)], pa.binary()),
            "counts": pa.array([np.minimum(counts[a:b], FREQUENT).astype(np.uint8).tobytes() for a, b in zip(first, ends, strict=True)], pa.binary()),
        })

    def count(lists: pa.Table) -> pa.Table:
        shingles = [np.frombuffer(b, np.uint32) for b in lists["shingles"].to_pylist()]
        counts = np.frombuffer(b"".join(lists["counts"].to_pylist()), np.uint8)
        _, place = np.unique(np.concatenate(shingles), return_inverse=True)
        everywhere = np.minimum(np.bincount(place, counts), FREQUENT).astype(np.uint8)[place]
        ends = np.cumsum([0, *map(len, shingles)])
        replies = [everywhere[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.table({"slice": lists["slice"], "bucket": lists["bucket"], "counts": pa.array(replies, pa.binary())})

    def choose(texts: pa.Table, replies: pa.Table) -> pa.Table:
        ids, sizes, twins, keys, owners = _slice_sets(texts, width)
        ordered = replies["bucket"].to_numpy().argsort()
        counts = np.frombuffer(b"".join(replies["counts"].take(ordered).to_pylist()), np.uint8)
        _, place = np.unique(_frequency_keys(keys, buckets), return_inverse=True)
        chosen = rare_shared(sizes, owners, keys, counts[place] if len(keys) else np.zeros(0, np.uint8), percent)
        bounds = np.searchsorted(owners[chosen], np.arange(len(ids) + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[chosen].view(np.int64)))
        return pa.table({"id": ids, "size": sizes, "twin": twins, "signatures": lists})

    sent = sliced.groupBy("slice").applyInArrow(send, "bucket long, slice long, shingles binary, counts binary")
    replies = sent.groupBy("bucket").applyInArrow(count, "slice long, bucket long, counts binary")
    both = sliced.groupBy("slice").cogroup(replies.groupBy("slice"))
    return both.applyInArrow(choose, "id long, size long, twin long, signatures array<long>")


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id (``root``) of every ``id`` on edges (``a``, ``b``).

    Each round links every node and its larger neighbours to the smallest
    neighbour, then every node to the smallest one it knows of, until nothing changes.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        edges = stored(small.where("a != b").distinct(), "edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("id"), "root")
        before = now


def split_region(sets: list[np.ndarray], percent: int = PERCENT) -> list[np.ndarray]:
    """Positions of the sets that may have a similar one, in groups that hold all sets similar to theirs.

    With all shingles ordered from rare to frequent, similar sets share one of
    their first ones: as many as a set can lack in common with a similar one, and one more.
    """
    size = np.array([len(s) for s in sets])
    shingles, key, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(shingles), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(shingles))
    owner, rank = np.divmod(np.sort(np.repeat(np.arange(len(sets)), size) * len(shingles) + rank[key]), len(shingles))
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    rare = nth <= (size * (100 - percent) // 100)[owner]
    owner, rank = owner[rare], rank[rare]
    order = np.argsort(rank, kind="stable")
    owner, rank = owner[order], rank[order]
    same = rank[1:] == rank[:-1]
    a, b = owner[:-1][same], owner[1:][same]
    group, before = np.arange(len(sets)), None
    while before is None or (group != before).any():
        before = group.copy()
        least = np.minimum(group[a], group[b])
        np.minimum.at(group, a, least)
        np.minimum.at(group, b, least)
        group = group[group]
    order = np.argsort(group, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
    return [part for part in parts if len(part) > 1]


def join_region(ids: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all similar documents of a region."""
    return [link for part in split_region(sets, percent) for link in join_by_cells(ids[part], [sets[i] for i in part], percent)]


def join_by_cells(ids: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all similar documents among these, through Voronoi cells of pivots, cell by cell.

    A cell holds the documents nearest to its pivot and those whose similar ones
    may be. It is done if its pivot links them all. Where cells come out no smaller than what
    they divide, the documents are joined by one pivot after the other.
    """
    size = np.array([len(s) for s in sets])
    words, key = np.unique(np.concatenate(sets), return_inverse=True)
    first, reach, links = np.append(0, np.cumsum(size)), 1 - percent / 100, []
    waiting = [np.arange(len(sets))]
    while waiting:
        part = waiting.pop()
        if len(part) <= SMALL_CELL:
            links += join_by_pivots(ids[part], [sets[i] for i in part], percent)
            continue
        pivots = np.linspace(0, len(part) - 1, CELLS).astype(int)
        distance, near = np.empty((len(part), CELLS)), np.empty((len(part), CELLS), bool)
        held = np.concatenate([key[first[i] : first[i + 1]] for i in part])
        owner = np.repeat(np.arange(len(part)), size[part])
        for cell, pivot in enumerate(part[pivots]):
            in_pivot = np.zeros(len(words), bool)
            in_pivot[key[first[pivot] : first[pivot + 1]]] = True
            common = np.bincount(owner[in_pivot[held]], minlength=len(part))
            union = size[part] + size[pivot] - common
            distance[:, cell], near[:, cell] = 1 - common / union, common * 100 >= union * percent
            links += [(int(ids[pivot]), int(ids[i])) for i in part[near[:, cell]] if i != pivot]
        nearest = distance.min(1)
        within = distance <= nearest[:, None] + 2 * reach + 1e-9
        own = np.bincount(distance.argmin(1), minlength=CELLS) > 0
        cells = [part[within[:, c]] for c in range(CELLS) if own[c] and not near[within[:, c], c].all()]
        if sum(map(len, cells)) > len(part) * CELLS // 2 or any(len(cell) == len(part) for cell in cells):
            links += join_by_pivots(ids[part], [sets[i] for i in part], percent)
        else:
            waiting += cells
    return links


def join_by_pivots(ids: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all similar documents among these, found through pivots.

    A pivot is compared with the documents of other groups that its distances
    to earlier pivots don't rule out, and takes over the groups of those it
    links to. Documents of the largest group are pivots as long as that gains
    members, then all documents outside it: a pair of two groups always has
    one of those.
    """
    n = len(ids)
    size = np.array([len(s) for s in sets])
    words, key = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.append(0, np.cumsum(size))
    owner = np.repeat(np.arange(n), size)
    group, done, links = np.arange(n), np.zeros(n, bool), []
    distances: list[np.ndarray] = []
    gained = True
    while True:
        members, waiting = np.bincount(group, minlength=n), np.bincount(group[~done], minlength=n)
        largest = int(np.argmax(members))
        outside = waiting.copy()
        outside[largest] = 0
        if not outside.any():
            return links
        if not gained or not waiting[largest]:
            largest = int(np.argmin(np.where(outside, members, n + 1)))
        pivot = int(np.flatnonzero(~done & (group == largest))[0])
        done[pivot] = True
        possible = (group != group[pivot]) & (size * 100 >= size[pivot] * percent) & (size * percent <= size[pivot] * 100)
        for known in distances[-PIVOT_DISTANCES:]:
            possible &= ~(np.abs(known - known[pivot]) > 1 - percent / 100 + 1e-9)
        in_pivot = np.zeros(len(words), bool)
        in_pivot[key[first[pivot] : first[pivot + 1]]] = True
        common = np.bincount(owner[possible[owner] & in_pivot[key]], minlength=n)
        union = size + size[pivot] - common
        near = possible & (common * 100 >= union * percent)
        distances.append(np.where(possible, 1 - common / union, np.nan))
        distances[-1][pivot] = 0
        links += [(int(ids[pivot]), int(ids[i])) for i in np.flatnonzero(near)]
        gained = bool(near.any())
        group[np.isin(group, np.unique(group[near]))] = group[pivot]


def _join_regions(members: DataFrame, percent: int, width: int) -> DataFrame:
    """Links (``a``, ``b``) within each region; rows of one region follow each other."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, ids, sets = None, [], []

        def finish() -> pa.RecordBatch:
            links = join_region(np.array(ids), sets, percent) if len(ids) > 1 else []
            a, b = zip(*links, strict=True) if links else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
            names = batch.column(3).to_pylist()
            for row, end, data, offsets in text_slices(batch.column(4)):
                found, first = shingle_sets(data, offsets, width)
                for i in range(row, end):
                    if keys[i] != region:
                        yield finish()
                        region, ids, sets = keys[i], [], []
                    ids.append(names[i])
                    sets.append(found[first[i - row] : first[i - row + 1]].copy())
        yield finish()

    return members.mapInArrow(join, "a long, b long")


def similar_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT, width: int = SHINGLE
) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Words are lower-cased in A-Z and separated by white space; a set holds the
    distinct runs of ``width`` words, or the whole sequence of fewer. Two documents
    link when 100 times the intersection is at least ``percent`` times the
    union. A null text or one without words has no shingles and no link. Ids
    are integers; rows without one are ignored. Sets are compared by 64-bit
    hashes of their shingles.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketch(texts, percent, width), "sketches")
    owners = sketches.select("id", F.explode("signatures").alias("signature"))
    pivots = owners.groupBy("signature").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot < last").drop("last")
    near = owners.join(pivots, "signature").where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b"))
    found = components(near)
    regions = found.union(found.select(F.col("root").alias("id"), "root").distinct())
    regions = stored(regions.join(sketches.select("id", "size").distinct(), "id"), "regions")
    # As many blocks as keep a task's sets within bounds.
    blocks = regions.groupBy("root").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = regions.join(blocks, "root").select("id", "root", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), "blocks")
    pairs = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rows = (
        texts.join(members.hint("shuffle_hash"), "id")
        .select("root", "block", pairs, "id", "text")
        .select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "text")
        .repartition("root", "low", "high")
        .sortWithinPartitions("root", "low", "high")
    )
    linked = components(_join_regions(rows, percent, width))
    return (
        sketches.select("id", "size", F.col("twin"))
        .join(linked.withColumnRenamed("id", "twin"), "twin", "left")
        .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("root", "twin").alias("component_id"))
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT, width: int = SHINGLE
) -> DataFrame:
    """One document of every group of similar ones, that with the smallest id; all columns kept.

    Ids may be missing or repeated: a missing one counts as the largest.
    """
    keyed, key = with_row_key(docs)
    groups = similar_components(keyed, key, text_col, percent, width).select(F.col(key).alias("row"), "component_id")
    members = groups.join(keyed.select(F.col(key).alias("row"), F.col(id_col).alias("id")), "row")
    least = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row"))
    kept = members.groupBy("component_id").agg(least.alias("least")).select(F.col("least.row").alias(key))
    return keyed.join(kept, key, "left_semi").select(*docs.columns)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link all documents whose sets of three-word shingles are at least 90 % alike."""
    return similar_components(read_table(spark, sf_dir, "documents"))
