"""Removal of long byte strings that occur more than once, by suffix arrays.

Only equal strings have to meet, so texts are first cut into stretches by
content: every string of the given length belongs to the smallest hash of a
64-byte gram inside it, wherever the string occurs. Stretches that are equal as
a whole are repeats at once, however many there are. Where stretches around the
same gram differ, one of each kind goes to a shard. Each shard sorts its
suffixes by Larsson-Sadakane refinement and finds common prefixes by Kasai's
method, both on arrays. A gram with very many different stretches is spread
over several shards; these hand on sorted runs of their strings' digests, which
are merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.arrow_text import PrefixHash, text_slices
from lakekit.llm.storage import stored, with_row_key
from lakekit.sources.tables import read_table

#: Bytes of a string that must not occur twice.
LENGTH = 400
GRAM = 64
#: Bytes of stretches that one suffix array holds; a rank takes 21 bits.
SHARD_BYTES = 1 << 20
#: Different stretches around one gram that go to one shard.
SHARD_STRETCHES = 1000
#: Room for any place in a text: a row holds less than 2 GiB.
_PLACE_BITS = 31


def stretches(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share their smallest gram: text, first start, number of starts, gram.

    Positions count from the first byte of all texts. A text shorter than
    ``length`` has none.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none
    gram = PrefixHash(data).windows(GRAM)
    # Of equal hashes the first place counts, which equal strings agree on.
    low = (gram >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(gram), dtype=np.uint64)
    reach, width = 1, length - GRAM + 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    place = (low & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    inside = np.zeros(len(place) + 1, np.int64)
    long = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    valid = np.cumsum(inside)[:-1] > 0
    start = valid.copy()
    start[1:] &= ~valid[:-1] | (place[1:] != place[:-1])
    start[offsets[:-1][long]] = True
    first = np.flatnonzero(start)
    # A run ends where the next begins or its text has no further string.
    text = np.searchsorted(offsets, first, "right") - 1
    end = np.minimum(np.append(first[1:], len(place)), offsets[text + 1] - length + 1)
    return text, first, end - first, gram[place[first]].view(np.int64)


def sort_suffixes(data: np.ndarray) -> np.ndarray:
    """The suffix array: where each suffix starts, in their order.

    Ranks by a prefix of h bytes give ranks by 2h bytes; each round sorts only
    the groups that are still undecided.
    """
    n = len(data)
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    bits = np.uint64(21)
    key = np.zeros(n, np.uint64)
    for i in range(5):
        key = key << np.uint64(8) | padded[i : n + i]
    low = np.uint64((1 << 21) - 1)
    key = np.sort(key << bits | np.arange(n, dtype=np.uint64))
    order = (key & low).astype(np.int64)
    rank = np.zeros(n + 1, np.int64)
    slots, group, reach = np.arange(n), key >> bits, 5
    while True:
        fresh = np.ones(len(slots), bool)
        fresh[1:] = group[1:] != group[:-1]
        head = np.flatnonzero(fresh)
        size = np.diff(np.append(head, len(slots)))
        rank[order[slots]] = np.repeat(slots[head], size) + 1
        slots = slots[np.repeat(size > 1, size)]
        if reach >= n or not len(slots):
            return order
        suffix = order[slots]
        key = rank[suffix].astype(np.uint64) << np.uint64(42) | rank[np.minimum(suffix + reach, n)].astype(np.uint64) << bits | suffix.astype(np.uint64)
        key.sort()
        order[slots] = (key & low).astype(np.int64)
        group = key >> bits
        reach *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, offsets: np.ndarray, most: int) -> np.ndarray:
    """Common prefix of each suffix with the one before it in ``order``, up to ``most`` bytes.

    A suffix shares at least one byte less than the suffix that starts one
    byte earlier, so a comparison resumes where the last one ended. All
    stretches are walked side by side, eight bytes at a time.
    """
    n = len(data)
    padded = np.append(data, np.zeros(most + 16, np.uint8))
    word = np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view("<u8").ravel()
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    at, end = offsets[:-1].copy(), offsets[1:]
    kept = np.zeros(len(at), np.int64)
    while len(at):
        kept = np.maximum(kept - 1, 0)
        other = before[at]
        kept[other < 0] = 0
        active = np.flatnonzero((other >= 0) & (kept < most))
        while len(active):
            length = kept[active]
            differ = word[at[active] + length] ^ word[other[active] + length]
            equal = differ == 0
            lowest = (differ & (~differ + np.uint64(1))).astype(np.float64)
            kept[active] += np.where(equal, 8, np.log2(np.maximum(lowest, 1)).astype(np.int64) // 8)
            active = active[equal & (length + 8 < most)]
        shared[at] = np.minimum(kept, most)
        at = at + 1
        on = at < end
        at, end, kept = at[on], end[on], kept[on]
    return shared


def repeated_starts(parts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes' class of equal strings that start there, whether a string fits, and whether it is repeated."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    offsets = np.append(0, np.cumsum([len(p) for p in parts]))
    order = sort_suffixes(data)
    shared = common_prefixes(data, order, offsets, length)
    group = np.zeros(len(data), np.int64)
    group[order] = np.cumsum(shared[order] < length)
    fits = np.arange(len(data)) + length <= np.repeat(offsets[1:], np.diff(offsets))
    return group, fits, fits & (np.bincount(group[fits], minlength=len(data) + 2)[group] > 1)


def _runs(mask: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)


def _cut(texts: DataFrame, length: int) -> DataFrame:
    """Every stretch of every text, with a digest of its bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_slices(batch.column(1)):
                text, first, count, gram = stretches(data, offsets, length)
                raw = data.tobytes()
                digests = [
                    hashlib.blake2b(raw[a : a + n + length - 1], digest_size=16).digest() for a, n in zip(first.tolist(), count.tolist(), strict=True)
                ]
                columns = [batch.column(0).take(pa.array(text + row)), first - offsets[text], count, gram, digests]
                kinds = [pa.int64()] * 4 + [pa.binary()]
                arrays = [c.cast(k) if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "start", "count", "gram", "digest"])

    return texts.mapInArrow(cut, "id long, start long, count long, gram long, digest binary")


_FOUND = "id long, start long, end long, gram long, bucket int, keys binary, places binary"


def _found(ranges: list[tuple], runs: list[tuple]) -> pa.RecordBatch:
    rows = [(*r, None, None, None, None) for r in ranges] + [(None, None, None, *r) for r in runs]
    kinds = [pa.int64()] * 4 + [pa.int32(), pa.binary(), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [c.split()[0] for c in _FOUND.split(", ")])


def _search_shards(rows: DataFrame, length: int) -> DataFrame:
    """Repeated strings within shards, as byte ranges; sorted digest runs of grams that have several shards."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, last = 0, None

        def finish() -> pa.RecordBatch:
            if len(held) < 2 and all(h[2] < 2 for h in held):
                return _found([], [])
            group, fits, repeated = repeated_starts([h[5] for h in held], length)
            ranges, open_strings, at = [], {}, 0
            for gram, _, shards, name, start, part in held:
                own = slice(at, at + len(part))
                ranges += [(name, start + a, start + b + length - 1) for a, b in _runs(repeated[own])]
                if shards > 1:
                    for i in np.flatnonzero(fits[own]).tolist():
                        open_strings.setdefault((gram, int(group[at + i])), (shards, part, i, name, start + i))
                at += len(part)
            runs: dict[tuple, list] = {}
            for (gram, _), (shards, part, i, name, place) in open_strings.items():
                digest = hashlib.blake2b(part[i : i + length], digest_size=16).digest()
                runs.setdefault((gram, int.from_bytes(digest[:4], "big") % shards), []).append((digest, name, place))
            packed = []
            for (gram, bucket), strings in runs.items():
                strings.sort()
                places = np.array([s[1:] for s in strings], np.int64).tobytes()
                packed.append((gram, bucket, b"".join(s[0] for s in strings), places))
            return _found(ranges, packed)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[:2] != last and size >= SHARD_BYTES:
                    yield finish()
                    held, size = [], 0
                last = row[:2]
                held.append(row)
                size += len(row[5])
        yield finish()

    return rows.mapInArrow(search, _FOUND)


def _merge_runs(runs: DataFrame, length: int) -> DataFrame:
    """Strings that several shards hold; rows of one gram and bucket follow each other."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, keys, places = None, [], []

        def finish() -> pa.RecordBatch:
            hit = np.zeros((0, 2), np.int64)
            if len(keys) > 1:
                sizes = [len(k) for k in keys]
                merged = np.sort(np.concatenate(keys))
                found = [np.searchsorted(merged, k, "right") - np.searchsorted(merged, k, "left") > 1 for k in keys]
                hit = np.concatenate(places)[np.concatenate(found)] if sum(sizes) else hit
            return pa.RecordBatch.from_arrays([pa.array(hit[:, 0]), pa.array(hit[:, 1]), pa.array(hit[:, 1] + length)], ["id", "start", "end"])

        for batch in batches:
            for gram, bucket, key, place in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (gram, bucket) != last:
                    yield finish()
                    last, keys, places = (gram, bucket), [], []
                keys.append(np.frombuffer(key, "V16").view([("a", ">u8"), ("b", ">u8")]))
                places.append(np.frombuffer(place, np.int64).reshape(-1, 2))
        yield finish()

    return runs.mapInArrow(merge, "id long, start long, end long")


def _bytes_of(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of the listed stretches."""
    names = ["gram", "part", "parts", "id", "start", "bytes"]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text, wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                raw = text.encode()
                rows = [(w["gram"], w["part"], w["parts"], name, w["start"], raw[w["start"] : w["start"] + w["count"] + length - 1]) for w in wanted]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    return texts.mapInArrow(fetch, "gram long, part long, parts long, id long, start long, bytes binary")


def repeated_ranges(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges (``id``, ``start``, ``end``) that strings occurring more than once cover; ranges may overlap."""
    cut = stored(_cut(texts, length), "stretches")
    kinds = cut.groupBy("gram", "digest").agg(F.count("*").alias("copies"), F.min(F.struct("id", "start", "count")).alias("one"))
    kinds = stored(kinds, "stretch-kinds")
    copied = cut.join(kinds.where("copies > 1").select("gram", "digest"), ["gram", "digest"], "left_semi")
    whole = copied.select("id", "start", (F.col("start") + F.col("count") + length - 1).alias("end"))
    busy = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    parts = F.ceil(F.col("kinds") / SHARD_STRETCHES)
    wanted = (
        kinds.join(busy, "gram")
        .select("one.*", "gram", parts.alias("parts"))
        .withColumn("part", F.pmod(F.xxhash64("id", "start"), "parts"))
        .groupBy(F.col("id").alias("owner"))
        .agg(F.collect_list(F.struct("gram", "part", "parts", "start", "count")).alias("wanted"))
    )
    listed = texts.join(wanted.hint("shuffle_hash"), F.col("id") == F.col("owner")).select("id", "text", "wanted")
    shards = _bytes_of(listed, length).repartition("gram", "part").sortWithinPartitions("gram", "part")
    found = stored(_search_shards(shards, length), "repeats")
    runs = found.where("gram is not null").select("gram", "bucket", "keys", "places")
    across = _merge_runs(runs.repartition("gram", "bucket").sortWithinPartitions("gram", "bucket"), length)
    return whole.union(found.where("id is not null").select("id", "start", "end")).union(across)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Per document: what remains once every byte covered by a repeated string is gone.

    A string of ``length`` bytes is repeated if it starts at another place of
    any text too; all occurrences go. Returns the id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the remaining
    bytes joined. A null text is empty. Ids may be missing or repeated: every
    row is a text of its own. Without documents there are no rows.
    """
    rows, key = with_row_key(docs.select(F.col(id_col).alias("name"), F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    rows = rows.withColumnRenamed(key, "id")
    texts = rows.select("id", "text")
    ranges = repeated_ranges(texts, length).groupBy(F.col("id").alias("owner")).agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    joined = rows.join(ranges.hint("shuffle_hash"), F.col("id") == F.col("owner"), "left").select("name", "text", "ranges")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                raw, kept, at, removed, spans = text.encode(), [], 0, 0, 0
                for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
                    if start > at or not removed:
                        kept.append(raw[at:start])
                        spans += 1
                    removed += max(0, end - max(start, at))
                    at = max(at, end)
                rows.append((len(raw), removed, spans, b"".join([*kept, raw[at:]])))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = [pa.int64()] * 3 + [pa.binary()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["name", "n_bytes", "n_removed", "n_spans", "kept"])

    name = rows.schema["name"].dataType.simpleString()
    removed = joined.mapInArrow(remove, f"name {name}, n_bytes long, n_removed long, n_spans long, kept binary")
    return removed.withColumnRenamed("name", id_col)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated strings of 400 bytes from all documents and sum up what is left of each."""
    left = remove_repeats(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
